"""Model preparation, the calibrated boosted-tree ensemble and its evaluation.

Every fitted piece is a Spark ML stage, so the fitted model is a plain
``PipelineModel`` that saves and loads with Spark's own writers.  All stages are
built in but the boosted trees of ``models.boosting``.
"""
