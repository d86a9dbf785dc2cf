"""Match-outcome analytics on Spark.

From football results and bookmaker prices the library cleans and labels
matches, computes past-only team form, turns prices into margin-free
probabilities, splits data in time order, trains and calibrates a
home/draw/away classifier, scores it and reports the expected value of each
outcome.  Everything is expressed as DataFrame and Spark ML operations so the
same code runs on a laptop and on a large cluster.
"""

__all__ = ["functions", "sources", "operators", "models", "plans", "streaming"]
