"""Ready-made jobs over a folder of input tables.

Every function here takes a session and the folder holding the Parquet
tables (``match_results``, ``upcoming_matches``, ``price_quotes``,
``bookmakers``) and returns a DataFrame; jobs that write files put them in a
fresh folder under the session's shared checkpoint folder.
"""
