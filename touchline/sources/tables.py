"""Reading the input tables and reducing deliveries to current versions.

Results and fixtures arrive as deliveries: a match can be delivered again
with corrections, and re-sends repeat a row exactly.  The "current" version
of a key is the delivery with the latest timestamp.  It is computed with a
``max_by`` aggregate rather than a ranking window, so rows are combined on the
map side before the shuffle and a key holding a large share of the
deliveries never lands whole in one sort.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import parse_day_first_date
from touchline.functions.text import strip_outer_whitespace

RESULTS = "match_results"
FIXTURES = "upcoming_matches"
QUOTES = "price_quotes"
BOOKMAKERS = "bookmakers"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the input folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def latest_per_key(df: DataFrame, key: str | Sequence[str], version_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``version_col``.

    Rows equal in key and version are copies, so any of them stands for the
    rest.  One aggregation with map-side combining; the output keeps the input
    column order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]),
                            F.col(f"`{version_col}`")).alias("_row")))
    return picked.select(*keys, *[F.col("_row").getField(c).alias(c) for c in others])


def current_results(raw: DataFrame) -> DataFrame:
    """Per match_id, the results delivery with the latest ``ingested_at``."""
    return latest_per_key(raw, "match_id", "ingested_at")


def read_current_results(spark: SparkSession, tables_dir: str,
                         columns: Sequence[str] | None = None) -> DataFrame:
    """Current results, optionally projected to ``columns`` before the
    aggregation so the scan reads only what the caller needs."""
    raw = read_table(spark, tables_dir, RESULTS)
    if columns is not None:
        wanted = ["match_id", "ingested_at"] + [c for c in columns
                                                if c not in ("match_id", "ingested_at")]
        raw = raw.select(*[F.col(f"`{c}`") for c in wanted])
    return current_results(raw)


def clean_results(current: DataFrame) -> DataFrame:
    """Typed view of current results: Date parsed day first, team names
    without outer white space.  The raw date text is kept as ``Date_raw``."""
    out = current
    if "Date" in current.columns:
        out = out.withColumn("Date_raw", F.col("Date")).withColumn(
            "Date", parse_day_first_date("Date"))
    for team in ("HomeTeam", "AwayTeam"):
        if team in current.columns:
            out = out.withColumn(team, strip_outer_whitespace(team))
    return out


def latest_fixtures(raw: DataFrame) -> DataFrame:
    """Per fixture, the latest published version, with the date parsed and
    team names trimmed; every other column as given."""
    out = latest_per_key(raw, "match_id", "published_at")
    if "Date" in out.columns:
        out = out.withColumn("Date", parse_day_first_date("Date"))
    for team in ("HomeTeam", "AwayTeam"):
        if team in out.columns:
            out = out.withColumn(team, strip_outer_whitespace(team))
    return out


def deduplicated_quotes(raw: DataFrame) -> DataFrame:
    """The price feed with verbatim re-sends removed.

    Re-sends repeat every column, so a plain DISTINCT keeps one row per
    quote_id.  It is a hash aggregate with partial aggregation on the map
    side, so a dominant bookmaker's rows are reduced before the shuffle, and
    since every column is a grouping key, later filters (such as the market)
    are pushed below it into the Parquet scan.
    """
    return raw.distinct()
