"""Shared starting points of the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import season_label
from touchline.functions.outcomes import result_label
from touchline.operators.odds import MARKET_AVERAGE, market_probabilities
from touchline.sources.tables import (BOOKMAKERS, FIXTURES, QUOTES, clean_results,
                                      deduplicated_quotes, latest_fixtures, read_current_results,
                                      read_table)


def current_matches(spark: SparkSession, tables_dir: str,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Cleaned current results (parsed Date, trimmed teams), reading only
    ``columns`` when given."""
    return clean_results(read_current_results(spark, tables_dir, columns))


def labelled(df: DataFrame) -> DataFrame:
    """Add Season (from the parsed Date) and the training label."""
    return df.withColumn("Season", season_label("Date")).withColumn("label", result_label("FTR"))


def market_matches(spark: SparkSession, tables_dir: str,
                   extra: Sequence[str] = ()) -> DataFrame:
    """Current matches with Season, label and market-average probabilities."""
    cols = ["Date", "HomeTeam", "AwayTeam", "FTR", *MARKET_AVERAGE, *extra]
    df = labelled(current_matches(spark, tables_dir, cols))
    return df.select("*", *market_probabilities(MARKET_AVERAGE))


def quotes(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The feed without re-sends.  With ``columns`` only these and the
    ``quote_id``, by which copies are found, are read."""
    raw = read_table(spark, tables_dir, QUOTES)
    if columns is not None:
        raw = raw.select("quote_id", *columns)
    return deduplicated_quotes(raw)


def delivered_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed as delivered, for results that copies of a row do not change,
    such as the first or the largest."""
    return read_table(spark, tables_dir, QUOTES)


def fixtures(spark: SparkSession, tables_dir: str,
             columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version of each fixture, reading only ``columns`` when given."""
    raw = read_table(spark, tables_dir, FIXTURES)
    if columns is not None:
        raw = raw.select("match_id", "published_at",
                         *[c for c in columns if c not in ("match_id", "published_at")])
    return latest_fixtures(raw)


def bookmakers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BOOKMAKERS)


def training_rows(df: DataFrame, n_holdout: int = 1) -> DataFrame:
    """Dated, labelled rows outside the held-out latest season(s)."""
    from touchline.operators.splits import holdout_condition
    dated = df.where(F.col("Date").isNotNull())
    return dated.where(~holdout_condition(dated, n_holdout) & F.col("label").isNotNull())
