"""Jobs over the bookmaker price feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import arbitrage
from touchline.operators import feed as ops
from touchline.operators.joins import broadcast_if_small
from touchline.plans.common import bookmakers, current_matches, delivered_quotes, fixtures, quotes
from touchline.session import run_folder
from touchline.sources.tables import FIXTURES, RESULTS, read_table


def _kickoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.kickoff_times(current_matches(spark, tables_dir, ["Date", "Time"]),
                             fixtures(spark, tables_dir, ["Date", "Time"]))


def pre_kickoff_1x2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home, draw and away quotes set before kick-off, re-sends included."""
    return ops.pre_kickoff(ops.match_odds_quotes(delivered_quotes(spark, tables_dir)),
                           _kickoffs(spark, tables_dir))


def feed_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with verbatim re-sends removed, one row per quote_id."""
    return quotes(spark, tables_dir)


def opening_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each book's first pre-kick-off home, draw and away prices per match."""
    return ops.opening_prices(pre_kickoff_1x2(spark, tables_dir)).select(
        "match_id", "book_id", "opened_at", "open_H", "open_D", "open_A")


def closing_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each book's last pre-kick-off home, draw and away prices per match,
    with the book's code."""
    closing = ops.closing_prices(pre_kickoff_1x2(spark, tables_dir))
    books = broadcast_if_small(bookmakers(spark, tables_dir).select("book_id", "code"))
    return closing.join(books, "book_id", "left").select(
        "match_id", "book_id", "code", "close_H", "close_D", "close_A")


def closing_odds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing prices written as a Parquet table and read back."""
    path = os.path.join(run_folder(spark, "closing_odds"), "closing_prices")
    closing_odds(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def odds_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move of each book's margin-free probabilities from open to close."""
    return ops.odds_movement(pre_kickoff_1x2(spark, tables_dir))


def in_play_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-match and in-play quote counts per bookmaker."""
    return ops.in_play_counts(quotes(spark, tables_dir, ["match_id", "book_id", "quoted_at"]), _kickoffs(spark, tables_dir),
                              bookmakers(spark, tables_dir))


def orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    known = (read_table(spark, tables_dir, RESULTS).select("match_id")
             .unionByName(read_table(spark, tables_dir, FIXTURES).select("match_id")))
    return ops.orphan_quotes(quotes(spark, tables_dir), known)


def orphan_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes naming no known match, written to a quarantine table and read back."""
    path = os.path.join(run_folder(spark, "orphan_quotes"), "quarantine")
    orphans(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def book_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes, distinct matches and NULL prices per book, market and UTC day."""
    return ops.daily_volume(quotes(spark, tables_dir, ["match_id", "book_id", "market", "price", "quoted_at"]))


def feed_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate feed-delay percentiles and exact maximum per book."""
    return ops.latency_percentiles(quotes(spark, tables_dir, ["book_id", "quoted_at", "received_at"]))


def distinct_matches_per_book_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct matches quoted per book and season."""
    return ops.distinct_matches_per_season(quotes(spark, tables_dir, ["match_id", "book_id", "quoted_at"]))


def market_consensus_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and best closing price per match and selection across books."""
    return ops.consensus_prices(ops.closing_prices(pre_kickoff_1x2(spark, tables_dir)))


def bookmaker_margin_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and largest margin of each book's complete updates."""
    updates = ops.price_updates(ops.match_odds_quotes(delivered_quotes(spark, tables_dir)))
    return ops.margin_summary(updates, bookmakers(spark, tables_dir))


def feed_implied_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin-free probabilities and overround of every home-draw-away update."""
    updates = ops.price_updates(ops.match_odds_quotes(delivered_quotes(spark, tables_dir)))
    return ops.update_probabilities(updates)


def arbitrage_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans before kick-off in which the best prices across bookmakers
    guaranteed a profit whatever the result."""
    return arbitrage.arbitrage_windows(ops.match_odds_quotes(delivered_quotes(spark, tables_dir)),
                                       _kickoffs(spark, tables_dir))
