"""Operators over the bookmaker price feed.

The feed has one row per selection per price update.  Every operator starts
from the de-duplicated feed and reduces it with aggregations that combine on
the map side (``min_by``/``max_by``, counts, sketches), so a dominant
bookmaker's share of rows is shrunk before any shuffle.  Joins to match
kick-off times are equi-joins on ``match_id``; the kick-off table grows with
the data and is left to the planner and adaptive execution rather than being
broadcast unconditionally.  The bookmakers list is a small reference table; it
is broadcast after a bounded row count confirms it is small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import kickoff_timestamp, season_label
from touchline.functions.odds import clean_price, implied_probabilities, overround
from touchline.functions.outcomes import OUTCOMES
from touchline.functions.text import normalize_selection, strip_outer_whitespace

ONE_X_TWO = "1X2"
# About so many quotes are put in order by one task.
QUOTES_PER_TASK = 500_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def match_odds_quotes(quotes: DataFrame) -> DataFrame:
    """Home/draw/away quotes with the selection trimmed and upper-cased."""
    sel = F.upper(strip_outer_whitespace("selection"))
    return (quotes.where(F.col("market") == ONE_X_TWO)
            .withColumn("selection", sel)
            .where(F.col("selection").isin(*OUTCOMES)))


def normalized_quotes(quotes: DataFrame) -> DataFrame:
    """Every quote with its selection mapped to H, D, A, Over, Under, Home or Away."""
    return quotes.withColumn("selection", normalize_selection("selection"))


def kickoff_times(clean_results: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Kick-off per match: from the current results row, else from the latest
    fixture version.  Matches without a date and a valid time are left out."""
    played = clean_results.select("match_id", kickoff_timestamp("Date", "Time").alias("kickoff"),
                                  F.lit(1).alias("_source"))
    planned = fixtures.select("match_id", kickoff_timestamp("Date", "Time").alias("kickoff"),
                              F.lit(0).alias("_source"))
    both = played.unionByName(planned).where(F.col("kickoff").isNotNull())
    return both.groupBy("match_id").agg(F.max_by("kickoff", "_source").alias("kickoff"))


def with_kickoff(quotes: DataFrame, kickoffs: DataFrame) -> DataFrame:
    """Quotes set strictly before their match's kick-off, with it.

    A match's quotes lie in one partition.  More quotes mean more partitions, so
    the memory of a task that sorts or groups them by match does not grow."""
    tasks = max(quotes.sparkSession.sparkContext.defaultParallelism, math.ceil(quotes.count() / QUOTES_PER_TASK))
    return (quotes.repartition(tasks, "match_id").join(kickoffs.repartition(tasks, "match_id"), "match_id")
            .where(F.col("quoted_at") < F.col("kickoff")))


def pre_kickoff(quotes: DataFrame, kickoffs: DataFrame) -> DataFrame:
    """Quotes set strictly before their match's kick-off."""
    return with_kickoff(quotes, kickoffs).drop("kickoff")


def _selection_pick(agg, x: str, order: Column) -> Column:
    hit = F.col("selection") == F.lit(x)
    return agg(F.when(hit, F.col("price")), F.when(hit, order))


def opening_prices(quotes_1x2: DataFrame) -> DataFrame:
    """Per (match, book): the earliest quote of each selection (smallest
    quoted_at, then quote_id), NULL prices kept, and the earliest quote time."""
    order = F.struct("quoted_at", "quote_id")
    return (quotes_1x2.groupBy("match_id", "book_id")
            .agg(F.min("quoted_at").alias("opened_at"),
                 *[_selection_pick(F.min_by, x, order).alias(f"open_{x}") for x in OUTCOMES]))


def closing_prices(quotes_1x2: DataFrame) -> DataFrame:
    """Per (match, book): the latest quote of each selection (greatest
    quoted_at, then quote_id), NULL prices kept."""
    order = F.struct("quoted_at", "quote_id")
    return (quotes_1x2.groupBy("match_id", "book_id")
            .agg(*[_selection_pick(F.max_by, x, order).alias(f"close_{x}") for x in OUTCOMES]))


def odds_movement(quotes_1x2: DataFrame) -> DataFrame:
    """Change of each margin-free probability from the opening to the closing
    prices of each (match, book)."""
    order = F.struct("quoted_at", "quote_id")
    ends = (quotes_1x2.groupBy("match_id", "book_id")
            .agg(*[_selection_pick(F.min_by, x, order).alias(f"open_{x}") for x in OUTCOMES],
                 *[_selection_pick(F.max_by, x, order).alias(f"close_{x}") for x in OUTCOMES]))
    q_open = implied_probabilities([f"open_{x}" for x in OUTCOMES])
    q_close = implied_probabilities([f"close_{x}" for x in OUTCOMES])
    return ends.select("match_id", "book_id",
                       *[(c - o).alias(f"move_{x}") for o, c, x in zip(q_open, q_close, OUTCOMES)])


def price_updates(quotes_1x2: DataFrame) -> DataFrame:
    """One row per update (match, book, quoted_at) with its three prices.

    Should a selection appear twice in one update, the quote with the larger
    quote_id wins.
    """
    return (quotes_1x2.groupBy("match_id", "book_id", "quoted_at")
            .agg(*[_selection_pick(F.max_by, x, F.col("quote_id")).alias(f"price_{x}")
                   for x in OUTCOMES]))


def update_probabilities(updates: DataFrame) -> DataFrame:
    """Margin-free probabilities of each update and its overround."""
    prices = [f"price_{x}" for x in OUTCOMES]
    imps = implied_probabilities(prices)
    return updates.select("match_id", "book_id", "quoted_at",
                          *[c.alias(f"imp_{x}") for c, x in zip(imps, OUTCOMES)],
                          overround(prices).alias("overround"))


def margin_summary(updates: DataFrame, bookmakers: DataFrame) -> DataFrame:
    """Per bookmaker (all of them): number of complete updates (all three
    prices above 1) and the mean and largest overround over them."""
    complete = F.col("price_H") > 1.0
    for x in OUTCOMES[1:]:
        complete = complete & (F.col(f"price_{x}") > 1.0)
    margins = (updates.where(complete)
               .select("book_id", (F.lit(1.0) / F.col("price_H") + F.lit(1.0) / F.col("price_D")
                                   + F.lit(1.0) / F.col("price_A") - F.lit(1.0)).alias("o"))
               .groupBy("book_id")
               .agg(F.count(F.lit(1)).alias("n_updates"), F.avg("o").alias("mean_overround"),
                    F.max("o").alias("max_overround")))
    return (bookmakers.select("book_id", "code", "kind").join(margins, "book_id", "left")
            .select("book_id", "code", "kind",
                    F.coalesce("n_updates", F.lit(0)).cast("long").alias("n_updates"),
                    "mean_overround", "max_overround"))


def in_play_counts(quotes: DataFrame, kickoffs: DataFrame, bookmakers: DataFrame) -> DataFrame:
    """Per bookmaker (all of them): quote rows before kick-off and at or after
    it.  Quotes of matches without a kick-off count in neither."""
    timed = quotes.select("match_id", "book_id", "quoted_at").join(kickoffs, "match_id")
    counts = timed.groupBy("book_id").agg(
        F.count(F.when(F.col("quoted_at") < F.col("kickoff"), 1)).alias("n_pre"),
        F.count(F.when(F.col("quoted_at") >= F.col("kickoff"), 1)).alias("n_in_play"))
    return (bookmakers.select("book_id", "code").join(counts, "book_id", "left")
            .select("book_id", "code",
                    F.coalesce("n_pre", F.lit(0)).cast("long").alias("n_pre"),
                    F.coalesce("n_in_play", F.lit(0)).cast("long").alias("n_in_play")))


def orphan_quotes(quotes: DataFrame, match_ids: DataFrame) -> DataFrame:
    """Quotes whose match_id is not in ``match_ids``."""
    return quotes.join(match_ids.select("match_id").distinct(), "match_id", "left_anti") \
        .select(*quotes.columns)


def daily_volume(quotes: DataFrame) -> DataFrame:
    """Quote rows, distinct matches and NULL prices per (book, market, UTC day)."""
    return (quotes.withColumn("day", utc_date("quoted_at"))
            .groupBy("book_id", "market", "day")
            .agg(F.count(F.lit(1)).alias("n_quotes"),
                 F.countDistinct("match_id").alias("n_matches"),
                 F.count(F.when(F.col("price").isNull(), 1)).alias("n_null_price")))


def latency_percentiles(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per bookmaker: feed delay (receipt minus quote time, seconds) median,
    95th and 99th percentiles from a mergeable quantile sketch, and the exact
    maximum.  The sketch's rank error is at most n / accuracy."""
    delay = (F.unix_micros("received_at") - F.unix_micros("quoted_at")) / F.lit(1e6)
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (quotes.groupBy("book_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max(delay).alias("max_delay"))
            .select("book_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"), "max_delay"))


def distinct_matches_per_season(quotes: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Per (book, season of the UTC quote date): exact quote rows and an
    estimate of distinct matches from a sketch of 2**``sketch_bits`` cells.  Its
    relative error is about 0.5%; up to some thousand matches it hardly errs."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("match_id", sketch_bits))
    return (quotes.withColumn("Season", season_label(utc_date("quoted_at")))
            .groupBy("book_id", "Season")
            .agg(F.count(F.lit(1)).alias("n_quotes"), estimate.alias("n_matches")))


def consensus_prices(closing: DataFrame) -> DataFrame:
    """Per match: mean and best closing price of each selection over books
    whose closing price is above 1, and how many books count."""
    aggs = []
    for x in OUTCOMES:
        counted = F.when(F.col(f"close_{x}") > 1.0, F.col(f"close_{x}"))
        aggs += [F.avg(counted).alias(f"avg_{x}"), F.max(counted).alias(f"max_{x}"),
                 F.count(counted).alias(f"n_books_{x}")]
    out = closing.groupBy("match_id").agg(*aggs)
    return out.select("match_id", *[f"avg_{x}" for x in OUTCOMES], *[f"max_{x}" for x in OUTCOMES],
                      *[F.col(f"n_books_{x}").cast("long").alias(f"n_books_{x}") for x in OUTCOMES])


__all__ = [
    "utc_date", "match_odds_quotes", "normalized_quotes", "kickoff_times", "with_kickoff", "pre_kickoff",
    "opening_prices", "closing_prices", "odds_movement", "price_updates",
    "update_probabilities", "margin_summary", "in_play_counts", "orphan_quotes",
    "daily_volume", "latency_percentiles", "distinct_matches_per_season", "consensus_prices",
    "clean_price",
]
