"""Spans in which the best prices across bookmakers guaranteed a profit.

The quotes of a match are read in time order, keeping only each bookmaker's
standing prices, so a task's memory does not grow with a match's quotes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.outcomes import OUTCOMES
from touchline.operators.feed import with_kickoff

LEAST_MARGIN = 1e-9
QUOTE = ["match_id", "at", "kickoff", "selection", "book_id", "price"]
SPANS_AT_ONCE = 10_000


def arbitrage_windows(quotes: DataFrame, kickoffs: DataFrame) -> DataFrame:
    """Per match, each longest span before kick-off in which backing every
    outcome at its best standing price returned more than the stakes, with the
    largest return within it.

    A bookmaker's price stands until its next quote of that outcome; a missing
    one, or one of 1 or less, withdraws it.  ``quotes`` are home, draw and away
    quotes, re-sends allowed.
    """
    timed = with_kickoff(quotes, kickoffs).select(
        "match_id", "quote_id", F.unix_micros("quoted_at").alias("at"),
        F.unix_micros(F.col("kickoff").cast("timestamp")).alias("kickoff"), "selection", "book_id", "price")
    ordered = timed.sortWithinPartitions("match_id", "at", "quote_id")
    found = ordered.select(QUOTE).mapInPandas(_spans, "match_id long, start_at long, end_at long, best_return double")
    return found.select("match_id", F.timestamp_micros("start_at").alias("start_at"),
                        F.timestamp_micros("end_at").alias("end_at"), "best_return")


def _spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = chain.from_iterable(zip(*(b[c].tolist() for c in QUOTE)) for b in batches)
    spans = chain.from_iterable(_spans_of_match(match, quotes) for match, quotes in groupby(rows, itemgetter(0)))
    while some := list(islice(spans, SPANS_AT_ONCE)):
        yield pd.DataFrame(some, columns=["match_id", "start_at", "end_at", "best_return"])


def _spans_of_match(match: int, quotes: Iterator[tuple]) -> Iterator[tuple]:
    standing = {x: {} for x in OUTCOMES}
    start = best = kickoff = None
    for at, update in groupby(quotes, itemgetter(1)):
        for _, _, kickoff, selection, book, price in update:
            standing[selection][book] = price if price > 1 else 0.0
        highest = [max(prices.values(), default=0.0) for prices in standing.values()]
        total = sum(1 / p for p in highest) if all(highest) else 1.0
        if total < 1 - LEAST_MARGIN:
            start, best = (at, 1 / total - 1) if start is None else (start, max(best, 1 / total - 1))
        elif start is not None:
            yield match, start, at, best
            start = None
    if start is not None:
        yield match, start, kickoff, best
