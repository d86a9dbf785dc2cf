"""Odds features, market probabilities and value against a bookmaker."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.odds import (clean_price, expected_value, implied_probabilities,
                                      value_flag)
from touchline.functions.outcomes import OUTCOMES

# Bookmaker price triples of the results file used as model features, in
# feature order: feature prefix -> (home, draw, away) columns.
FEATURE_BOOKS: Mapping[str, tuple[str, str, str]] = {
    "bw": ("BWH", "BWD", "BWA"),
    "avg": ("AvgH", "AvgD", "AvgA"),
    "b365": ("B365H", "B365D", "B365A"),
}
# The book whose prices are bet against, and the market-average prices used
# as a model-free forecast.
VALUE_BOOK = ("BWH", "BWD", "BWA")
MARKET_AVERAGE = ("AvgH", "AvgD", "AvgA")
PRICE_COLUMNS = tuple(c for triple in FEATURE_BOOKS.values() for c in triple)


def available_books(columns: Sequence[str],
                    books: Mapping[str, tuple[str, str, str]] = FEATURE_BOOKS
                    ) -> dict[str, tuple[str, str, str]]:
    """Books whose three price columns are all present."""
    present = set(columns)
    return {name: cols for name, cols in books.items() if all(c in present for c in cols)}


def odds_feature_columns(columns: Sequence[str],
                         books: Mapping[str, tuple[str, str, str]] = FEATURE_BOOKS) -> list[Column]:
    """For each available book: three implied probabilities, then the three
    cleaned prices, named ``{book}_imp_x`` and ``{book}_odds_x``."""
    out = []
    for name, cols in available_books(columns, books).items():
        imps = implied_probabilities(cols)
        out += [imp.alias(f"{name}_imp_{x}") for imp, x in zip(imps, OUTCOMES)]
        out += [clean_price(c).alias(f"{name}_odds_{x}") for c, x in zip(cols, OUTCOMES)]
    return out


def odds_feature_names(columns: Sequence[str],
                       books: Mapping[str, tuple[str, str, str]] = FEATURE_BOOKS) -> list[str]:
    names = []
    for name in available_books(columns, books):
        names += [f"{name}_imp_{x}" for x in OUTCOMES] + [f"{name}_odds_{x}" for x in OUTCOMES]
    return names


def odds_features(df: DataFrame, books: Mapping[str, tuple[str, str, str]] = FEATURE_BOOKS,
                  keep: Sequence[str] = ("match_id",)) -> DataFrame:
    """The odds features of every available book next to ``keep``."""
    return df.select(*keep, *odds_feature_columns(df.columns, books))


def clean_prices(df: DataFrame, columns: Sequence[str] = PRICE_COLUMNS,
                 keep: Sequence[str] = ("match_id",)) -> DataFrame:
    """Prices with exactly 0 made NULL."""
    return df.select(*keep, *[clean_price(c).alias(c) for c in columns])


def market_probabilities(prices: Sequence[str] = MARKET_AVERAGE,
                         prefix: str = "p_") -> list[Column]:
    """Margin-free probabilities of a price triple as ``{prefix}H/D/A``."""
    return [c.alias(f"{prefix}{x}") for c, x in zip(implied_probabilities(prices), OUTCOMES)]


def value_columns(probs: Sequence[str] = ("p_H", "p_D", "p_A"),
                  prices: Sequence[str] = VALUE_BOOK,
                  with_implied: bool = True) -> list[Column]:
    """Implied probabilities of the value book (optional), expected values of
    each outcome at its raw price, and the strict value flags."""
    cols = []
    if with_implied:
        cols += [c.alias(f"imp_{x}") for c, x in zip(implied_probabilities(prices), OUTCOMES)]
    evs = [expected_value(p, price) for p, price in zip(probs, prices)]
    cols += [ev.alias(f"EV_{x}") for ev, x in zip(evs, OUTCOMES)]
    cols += [value_flag(ev).alias(f"Value_{x}") for ev, x in zip(evs, OUTCOMES)]
    return cols


def value_report(df: DataFrame, probs: Sequence[str] = ("p_H", "p_D", "p_A"),
                 prices: Sequence[str] = VALUE_BOOK,
                 keep: Sequence[str] = ("match_id", "Date", "HomeTeam", "AwayTeam", "FTR")
                 ) -> DataFrame:
    """Forecast probabilities with the value book's implied probabilities,
    expected values and value flags.  The price columns are only used when all
    three exist, as a report without them has no value columns."""
    base = [F.col(c) for c in keep] + [F.col(p) for p in probs]
    if not all(c in df.columns for c in prices):
        return df.select(*base)
    return df.select(*base, *value_columns(probs, prices))
