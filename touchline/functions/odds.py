"""Price expressions: cleaning, margin removal and expected value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_price(col: Column | str) -> Column:
    """A price of exactly 0 means no price; every other value, negative
    ones included, is kept."""
    c = _col(col).cast("double")
    return F.when(c != 0.0, c)


def _inverse(price: Column) -> Column:
    return F.try_divide(F.lit(1.0), price)


def implied_probabilities(prices: Sequence[Column | str]) -> list[Column]:
    """Margin-free probabilities from decimal prices of one market.

    Each price is cleaned first (0 counts as missing).  imp_i is 1/price_i
    divided by the sum of 1/price over the available prices of the row, so the
    available ones total 1.  A missing price gives NULL, and all are NULL when
    no price is available or the sum is 0.
    """
    inverses = [_inverse(clean_price(p)) for p in prices]
    total = None
    for inv in inverses:
        term = F.coalesce(inv, F.lit(0.0))
        total = term if total is None else total + term
    return [F.try_divide(inv, F.when(total != 0.0, total)) for inv in inverses]


def overround(prices: Sequence[Column | str]) -> Column:
    """Bookmaker margin: sum of 1/price minus 1, NULL unless every price is
    available (0 counts as missing)."""
    total = None
    for p in prices:
        inv = _inverse(clean_price(p))
        total = inv if total is None else total + inv
    return total - F.lit(1.0)


def expected_value(probability: Column | str, price: Column | str) -> Column:
    """Expected profit per unit stake, p * price - 1, on the raw price.

    A price of 0 gives -1; a NULL probability or price gives NULL.
    """
    return _col(probability) * _col(price).cast("double") - F.lit(1.0)


def value_flag(ev: Column | str) -> Column:
    """True when the expected value is strictly positive, false otherwise,
    including when it is NULL."""
    return F.coalesce(_col(ev) > 0.0, F.lit(False))
