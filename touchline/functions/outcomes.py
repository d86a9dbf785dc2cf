"""Result encodings and predicted class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Training label of each full-time result, in probability column order.
LABEL_OF_RESULT = {"H": 0, "D": 1, "A": 2}
OUTCOMES = ("H", "D", "A")
# Ordinal home strength of each result: the reverse order of the label.
STRENGTH_OF_RESULT = {"H": 2, "D": 1, "A": 0}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_map(col: Column, mapping: dict) -> Column:
    expr = None
    for key, value in mapping.items():
        cond = col == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.cast("int")


def result_label(ftr: Column | str) -> Column:
    """H -> 0, D -> 1, A -> 2 on the exact text; anything else is NULL."""
    return _exact_map(_col(ftr), LABEL_OF_RESULT)


def result_strength(ftr: Column | str) -> Column:
    """H -> 2, D -> 1, A -> 0 on the exact text; anything else is NULL."""
    return _exact_map(_col(ftr), STRENGTH_OF_RESULT)


def label_indicator(label: Column | str, k: int) -> Column:
    """1 when the label equals k, 0 otherwise, NULL when the label is NULL."""
    return (_col(label) == F.lit(k)).cast("int")


def predicted_class(probabilities: Sequence[Column | str]) -> Column:
    """Index of the largest probability, the earliest winning ties.

    NULL when any probability is NULL.
    """
    cols = [_col(p) for p in probabilities]
    any_null = None
    for c in cols:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    best = F.greatest(*cols)
    expr = None
    for i, c in enumerate(cols):
        expr = F.when(c == best, F.lit(i)) if expr is None else expr.when(c == best, F.lit(i))
    return F.when(~any_null, expr).cast("int")
