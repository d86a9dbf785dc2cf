"""Running totals and successors in an order that no single task sorts.

Rows are dealt into ranges of the order.  Each range is handled on its own, and a
small table of one row per range tells what lies before or after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.joins import broadcast_if_small
from touchline.session import checkpoint_root

RANGE = "_range"


def in_ranges(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` dealt into ranges of ``order``, numbered in ``_range``, and kept in the checkpoint folder."""
    checkpoint_root(rows.sparkSession)
    return rows.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()).checkpoint()


def running_totals(rows: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """``rows`` with ``{value}_upto``, the sum of each value over the rows of the
    same ``keys`` up to this one.  ``order`` is unique within the keys; neither is NULL."""
    dealt = in_ranges(rows, [*keys, order])
    ranges = dealt.groupBy(*keys, RANGE).agg(*[F.sum(v).alias(f"_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy(RANGE)
    ranges = ranges.select(*keys, RANGE, *[(F.sum(f"_{v}").over(before) - F.col(f"_{v}")).alias(f"_{v}") for v in values])
    within = Window.partitionBy(*keys, RANGE).orderBy(order)
    sums = dealt.select("*", *[F.sum(v).over(within).alias(f"{v}_upto") for v in values])
    return (sums.join(broadcast_if_small(ranges.checkpoint()), [*keys, RANGE])
            .select(*rows.columns, *[(F.col(f"{v}_upto") + F.col(f"_{v}")).alias(f"{v}_upto") for v in values]))


def with_next(rows: DataFrame, key: str, order: str, column: str) -> DataFrame:
    """``rows`` with ``next``, a struct of ``order`` and ``column`` of the row that
    follows within the ``key``; NULL for the last.  ``order`` is unique within the key."""
    dealt = in_ranges(rows, [key, order]).withColumn("_this", F.struct(order, column))
    ranges = dealt.groupBy(key, RANGE).agg(F.min("_this").alias("_first"))
    ranges = ranges.select(key, RANGE, F.lead("_first").over(Window.partitionBy(key).orderBy(RANGE)).alias("_after"))
    within = F.lead("_this").over(Window.partitionBy(key, RANGE).orderBy(order))
    return (dealt.withColumn("_within", within).join(broadcast_if_small(ranges.checkpoint()), [key, RANGE])
            .select(*rows.columns, F.coalesce("_within", "_after").alias("next")))
