"""Dense positions in time order without a single-task global sort.

A ``row_number`` over an unpartitioned window moves every row into one task.
Instead rows are counted per (group, date) -- an aggregation that combines on
the map side -- the small count table gets running offsets, and each row adds
its rank within its (group, date) to the offset of that date.  The ranking
window already hash-partitions the rows by (group, date), so joining the
offsets on the same keys reuses that partitioning: the rows are shuffled once
and only the small offset table moves for the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_position(df: DataFrame, date_col: str = "Date", tie_col: str = "match_id",
                   by: Sequence[str] = (), out_col: str = "pos") -> DataFrame:
    """Add ``out_col``: the 0-based rank of each row within ``by`` ordered by
    (date_col, tie_col).

    Rows must have a non-NULL ``date_col`` and distinct (by, date, tie) values.
    The result does not depend on the input's partitioning or row order.
    """
    groups = list(by)
    counts = df.groupBy(*groups, date_col).agg(F.count(F.lit(1)).alias("_n"))
    running = (Window.partitionBy(*groups).orderBy(date_col)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*groups, date_col,
                            F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*groups, date_col).orderBy(tie_col)
    ranked = df.withColumn("_rank", F.row_number().over(within))
    return (ranked.join(offsets, [*groups, date_col])
            .withColumn(out_col, (F.col("_offset") + F.col("_rank") - 1).cast("long"))
            .drop("_offset", "_rank"))


def group_sizes(df: DataFrame, by: Sequence[str], out_col: str = "_size") -> DataFrame:
    """Row count per group as a small table."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(out_col))
