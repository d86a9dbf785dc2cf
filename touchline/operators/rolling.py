"""Past-only rolling means that stay exact when one key holds a large share
of the rows.

A window partitioned by key sorts each key's rows in one task, so a key with a
third of the rows would make one task do a third of the work.  Here the rows of
a key with more than ``part_rows`` of them are cut, in time order, into parts of
about that many.  Rows are counted per key and ``cell_seconds`` of time, and the
running count says which part each cell of time belongs to.  The cells just
before a part that hold its previous W rows join it as context, so each part is
computed on its own and the result equals the plain per-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.joins import broadcast_if_small
from touchline.session import checkpoint_root

PART_ROWS = 2_000_000
CELL_SECONDS = 60


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def time_cell(time: str, cell_seconds: int) -> Column:
    return F.floor(F.unix_micros(_q(time).cast("timestamp")) / F.lit(cell_seconds * 1_000_000))


def time_parts(df: DataFrame, key: str, time: str, context: int, part_rows: int = PART_ROWS,
               cell_seconds: int = CELL_SECONDS) -> DataFrame:
    """Where the rows of keys with more than ``part_rows`` rows go: per ``_key``
    and ``_cell`` of time, the number of rows ``_n``, the part ``_own`` that
    they belong to and all ``_parts`` that need them, be it as context.

    A part holds at most ``part_rows`` rows and those of one more cell."""
    rows = df.where(_q(key).isNotNull() & _q(time).isNotNull()).select(
        _q(key).alias("_key"), time_cell(time, cell_seconds).alias("_cell"))
    large = rows.groupBy("_key").agg(F.count("*").alias("_n")).where(F.col("_n") > part_rows).select("_key")
    cells = rows.join(broadcast_if_small(large), "_key", "left_semi").groupBy("_key", "_cell").agg(F.count("*").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy("_key").orderBy("_cell"))
    part = lambda row: F.floor(row / F.lit(part_rows))
    own = part(F.col("_upto") - F.col("_n"))
    following = F.sequence(part(F.col("_upto")), part(F.col("_upto") + F.lit(context - 1)))
    return cells.withColumn("_upto", upto).select(
        "_key", "_cell", "_n", own.alias("_own"), F.array_union(F.array(own), following).alias("_parts"))


def lagged_rolling_mean_split(df: DataFrame, key: str, order_cols: Sequence[str],
                              value_cols: Sequence[str], windows: Sequence[int],
                              prefix: str = "", part_rows: int = PART_ROWS,
                              cell_seconds: int = CELL_SECONDS) -> DataFrame:
    """Every row of ``df`` with ``{prefix}{col}_roll{W}``: the mean of the
    non-NULL ``col`` over the W rows of the same key just before it in
    ``order_cols`` order, the first of which is a time.  Rows with a NULL key or
    time get NULL and fill no frame."""
    time = order_cols[0]
    cols = [_q(c) for c in df.columns]
    eligible = _q(key).isNotNull() & _q(time).isNotNull()

    checkpoint_root(df.sparkSession)
    parts = time_parts(df, key, time, max(windows), part_rows, cell_seconds).drop("_n").checkpoint()
    placed = df.join(broadcast_if_small(parts), (_q(key) == F.col("_key"))
                     & (time_cell(time, cell_seconds) == F.col("_cell")), "left")
    # Rows without a frame are spread by a hash, below all numbers of parts.
    alone = F.xxhash64(*cols).bitwiseOR(F.lit(-2 ** 63))
    own = F.when(eligible, F.coalesce("_own", F.lit(0))).otherwise(alone)
    placed = (placed.select(*cols, own.alias("_own"), "_parts")
              .select(*cols, "_own", F.explode(F.coalesce("_parts", F.array("_own"))).alias("_part")))

    base = Window.partitionBy(_q(key), "_part").orderBy(*[_q(c).asc_nulls_last() for c in order_cols])
    means = [F.when(eligible, F.avg(_q(c).cast("double")).over(base.rowsBetween(-w, -1))).alias(f"{prefix}{c}_roll{w}")
             for w in windows for c in value_cols]
    return placed.select(*cols, "_own", "_part", *means).where("_own = _part").drop("_own", "_part")
