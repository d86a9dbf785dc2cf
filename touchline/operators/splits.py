"""Time-ordered train/test splits: season holdout, tail holdout, expanding
folds and stratified calibration folds.

Split decisions need a handful of scalars (number of seasons, latest labels,
row counts).  They are expressed as scalar subqueries so plans stay lazy and
no table passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.positions import group_sizes, order_position

TRAIN_SHARE = 0.85


def distinct_seasons(df: DataFrame, season_col: str = "Season") -> DataFrame:
    """Each non-NULL season with its number of rows."""
    return (df.where(F.col(season_col).isNotNull())
            .groupBy(season_col).agg(F.count(F.lit(1)).alias("n_matches")))


def latest_seasons(df: DataFrame, n: int, season_col: str = "Season") -> DataFrame:
    """The greatest ``n`` season labels in string order, rank 1 the latest."""
    seasons = df.where(F.col(season_col).isNotNull()).select(season_col).distinct()
    top = seasons.orderBy(F.col(season_col).desc()).limit(n)
    return top.select(season_col, F.row_number().over(
        Window.orderBy(F.col(season_col).desc())).cast("int").alias("rank"))


def holdout_condition(df: DataFrame, n_holdout: int = 1, season_col: str = "Season") -> Column:
    """True for rows whose season is among the ``n_holdout`` latest labels,
    provided more than ``n_holdout`` seasons exist; false otherwise."""
    if n_holdout < 1:
        raise ValueError("n_holdout must be at least 1")
    seasons = df.where(F.col(season_col).isNotNull()).select(season_col).distinct()
    n_seasons = seasons.select(F.count(F.lit(1))).scalar()
    threshold = (seasons.orderBy(F.col(season_col).desc()).limit(n_holdout)
                 .select(F.min(season_col))).scalar()
    return F.coalesce((n_seasons > F.lit(n_holdout)) & (F.col(season_col) >= threshold),
                      F.lit(False))


def season_holdout(df: DataFrame, n_holdout: int = 1, season_col: str = "Season") -> DataFrame:
    """Add ``is_holdout``: the latest ``n_holdout`` seasons are held out when
    more than that many seasons exist."""
    return df.withColumn("is_holdout", holdout_condition(df, n_holdout, season_col))


def tail_holdout(df: DataFrame, share: float = TRAIN_SHARE, date_col: str = "Date",
                 tie_col: str = "match_id") -> DataFrame:
    """Add ``pos`` and ``is_train``: the first floor(share * n) rows in time
    order train, the rest test.  The cut may fall inside a date."""
    positioned = order_position(df, date_col, tie_col)
    n = df.select(F.count(F.lit(1))).scalar()
    cut = F.floor(n * F.lit(share))
    return positioned.withColumn("is_train", F.col("pos") < cut)


def split_holdout(df: DataFrame, n_holdout: int | None = 1, share: float = TRAIN_SHARE,
                  season_col: str = "Season", date_col: str = "Date",
                  tie_col: str = "match_id") -> DataFrame:
    """Add ``is_holdout``: the latest season(s) when more than ``n_holdout``
    seasons exist, otherwise the last ``1 - share`` of rows in time order.

    ``n_holdout=None`` always uses the time-order tail.
    """
    n = df.select(F.count(F.lit(1))).scalar()
    positioned = order_position(df, date_col, tie_col, out_col="_tail_pos")
    tail = F.col("_tail_pos") >= F.floor(n * F.lit(share))
    if n_holdout is None:
        return positioned.withColumn("is_holdout", tail).drop("_tail_pos")
    if n_holdout < 1:
        raise ValueError("n_holdout must be at least 1 or None")
    seasons = df.where(F.col(season_col).isNotNull()).select(season_col).distinct()
    n_seasons = seasons.select(F.count(F.lit(1))).scalar()
    threshold = (seasons.orderBy(F.col(season_col).desc()).limit(n_holdout)
                 .select(F.min(season_col))).scalar()
    by_season = F.coalesce(F.col(season_col) >= threshold, F.lit(False))
    return (positioned
            .withColumn("is_holdout", F.when(n_seasons > F.lit(n_holdout), by_season)
                        .otherwise(tail))
            .drop("_tail_pos"))


def expanding_folds(df: DataFrame, k: int = 5, date_col: str = "Date",
                    tie_col: str = "match_id") -> DataFrame:
    """Add ``pos`` and ``test_fold``: with t = n div (k+1), fold i tests
    positions n-(k-i)t to n-(k-i-1)t-1 and trains on every earlier position;
    earlier rows get -1."""
    positioned = order_position(df, date_col, tie_col)
    n = df.select(F.count(F.lit(1))).scalar()
    t = F.floor(n / F.lit(k + 1))
    start = n - F.lit(k) * t
    fold = F.floor(F.try_divide(F.col("pos") - start, t))
    return positioned.withColumn(
        "test_fold", F.when((F.col("pos") >= start) & (t > 0), fold).otherwise(F.lit(-1)).cast("int"))


def calibration_folds(df: DataFrame, n_folds: int = 3, label_col: str = "label",
                      date_col: str = "Date", tie_col: str = "match_id") -> DataFrame:
    """Add ``cal_fold``: within each label, rows in time order are cut into
    ``n_folds`` near-equal consecutive blocks, floor(n_folds * r / c)."""
    positioned = order_position(df, date_col, tie_col, by=[label_col], out_col="_r")
    sizes = group_sizes(df, [label_col], "_c")
    return (positioned.join(F.broadcast(sizes), label_col)
            .withColumn("cal_fold", F.floor(F.lit(n_folds) * F.col("_r") / F.col("_c")).cast("int"))
            .drop("_r", "_c"))
