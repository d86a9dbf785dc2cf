"""Time-order positions and train/test splits of current matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import splits as ops
from touchline.operators.positions import order_position
from touchline.plans.common import current_matches, labelled, training_rows


def _dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = labelled(current_matches(spark, tables_dir, ["Date", "FTR"]))
    return df.where(F.col("Date").isNotNull())


def chronological_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based position of every dated current match by (Date, match_id)."""
    return order_position(_dated(spark, tables_dir)).select("match_id", "Date", "pos")


def latest_seasons(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` latest season labels, rank 1 the latest."""
    return ops.latest_seasons(_dated(spark, tables_dir), n)


def season_holdout(spark: SparkSession, tables_dir: str, n_holdout: int = 1) -> DataFrame:
    """Holdout flag of each dated current match: the latest season when more
    than one exists."""
    return ops.season_holdout(_dated(spark, tables_dir), n_holdout) \
        .select("match_id", "Season", "is_holdout")


def tail_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within the earliest season alone, the first 85% of matches in time
    order train and the rest test."""
    df = _dated(spark, tables_dir)
    earliest = df.select(F.min("Season")).scalar()
    return ops.tail_holdout(df.where(F.col("Season") == earliest)) \
        .select("match_id", "pos", "is_train")


def expanding_folds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Expanding time-ordered test folds of the training matches."""
    train = training_rows(_dated(spark, tables_dir))
    return ops.expanding_folds(train, k).select("match_id", "pos", "test_fold")


def calibration_folds(spark: SparkSession, tables_dir: str, n_folds: int = 3) -> DataFrame:
    """Result-stratified, time-ordered calibration folds of the training matches."""
    train = training_rows(_dated(spark, tables_dir))
    return ops.calibration_folds(train, n_folds).select("match_id", "label", "cal_fold")
