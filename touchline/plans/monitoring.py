"""Watching the inputs: features that drift and feeds that fall silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.features import numeric_feature_names
from touchline.operators.running import running_totals, with_next
from touchline.plans.common import quotes
from touchline.plans.modelling import match_features

DECIMALS = 9
LEAST_MISSED = 1_000


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every numeric feature in the latest season compared with all earlier ones."""
    table = match_features(spark, tables_dir).where(F.col("Season").isNotNull())
    latest = table.agg(F.max("Season")).first()[0]
    return drift(table.withColumn("_new", F.col("Season") == F.lit(latest)), numeric_feature_names(table.columns), "_new")


def drift(rows: DataFrame, features: list[str], new: str) -> DataFrame:
    """Per feature: numbers, shares of missing values and means of the old and the
    ``new`` rows, and the largest gap between their distribution functions."""
    values = rows.select(F.col(new).alias("_new"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"`{f}`").cast("double").alias("v")) for f in features])).alias("_f"))
    values = values.select("_new", "_f.*")
    of = lambda side, value: F.when(F.col("_new") == side, value)
    measures = values.groupBy("feature").agg(*[column for name, side in (("old", False), ("new", True)) for column in (
        F.count(of(side, F.col("v"))).alias(f"n_{name}"), F.avg(of(side, F.col("v").isNull().cast("int"))).alias(f"null_share_{name}"),
        F.avg(of(side, F.col("v"))).alias(f"mean_{name}"))])
    counts = (values.where("v IS NOT NULL").groupBy("feature", F.round("v", DECIMALS).alias("v"))
              .agg(F.count(of(False, F.lit(1))).alias("old"), F.count(of(True, F.lit(1))).alias("new")))
    sizes = measures.select("feature", "n_old", "n_new")
    gap = F.try_divide("old_upto", "n_old") - F.try_divide("new_upto", "n_new")
    distance = (running_totals(counts, ["feature"], "v", ["old", "new"]).join(F.broadcast(sizes), "feature")
                .groupBy("feature").agg(F.max(F.abs(gap)).alias("distance")))
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return names.join(measures, "feature", "left").join(distance, "feature", "left").select(
        "feature", count("n_old"), count("n_new"), "null_share_old", "null_share_new", "mean_old", "mean_new", "distance")


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans in which a bookmaker sent nothing while others sent a thousand quotes or more."""
    return silent_spans(quotes(spark, tables_dir, ["book_id", "received_at"]))


def silent_spans(feed: DataFrame, least_missed: int = LEAST_MISSED) -> DataFrame:
    """Per ``book_id`` the spans between two of its quotes, or since its last one,
    in which others sent ``least_missed`` quotes or more.

    ``feed`` has one row per quote.  A running total over all times tells how many
    quotes lie between any two; a bookmaker's times are split however many it has.
    """
    sent = feed.groupBy("book_id", "received_at").agg(F.count("*").alias("n"))
    times = running_totals(sent.groupBy("received_at").agg(F.sum("n").alias("at")), [], "received_at", ["at"]).checkpoint()
    total = times.agg(F.max("at_upto")).first()[0]
    own = sent.join(times, "received_at").select("book_id", "received_at", "at_upto", (F.col("at_upto") - F.col("at")).alias("before"))
    missed = F.coalesce(F.col("next.before"), F.lit(total)) - F.col("at_upto")
    return (with_next(own, "book_id", "received_at", "before")
            .select("book_id", F.col("received_at").alias("silent_from"), F.col("next.received_at").alias("silent_to"), missed.alias("n_missed"))
            .where(F.col("n_missed") >= least_missed))
