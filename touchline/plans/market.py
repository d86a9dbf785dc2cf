"""Market-implied forecasts: probabilities, value, scores and sinks.

Market-average prices with the margin removed are a model-free forecast.
These jobs score them like any model and price value against one book.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.odds import expected_value as ev_of
from touchline.functions.odds import implied_probabilities as implied_of
from touchline.functions.outcomes import OUTCOMES, predicted_class as argmax_of
from touchline.operators.metrics import forecast_metrics, summarize_folds
from touchline.operators.odds import (FEATURE_BOOKS, MARKET_AVERAGE, PRICE_COLUMNS,
                                      VALUE_BOOK, odds_feature_columns, value_columns)
from touchline.operators.splits import expanding_folds, split_holdout
from touchline.plans.common import market_matches
from touchline.session import run_folder
from touchline.sources.files import (read_metrics_json, read_predictions_csv,
                                     write_metrics_json, write_predictions_csv)
from touchline.sources.tables import read_current_results

PROBS = ("p_H", "p_D", "p_A")
REPORT_COLUMNS = ("match_id", "Date", "HomeTeam", "AwayTeam", "FTR", *PROBS,
                  "imp_H", "imp_D", "imp_A", "EV_H", "EV_D", "EV_A",
                  "Value_H", "Value_D", "Value_A")


def implied_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BW implied probabilities of every current match, margin removed."""
    df = read_current_results(spark, tables_dir, list(VALUE_BOOK))
    return df.select("match_id", *[c.alias(f"imp_{x}")
                                   for c, x in zip(implied_of(VALUE_BOOK), OUTCOMES)])


def odds_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eighteen odds features of every current match."""
    df = read_current_results(spark, tables_dir, list(PRICE_COLUMNS))
    return df.select("match_id", *odds_feature_columns(df.columns, FEATURE_BOOKS))


def expected_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market-average probabilities and the expected value of each outcome at
    the BW price."""
    df = market_matches(spark, tables_dir, extra=VALUE_BOOK)
    evs = [ev_of(p, price).alias(f"EV_{x}") for p, price, x in zip(PROBS, VALUE_BOOK, OUTCOMES)]
    return df.select("match_id", *PROBS, *evs)


def value_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly positive expected value flags at the BW price."""
    df = market_matches(spark, tables_dir, extra=VALUE_BOOK)
    cols = value_columns(PROBS, VALUE_BOOK, with_implied=False)
    return df.select("match_id", *cols[3:])


def market_value_report(df: DataFrame) -> DataFrame:
    return df.select("match_id", "Date", "HomeTeam", "AwayTeam", "FTR", *PROBS,
                     *value_columns(PROBS, VALUE_BOOK))


def value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current match: market forecast, BW implied probabilities,
    expected values and value flags."""
    return market_value_report(market_matches(spark, tables_dir, extra=VALUE_BOOK))


def predicted_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most likely outcome under market-average probabilities."""
    df = market_matches(spark, tables_dir)
    return df.select("match_id", *PROBS, argmax_of(list(PROBS)).alias("pred"))


def _overall(spark: SparkSession, tables_dir: str, metric: str) -> DataFrame:
    return forecast_metrics(market_matches(spark, tables_dir)).select(metric, "n")


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log loss of market-average probabilities over labelled matches."""
    return _overall(spark, tables_dir, "log_loss")


def brier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brier score (summed over outcomes) of market-average probabilities."""
    return _overall(spark, tables_dir, "brier")


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of matches whose most likely market outcome happened."""
    return _overall(spark, tables_dir, "accuracy")


def market_metrics_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market forecast quality per season."""
    df = market_matches(spark, tables_dir)
    return (forecast_metrics(df.where(F.col("Season").isNotNull()), by=["Season"])
            .select("Season", "n", "log_loss", "brier", "accuracy"))


def value_flag_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit and return of backing every flagged outcome at the BW price,
    per outcome type.  One pass: each match yields its three outcome bets,
    which are filtered to the flagged ones and summed per outcome with
    map-side partial aggregation."""
    df = market_matches(spark, tables_dir, extra=VALUE_BOOK).where(F.col("label").isNotNull())
    bets = F.array(*[
        F.struct(F.lit(x).alias("outcome"),
                 F.coalesce(ev_of(p, price) > 0.0, F.lit(False)).alias("flagged"),
                 (F.col("FTR") == F.lit(x)).alias("won"),
                 F.when(F.col("FTR") == F.lit(x), F.col(price) - 1.0)
                 .otherwise(F.lit(-1.0)).alias("ret"))
        for p, price, x in zip(PROBS, VALUE_BOOK, OUTCOMES)])
    flagged = df.select(F.explode(bets).alias("b")).select("b.*").where(F.col("flagged"))
    sums = flagged.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_flags"),
                                          F.count(F.when(F.col("won"), 1)).alias("n_won"),
                                          F.sum("ret").alias("profit"))
    outcomes = df.sparkSession.createDataFrame([(x,) for x in OUTCOMES], "outcome string")
    return (outcomes.join(F.broadcast(sums), "outcome", "left")
            .select("outcome", F.coalesce("n_flags", F.lit(0)).cast("long").alias("n_flags"),
                    F.coalesce("n_won", F.lit(0)).cast("long").alias("n_won"),
                    F.coalesce("profit", F.lit(0.0)).alias("profit"),
                    F.try_divide(F.col("profit"), F.col("n_flags").cast("double")).alias("roi")))


def evaluation_frame(spark: SparkSession, tables_dir: str, n_holdout: int | None = 1,
                     n_folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Dated market rows split into holdout and training; training rows with
    a label carry expanding ``test_fold`` numbers."""
    dated = market_matches(spark, tables_dir).where(F.col("Date").isNotNull())
    split = split_holdout(dated, n_holdout)
    holdout = split.where(F.col("is_holdout"))
    train = split.where(~F.col("is_holdout") & F.col("label").isNotNull()).drop("is_holdout")
    return holdout, expanding_folds(train, n_folds)


def cv_fold_metrics(train_with_folds: DataFrame) -> DataFrame:
    return (forecast_metrics(train_with_folds.where(F.col("test_fold") >= 0), by=["test_fold"])
            .withColumnRenamed("test_fold", "fold"))


def cv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means over five expanding time folds and the ordered fold list."""
    _, train = evaluation_frame(spark, tables_dir)
    return summarize_folds(cv_fold_metrics(train))


def market_baseline(spark: SparkSession, tables_dir: str, out_dir: str,
                    n_holdout: int | None = 1, n_folds: int = 5) -> DataFrame:
    """Score market-average probabilities on the season holdout and on
    expanding folds; write both metric files under ``out_dir``."""
    holdout, train = evaluation_frame(spark, tables_dir, n_holdout, n_folds)
    cv = summarize_folds(cv_fold_metrics(train), fields=("fold", "log_loss", "brier", "accuracy"))
    cv = cv.select("log_loss", "brier", "accuracy",
                   F.transform("folds", lambda f: F.struct(f["log_loss"].alias("log_loss"),
                                                           f["brier"].alias("brier"),
                                                           f["accuracy"].alias("accuracy")))
                   .alias("folds"))
    ho = forecast_metrics(holdout).select("log_loss", "accuracy", "brier")
    write_metrics_json(cv, os.path.join(out_dir, "metrics"))
    write_metrics_json(ho, os.path.join(out_dir, "metrics_holdout"))
    cv_back = read_metrics_json(spark, os.path.join(out_dir, "metrics"), with_folds=True)
    ho_back = read_metrics_json(spark, os.path.join(out_dir, "metrics_holdout"))
    return cv_back.select("log_loss", "brier", "accuracy", "folds",
                          *[ho_back.select(m).scalar().alias(f"holdout_{m}")
                            for m in ("log_loss", "brier", "accuracy")])


def market_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market baseline metrics, written as the two metric JSON files."""
    return market_baseline(spark, tables_dir, run_folder(spark, "market_baseline"))


def cv_metrics_json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validation metrics of the market baseline written as one JSON
    object and read back."""
    out = run_folder(spark, "cv_metrics")
    market_baseline(spark, tables_dir, out)
    return read_metrics_json(spark, os.path.join(out, "metrics"), with_folds=True)


def holdout_metrics_json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics of the market baseline written as one JSON object and
    read back."""
    out = run_folder(spark, "holdout_metrics")
    market_baseline(spark, tables_dir, out)
    return read_metrics_json(spark, os.path.join(out, "metrics_holdout")) \
        .select("log_loss", "brier", "accuracy")


def predictions_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value report of dated current matches written as one CSV with a
    header, ordered by (Date, match_id), and read back."""
    report = market_value_report(market_matches(spark, tables_dir, extra=VALUE_BOOK)
                                 .where(F.col("Date").isNotNull()))
    path = os.path.join(run_folder(spark, "predictions"), "predictions")
    write_predictions_csv(report, path)
    return read_predictions_csv(spark, path)
