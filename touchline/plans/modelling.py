"""Model jobs: features, encoders, the calibrated ensemble, evaluation,
saving and scoring fixtures."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.outcomes import OUTCOMES
from touchline.models.boosting import BoostingSettings
from touchline.models.ensemble import (EnsembleSettings, boosted_probabilities, fit_boosted_classifier,
                                       fit_calibrated_ensemble, predict)
from touchline.models.evaluation import cross_validate, replay_seasons
from touchline.models.prepare import assembled_arrays, one_hot_arrays, ONEHOT_SUFFIX
from touchline.operators.features import feature_table, fixture_feature_table, numeric_feature_names
from touchline.operators.form import DEFAULT_WINDOWS, STAT_COLUMNS
from touchline.operators.metrics import brier_term, correct_term, forecast_metrics, log_loss_term, summarize_folds
from touchline.operators.odds import PRICE_COLUMNS, VALUE_BOOK, value_columns, value_report
from touchline.operators.splits import split_holdout
from touchline.plans.common import current_matches, fixtures, market_matches
from touchline.session import checkpoint_root, run_folder
from touchline.sources.columns import KEY_COLUMN, select_match_columns
from touchline.sources.files import read_results_csv, write_metrics_json, write_predictions_csv
from touchline.sources.tables import RESULTS, clean_results, read_table

FEATURE_INPUT = ["Date", "Time", "HomeTeam", "AwayTeam", "FTR", *STAT_COLUMNS, *PRICE_COLUMNS]
PROBS = ("p_H", "p_D", "p_A")


@dataclass
class SplitFeatures:
    table: DataFrame
    train: DataFrame
    holdout: DataFrame
    numeric: list


def usable_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned current results with the columns that the forecast can use."""
    usable = select_match_columns(read_table(spark, tables_dir, RESULTS)).columns
    return current_matches(spark, tables_dir, [c for c in usable if c != KEY_COLUMN])


def features_of(matches: DataFrame, windows: Sequence[int] = DEFAULT_WINDOWS,
                extra: Sequence[str] = VALUE_BOOK) -> DataFrame:
    """The feature table of cleaned matches, checkpointed in the shared folder
    so the passes of model fitting read it instead of recomputing the form
    windows, and an executor loss does not replay them."""
    checkpoint_root(matches.sparkSession)
    return feature_table(matches, windows, extra=[c for c in extra if c in matches.columns]).checkpoint()


def match_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table of current results."""
    return features_of(usable_matches(spark, tables_dir))


def split_features(spark: SparkSession, tables_dir: str, n_holdout: int | None = 1) -> SplitFeatures:
    """The features of current results, split in time."""
    return split_matches(usable_matches(spark, tables_dir), n_holdout)


def split_matches(matches: DataFrame, n_holdout: int | None = 1,
                  windows: Sequence[int] = DEFAULT_WINDOWS) -> SplitFeatures:
    """Feature table with training rows (dated, labelled, not held out) and
    held-out rows (the latest season, or the last 15% with a single season)."""
    table = features_of(matches, windows)
    dated = split_holdout(table.where(F.col("Date").isNotNull()), n_holdout).checkpoint()
    train = dated.where(~F.col("is_holdout") & F.col("label").isNotNull()).drop("is_holdout")
    holdout = dated.where(F.col("is_holdout")).drop("is_holdout")
    return SplitFeatures(table, train, holdout, numeric_feature_names(table.columns, windows))


def one_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot arrays of home team, away team and season for every feature
    row, with categories learned from the training rows."""
    s = split_features(spark, tables_dir)
    out = one_hot_arrays(s.train, s.table.select("match_id", "HomeTeam", "AwayTeam", "Season"))
    return out.select("match_id", F.col("HomeTeam" + ONEHOT_SUFFIX).alias("home_onehot"),
                      F.col("AwayTeam" + ONEHOT_SUFFIX).alias("away_onehot"),
                      F.col("Season" + ONEHOT_SUFFIX).alias("season_onehot"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's input array of every feature row: scaled numerics, one-hot
    blocks and the home-advantage constant."""
    s = split_features(spark, tables_dir)
    return assembled_arrays(s.train, s.table, s.numeric)


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 102 numeric features of every feature row divided by their
    population standard deviation on the training rows."""
    from touchline.models.prepare import scaled_columns
    s = split_features(spark, tables_dir)
    return scaled_columns(s.train, s.table.select("match_id", *s.numeric), s.numeric) \
        .select("match_id", *s.numeric)


def boosted_classifier(spark: SparkSession, tables_dir: str,
                       settings: BoostingSettings = BoostingSettings()) -> DataFrame:
    """Uncalibrated boosted-tree probabilities of held-out matches."""
    s = split_features(spark, tables_dir)
    model = fit_boosted_classifier(s.train, s.numeric, settings)
    return boosted_probabilities(model, s.holdout)


def fit_model(s: SplitFeatures, settings: EnsembleSettings = EnsembleSettings()) -> PipelineModel:
    return fit_calibrated_ensemble(s.train, s.numeric, settings)


def fit_calibrated_model(spark: SparkSession, tables_dir: str,
                         settings: EnsembleSettings = EnsembleSettings()) -> DataFrame:
    """The calibrated ensemble fitted on training rows, applied to held-out
    matches."""
    s = split_features(spark, tables_dir)
    return predict(fit_model(s, settings), s.holdout)


def predict_probabilities(spark: SparkSession, tables_dir: str,
                          settings: EnsembleSettings = EnsembleSettings()) -> DataFrame:
    """Every feature row scored by the ensemble fitted on the training rows."""
    s = split_features(spark, tables_dir)
    return predict(fit_model(s, settings), s.table)


def _cv_json(per_fold: DataFrame, path: str) -> None:
    summary = summarize_folds(per_fold, fields=("fold", "log_loss", "brier", "accuracy"))
    summary = summary.select("log_loss", "brier", "accuracy", F.transform(
        "folds", lambda f: F.struct(f["log_loss"].alias("log_loss"), f["brier"].alias("brier"),
                                    f["accuracy"].alias("accuracy"))).alias("folds"))
    write_metrics_json(summary, path)


def time_series_cv(spark: SparkSession, tables_dir: str, n_folds: int = 5,
                   settings: EnsembleSettings = EnsembleSettings()) -> DataFrame:
    """Per-fold metrics of the ensemble over expanding time folds of the
    training rows; the summary is written as the CV metrics JSON."""
    s = split_features(spark, tables_dir)
    per_fold = cross_validate(s.train, s.numeric, n_folds, settings).checkpoint()
    _cv_json(per_fold, os.path.join(run_folder(spark, "time_series_cv"), "metrics"))
    return per_fold.select("fold", "n_train", "n_test", "log_loss", "brier", "accuracy")


def _holdout_metrics(model: PipelineModel, s: SplitFeatures) -> DataFrame:
    scored = predict(model, s.holdout, keep=("match_id", "label"))
    return forecast_metrics(scored).select(
        F.lit(s.train.count()).cast("long").alias("n_train"),
        F.col("n").alias("n_holdout"), "log_loss", "accuracy", "brier")


def holdout_evaluation(spark: SparkSession, tables_dir: str,
                       settings: EnsembleSettings = EnsembleSettings()) -> DataFrame:
    """Fit on all training rows; log loss, accuracy and Brier score on the
    held-out season, also written as the holdout metrics JSON."""
    s = split_features(spark, tables_dir)
    metrics = _holdout_metrics(fit_model(s, settings), s).checkpoint()
    write_metrics_json(metrics.select("log_loss", "accuracy", "brier"),
                       os.path.join(run_folder(spark, "holdout_evaluation"), "metrics_holdout"))
    return metrics


def walk_forward_backtest(spark: SparkSession, tables_dir: str,
                          settings: EnsembleSettings = EnsembleSettings()) -> DataFrame:
    """Each season forecast from earlier seasons only: forecast quality, and the
    return of staking one unit on every outcome with a positive expected value
    at the BW price."""
    table = match_features(spark, tables_dir)
    scored = replay_seasons(table, numeric_feature_names(table.columns),
                            ["Season", "label", "FTR", *VALUE_BOOK], settings)
    return season_returns(scored)


def season_returns(scored: DataFrame) -> DataFrame:
    """Per season of scored matches: their number, forecast metrics of the
    labelled ones, and bets, wins, profit and return on stakes."""
    labelled = F.col("label").isNotNull()
    mean = lambda term: F.avg(F.when(labelled, term))
    bets = [F.coalesce(labelled & (F.col(p) * F.col(price) - 1 > 0), F.lit(False)) for p, price in zip(PROBS, VALUE_BOOK)]
    wins = [bet & (F.col("label") == k) for k, bet in enumerate(bets)]
    number = lambda flags: sum((f.cast("long") for f in flags), F.lit(0))
    returned = sum((F.when(won, F.col(price)).otherwise(0.0) for won, price in zip(wins, VALUE_BOOK)), F.lit(0.0))
    return (scored.groupBy("Season")
            .agg(F.count("*").alias("n_matches"), F.count("label").alias("n_labelled"),
                 mean(log_loss_term()).alias("log_loss"), mean(brier_term()).alias("brier"),
                 mean(correct_term()).alias("accuracy"), F.sum(number(bets)).alias("n_bets"),
                 F.sum(number(wins)).alias("n_won"), F.sum(returned - number(bets)).alias("profit"))
            .withColumn("roi", F.try_divide("profit", "n_bets")))


def fixture_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of the latest version of every upcoming fixture."""
    results = current_matches(spark, tables_dir, FEATURE_INPUT)
    return fixture_feature_table(results, fixtures(spark, tables_dir), extra=VALUE_BOOK)


def model_save_and_score(spark: SparkSession, tables_dir: str,
                         settings: EnsembleSettings = EnsembleSettings()) -> DataFrame:
    """Fit on the training rows, save the model, load it back and score the
    upcoming fixtures with the loaded copy."""
    s = split_features(spark, tables_dir)
    model = fit_model(s, settings)
    path = os.path.join(run_folder(spark, "model"), "model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    return predict(loaded, fixture_features(spark, tables_dir))


def upcoming_scoring_job(spark: SparkSession, tables_dir: str,
                         settings: EnsembleSettings = EnsembleSettings()) -> DataFrame:
    """Fit on every labelled dated current result, save and reload the model,
    score the fixtures and write their value report against BW prices."""
    table = match_features(spark, tables_dir)
    train = table.where(F.col("Date").isNotNull() & F.col("label").isNotNull())
    model = fit_calibrated_ensemble(train, numeric_feature_names(table.columns), settings)
    folder = run_folder(spark, "upcoming_scoring")
    model.write().overwrite().save(os.path.join(folder, "model"))
    loaded = PipelineModel.load(os.path.join(folder, "model"))
    scored = loaded.transform(fixture_features(spark, tables_dir))
    report = scored.select("match_id", "Date", "HomeTeam", "AwayTeam", *PROBS,
                           *value_columns(PROBS, VALUE_BOOK)).checkpoint()
    report.orderBy("Date", "match_id").coalesce(1).write.mode("overwrite") \
        .option("header", "true").csv(os.path.join(folder, "value_report"))
    return report


def with_monotone_fit(train: DataFrame, rows: DataFrame, score: str, target: str, out_col: str) -> DataFrame:
    """``rows`` with the non-decreasing least-squares fit of ``target`` on
    ``score``, learned from ``train``: linear between its points, level outside."""
    vector = VectorAssembler(inputCols=[score], outputCol="_score")
    fit = IsotonicRegression(featuresCol="_score", labelCol=target, predictionCol=out_col).fit(vector.transform(train))
    return fit.transform(vector.transform(rows)).drop("_score")


def isotonic_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-outcome monotone maps from market-average scores to outcome
    frequency, fitted on training matches and applied to held-out ones."""
    df = market_matches(spark, tables_dir).withColumnRenamed("p_H", "s_H") \
        .withColumnRenamed("p_D", "s_D").withColumnRenamed("p_A", "s_A")
    complete = F.col("s_H").isNotNull() & F.col("s_D").isNotNull() & F.col("s_A").isNotNull()
    dated = df.where(F.col("Date").isNotNull())
    split = split_holdout(dated, 1)
    train = split.where(~F.col("is_holdout") & F.col("label").isNotNull() & complete)
    held = split.where(F.col("is_holdout") & complete)
    scored = held.select("match_id", "s_H", "s_D", "s_A")
    for k, x in enumerate(OUTCOMES):
        rows = train.select(F.col(f"s_{x}"), (F.col("label") == k).cast("double").alias("y"))
        scored = with_monotone_fit(rows, scored, f"s_{x}", "y", f"f_{x}")
    total = F.col("f_H") + F.col("f_D") + F.col("f_A")
    return scored.select("match_id", *[
        F.when(total > 0, F.col(f"f_{x}") / total).otherwise(F.lit(1.0 / 3)).alias(f"cal_{x}")
        for x in OUTCOMES])


def forecast(matches: DataFrame, out_dir: str, n_holdout: int | None = 1, n_folds: int = 5,
             windows: Sequence[int] = DEFAULT_WINDOWS, settings: EnsembleSettings = EnsembleSettings()) -> DataFrame:
    """The whole forecast from cleaned matches.

    Builds features with form over the last ``windows`` matches, holds out the
    latest season (or the last 15% with one season), cross-validates the calibrated ensemble on expanding folds, refits on all training rows,
    scores the holdout, and writes under ``out_dir``: ``metrics`` (CV JSON),
    ``metrics_holdout`` (JSON), ``predictions`` (CSV value report) and
    ``model`` (saved PipelineModel).  Returns the value report.
    """
    s = split_matches(matches, n_holdout, windows)
    per_fold = cross_validate(s.train, s.numeric, n_folds, settings)
    _cv_json(per_fold, os.path.join(out_dir, "metrics"))
    model = fit_model(s, settings)
    scored = model.transform(s.holdout).checkpoint()
    metrics = forecast_metrics(scored).select("log_loss", "accuracy", "brier")
    write_metrics_json(metrics, os.path.join(out_dir, "metrics_holdout"))
    report = value_report(scored)
    write_predictions_csv(report, os.path.join(out_dir, "predictions"))
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    return report


def forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole forecast with its default settings, writing into a fresh run folder."""
    return forecast(usable_matches(spark, tables_dir), run_folder(spark, "forecast"))


def forecast_csv(spark: SparkSession, csv_path: str, out_dir: str, **how) -> DataFrame:
    """The whole forecast from a plain results CSV with a header.

    Every line is a match.  Time and the prices of any bookmaker may be missing
    from it; a missing required column is an error that names it.  Matches of
    one day are ordered by home and away team.  ``how`` goes to ``forecast``.
    """
    lines = select_match_columns(read_results_csv(spark, csv_path, present_only=True)).drop(KEY_COLUMN)
    matches = clean_results(lines)
    checkpoint_root(spark)
    keyed = (matches.orderBy("HomeTeam", "AwayTeam", *matches.columns)
             .withColumn(KEY_COLUMN, F.monotonically_increasing_id()).checkpoint())
    return forecast(keyed, out_dir, **how).drop(KEY_COLUMN)
