"""Typing and cleaning jobs over the results and fixtures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import parse_day_first_date, season_label as season_of
from touchline.functions.outcomes import label_indicator, result_label, result_strength
from touchline.functions.ratios import safe_ratio as ratio
from touchline.functions.text import strip_outer_whitespace
from touchline.operators.clubs import club_names
from touchline.operators.form import side_perspective as perspective
from touchline.operators.odds import PRICE_COLUMNS, clean_prices
from touchline.operators.splits import distinct_seasons as seasons_of
from touchline.plans.common import current_matches, fixtures
from touchline.sources.columns import select_match_columns as project_match_columns
from touchline.session import run_folder
from touchline.sources.tables import RESULTS, read_current_results, read_table


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery's date text parsed day first; failures are NULL."""
    raw = read_table(spark, tables_dir, RESULTS)
    return raw.select("match_id", F.col("Date").alias("Date_raw"),
                      parse_day_first_date("Date").alias("Date"))


def standardize_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery's team names without outer white space."""
    raw = read_table(spark, tables_dir, RESULTS)
    return raw.select("match_id", strip_outer_whitespace("HomeTeam").alias("HomeTeam"),
                      strip_outer_whitespace("AwayTeam").alias("AwayTeam"))


def season_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current match's parsed date and football season."""
    df = current_matches(spark, tables_dir, ["Date"])
    return df.select("match_id", "Date", season_of("Date").alias("Season"))


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training label of each current match: H 0, D 1, A 2."""
    df = read_current_results(spark, tables_dir, ["FTR"])
    return df.select("match_id", "FTR", result_label("FTR").alias("label"))


def encode_result_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordinal home strength of each current match: H 2, D 1, A 0."""
    df = read_current_results(spark, tables_dir, ["FTR"])
    return df.select("match_id", "FTR", result_strength("FTR").alias("strength"))


def label_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label and one 0/1 column per class, present even for absent classes."""
    df = read_current_results(spark, tables_dir, ["FTR"]).select(
        "match_id", result_label("FTR").alias("label"))
    return df.select("match_id", "label",
                     *[label_indicator("label", k).alias(f"is_{k}") for k in range(3)])


def safe_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shot accuracy of each side, NULL when there were no shots."""
    df = read_current_results(spark, tables_dir, ["HS", "AS", "HST", "AST"])
    return df.select("match_id", ratio("HST", "HS").alias("home_sot_ratio"),
                     ratio("AST", "AS").alias("away_sot_ratio"))


def time_as_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current match's kick-off time text, NULL kept NULL."""
    df = read_current_results(spark, tables_dir, ["Time"])
    return df.select("match_id", F.col("Time").cast("string").alias("Time"))


def home_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The constant home-advantage feature on every current match."""
    df = read_current_results(spark, tables_dir, [])
    return df.select("match_id", F.lit(1.0).alias("HomeAdvantage"))


def side_perspective(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fourteen statistics as for/against from both sides."""
    from touchline.operators.form import STAT_COLUMNS
    df = read_current_results(spark, tables_dir, list(STAT_COLUMNS))
    return perspective(df)


def clean_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's three price triples with exactly-zero prices made NULL."""
    df = read_current_results(spark, tables_dir, list(PRICE_COLUMNS))
    return clean_prices(df)


def select_match_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery projected to the forecast's columns, after checking
    the required ones exist."""
    return project_match_columns(read_table(spark, tables_dir, RESULTS))


def distinct_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seasons present among current matches, with match counts."""
    df = current_matches(spark, tables_dir, ["Date"])
    return seasons_of(df.withColumn("Season", season_of("Date")))


def upcoming_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest published version of every fixture, date parsed and teams
    trimmed."""
    return fixtures(spark, tables_dir).select(
        "match_id", "Div", "Date", "Time", "HomeTeam", "AwayTeam", "B365H", "B365D", "B365A",
        "BWH", "BWD", "BWA", "AvgH", "AvgD", "AvgA", "published_at")


def team_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a team's name in results and fixtures with the one name
    of its club, so that its form is not split."""
    columns = ["Div", "HomeTeam", "AwayTeam"]
    return club_names(current_matches(spark, tables_dir, columns).select(columns)
                      .union(fixtures(spark, tables_dir, columns).select(columns)))


QUARANTINE_REASONS = ("date", "home_team", "away_team", "result", "goals")


def quarantine_reasons(raw_current: DataFrame) -> DataFrame:
    """Current rows unfit for training with every reason, in a fixed order:
    unparseable date, missing home or away team (NULL or empty after
    trimming), result not exactly H/D/A, missing goals."""
    home = strip_outer_whitespace("HomeTeam")
    away = strip_outer_whitespace("AwayTeam")
    checks = [
        ("date", parse_day_first_date("Date").isNull()),
        ("home_team", F.coalesce(home == "", F.lit(True))),
        ("away_team", F.coalesce(away == "", F.lit(True))),
        ("result", result_label("FTR").isNull()),
        ("goals", F.col("FTHG").isNull() | F.col("FTAG").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda r: r.isNotNull())
    return (raw_current.select("match_id", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def results_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current result rows that cannot train the model, with their reasons,
    written to a quarantine table and read back."""
    df = read_current_results(spark, tables_dir, ["Date", "HomeTeam", "AwayTeam", "FTR",
                                                  "FTHG", "FTAG"])
    path = os.path.join(run_folder(spark, "results_quarantine"), "quarantine")
    quarantine_reasons(df).write.parquet(path)
    return spark.read.parquet(path)
