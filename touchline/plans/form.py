"""Rolling-form jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.form import STAT_COLUMNS, match_form
from touchline.operators.rolling import lagged_rolling_mean_split
from touchline.operators.odds import VALUE_BOOK, value_columns
from touchline.plans.common import current_matches, market_matches
from touchline.sources.tables import read_table

FORM_INPUT = ["Date", "HomeTeam", "AwayTeam", *STAT_COLUMNS]


def lagged_rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with the mean of its user's previous 3 and 10 values."""
    events = read_table(spark, tables_dir, "events").select("event_id", "user_id", "ts", "value")
    return lagged_rolling_mean_split(events, "user_id", ["ts", "event_id"], ["value"], [3, 10])


def account_rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account event with the mean of the account's previous 3 and 10
    values, also where one account holds a large share of all events."""
    events = read_table(spark, tables_dir, "account_events").select("event_id", "user_id", "ts", "value")
    return lagged_rolling_mean_split(events, "user_id", ["ts", "event_id"], ["value"], [3, 10])


def home_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home teams' form over their previous 3, 5 and 10 home matches."""
    return match_form(current_matches(spark, tables_dir, FORM_INPUT), sides=["home"])


def away_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Away teams' form over their previous 3, 5 and 10 away matches."""
    return match_form(current_matches(spark, tables_dir, FORM_INPUT), sides=["away"])


def match_form_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-venue form of the home team beside away-venue form of the away
    team, window 3."""
    return match_form(current_matches(spark, tables_dir, FORM_INPUT), windows=[3])


def multi_window_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both teams' venue form over 3, 5 and 10 matches beside the match's keys and
    the constant home advantage."""
    return match_form(current_matches(spark, tables_dir, FORM_INPUT), keep=["match_id", "Date", "HomeTeam", "AwayTeam"]).withColumn(
        "HomeAdvantage", F.lit(1.0))


def value_slice_latest_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-season matches where BW prices exceed fair market value, with
    both teams' recent venue goal form (form uses every earlier season)."""
    df = market_matches(spark, tables_dir, extra=["FTHG", "FTAG", *VALUE_BOOK])
    goals = [("goals_for", "FTHG"), ("goals_against", "FTAG")]
    from touchline.operators.form import lagged_rolling_means
    home = lagged_rolling_means(df, "HomeTeam", ["Date", "match_id"], goals, [5], "home_")
    away = lagged_rolling_means(df, "AwayTeam", ["Date", "match_id"],
                                [("goals_for", "FTAG"), ("goals_against", "FTHG")], [5], "away_")
    with_form = df.select("*", *home, *away)
    latest = df.select(F.max("Season")).scalar()
    cols = value_columns(("p_H", "p_D", "p_A"), VALUE_BOOK, with_implied=False)
    return (with_form.where(F.col("Season") == latest)
            .select("match_id", "Date", "HomeTeam", "AwayTeam", "FTR", "p_H", "p_D", "p_A",
                    *cols, "home_goals_for_roll5", "home_goals_against_roll5",
                    "away_goals_for_roll5", "away_goals_against_roll5"))
