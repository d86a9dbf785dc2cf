"""League tables and how opening prices fared against closing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import season_label
from touchline.functions.outcomes import OUTCOMES
from touchline.operators.feed import closing_prices, opening_prices
from touchline.plans.common import bookmakers, current_matches
from touchline.plans.feed import pre_kickoff_1x2


def team_season_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches played, points and goals of every team and season.

    Matches count once they have a date and both goals; a missing team name
    leaves only the opponent's side.
    """
    matches = (current_matches(spark, tables_dir, ["Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG"])
               .where("Date IS NOT NULL AND FTHG IS NOT NULL AND FTAG IS NOT NULL"))
    side = lambda team, own, other: F.struct(F.col(team).alias("Team"), F.col(own).alias("own"), F.col(other).alias("other"))
    sides = matches.select(season_label("Date").alias("Season"), F.explode(F.array(
        side("HomeTeam", "FTHG", "FTAG"), side("AwayTeam", "FTAG", "FTHG"))).alias("_side")).select("Season", "_side.*")
    points = F.when(F.col("own") > F.col("other"), 3).when(F.col("own") == F.col("other"), 1).otherwise(0)
    return (sides.where(F.col("Team").isNotNull()).groupBy("Season", "Team")
            .agg(F.count("*").alias("played"), F.sum(points).alias("points"), F.sum("own").cast("long").alias("goals_for"),
                 F.sum("other").cast("long").alias("goals_against")))


def closing_line_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bookmaker, the share of matches whose winning outcome opened at a
    higher price than it closed at.  Only matches with both prices above 1 count."""
    quotes = pre_kickoff_1x2(spark, tables_dir)
    prices = opening_prices(quotes).join(closing_prices(quotes), ["match_id", "book_id"])
    results = current_matches(spark, tables_dir, ["FTR"]).where(F.col("FTR").isin(*OUTCOMES))
    won = lambda kind: F.coalesce(*[F.when(F.col("FTR") == x, F.col(f"{kind}_{x}")) for x in OUTCOMES])
    counted = (prices.join(results.select("match_id", "FTR"), "match_id")
               .select("book_id", won("open").alias("open"), won("close").alias("close")).where("open > 1 AND close > 1"))
    beaten = counted.groupBy("book_id").agg(F.count("*").alias("n"), F.count_if(F.col("open") > F.col("close")).alias("beat"))
    return (bookmakers(spark, tables_dir).select("book_id", "code").join(beaten, "book_id", "left")
            .select("book_id", "code", F.coalesce("n", F.lit(0)).cast("long").alias("n_matches"),
                    F.coalesce("beat", F.lit(0)).cast("long").alias("n_beat"), (F.col("beat") / F.col("n")).alias("beat_share")))
