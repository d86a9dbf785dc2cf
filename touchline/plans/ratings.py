"""Ratings of teams and bookmakers, and the race for the title."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import season_label
from touchline.functions.odds import implied_probabilities
from touchline.functions.outcomes import OUTCOMES
from touchline.operators.feed import closing_prices
from touchline.operators.odds import MARKET_AVERAGE
from touchline.operators.ratings import team_ratings
from touchline.plans.common import current_matches, fixtures
from touchline.plans.feed import pre_kickoff_1x2
from touchline.sources.tables import RESULTS, read_table

BANDS = 10
# Seasons played out per league, in blocks that run side by side.
BLOCKS, SEASONS_PER_BLOCK = 8, 5_000


def team_strengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack and defence of every team and season, allowing for its opponents."""
    matches = current_matches(spark, tables_dir, ["Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG"]).withColumn("Season", season_label("Date"))
    return team_ratings(matches.dropna(subset=["Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG"]))


def price_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often outcomes happened, per bookmaker and tenth of the chance that its
    closing prices implied.  Matches with three prices above 1 and a result count."""
    results = current_matches(spark, tables_dir, ["FTR"]).where(F.col("FTR").isin(*OUTCOMES)).select("match_id", "FTR")
    prices = [f"close_{x}" for x in OUTCOMES]
    closing = closing_prices(pre_kickoff_1x2(spark, tables_dir)).where(" AND ".join(f"{p} > 1" for p in prices))
    chances = [F.round(q, 9) for q in implied_probabilities(prices)]
    cases = closing.join(results, "match_id").select("book_id", F.explode(F.array(*[
        F.struct(q.alias("q"), (F.col("FTR") == x).cast("int").alias("won")) for x, q in zip(OUTCOMES, chances)])).alias("_c"))
    band = F.least(F.floor(F.col("_c.q").cast("decimal(10,9)") * BANDS), F.lit(BANDS - 1)).cast("int")
    return cases.groupBy("book_id", band.alias("band")).agg(
        F.count("*").alias("n"), F.avg("_c.q").alias("mean_implied"), F.avg("_c.won").alias("won_share"))


def fair_chances(prices: tuple[str, ...] = MARKET_AVERAGE) -> list[Column]:
    """Chances of the outcomes by their prices; equal unless all prices exceed 1."""
    priced = F.coalesce(F.least(*[F.coalesce(F.col(p), F.lit(0.0)) for p in prices]) > 1, F.lit(False))
    return [F.when(priced, q).otherwise(F.lit(1 / 3)) for q in implied_probabilities(prices)]


def title_odds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per league season with fixtures left: every team's points, expected points
    and chance of finishing first."""
    known = read_table(spark, tables_dir, RESULTS).select("match_id").distinct()
    left = (fixtures(spark, tables_dir).join(known, "match_id", "left_anti").where(F.col("Date").isNotNull())
            .select("match_id", "Div", season_label("Date").alias("Season"), "HomeTeam", "AwayTeam",
                    *[q.alias(f"p_{x}") for x, q in zip(OUTCOMES, fair_chances())]))
    played = (current_matches(spark, tables_dir, ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG"])
              .where("Date IS NOT NULL AND FTHG IS NOT NULL AND FTAG IS NOT NULL").withColumn("Season", season_label("Date")))
    return title_odds(played, left)


def title_odds(played: DataFrame, left: DataFrame) -> DataFrame:
    """Chances of the title from ``played`` matches and the fixtures ``left``,
    whose columns p_H, p_D and p_A are the chances of their results.

    Whole seasons are played out with drawn results.  The draws depend only on the
    league and its fixtures, so the same data give the same chances.
    """
    league = ["Div", "Season"]
    points = lambda own, other: F.when(F.col(own) > F.col(other), 3).when(F.col(own) == F.col(other), 1).otherwise(0)
    side = lambda team, now, n, expected: F.struct(F.col(team).alias("Team"), now.cast("long").alias("now"),
                                                   F.lit(n).alias("n"), expected.cast("double").alias("expected"))
    none = F.lit(0)
    sides = played.select(*league, F.explode(F.array(
        side("HomeTeam", points("FTHG", "FTAG"), 0, none), side("AwayTeam", points("FTAG", "FTHG"), 0, none))).alias("_s"))
    sides = sides.join(left.select(*league).distinct(), league, "left_semi").union(left.select(*league, F.explode(F.array(
        side("HomeTeam", none, 1, 3 * F.col("p_H") + F.col("p_D")), side("AwayTeam", none, 1, 3 * F.col("p_A") + F.col("p_D")))).alias("_s")))
    teams = (sides.where("_s.Team IS NOT NULL").groupBy(*league, "_s.Team")
             .agg(F.sum("_s.now").alias("points_now"), F.sum("_s.n").cast("long").alias("n_left"), F.sum("_s.expected").alias("_more"))
             .select(*league, "Team", "points_now", "n_left", (F.col("points_now") + F.col("_more")).alias("exp_points")))

    # A league's teams and fixtures are few, whatever the number of leagues.
    table = teams.groupBy(*league).agg(F.array_sort(F.collect_list(F.struct("Team", "points_now"))).alias("table"))
    games = left.groupBy(*league).agg(F.array_sort(F.collect_list(F.struct("match_id", "HomeTeam", "AwayTeam", "p_H", "p_D"))).alias("games"))
    blocks = table.join(games, league).select("*", F.explode(F.sequence(F.lit(1), F.lit(BLOCKS))).alias("block"))
    first = blocks.groupBy(*league, "block").applyInPandas(play_out, "Div string, Season string, Team string, share double")
    return teams.join(first.groupBy(*league, "Team").agg(F.avg("share").alias("p_first")), [*league, "Team"])


def play_out(league: pd.DataFrame) -> pd.DataFrame:
    """The share of drawn seasons that each team finishes first; level teams share one."""
    row = league.iloc[0]
    teams = [t["Team"] for t in row["table"]]
    draw = np.random.default_rng([int(row["block"]), len(teams), *(int(g["match_id"]) & 0xFFFFFFFF for g in row["games"])])
    points = np.tile(np.array([t["points_now"] for t in row["table"]]), (SEASONS_PER_BLOCK, 1))
    place = {team: i for i, team in enumerate(teams)}
    for game in row["games"]:
        luck = draw.random(SEASONS_PER_BLOCK)
        home, drawn = luck < game["p_H"], (luck >= game["p_H"]) & (luck < game["p_H"] + game["p_D"])
        for team, won in ((game["HomeTeam"], home), (game["AwayTeam"], ~home & ~drawn)):
            if team is not None:
                points[:, place[team]] += 3 * won + drawn
    first = points == points.max(axis=1, keepdims=True)
    share = (first / first.sum(axis=1, keepdims=True)).mean(axis=0)
    return pd.DataFrame({"Div": row["Div"], "Season": row["Season"], "Team": teams, "share": share})
