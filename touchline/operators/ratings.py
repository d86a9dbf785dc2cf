"""Attack and defence ratings that allow for the strength of the opponents.

A team's attack compares its goals with what an average attack would have scored
against the same defences, and the other way round.  Both follow from each other,
so they are worked out in turns until they no longer move.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import broadcast_if_small
from touchline.session import checkpoint_root

# Goals that every team is taken to have scored and conceded besides, at the average rate.
PRIOR_GOALS = 10.0
TOLERANCE = 2e-5
MOST_TURNS = 200
PAIRS_PER_TASK = 500_000


def kept_by_opponent(pairs: DataFrame) -> DataFrame:
    """``pairs`` of team numbers dealt out by ``other`` and cached, so that only the
    ratings have to move when the pairs are joined to those of the opponents."""
    tasks = max(pairs.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs.count() / PAIRS_PER_TASK))
    return pairs.repartition(tasks, "other").persist()


def team_ratings(matches: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Per ``Season`` and ``Team``: ``n_matches``, ``attack`` and ``defence``.

    ``matches`` has Season, HomeTeam, AwayTeam, FTHG and FTAG, none of them NULL.
    With h and a as the season's mean home and away goals, attack is (10 + goals
    scored) / (10 + sum of h or a, by venue, times the opponents' defence), and
    defence likewise for goals conceded.  Every rating is within ``tolerance`` of
    the solution, relative to it.
    """
    checkpoint_root(matches.sparkSession)
    means = matches.groupBy("Season").agg(F.avg("FTHG").alias("_h"), F.avg("FTAG").alias("_a"))
    side = lambda team, other, scored, conceded, usual, against: F.struct(
        F.col(team).alias("Team"), F.col(other).alias("Opponent"), F.col(scored).alias("scored"),
        F.col(conceded).alias("conceded"), F.col(usual).alias("usual"), F.col(against).alias("against"))
    sides = matches.join(broadcast_if_small(means), "Season").select("Season", F.explode(F.array(
        side("HomeTeam", "AwayTeam", "FTHG", "FTAG", "_h", "_a"), side("AwayTeam", "HomeTeam", "FTAG", "FTHG", "_a", "_h"))).alias("_s"))
    sides = sides.select("Season", "_s.*")
    pairs = sides.groupBy("Season", "Team", "Opponent").agg(
        F.count("*").alias("n"), F.sum("scored").alias("scored"), F.sum("conceded").alias("conceded"),
        F.sum("usual").alias("usual"), F.sum("against").alias("against")).checkpoint()
    teams = pairs.groupBy("Season", "Team").agg(F.sum("n").alias("n_matches"), F.sum("scored").alias("scored"),
                                                F.sum("conceded").alias("conceded"))
    # Turns deal with teams by number, which takes less room than season and name.
    teams = teams.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    number = teams.select("Season", "Team", "id")
    pairs = kept_by_opponent(pairs.join(number, ["Season", "Team"]).join(
        number.select("Season", F.col("Team").alias("Opponent"), F.col("id").alias("other")), ["Season", "Opponent"])
        .select("id", "other", "usual", "against"))
    # Logarithms of the defence and of its last change, which tell where it is heading.
    rated = teams.select("*", F.lit(0.0).alias("attack"), F.lit(0.0).alias("_log"), F.lit(0.0).alias("_step"),
                         F.lit(0.0).alias("_a"), F.lit(0.0).alias("_d")).checkpoint()

    def expected(of: DataFrame, rating: str, weight: str) -> DataFrame:
        """Per team, the goals of average players against its opponents."""
        opponents = of.select(F.col("id").alias("other"), F.col(rating).alias("_r"))
        return pairs.join(opponents, "other").groupBy("id").agg(F.sum(F.col(weight) * F.col("_r")).alias("_x"))

    for turn in range(MOST_TURNS):
        now = rated.withColumn("defence", F.exp("_log"))
        attack = now.drop("_a").join(expected(now, "defence", "usual"), "id").withColumn(
            "attack", (F.col("scored") + PRIOR_GOALS) / (F.col("_x") + PRIOR_GOALS)).withColumnRenamed("_x", "_a")
        found = attack.drop("_d").join(expected(attack, "attack", "against"), "id").withColumn(
            "_new", F.log((F.col("conceded") + PRIOR_GOALS) / (F.col("_x") + PRIOR_GOALS))).withColumnRenamed("_x", "_d")
        step = F.col("_new") - F.col("_log")
        # Changes shrink by a steady rate after a while; every third turn goes all the way at once.
        rate = F.greatest(F.lit(0.0), F.least(F.lit(0.9), F.coalesce(F.try_divide(step, F.col("_step")), F.lit(0.0))))
        leap = step * rate / (1 - rate) if turn % 3 == 2 else F.lit(0.0)
        rated = found.select(*teams.columns, "attack", F.exp("_new").alias("defence"), (F.col("_new") + leap).alias("_log"),
                             step.alias("_step"), "_a", "_d").checkpoint()
        moved, a, d = rated.agg(F.max(F.abs("_step")), F.max("_a"), F.max("_d")).first()
        # Each turn brings all ratings closer to the solution by at least this rate.
        rate = (a or 0) / ((a or 0) + PRIOR_GOALS) * (d or 0) / ((d or 0) + PRIOR_GOALS)
        if (moved or 0) / (1 - rate) < tolerance:
            break
    pairs.unpersist()
    return rated.select("Season", "Team", "n_matches", "attack", "defence")
