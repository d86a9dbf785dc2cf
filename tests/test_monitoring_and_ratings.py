"""Ratings, title odds, drift and outages against plain recalculations."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from touchline.functions.dates import season_label
from touchline.operators.ratings import kept_by_opponent, team_ratings
from touchline.operators.running import running_totals, with_next
from touchline.plans import feed, form, modelling, monitoring, ratings
from touchline.plans.common import current_matches, quotes


def test_ratings_solve_their_equations(spark, small_tables):
    found = {(r.Season, r.Team): r for r in ratings.team_strengths(spark, small_tables).collect()}
    matches = [m for m in current_matches(spark, small_tables, ["Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG"])
               .withColumn("Season", season_label("Date")).collect() if None not in (m.Date, m.HomeTeam, m.AwayTeam, m.FTHG, m.FTAG)]
    goals = defaultdict(list)
    for m in matches:
        goals[m.Season].append((m.FTHG, m.FTAG))
    sums = defaultdict(lambda: [10.0] * 4 + [0])
    for m in matches:
        h, a = (statistics.fmean(x) for x in zip(*goals[m.Season]))
        for team, other, own, their, v, u in ((m.HomeTeam, m.AwayTeam, m.FTHG, m.FTAG, h, a), (m.AwayTeam, m.HomeTeam, m.FTAG, m.FTHG, a, h)):
            s, opponent = sums[m.Season, team], found[m.Season, other]
            for i, x in enumerate((own, v * opponent.defence, their, u * opponent.attack, 1)):
                s[i] += x
    assert set(found) == set(sums)
    for key, (scored, expected, conceded, against, n) in sums.items():
        assert found[key].n_matches == n
        assert found[key].attack == pytest.approx(scored / expected, rel=1e-4)
        assert found[key].defence == pytest.approx(conceded / against, rel=1e-4)


def test_ratings_of_no_matches(spark):
    assert team_ratings(spark.createDataFrame([], "Season string, HomeTeam string, AwayTeam string, FTHG int, FTAG int")).count() == 0


def test_pairs_of_teams_stay_where_they_are(spark):
    pairs = kept_by_opponent(spark.range(1000).selectExpr("id", "id % 90 AS other", "1.0D AS usual", "1.0D AS against"))
    ratings = spark.range(90).select(F.col("id").alias("other"), F.rand(1).alias("_r"))
    pairs.count()
    joined = pairs.join(ratings.hint("merge"), "other")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    # The cached pairs were dealt out once; besides that only the ratings move.
    assert plan.count("ENSURE_REQUIREMENTS") == 1 and joined.count() == 1000
    pairs.unpersist()


def test_calibration_counts_three_cases_per_match(spark, small_tables):
    results = {r.match_id: r.FTR for r in current_matches(spark, small_tables, ["FTR"]).collect()}
    want = defaultdict(list)
    for r in feed.closing_odds(spark, small_tables).collect():
        prices = (r.close_H, r.close_D, r.close_A)
        if results.get(r.match_id) in ("H", "D", "A") and all(p is not None and p > 1 for p in prices):
            total = sum(1 / p for p in prices)
            for x, p in zip("HDA", prices):
                q = round(1 / p / total, 9)
                want[r.book_id, min(9, int(round(q * 1e9)) // 10 ** 8)].append((q, x == results[r.match_id]))
    found = {(r.book_id, r.band): r for r in ratings.price_calibration(spark, small_tables).collect()}
    assert set(found) == set(want)
    for key, cases in want.items():
        q, won = zip(*cases)
        assert (found[key].n, found[key].mean_implied, found[key].won_share) == (
            len(cases), pytest.approx(statistics.fmean(q)), pytest.approx(statistics.fmean(won)))


def test_title_odds_match_all_ways_a_season_can_end(spark):
    """A made-up league with four fixtures left, worked out in full."""
    played = spark.createDataFrame([("L", "S", "a", "b", 2, 0), ("L", "S", "c", None, 1, 1), ("L", "old", "a", "b", 1, 0)],
                                   "Div string, Season string, HomeTeam string, AwayTeam string, FTHG int, FTAG int")
    games = [(1, "a", "b", .5, .3), (2, "b", "c", .2, .2), (3, "c", "a", .4, .3), (4, "b", "d", .6, .1)]
    left = spark.createDataFrame([(i, "L", "S", h, a, p, d, 1 - p - d) for i, h, a, p, d in games],
                                 "match_id long, Div string, Season string, HomeTeam string, AwayTeam string, p_H double, p_D double, p_A double")
    now, first, expected = {"a": 3, "b": 0, "c": 1, "d": 0}, defaultdict(float), defaultdict(float)
    for ends in itertools.product("HDA", repeat=4):
        points, chance = dict(now), 1.0
        for (_, h, a, p, d), end in zip(games, ends):
            chance *= {"H": p, "D": d, "A": 1 - p - d}[end]
            points[h] += {"H": 3, "D": 1, "A": 0}[end]
            points[a] += {"H": 0, "D": 1, "A": 3}[end]
        best = [t for t in points if points[t] == max(points.values())]
        for t in points:
            expected[t] += chance * points[t]
            first[t] += chance * (t in best) / len(best)
    rows = ratings.title_odds(played, left).collect()
    assert {r.Team: (r.points_now, r.n_left) for r in rows} == {"a": (3, 2), "b": (0, 3), "c": (1, 2), "d": (0, 1)}
    assert all(r.exp_points == pytest.approx(expected[r.Team]) and abs(r.p_first - first[r.Team]) < 0.02 for r in rows)
    assert sorted(rows) == sorted(ratings.title_odds(played, left).collect())


def test_title_odds_of_given_leagues(spark, small_tables):
    rows = ratings.title_odds_job(spark, small_tables).collect()
    sums = defaultdict(float)
    for r in rows:
        sums[r.Div, r.Season] += r.p_first
    assert rows and all(math.isclose(s, 1, abs_tol=1e-6) for s in sums.values())


def test_drift_is_the_largest_gap_between_distributions(spark, small_tables):
    table = modelling.match_features(spark, small_tables).where("Season IS NOT NULL")
    rows, found = table.collect(), {r.feature: r for r in monitoring.feature_drift(spark, small_tables).collect()}
    latest = max(r.Season for r in rows)
    assert len(found) == 102
    for name in ("home_goals_for_roll3", "away_shots_against_roll10", "avg_imp_H", "b365_odds_A"):
        old, new = ([r[name] for r in rows if (r.Season == latest) == side] for side in (False, True))
        a, b = (sorted(round(v, 9) for v in side if v is not None) for side in (old, new))
        gap = max(abs(bisect_right(a, v) / len(a) - bisect_right(b, v) / len(b)) for v in a + b)
        r = found[name]
        assert (r.n_old, r.n_new) == (len(a), len(b)) and r.distance == pytest.approx(gap)
        assert r.null_share_old == pytest.approx(1 - len(a) / len(old)) and r.mean_new == pytest.approx(statistics.fmean(b), abs=1e-6)


def test_drift_without_values(spark):
    rows = spark.createDataFrame([(False, 1.0, None), (True, None, None)], "new boolean, a double, b double")
    a, b = sorted(monitoring.drift(rows, ["a", "b"], "new").collect())
    assert a[1:] == (1, 0, 0.0, 1.0, 1.0, None, None) and b[1:] == (0, 0, 1.0, 1.0, None, None, None)
    assert monitoring.drift(rows.where("false"), ["a"], "new").collect() == [("a", 0, 0, None, None, None, None, None)]


def test_outages_are_gaps_in_which_others_went_on(spark, small_tables):
    feed_rows = quotes(spark, small_tables, ["book_id", "received_at"])
    sent = [(r.book_id, r.received_at) for r in feed_rows.collect()]
    every, own, want = sorted(t for _, t in sent), defaultdict(set), set()
    for book, t in sent:
        own[book].add(t)
    for book, times in own.items():
        for a, b in itertools.pairwise([*sorted(times), None]):
            missed = (len(every) if b is None else bisect_left(every, b)) - bisect_right(every, a)
            if missed >= 150:
                want.add((book, a, b, missed))
    assert {tuple(r) for r in monitoring.silent_spans(feed_rows, 150).collect()} == want != set()


def test_running_totals_and_successors_in_many_ranges(spark):
    draw = random.Random(1)
    rows = [(k, i, draw.randint(0, 9)) for k in "ab" for i in draw.sample(range(1000), 300)]
    table = spark.createDataFrame(rows, "k string, i int, n long").repartition(7)
    totals = {(r.k, r.i): r.n_upto for r in running_totals(table, ["k"], "i", ["n"]).collect()}
    assert totals == {(k, i): sum(n for q, j, n in rows if q == k and j <= i) for k, i, _ in rows}
    following = {(r.k, r.i): r.next and tuple(r.next) for r in with_next(table, "k", "i", "n").collect()}
    assert following == {(k, i): min(((j, n) for q, j, n in rows if q == k and j > i), default=None) for k, i, _ in rows}


def test_form_of_all_windows_equals_the_feature_table(spark, odd_tables):
    wide, table = form.multi_window_form(spark, odd_tables), modelling.match_features(spark, odd_tables)
    assert len(wide.columns) == 4 + 84 + 1 == len(set(wide.columns)) and wide.count() == table.count()
    assert wide.exceptAll(table.select(wide.columns)).count() == 0
    matches = current_matches(spark, odd_tables, ["Date", "HomeTeam", "AwayTeam", "HS", "FTAG"]).where("Date IS NOT NULL").collect()
    found = {r.match_id: r for r in wide.collect()}
    for m in matches:
        for team, value, name in ((m.HomeTeam, "HS", "home_shots_for_roll5"), (m.AwayTeam, "FTAG", "away_goals_for_roll5")):
            side = "HomeTeam" if name.startswith("home") else "AwayTeam"
            earlier = sorted((e.Date, e.match_id, e[value]) for e in matches if e[side] == team and (e.Date, e.match_id) < (m.Date, m.match_id))
            known = [v for *_, v in earlier[-5:] if v is not None]
            assert found[m.match_id][name] == (pytest.approx(statistics.fmean(known)) if known and team else None)
