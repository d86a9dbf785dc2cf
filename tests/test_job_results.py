"""Job results recomputed in plain Python, or from results that other tests
compare with SQL."""

from __future__ import annotations

import json
import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from touchline.functions.dates import season_label
from touchline.operators.splits import split_holdout
from touchline.plans import feed, form, market, modelling
from touchline.plans.common import market_matches, quotes
from touchline.session import run_folder

METRICS = ("log_loss", "brier", "accuracy")


def test_latency_percentiles_are_delays_of_nearly_the_right_rank(spark, small_tables):
    delays = defaultdict(list)
    for q in quotes(spark, small_tables).collect():
        delays[q.book_id].append((q.received_at - q.quoted_at).total_seconds())
    found = feed.feed_latency_percentiles(spark, small_tables).collect()
    assert {r.book_id for r in found} == set(delays)
    for r in found:
        of_book = sorted(delays[r.book_id])
        n = len(of_book)
        assert r.n == n and r.max_delay == pytest.approx(of_book[-1])
        for share, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, d in enumerate(of_book) if d == pytest.approx(value, abs=1e-7)]
            assert min(abs(rank - math.ceil(share * n)) for rank in ranks) <= max(1, 0.01 * n)


def test_distinct_matches_are_estimated_closely(spark, medium_tables):
    exact = (quotes(spark, medium_tables).withColumn("Season", season_label(F.to_date("quoted_at")))
             .groupBy("book_id", "Season").agg(F.count("*").alias("n"), F.countDistinct("match_id").alias("matches")))
    want = {(r.book_id, r.Season): r for r in exact.collect()}
    got = {(r.book_id, r.Season): r for r in feed.distinct_matches_per_book_approx(spark, medium_tables).collect()}
    assert set(got) == set(want)
    for key, r in got.items():
        assert r.n_quotes == want[key].n
        assert abs(r.n_matches - want[key].matches) <= 0.03 * want[key].matches


def metrics_of(rows) -> tuple:
    """Log loss, Brier score and accuracy of (label, three probabilities)."""
    chosen = [(k, p) for k, *p in rows if k is not None and None not in p]
    return (statistics.fmean(-math.log(p[k]) for k, p in chosen),
            statistics.fmean(sum((q - (i == k)) ** 2 for i, q in enumerate(p)) for k, p in chosen),
            statistics.fmean(p.index(max(p)) == k for k, p in chosen))


def test_market_baseline_writes_both_metric_files(spark, small_tables):
    folder = run_folder(spark, "baseline")
    row = market.market_baseline(spark, small_tables, folder).first()
    summary = market.cv_summary(spark, small_tables).first()
    assert [row[m] for m in METRICS] == pytest.approx([summary[m] for m in METRICS])
    assert [f[m] for f in row.folds for m in METRICS] == pytest.approx([f[m] for f in summary.folds for m in METRICS])

    dated = market_matches(spark, small_tables).where("Date IS NOT NULL")
    held = split_holdout(dated, 1).where("is_holdout").select("label", "p_H", "p_D", "p_A").collect()
    assert [row[f"holdout_{m}"] for m in METRICS] == pytest.approx(metrics_of(held))

    for name in ("metrics", "metrics_holdout"):
        lines = [r.value for r in spark.read.text(f"{folder}/{name}").collect()]
        assert len(lines) == 1 and set(METRICS) <= set(json.loads(lines[0]))
    sink = market.cv_metrics_json_sink(spark, small_tables).first()
    assert sink.folds == row.folds and sink.brier == row.brier
    assert list(market.holdout_metrics_json_sink(spark, small_tables).first()) == [row[f"holdout_{m}"] for m in METRICS]


def test_value_report_reads_back_from_csv(spark, odd_tables):
    report = market.value_report(spark, odd_tables).where("Date IS NOT NULL")
    back = market.predictions_csv_sink(spark, odd_tables).select(report.columns)
    assert back.count() == report.count() > 0
    assert back.exceptAll(report).count() == 0


def test_value_slice_joins_report_and_form_of_the_latest_season(spark, small_tables):
    goals = ["goals_for_roll5", "goals_against_roll5"]
    want = market.value_report(spark, small_tables)
    want = want.where(season_label("Date") == want.select(F.max(season_label("Date"))).scalar())
    for side, of_side in (("home", form.home_form), ("away", form.away_form)):
        want = want.join(of_side(spark, small_tables).select("match_id", *[f"{side}_{g}" for g in goals]), "match_id")
    got = form.value_slice_latest_season(spark, small_tables)
    want = want.select(got.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_features_are_scaled_by_their_deviation_in_training(spark, small_tables):
    split = modelling.split_features(spark, small_tables)
    name = "home_shots_for_roll5"
    deviation = statistics.pstdev(r[0] for r in split.train.select(name).collect() if r[0] is not None)
    raw = {r[0]: r[1] for r in split.table.select("match_id", name).collect()}
    scaled = modelling.scale_features(spark, small_tables)
    assert len(scaled.columns) == 103
    for match, value in scaled.select("match_id", name).collect():
        assert value == (None if raw[match] is None else pytest.approx(raw[match] / deviation))


def test_monotone_fit(spark):
    train = spark.createDataFrame([(1.0, 0.0), (2.0, 1.0), (3.0, 0.0), (4.0, 1.0)], "s double, y double")
    rows = spark.createDataFrame([(0.0,), (1.5,), (2.5,), (9.0,)], "s double")
    assert [r.f for r in modelling.with_monotone_fit(train, rows, "s", "y", "f").orderBy("s").collect()] == [0, 0.25, 0.5, 1]


def test_calibrated_market_probabilities_sum_to_one(spark, small_tables):
    rows = modelling.isotonic_calibration(spark, small_tables).collect()
    assert rows and all(r.cal_H + r.cal_D + r.cal_A == pytest.approx(1) for r in rows)
