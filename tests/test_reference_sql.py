"""Spark queries against plain SQL statements of the same result, run by
DuckDB over the same Parquet tables (sample tables and the odd-rows copy)."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import Row

from touchline.plans import cleaning, feed, form, market, seasons, splits
from touchline.plans.sql import statement

TABLES = ("match_results", "upcoming_matches", "price_quotes", "bookmakers", "events", "account_events")

CASES = [
    (seasons.team_season_table, "league_table"),
    (seasons.closing_line_value, "opening_against_closing"),
    (feed.feed_dedupe, "deduplicated_quotes"),
    (feed.arbitrage_windows, "arbitrage_spans"),
    (form.account_rolling_mean, "account_lagged_means"),
    (feed.book_daily_volume, "daily_book_volume"),
    (feed.orphan_quotes, "orphaned_quotes"),
    (feed.bookmaker_margin_summary, "bookmaker_overround"),
    (cleaning.encode_label, "result_labels"),
    (cleaning.parse_dates, "day_first_dates"),
    (form.home_form, "home_team_form"),
    (form.away_form, "away_team_form"),
    (feed.opening_odds, "opening_prices"),
    (feed.closing_odds_job, "closing_prices"),
    (feed.in_play_quotes, "in_play_counts"),
    (feed.market_consensus_prices, "consensus_prices"),
    (feed.feed_implied_probabilities, "update_probabilities"),
    (cleaning.distinct_seasons, "season_counts"),
    (market.market_metrics_by_season, "market_metrics_per_season"),
    (market.value_flag_returns, "value_bet_returns"),
    (cleaning.safe_ratio, "shot_accuracy"),
    (cleaning.label_indicators, "result_indicators"),
    (cleaning.results_quarantine, "untrainable_results"),
    (splits.chronological_position, "dated_positions"),
    (splits.expanding_folds, "expanding_test_folds"),
    (splits.calibration_folds, "stratified_calibration_folds"),
    (splits.season_holdout, "latest_season_holdout"),
    (market.implied_probabilities, "bw_implied_probabilities"),
    (market.expected_value, "market_expected_values"),
    (market.value_flags, "market_value_flags"),
    (market.predicted_class, "market_predicted_class"),
    (cleaning.clean_odds, "zero_prices_as_missing"),
    (cleaning.standardize_teams, "trimmed_team_names"),
    (cleaning.season_label, "season_labels"),
    (feed.odds_movement, "probability_moves"),
    (splits.latest_seasons, "two_latest_seasons"),
    (cleaning.encode_result_strength, "result_strengths"),
    (cleaning.time_as_string, "kickoff_texts"),
    (form.match_form_job, "venue_form_pairs"),
    (cleaning.upcoming_latest, "latest_fixture_versions"),
    (cleaning.select_match_columns, "forecast_columns"),
    (market.cv_summary, "market_cv_summary"),
    (cleaning.side_perspective, "side_statistics"),
    (market.odds_features, "bookmaker_odds_features"),
    (cleaning.home_advantage, "constant_home_advantage"),
    (splits.tail_holdout, "earliest_season_tail_split"),
    (market.value_report, "market_value_report"),
    (market.log_loss, "market_log_loss"),
    (market.brier_score, "market_brier_score"),
    (market.accuracy, "market_accuracy"),
]


def _duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "tzinfo") and value is not None and getattr(value, "tzinfo", None):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("query,sql_name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_reference_sql(spark, small_tables, odd_tables, query, sql_name, which):
    tables_dir = small_tables if which == "small" else odd_tables
    cols, want = _duck(tables_dir, statement(sql_name))
    got_df = query(spark, tables_dir)
    got = [tuple(_norm(r[c]) for c in cols) for r in got_df.select(*cols).collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-12)
            else:
                assert a == b


def test_lagged_rolling_mean_matches_reference_sql(spark, small_tables):
    """The sample events have no rows tied on (user_id, ts, event_id), so
    every output is fixed."""
    cols, want = _duck(small_tables, statement("user_lagged_means"))
    got = form.lagged_rolling_mean(spark, small_tables).select(*cols).collect()
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert got == want
