"""Boosting, encoding and the calibrated ensemble."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from touchline.models.prepare import assembled_arrays, one_hot_arrays
from touchline.plans.modelling import season_returns, split_features


@pytest.fixture(scope="module")
def split(spark, small_tables):
    return split_features(spark, small_tables)


def test_holdout_is_the_latest_season(split):
    latest = split.table.where(F.col("Date").isNotNull()).agg(F.max("Season")).first()[0]
    seasons = {r[0] for r in split.holdout.select("Season").distinct().collect()}
    assert seasons == {latest}
    assert split.train.where(F.col("Season") == latest).count() == 0


def odd_columns(rows):
    """Made-up columns with ties, flags and missing values, and labels of three classes."""
    draw = np.random.default_rng(7)
    x = np.stack([draw.integers(0, 20, rows) / 4, draw.normal(size=rows), draw.random(rows) < 0.3, np.zeros(rows)], axis=1)
    x[draw.random((rows, 4)) < [0.2, 0.5, 0, 0]] = np.nan
    return x, np.where(np.isnan(x[:, 1]), 2, x[:, 0] + draw.normal(size=rows) > 2).astype(int)


def test_unseen_categories_are_all_zeros(spark):
    fitted, applied = (spark.createDataFrame([(v,) for v in values], "Team string")
                       for values in (["b", "a", None], ["a", "b", "z", None]))
    arrays = {r[0]: r[1] for r in one_hot_arrays(fitted, applied, ["Team"]).collect()}
    assert arrays == {"a": [1, 0], "b": [0, 1], "z": [0, 0], None: [0, 0]}


def test_feature_arrays_have_one_place_per_input(spark, split):
    categories = sum(split.train.select(c).where(F.col(c).isNotNull()).distinct().count()
                     for c in ("HomeTeam", "AwayTeam", "Season"))
    arrays = assembled_arrays(split.train, split.table, split.numeric)
    assert {r[0] for r in arrays.select(F.size("features")).distinct().collect()} == {103 + categories}


def test_returns_of_a_season_count_only_labelled_value_bets(spark):
    rows = [("2023/24", 0, 0.5, 0.3, 0.2, 2.5, 3.0, None),    # backs and wins H
            ("2023/24", 2, 0.5, 0.3, 0.2, 2.5, 4.0, 4.0),     # backs H and D, loses both
            ("2023/24", None, 0.9, 0.05, 0.05, 9.0, 9.0, 9.0),
            ("2024/25", 1, 0.2, 0.6, 0.2, 1.0, 1.0, 1.0)]
    scored = spark.createDataFrame(rows, "Season string, label int, p_H double, p_D double, p_A double, "
                                         "BWH double, BWD double, BWA double")
    first, second = season_returns(scored).orderBy("Season").collect()
    assert (first.n_matches, first.n_labelled, first.n_bets, first.n_won) == (3, 2, 3, 1)
    assert first.profit == pytest.approx(-0.5) and first.roi == pytest.approx(-0.5 / 3)
    assert first.log_loss == pytest.approx(-(math.log(0.5) + math.log(0.2)) / 2) and first.accuracy == 0.5
    assert (second.n_bets, second.profit, second.roi) == (0, 0.0, None)
