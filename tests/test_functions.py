"""Column expressions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from touchline.functions.dates import kickoff_timestamp, parse_day_first_date, season_label
from touchline.functions.odds import clean_price, expected_value, implied_probabilities, overround
from touchline.functions.outcomes import (label_indicator, predicted_class, result_label,
                                          result_strength)
from touchline.functions.ratios import safe_ratio
from touchline.functions.text import strip_outer_whitespace


def test_parse_day_first_date_accepts_every_format(spark):
    rows = [("03/08/2019",), ("3/8/2019",), ("03/08/19",), ("07/08/99",), ("2019-08-03",),
            (" 03/08/2019 ",), ("31/02/2019",), ("not a date",), ("",), (None,)]
    df = spark.createDataFrame(rows, "d string")
    got = [r[0] for r in df.select(parse_day_first_date("d")).collect()]
    aug3 = dt.date(2019, 8, 3)
    assert got == [aug3, aug3, aug3, dt.date(1999, 8, 7), aug3, aug3, None, None, None, None]


def test_season_label_starts_in_july(spark):
    rows = [(dt.date(2019, 8, 3),), (dt.date(2020, 6, 30),), (dt.date(2020, 7, 1),),
            (dt.date(1999, 8, 7),), (None,)]
    df = spark.createDataFrame(rows, "d date")
    got = [r[0] for r in df.select(season_label("d")).collect()]
    assert got == ["2019/20", "2019/20", "2020/21", "1999/00", None]


def test_kickoff_timestamp_ignores_bad_times(spark):
    rows = [(dt.date(2020, 1, 2), "15:00"), (dt.date(2020, 1, 2), "25:00"),
            (dt.date(2020, 1, 2), None), (None, "15:00")]
    df = spark.createDataFrame(rows, "d date, t string")
    got = [r[0] for r in df.select(kickoff_timestamp("d", "t").cast("long")).collect()]
    assert got[0] == int(dt.datetime(2020, 1, 2, 15, tzinfo=dt.timezone.utc).timestamp())
    assert got[1:] == [None, None, None]


def test_strip_outer_whitespace_keeps_inner_text(spark):
    rows = [("  Man United ",), ("\tSt. Étienne\n",), ("Real  Madrid",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(strip_outer_whitespace("t")).collect()]
    assert got == ["Man United", "St. Étienne", "Real  Madrid", None]


def test_result_encodings(spark):
    df = spark.createDataFrame([("H",), ("D",), ("A",), ("h",), (None,)], "r string")
    got = df.select(result_label("r"), result_strength("r")).collect()
    assert [tuple(r) for r in got] == [(0, 2), (1, 1), (2, 0), (None, None), (None, None)]


def test_label_indicators_cover_every_class(spark):
    df = spark.createDataFrame([(0,), (2,), (None,)], "y int")
    got = df.select(*[label_indicator("y", k) for k in range(3)]).collect()
    assert [tuple(r) for r in got] == [(1, 0, 0), (0, 0, 1), (None, None, None)]


def test_predicted_class_first_wins_ties(spark):
    rows = [(0.4, 0.4, 0.2), (0.2, 0.3, 0.5), (0.3, 0.5, 0.2), (None, 0.5, 0.5)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = [r[0] for r in df.select(predicted_class(["a", "b", "c"])).collect()]
    assert got == [0, 2, 1, None]


def test_safe_ratio_missing_without_denominator(spark):
    df = spark.createDataFrame([(3, 6), (0, 0), (None, 4), (2, None)], "n int, d int")
    got = [r[0] for r in df.select(safe_ratio("n", "d")).collect()]
    assert got == [0.5, None, None, None]


def test_implied_probabilities_remove_the_margin(spark):
    rows = [(2.0, 3.5, 4.0), (0.0, 3.0, 1.5), (None, None, None)]
    df = spark.createDataFrame(rows, "h double, d double, a double")
    out = df.select(*implied_probabilities(["h", "d", "a"]), overround(["h", "d", "a"]),
                    clean_price("h")).collect()
    inv = [1 / 2.0, 1 / 3.5, 1 / 4.0]
    first = out[0]
    for got, want in zip(first[:3], [x / sum(inv) for x in inv]):
        assert math.isclose(got, want)
    assert math.isclose(first[3], sum(inv) - 1)
    second = out[1]
    assert second[0] is None and second[3] is None and second[4] is None
    assert math.isclose(second[1] + second[2], 1.0)
    assert tuple(out[2][:4]) == (None, None, None, None)


def test_expected_value_on_raw_price(spark):
    df = spark.createDataFrame([(0.5, 2.5), (0.5, 0.0), (None, 2.0)], "p double, o double")
    got = [r[0] for r in df.select(expected_value("p", "o")).collect()]
    assert math.isclose(got[0], 0.25) and got[1] == -1.0 and got[2] is None
