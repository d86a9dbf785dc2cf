"""Operators checked against brute-force pandas versions on built rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest

from touchline.operators.feed import closing_prices, opening_prices, price_updates
from touchline.operators.form import lagged_rolling_mean
from touchline.operators.positions import order_position
from touchline.operators.splits import calibration_folds, expanding_folds
from touchline.sources.tables import latest_per_key


def _events(seed: int = 7, n: int = 300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        user = rng.choice(["a", "b", "c", None]) if i % 17 else "a"
        day = dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(60))
        value = None if i % 11 == 0 else float(rng.randrange(10))
        rows.append((i, user, day if i % 23 else None, value))
    return rows


def _brute_rolling(rows, windows):
    df = pd.DataFrame(rows, columns=["id", "user", "day", "v"])
    out = {}
    ok = df[df["user"].notna() & df["day"].notna()].sort_values(["user", "day", "id"])
    for _, g in ok.groupby("user"):
        values = list(g["v"])
        for j, rid in enumerate(g["id"]):
            out[rid] = {}
            for w in windows:
                past = [x for x in values[max(0, j - w):j] if x is not None and not math.isnan(x)]
                out[rid][w] = sum(past) / len(past) if past else None
    return out


def test_lagged_rolling_mean_matches_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "id long, user string, day date, v double")
    got = lagged_rolling_mean(df, "user", ["day", "id"], ["v"], [3, 10]).collect()
    want = _brute_rolling(rows, [3, 10])
    for r in got:
        for w in (3, 10):
            expect = want.get(r["id"], {}).get(w)
            value = r[f"v_roll{w}"]
            if expect is None:
                assert value is None
            else:
                assert math.isclose(value, expect)


def test_order_position_is_dense_and_time_ordered(spark):
    rng = random.Random(3)
    rows = [(f"m{i:04d}", dt.date(2021, 1, 1) + dt.timedelta(days=rng.randrange(20)))
            for i in range(200)]
    df = spark.createDataFrame(rows, "match_id string, Date date").repartition(7)
    got = {r["match_id"]: r["pos"] for r in order_position(df).collect()}
    want = {mid: i for i, (mid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == want


def test_expanding_folds_cut_the_tail_in_equal_blocks(spark):
    rows = [(f"m{i:03d}", dt.date(2021, 1, 1) + dt.timedelta(days=i)) for i in range(62)]
    df = spark.createDataFrame(rows, "match_id string, Date date")
    folds = {r["pos"]: r["test_fold"] for r in expanding_folds(df, k=5).collect()}
    t = 62 // 6
    start = 62 - 5 * t
    for pos, fold in folds.items():
        assert fold == (-1 if pos < start else (pos - start) // t)


def test_calibration_folds_are_stratified_blocks(spark):
    rows = [(f"m{i:03d}", dt.date(2021, 1, 1) + dt.timedelta(days=i), i % 3 if i % 5 else 0)
            for i in range(90)]
    df = spark.createDataFrame(rows, "match_id string, Date date, label int")
    got = {r["match_id"]: r["cal_fold"] for r in calibration_folds(df).collect()}
    by_label = {}
    for mid, _, label in rows:
        by_label.setdefault(label, []).append(mid)
    for mids in by_label.values():
        for r, mid in enumerate(mids):
            assert got[mid] == (3 * r) // len(mids)


def test_latest_per_key_keeps_newest_delivery(spark):
    rows = [("m1", 1, "old"), ("m1", 3, "new"), ("m1", 3, "new"), ("m2", 2, "only"),
            ("m3", 1, None)]
    df = spark.createDataFrame(rows, "match_id string, ingested_at int, v string")
    got = {r["match_id"]: r["v"] for r in latest_per_key(df, "match_id", "ingested_at").collect()}
    assert got == {"m1": "new", "m2": "only", "m3": None}


def _quote(qid, match, book, sel, price, minute):
    return (qid, match, book, sel, price, dt.datetime(2021, 5, 1, 12, minute))


QUOTE_SCHEMA = "quote_id long, match_id string, book_id int, selection string, " \
               "price double, quoted_at timestamp"


def test_opening_and_closing_prices(spark):
    rows = [_quote(1, "m1", 1, "H", 2.0, 0), _quote(2, "m1", 1, "D", 3.0, 0),
            _quote(3, "m1", 1, "A", 4.0, 0), _quote(4, "m1", 1, "H", 1.9, 5),
            _quote(5, "m1", 1, "H", 1.8, 5), _quote(6, "m1", 1, "A", None, 9),
            _quote(7, "m1", 2, "D", 3.3, 1)]
    df = spark.createDataFrame(rows, QUOTE_SCHEMA)
    opened = {(r["match_id"], r["book_id"]): r for r in opening_prices(df).collect()}
    closed = {(r["match_id"], r["book_id"]): r for r in closing_prices(df).collect()}
    assert (opened[("m1", 1)]["open_H"], opened[("m1", 1)]["open_A"]) == (2.0, 4.0)
    assert (closed[("m1", 1)]["close_H"], closed[("m1", 1)]["close_D"]) == (1.8, 3.0)
    assert closed[("m1", 1)]["close_A"] is None
    assert opened[("m1", 2)]["open_H"] is None and opened[("m1", 2)]["open_D"] == 3.3


def test_price_updates_one_row_per_update(spark):
    rows = [_quote(1, "m1", 1, "H", 2.0, 0), _quote(2, "m1", 1, "H", 2.1, 0),
            _quote(3, "m1", 1, "D", 3.0, 0), _quote(4, "m1", 1, "A", 4.0, 3)]
    got = price_updates(spark.createDataFrame(rows, QUOTE_SCHEMA)).orderBy("quoted_at").collect()
    assert [(r["price_H"], r["price_D"], r["price_A"]) for r in got] == \
        [(2.1, 3.0, None), (None, None, 4.0)]
