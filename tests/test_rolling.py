"""The hot-key split of past-only rolling means equals the plain per-key
window, with splitting forced by small parts."""

from __future__ import annotations

import datetime as dt
import math
import random

from touchline.operators.form import lagged_rolling_mean
from touchline.operators.rolling import lagged_rolling_mean_split, time_parts


def _rows(seed: int = 11, n: int = 400):
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        # One user holds most rows, as a skewed key would.
        user = 1 if rng.random() < 0.6 else rng.choice([2, 3, None])
        ts = start + dt.timedelta(hours=rng.randrange(24 * 40))
        value = None if i % 13 == 0 else float(rng.randrange(100))
        rows.append((i, user, None if i % 29 == 0 else ts, value))
    return rows


def _brute(rows, windows):
    out = {}
    ok = sorted([r for r in rows if r[1] is not None and r[2] is not None],
                key=lambda r: (r[1], r[2], r[0]))
    by_user = {}
    for r in ok:
        by_user.setdefault(r[1], []).append(r)
    for seq in by_user.values():
        for j, r in enumerate(seq):
            for w in windows:
                past = [x[3] for x in seq[max(0, j - w):j] if x[3] is not None]
                out[(r[0], w)] = sum(past) / len(past) if past else None
    return out


SCHEMA = "event_id long, user_id long, ts timestamp, value double"


def test_split_equals_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = lagged_rolling_mean_split(df, "user_id", ["ts", "event_id"], ["value"], [3, 10],
                                    part_rows=20, cell_seconds=7200).collect()
    assert len(got) == len(rows)
    want = _brute(rows, [3, 10])
    for r in got:
        for w in (3, 10):
            expect = want.get((r["event_id"], w))
            value = r[f"value_roll{w}"]
            if expect is None:
                assert value is None
            else:
                assert math.isclose(value, expect)


def test_split_equals_plain_window_without_hot_keys(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, SCHEMA)
    cols = ["event_id", "value_roll3", "value_roll10"]
    plain = lagged_rolling_mean(df, "user_id", ["ts", "event_id"], ["value"], [3, 10])
    split = lagged_rolling_mean_split(df, "user_id", ["ts", "event_id"], ["value"], [3, 10])
    assert sorted(map(tuple, plain.select(*cols).collect()), key=str) == \
        sorted(map(tuple, split.select(*cols).collect()), key=str)


def test_parts_of_a_dominant_user_are_small_and_complete(spark):
    rows = _rows(seed=7, n=3000)
    df = spark.createDataFrame(rows, SCHEMA)
    sizes = {}
    largest_cell = 0
    for r in time_parts(df, "user_id", "ts", context=10, part_rows=100, cell_seconds=3600).collect():
        sizes[(r["_key"], r["_own"])] = sizes.get((r["_key"], r["_own"]), 0) + r["_n"]
        largest_cell = max(largest_cell, r["_n"])
    assert max(sizes.values()) <= 100 + largest_cell
    assert sum(n for (user, _), n in sizes.items() if user == 1) == sum(r[1] == 1 and r[2] is not None for r in rows)
    assert len([1 for user, _ in sizes if user == 1]) > 10


def test_many_rows_in_one_moment_stay_exact(spark):
    moment = dt.datetime(2024, 1, 1)
    rows = [(i, 1, moment + dt.timedelta(days=max(0, i - 50)), float(i)) for i in range(70)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = lagged_rolling_mean_split(df, "user_id", ["ts", "event_id"], ["value"], [3, 10], part_rows=5).collect()
    want = _brute(rows, [3, 10])
    assert {(r["event_id"], w): r[f"value_roll{w}"] for r in got for w in (3, 10)} == want
