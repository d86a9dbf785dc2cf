"""Arbitrage windows of one made-up match."""

from __future__ import annotations

import datetime as dt

import pytest

from touchline.operators import feed
from touchline.operators.arbitrage import arbitrage_windows


def at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 5, 4, 12, minute)


def test_windows_open_close_and_end_at_kickoff(spark):
    quotes = [
        (1, 10, "H", 3.2, at(0)), (2, 10, "D", 3.2, at(0)), (3, 10, "A", 2.5, at(0)),
        (4, 20, "A", 4.0, at(5)),        # another book's price opens a window
        (5, 20, "A", 5.0, at(7)),        # and makes it better
        (5, 20, "A", 5.0, at(7)),        # re-sent
        (6, 20, "A", None, at(10)),      # withdrawn: the window closes
        (7, 20, "A", 2.0, at(20)), (8, 20, "A", 4.0, at(20)),  # the later id of one moment counts
        (9, 10, "H", 1.5, at(40)),       # after kick-off
    ]
    rows = spark.createDataFrame([(1, *q) for q in quotes],
                                 "match_id long, quote_id long, book_id long, selection string, price double, quoted_at timestamp")
    kickoffs = spark.createDataFrame([(1, at(30))], "match_id long, kickoff timestamp")
    got = arbitrage_windows(rows, kickoffs).orderBy("start_at").collect()
    assert [(r.start_at, r.end_at) for r in got] == [(at(5), at(10)), (at(20), at(30))]
    assert [r.best_return for r in got] == pytest.approx([1 / (2 / 3.2 + 1 / 5) - 1, 1 / (2 / 3.2 + 1 / 4) - 1])
    assert arbitrage_windows(rows.limit(0), kickoffs).count() == 0


def test_more_quotes_are_dealt_out_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(feed, "QUOTES_PER_TASK", 10)
    quotes = spark.range(300).selectExpr("id % 60 AS match_id", "id AS quote_id", "id % 5 AS book_id", "'H' AS selection",
                                         "2.0D AS price", "timestamp_seconds(id) AS quoted_at")
    kickoffs = spark.range(60).selectExpr("id AS match_id", "timestamp_seconds(1000) AS kickoff")
    before = feed.pre_kickoff(quotes, kickoffs)
    assert before.count() == 300 and before.rdd.getNumPartitions() == 30
    assert arbitrage_windows(quotes, kickoffs).rdd.getNumPartitions() == 30
