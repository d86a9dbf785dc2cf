"""Ingest, upsert and streaming jobs reach the same current tables as a
one-shot latest-per-key reduction of the same deliveries."""

from __future__ import annotations

from pyspark.sql import functions as F

from touchline.operators.feed import utc_date
from touchline.plans import ingest
from touchline.sources.keyed import LatestByKeyTable
from touchline.sources.tables import RESULTS, current_results, read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_upsert_equals_latest_per_key(spark, odd_tables):
    raw = read_table(spark, odd_tables, RESULTS)
    want = current_results(raw).select(*raw.columns)
    got = ingest.results_upsert(spark, odd_tables)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_merging_days_one_by_one_equals_one_merge(spark, odd_tables, tmp_path):
    raw, day = read_table(spark, odd_tables, RESULTS), utc_date("ingested_at")
    days = sorted(r[0] for r in raw.select(day).where(day.isNotNull()).distinct().collect())[-4:]
    daily, whole = (LatestByKeyTable(str(tmp_path / name)) for name in ("daily", "whole"))
    for d in days:
        daily.merge(raw.where(day == F.lit(d)))
    whole.merge(raw.where(day >= F.lit(days[0])))
    got, want = (table.read(spark).select(*raw.columns) for table in (daily, whole))
    assert len(days) == 4 and got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_results_ingest_keeps_one_row_per_match(spark, odd_tables):
    got = ingest.results_ingest(spark, odd_tables)
    raw = read_table(spark, odd_tables, RESULTS)
    assert got.count() == raw.select("match_id").distinct().count()
    assert got.groupBy("match_id").count().where(F.col("count") > 1).count() == 0


def test_keyed_table_merges(spark, tmp_path):
    """Made-up deliveries: two loads of one day, a repeated one, and an older version that comes late."""
    table = LatestByKeyTable(str(tmp_path / "t"), version_col="v", buckets=4)

    def merge(*rows):
        table.merge(spark.createDataFrame(list(rows), "match_id long, v int, x string"))
        return _rows(table.read(spark))

    assert merge((1, 1, "a"), (2, 1, "b"), (2, 1, "b")) == [(1, 1, "a"), (2, 1, "b")]
    assert merge((3, 1, "c")) == [(1, 1, "a"), (2, 1, "b"), (3, 1, "c")]
    assert merge((1, 3, "d")) == merge((1, 3, "d")) == merge((1, 2, "e")) == [(1, 3, "d"), (2, 1, "b"), (3, 1, "c")]
