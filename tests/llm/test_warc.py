"""Round trips through web archives, and what the reader leaves unread."""

import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from touchline.llm import warc

PAGES = "page_id long, url string, html string, record_type string, payload string"
LONG = "<p>é" + "x" * 120 + "\r\n\r\nWARC/1.1\r\n</p>"
# Made-up pages: copies, a repeated id, missing values, and a payload that looks like a record.
ROWS = [(3, "http://a/ b\n", LONG, "x", None), (1, "http://b", LONG, "x", None), (1, None, LONG, "x", None),
        (4, "http://c", "short", "x", None), (5, "http://d", "short", "x", None), (6, None, None, "x", None),
        (7, "", "", "x", None), (None, "http://e", LONG, "x", None)]


@pytest.fixture(params=["none", "gzip"])
def archive(spark, tmp_path, request):
    warc.register(spark)
    records = warc.archive_records(spark.createDataFrame(ROWS, PAGES).repartition(3))
    records.write.format("warc").option("compression", request.param).mode("append").save(str(tmp_path))
    return str(tmp_path)


def test_round_trip(spark, archive):
    rows = spark.read.format("warc").load(archive).collect()
    expected = []
    for page, url, html, *_ in ROWS:
        data = (html or "").encode()
        revisit = page == 3
        expected.append(("revisit" if revisit else "response", str(page) if page else None,
                         url.replace(" ", "%20").replace("\n", "%0A") or None if url else None,
                         "1" if revisit else None, hashlib.sha256(data).hexdigest(), len(data),
                         None if revisit else data))
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r[:-1]) + (r[-1] if r[-1] is None else bytes(r[-1]),) for r in rows), key=key) == sorted(expected, key=key)


def test_damaged_payloads_are_noticed(spark, tmp_path):
    """One letter of a made-up page changes on disk; its header still tells the old digest."""
    warc.register(spark)
    records = warc.archive_records(spark.createDataFrame([(1, "u", LONG, None, None), (2, "v", "clean", None, None)], PAGES))
    records.coalesce(1).write.format("warc").mode("append").save(str(tmp_path))
    for file in tmp_path.glob("*.warc"):
        file.write_bytes(file.read_bytes().replace(b"xx\r\n", b"xy\r\n"))
    archive = spark.read.format("warc").load(str(tmp_path))
    told = {r.record_id: r.payload_digest for r in archive.collect()}
    found = {r.record_id: r.payload_digest for r in warc.read_back(archive).collect()}
    assert told["2"] == found["2"] and told["1"] != found["1"]
    assert found["1"] == hashlib.sha256(LONG.replace("xx\r\n", "xy\r\n").encode()).hexdigest()


def test_filters_reach_the_reader(spark, archive):
    df = spark.read.format("warc").load(archive)
    wanted = df.where((F.col("record_type") == "response") & F.col("target_uri").startswith("http://c"))
    assert [r.record_id for r in wanted.collect()] == ["4"]
    assert df.where(F.col("record_id").isin("4", "5") & (F.col("payload_bytes") == 5)).count() == 2
    assert df.where(F.col("record_type") == "request").count() == 0


class NoPayload(io.BytesIO):
    """Fails when a payload is read."""

    def read(self, n=-1):
        raise AssertionError("payload read")


def test_unwanted_payloads_are_not_read():
    row = {"record_type": "response", "record_id": "1", "target_uri": None, "refers_to": None, "payload_digest": "0",
           "payload_bytes": 4, "payload": b"text"}
    data = warc.WarcWriter("/unused", False).record(row)
    assert [r["payload_bytes"] for r in warc.records(NoPayload(data * 2), False)] == [4, 4]
    assert list(warc.records(NoPayload(data), True, lambda record: False)) == []
    assert [r["payload"] for r in warc.records(gzip.open(io.BytesIO(gzip.compress(data) * 2)), True)] == [b"text"] * 2


def test_unfinished_files_are_not_read(spark, archive, tmp_path):
    (tmp_path / ".part-lost.warc").write_bytes(b"half a record")
    assert spark.read.format("warc").schema("record_id string").load(archive).count() == len(ROWS)


def test_empty_table(spark, tmp_path):
    warc.register(spark)
    records = warc.archive_records(spark.createDataFrame([], PAGES))
    records.write.format("warc").mode("append").save(str(tmp_path))
    assert spark.read.format("warc").load(str(tmp_path)).collect() == []
