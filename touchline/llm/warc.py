"""Reading and writing web archives (WARC 1.1) as a Spark data source.

Every file is a sequence of records: headers, then a block with the payload.
The reader deals out files to tasks by size, reads a record's headers first and
tests them against the query's filters on record type and other headers.  A
payload is read only if its record is wanted and the schema has a column for
it; all others are skipped by their length.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from touchline.llm.tables import column, settled
from touchline.operators.joins import broadcast_if_small
from touchline.session import run_folder
from touchline.sources.tables import read_table

SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:record:"
LEAST_SHARED_BYTES = 100

PARTITION_BYTES = 128 << 20
FILE_BYTES = 1 << 30
BATCH_BYTES, BATCH_ROWS = 16 << 20, 10_000


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if re.match(r"[a-z][a-z0-9+.-]*://", path):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), re.sub(r"^file:", "", path)


def uri_text(value: str) -> str:
    """``value`` fit for a header line: control characters and spaces escaped."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), value)


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, partition_bytes: int) -> None:
        self.path, self.names, self.arrow = path, schema.names, None
        self.partition_bytes = partition_bytes
        self.wanted: list[tuple[str, tuple, bool]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality, membership and prefix tests on header columns."""
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name in HEADERS and isinstance(f, (EqualTo, In, StringStartsWith)):
                self.wanted.append((name, tuple(f.value) if isinstance(f, In) else (f.value,),
                                    isinstance(f, StringStartsWith)))
            else:
                yield f

    def partitions(self) -> Sequence[Files]:
        """Files of about ``partition_bytes`` together; hidden ones are left out."""
        store, root = file_system(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True)) if (
            store.get_file_info(root).type == fs.FileType.Directory) else [store.get_file_info(root)]
        groups, size = [[]], 0
        for info in sorted((i for i in found if i.is_file and i.base_name[0] not in "._"), key=lambda i: i.path):
            if groups[-1] and size + info.size > self.partition_bytes:
                groups, size = [*groups, []], 0
            groups[-1].append(info.path)
            size += info.size
        return [Files(g) for g in groups]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(self.path)
        kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in self.names])
        rows, held = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                stream = io.BufferedReader(raw, 1 << 20)
                with gzip.open(stream) if path.endswith(".gz") else stream as stream:
                    for record in records(stream, "payload" in self.names, self.accepts):
                        rows.append(record)
                        held += len(record.get("payload") or b"") + 200
                        if held > BATCH_BYTES or len(rows) == BATCH_ROWS:
                            yield self.batch(rows, schema)
                            rows, held = [], 0
        if rows:
            yield self.batch(rows, schema)

    def accepts(self, record: dict) -> bool:
        """Whether the headers pass every filter; a missing header passes none."""
        return all(record[name] is not None and (
            record[name].startswith(values) if prefix else record[name] in values)
            for name, values, prefix in self.wanted)

    @staticmethod
    def batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({n: [r.get(n) for r in rows] for n in schema.names}, schema)


def header_lines(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Headers by lower-case name up to the empty line, and the bytes they took."""
    found, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found, size


def plain_id(value: str | None) -> str | None:
    value = (value or "").strip("<>")
    return (unquote(value[len(ID_PREFIX):]) if value.startswith(ID_PREFIX) else value) or None


def records(stream: io.BufferedIOBase, with_payload: bool, accepts=lambda record: True) -> Iterator[dict]:
    """The records of one archive that ``accepts`` lets through by their headers."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
        headers, _ = header_lines(stream)
        length = int(headers["content-length"])
        record = {name: headers.get(key) for name, key in HEADERS.items()}
        record |= {name: plain_id(record[name]) for name in ("record_id", "refers_to")}
        record["payload_digest"] = (record["payload_digest"] or "").rpartition(":")[2] or None
        if not accepts(record):
            stream.seek(length, io.SEEK_CUR)
            continue
        record["payload_bytes"] = length
        if headers.get("content-type", "").startswith("application/http"):
            http, taken = header_lines(stream)
            length -= taken
            # A revisit has only the headers, which tell the length of what it repeats.
            record["payload_bytes"] = int(http["content-length"]) if "content-length" in http else length
        if with_payload and record["record_type"] != "revisit":
            record["payload"] = stream.read(length)
        else:
            stream.seek(length, io.SEEK_CUR)
        yield record


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes hidden files; only those of successful tasks get their final names."""

    def __init__(self, path: str, zipped: bool) -> None:
        self.path, self.ending, self.date = path, ".warc.gz" if zipped else ".warc", datetime.now(timezone.utc)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = file_system(self.path)
        names, out, written = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or written > FILE_BYTES:
                    if out:
                        out.close()
                    names.append(f"part-{uuid.uuid4().hex}{self.ending}")
                    out, written = store.open_output_stream(f"{root}/.{names[-1]}", compression=None), 0
                data = self.record(row)
                data = gzip.compress(data, 6) if self.ending.endswith("gz") else data
                out.write(data)
                written += len(data)
        if out:
            out.close()
        return Written(names)

    def record(self, row: dict) -> bytes:
        payload, revisit = row["payload"] or b"", row["record_type"] == "revisit"
        http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
                f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
        body = http if revisit else http + payload
        lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}",
                 f"WARC-Record-ID: <{ID_PREFIX}{quote(row['record_id'] or '')}>",
                 f"WARC-Date: {self.date:%Y-%m-%dT%H:%M:%SZ}", f"WARC-Payload-Digest: sha256:{row['payload_digest']}"]
        if row["target_uri"]:
            lines.append(f"WARC-Target-URI: {uri_text(row['target_uri'])}")
        if revisit:
            lines += [f"WARC-Refers-To: <{ID_PREFIX}{quote(row['refers_to'])}>", f"WARC-Profile: {SAME_PAYLOAD}"]
        lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}", "", ""]
        return "\r\n".join(lines).encode("utf-8", "surrogatepass") + body + b"\r\n\r\n"

    def commit(self, messages: list[Written | None]) -> None:
        store, root = file_system(self.path)
        for name in (n for m in messages if m for n in m.names):
            store.move(f"{root}/.{name}", f"{root}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        store, root = file_system(self.path)
        for name in (n for m in messages if m for n in m.names):
            store.delete_file(f"{root}/.{name}")


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``, after ``register``.

    Options: ``partition_bytes`` of the reader, ``compression`` (``gzip`` or
    ``none``) of the writer.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, int(self.options.get("partition_bytes", PARTITION_BYTES)))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to, never replaced")
        store, root = file_system(self.options["path"])
        store.create_dir(root, recursive=True)
        return WarcWriter(self.options["path"], self.options.get("compression") == "gzip")


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_records(rows: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    payload_col: str = "html") -> DataFrame:
    """The record that each row becomes, in the columns of the format.

    Of rows with equal payloads of at least 100 bytes the one with the smallest
    id becomes a response, as do other rows with that id; the rest revisit it
    and carry no payload.  Rows without an id are always responses.  Missing
    payloads count as empty.  Other columns are ignored, whatever their names.
    """
    payload = F.encode(F.coalesce(column(payload_col), F.lit("")), "UTF-8")
    own = rows.select(column(id_col).alias("_id"), column(url_col).alias("target_uri"), payload.alias("payload"))
    own = own.select("*", F.sha2("payload", 256).alias("payload_digest"),
                     F.octet_length("payload").cast("long").alias("payload_bytes"))
    firsts = settled(own.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES)
                     .groupBy(F.col("payload_digest").alias("_digest"))
                     .agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
                     .where("_n > 1").select("_digest", "_first"))
    revisits = F.col("_first") != F.col("_id")
    return (own.join(broadcast_if_small(firsts), F.col("payload_digest") == F.col("_digest"), "left")
            .select(F.when(revisits, "revisit").otherwise("response").alias("record_type"),
                    F.col("_id").cast("string").alias("record_id"), "target_uri",
                    F.when(revisits, F.col("_first").cast("string")).alias("refers_to"),
                    "payload_digest", "payload_bytes", F.when(revisits.isNull() | ~revisits, F.col("payload")).alias("payload")))


def read_back(archive: DataFrame) -> DataFrame:
    """Archived records with the size and digest of the payload bytes as they
    were read, whatever their headers claim.  Revisits have no payload of their
    own and keep what their headers tell of the one they repeat."""
    return archive.select(
        "record_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every web page to an archive and report each page's record as read back."""
    register(spark)
    folder = run_folder(spark, "archive")
    archive_records(read_table(spark, tables_dir, "pages")).write.format("warc").mode("append").save(folder)
    return read_back(spark.read.format("warc").load(folder)).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
