"""Sharding by weighted rendezvous hashing.

Every record draws a score for each shard from a hash of its key and the shard
number, and goes to the shard with the highest.  Scores of existing shards do
not depend on how many there are, so a new shard only takes over the records
for which it draws the highest score, and no record moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.tables import column, documents

SHARDS = 24
# Rows of one shard are numbered in this many independent parts.
SLOT_PARTS = 512
FRACTION_BITS = 53


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Shard number from 0 for ``key``, in proportion to ``weights``.

    The score of shard s is -weight / ln(u) for a hash u in (0, 1) of key and
    s.  A shard of weight 0 gets nothing.  A NULL key counts as one more value.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative and one must be above 0")
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 64 - FRACTION_BITS)
            share = (bits.cast("double") + 0.5) / float(2 ** FRACTION_BITS)
            scores.append(F.struct((-weight / F.log(share)).alias("score"), F.lit(-shard).alias("shard")))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return (-best.getField("shard")).cast("int")


def record_key(id_col: Column, text: Column) -> Column:
    """The id as text; rows without one are placed by their text's checksum."""
    return F.coalesce(id_col.cast("string"), F.concat(F.lit("text "), text_checksum(text).cast("string")))


def text_checksum(text: Column) -> Column:
    return F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def sharded(rows: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text",
            shard_col: str = "shard") -> DataFrame:
    """``rows`` with the shard of each in ``shard_col``; a column of that name is replaced.

    Every row is placed on its own, so nothing moves, and rows that repeat an
    id share its shard.
    """
    return rows.withColumn(shard_col, shard_of(record_key(column(id_col), column(text_col)), weights))


def shard_slots(rows: DataFrame, weights: Sequence[float], id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Per row: id, ``size`` (UTF-8 bytes and 8 more), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, ... within its shard) and ``grown_shard``, the
    shard it would have with one more of average weight.

    Rows that repeat an id share its shard and get slots of their own.  Missing
    texts count as empty.  Other columns are ignored; an empty table gives an
    empty result.

    Slots need no sort of a whole shard: its rows are cut into parts by a hash,
    numbered within each part, and moved up by the sizes of the parts before.
    """
    text = column(text_col)
    key = record_key(column(id_col), text)
    grown = [*weights, sum(weights) / len(weights)]
    placed = (rows.select(column(id_col).alias("_id"), key.alias("_key"),
                          (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
                          text_checksum(text).alias("text_crc32"))
              .select("_id", "size", "text_crc32", shard_of(F.col("_key"), weights).alias("shard"),
                      shard_of(F.col("_key"), grown).alias("grown_shard"),
                      F.pmod(F.xxhash64("_key", "text_crc32", "size"), F.lit(SLOT_PARTS)).alias("_part")))

    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
              .select("shard", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    within = Window.partitionBy("shard", "_part").orderBy("_id", "text_crc32", "size")
    # One row per shard and part, whatever the number of records.
    return (placed.withColumn("_row", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), ["shard", "_part"])
            .select(F.col("_id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("_start") + F.col("_row")).cast("long").alias("slot"), "grown_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place among 24 equal shards, decided by its id alone."""
    return (shard_slots(documents(spark, tables_dir), [1.0] * SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))
