"""Exact duplicates by progressive refinement.

Copies must agree in length, then in a hash of their first characters, then in
a hash of the whole text.  The first two are cheap to group on and settle most
rows; only rows that still share both with another row take part in the
comparison of full hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import WHITE_SPACE, column, documents, settled
from touchline.operators.joins import broadcast_if_small

PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; missing is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hash_all: bool = False) -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.

    Of rows with equal normalised texts the smallest id stays.  Missing and
    empty texts are equal to each other.  Rows sharing one id share its
    decision; a row without an id stays only if no equal row has one.  Other
    input columns are ignored, whatever their names; an empty table gives an
    empty result.

    ``text_sha256`` is NULL for rows that no other row can equal, whose texts
    are then not hashed.  ``hash_all`` fills it for those as well.
    """
    text = normalised(column(text_col))
    sized = rows.select(column(id_col).alias("_id"), text.alias("_text"))
    sized = sized.select("_id", "_text", F.length("_text").alias("_chars"),
                         F.xxhash64(F.substring("_text", 1, PREFIX_CHARS)).alias("_prefix"))

    # Grouping on the pair is grouping by length and then by prefix, in one shuffle.
    shared = (sized.groupBy("_chars", "_prefix").agg(F.count("*").alias("_n"))
              .where("_n > 1").select("_chars", "_prefix", F.lit(True).alias("_shared")))
    shared = broadcast_if_small(settled(shared))
    digest = F.sha2("_text", 256)
    hashed = settled(sized.join(shared, ["_chars", "_prefix"], "left")
                     .select("_id", F.coalesce("_shared", F.lit(False)).alias("_shared"),
                             (digest if hash_all else F.when(F.col("_shared"), digest)).alias("text_sha256")))

    groups = (hashed.where("_shared").groupBy(F.col("text_sha256").alias("_digest"))
              .agg(F.min("_id").alias("_keep"), F.count("*").alias("_size"))
              .where("_size > 1"))
    groups = broadcast_if_small(settled(groups))
    keep = F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_keep"))
    return (hashed.join(groups, F.col("text_sha256") == F.col("_digest"), "left")
            .select(F.col("_id").alias(id_col), keep.alias("keep_id"),
                    F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("_id").eqNullSafe(keep).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of it that stays and the digest of its text."""
    return exact_duplicates(documents(spark, tables_dir), hash_all=True)
