"""From raw documents to sharded training data.

Texts without a language go, one document stays of each group of near-copies,
documents that hold benchmark items go, sources are mixed to their target
weights, and every document gets its shard.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontamination, language, mixing, sharding, simhash
from touchline.llm.tables import documents, settled, without_ids
from touchline.session import run_folder
from touchline.sources.tables import read_table

LETTER = r"\p{L}"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which the model, learned from those with a ``lang``, finds a
    language; texts that are missing or have no letter go.  If no document has a
    ``lang``, all others stay."""
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(LETTER))
    found = language.language_of(F.col("text"), model).getField("lang_pred")
    return docs.where(found != language.UNDETERMINED)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies."""
    return simhash.without_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, not even with other values."""
    found = decontamination.leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return without_ids(docs, settled(found.select("doc_id").distinct()), "doc_id")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mixed_rows(docs)


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ``shard``, 0 to 23, that each belongs to."""
    return sharding.sharded(docs, [1.0] * sharding.SHARDS)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each result is written to the shared
    folder before the next stage reads it."""
    folder, docs = run_folder(spark, "corpus"), documents(spark, sf_dir)
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
