"""Mixing sources to target weights with hash-threshold histograms.

Every document draws a hash.  A source whose target is below its size takes
the documents whose hash lies under a threshold; one whose target is above
takes all of them once and those under the threshold once more.  The threshold
is found from histograms: sum the words per source and hash bucket, find the
bucket in which the running sum crosses the budget, and look closer at that
bucket alone.  Nothing is sorted, and a larger budget always takes a superset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.tables import column, documents, free_name, settled, word_count
from touchline.operators.joins import broadcast_if_small

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0

# Each histogram splits a bucket into 2**12; three of them tell 2**36 hashes apart.
LEVEL_BITS = 12
LEVELS = 3
HASH_BITS = LEVEL_BITS * LEVELS


def draw(id_col: Column, text: Column) -> Column:
    """The document's hash, 36 bits; the text's length spreads rows that share
    an id or have none."""
    return F.shiftrightunsigned(F.xxhash64(id_col, F.octet_length(text)), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Words to take per source, from ``source`` and ``source_size``.

    Sources in code-point order (NULL last) have the weights in turn.  They
    share ``total_share`` of all words by weight, none taking more than
    ``most_repeats`` times its own size; what one cannot take goes to the
    others by weight.  Filling sources in order of limit per weight finds the
    common level at once: as soon as one stays below its limit, all later ones
    do.  The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    everything = Window.partitionBy()
    filling = Window.orderBy("_ratio", F.col("source").isNull(), "source")
    ranked = (sizes.withColumn("_weight", weight)
              .withColumn("_limit", most_repeats * F.col("source_size"))
              .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
              .withColumn("_budget", total_share * F.sum("source_size").over(everything)))
    before = F.coalesce(F.sum("_limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    remaining = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levelled = (ranked.withColumn("_level", (F.col("_budget") - before) / remaining)
                .withColumn("_level", F.when(F.col("_ratio") > F.col("_level"),
                                             F.struct("_ratio", F.col("_level").alias("level"))))
                .withColumn("_level", F.min("_level").over(everything).getField("level")))
    target = F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit")))
    return levelled.select("source", "source_size", target.alias("target"))


def mixture(sized: DataFrame, **how) -> DataFrame:
    """Per source: ``source_size``, ``target``, ``whole`` (times it is taken in
    full) and ``threshold`` (hashes below it are taken once more).

    ``sized`` has ``source``, ``size`` in words and ``hash`` of each document.
    The taken words miss the target by less than the words of the documents at
    the threshold, one document unless several share all 36 bits.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    edge = (source_targets(sizes, **how).withColumn("whole", whole.cast("int"))
            .withColumn("_left", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("_bucket", F.lit(0).cast("long")))
    kept = ["source", "source_size", "target", "whole"]
    for level in range(1, LEVELS + 1):
        shift = HASH_BITS - level * LEVEL_BITS
        edge = broadcast_if_small(edge.select(F.col("source").alias("_source"), *kept[1:], "_left", "_bucket"))
        inside = sized.join(edge, F.col("source").eqNullSafe(F.col("_source"))
                            & (F.shiftrightunsigned("hash", shift + LEVEL_BITS) == F.col("_bucket")))
        histogram = (inside.withColumn("_bucket", F.shiftrightunsigned("hash", shift))
                     .groupBy(*kept, "_left", "_bucket").agg(F.sum("size").alias("_words")))
        running = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
        # The first bucket whose running sum reaches what is left; the last one if none does.
        edge = (histogram.withColumn("_sum", F.sum("_words").over(running))
                .groupBy(*kept, "_left")
                .agg(F.min(F.when(F.col("_sum") >= F.col("_left"), F.struct("_bucket", "_sum", "_words"))).alias("_hit"),
                     F.max(F.struct("_bucket", "_sum", "_words")).alias("_last"))
                .withColumn("_hit", F.coalesce("_hit", "_last"))
                .select(*kept, F.col("_hit._bucket").alias("_bucket"), F.col("_hit._words").alias("_words"),
                        (F.col("_left") - F.col("_hit._sum") + F.col("_hit._words")).alias("_left")))
    # What lies exactly at the edge is taken if that comes nearer to the target.
    nearer = (2 * F.col("_left") > F.col("_words")).cast("long")
    return settled(edge.select(*kept, (F.col("_bucket") + nearer).alias("threshold")))


def copies(hashed: Column) -> Column:
    """How often the mix takes a document, beside its source's mixture row."""
    return F.col("whole") + (hashed < F.col("threshold")).cast("int")


def sized_documents(rows: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    text = column(text_col)
    return rows.select(column(id_col).alias("_id"), column(source_col).alias("source"),
                       word_count(text).alias("size"), draw(column(id_col), text).alias("hash"))


def mix_sizes(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              source_col: str = "source", **how) -> DataFrame:
    """Per row: id, ``size`` in words, its source's ``source_size`` and
    ``target``, and ``taken``, the words the mix takes from it, repeats counted.

    NULL is a source of its own, missing texts have size 0, and equal rows are
    treated alike.  Other columns are ignored; an empty table gives an empty
    result.
    """
    sized = settled(sized_documents(rows, id_col, text_col, source_col))
    plan = broadcast_if_small(mixture(sized, **how).withColumnRenamed("source", "_source"))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .select(F.col("_id").alias(id_col), "size", "source_size", "target",
                    (F.col("size") * copies(F.col("hash"))).cast("long").alias("taken")))


def mixed_rows(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source", **how) -> DataFrame:
    """The mix itself: every row as often as the mix takes it, columns as given.

    Only the rows' sizes are read to plan the mix; the texts are never shuffled.
    """
    sized = settled(sized_documents(rows, id_col, text_col, source_col).select("source", "size", "hash"))
    name, repeat = free_name(rows, "_plan"), free_name(rows, "_repeat")
    plan = broadcast_if_small(mixture(sized, **how).select(F.struct("source", "whole", "threshold").alias(name)))
    hashed = draw(column(id_col), column(text_col))
    times = F.col(f"{name}.whole") + (hashed < F.col(f"{name}.threshold")).cast("int")
    repeated = F.explode(F.sequence(F.lit(1), times))
    return (rows.join(plan, column(source_col).eqNullSafe(F.col(f"{name}.source")))
            .where(times > 0).select(*[column(c) for c in rows.columns], repeated.alias(repeat))
            .drop(repeat))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document when the sources are mixed 5 : 2 : 1 to
    one and a half times the corpus."""
    return mix_sizes(documents(spark, tables_dir))
