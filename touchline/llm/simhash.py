"""Near-duplicates by SimHash fingerprints and pigeonring filtering.

Two 64-bit fingerprints that differ in at most 3 bits are cut into 8 segments
on a ring.  The pigeonring principle says that from some segment on, every
chain of l segments differs in at most l * 3 / 8 bits: none in the first two
and one at most in the first five.  So four of those five segments agree, and
fingerprints need only meet those with the same 32 bits in them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.tables import column, documents, free_name, settled, without_ids
from touchline.operators.joins import broadcast_if_small

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
CHAIN = 5
# Fingerprints that one comparison holds at a time; larger groups meet block by block.
BLOCK = 32_768
HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Majority of each bit over the hashes of the text's word shingles."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined, width = b" ".join(found), min(words, len(found))
    ends = list(accumulate(len(w) + 1 for w in found))
    spans = zip([0, *ends], ends[width - 1:])
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in spans), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of(text)


def budgets(most_bits: int) -> list[int]:
    """Bits in which the first 1, 2, ... segments of a chain may differ."""
    return [length * most_bits // SEGMENTS for length in range(1, SEGMENTS + 1)]


def segment_keys(value: Column, most_bits: int) -> Column:
    """The segments that agree in some chain, as structs of ``start``, the
    ``omitted`` segments and the ``bits`` of the others.  Two fingerprints
    within ``most_bits`` share at least one."""
    allowed = budgets(most_bits)
    equal = sum(b == 0 for b in allowed[:CHAIN])
    omitted = list(combinations(range(equal, CHAIN), allowed[CHAIN - 1]))
    if not omitted:
        raise ValueError(f"{most_bits} bits are too many for chains of {CHAIN} segments")
    keys = []
    for start in range(SEGMENTS):
        for which, left_out in enumerate(omitted):
            bits = F.lit(0).cast("long")
            for k in range(CHAIN):
                if k not in left_out:
                    segment = F.shiftrightunsigned(value, (start + k) % SEGMENTS * SEGMENT_BITS)
                    bits = F.shiftleft(bits, SEGMENT_BITS).bitwiseOR(segment.bitwiseAND(F.lit(2 ** SEGMENT_BITS - 1)))
            keys.append(F.struct(F.lit(start * len(omitted) + which).alias("chain"), F.lit(start).alias("start"),
                                 bits.alias("bits")))
    return F.array(*keys)


def links_within(values: np.ndarray, start: int, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect what the pigeonring filter from ``start`` lets through.

    Every fingerprint looks only at those not reached yet, so close groups take
    about as many steps as members, and get one link less than members.
    """
    order, allowed = (np.arange(SEGMENTS) + start) % SEGMENTS, np.array(budgets(most_bits))
    rest, links = np.unique(values), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            differing = np.bitwise_count((rest ^ one).view(np.uint8)).reshape(-1, SEGMENTS)
            # The last budget is that of the whole ring: the full Hamming check.
            near = (differing[:, order].cumsum(axis=1) <= allowed).all(axis=1)
            links += [(int(one), int(other)) for other in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def fingerprint_links(distinct: DataFrame, most_bits: int = MOST_BITS, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the column ``value`` that are
    within ``most_bits`` of each other, directly or over others.

    A group larger than ``block`` is cut into parts, and every pair of parts
    meets in a task of its own, so no task holds more than two blocks.
    """
    keyed = distinct.select("value", F.explode(segment_keys(F.col("value"), most_bits)).alias("_key"))
    keyed = keyed.select("value", "_key.*")
    sizes = keyed.groupBy("chain", "bits").agg(F.count("*").alias("_n"))
    large = broadcast_if_small(settled(sizes.where(F.col("_n") > block)
                                       .select("chain", "bits", F.ceil(F.col("_n") / block).cast("int").alias("_parts"))))
    own = F.pmod(F.xxhash64("value"), F.col("_parts")).cast("int")
    parts = F.when(F.col("_parts").isNull(), F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("_parts") - 1),
                    lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j"))))
    meeting = (keyed.join(large, ["chain", "bits"], "left")
               .select("value", "chain", "start", "bits", F.explode(parts).alias("_pair"))
               .groupBy("chain", "start", "bits", "_pair").agg(F.collect_list("value").alias("_values"))
               .where(F.size("_values") > 1))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def linked(values: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([links_within(np.asarray(v, np.int64), s, most_bits) for v, s in zip(values, starts)])

    return meeting.select(F.explode(linked("_values", "start")).alias("_link")).select("_link.a", "_link.b")


def near_duplicates(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id it is linked to, over others too.

    Missing and empty texts have fingerprint 0 and are linked like any other.
    Equal fingerprints are compared once, however many rows share them.  Other
    columns are ignored; an empty table gives an empty result.
    """
    marked = settled(rows.select(column(id_col).alias("_id"), fingerprints(column(text_col), words).alias("value")))
    firsts = marked.groupBy("value").agg(F.min("_id").alias("_first"))
    roots = settled(connected_components(fingerprint_links(firsts.select("value"), most_bits)))
    linked = firsts.join(roots, F.col("value") == F.col("node"), "left").select(
        "value", "_first", F.coalesce("root", "value").alias("root"))
    least = (linked.join(roots.select("root").distinct(), "root", "left_semi")
             .groupBy("root").agg(F.min("_first").alias("_least")))
    classes = linked.join(least, "root", "left").select(
        F.col("value").alias("_value"), F.coalesce("_least", "_first").alias("component_id"))
    return (marked.join(classes, F.col("value") == F.col("_value"))
            .select(F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def without_near_duplicates(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """``rows`` with one row of each group of near-duplicates, that of the smallest id.

    Only ids are shuffled, but for rows that share an id: of those any one
    stays.  Rows without an id cannot be told apart and all stay.
    """
    groups = near_duplicates(rows, id_col, text_col, **how)
    kept_once = (groups.groupBy(column(id_col).alias(id_col)).agg(
        F.count("*").alias("_n"), F.max((column(id_col) == F.col("component_id")).cast("int")).alias("_kept"))
        .where(column(id_col).isNotNull()))
    kept_once = settled(kept_once.where("_n > 1 or _kept = 0"))
    single = without_ids(rows, kept_once, id_col)
    name = free_name(rows, "_repeated")
    repeated = rows.join(broadcast_if_small(kept_once.where("_n > 1 and _kept = 1").select(
        column(id_col).alias(name))), column(id_col) == F.col(name), "left_semi")
    return single.unionByName(repeated.dropDuplicates([id_col]))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-copies it belongs to."""
    return near_duplicates(documents(spark, tables_dir))
