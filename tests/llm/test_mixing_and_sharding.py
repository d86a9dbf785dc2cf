"""Mixtures near their targets, and shards that move only what they must."""

import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from touchline.llm import mixing, sharding


def level_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share out by weight, and reshare what exceeds a source's limit, until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: most * sizes[s] for s in over}
        left, free = left - sum(most * sizes[s] for s in over), free - over
    return target


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents of 1 to 40 words; one source holds a third, one has no name."""
    n = F.col("id") % 40 + 1
    source = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 != 0, F.concat(F.lit("s"), F.col("id") % 5))
    return spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), n.cast("int")).alias("text"),
                                    source.alias("source"))


def test_mix_meets_targets(corpus):
    rows = mixing.mix_sizes(corpus).join(corpus, "doc_id").collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.taken % r["size"] == 0 and r.taken <= 2 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target == pytest.approx(level_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 40 for s in sizes)
    again = {r.doc_id: r.taken for r in mixing.mix_sizes(corpus.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_mixed_rows_repeat_as_counted(corpus):
    mixed = mixing.mixed_rows(corpus)
    assert mixed.columns == corpus.columns
    words = mixed.agg(F.sum(F.regexp_count("text", F.lit("w")))).first()[0]
    assert words == mixing.mix_sizes(corpus).agg(F.sum("taken")).first()[0]


def test_mix_of_odd_rows(odd, odd_rows, nothing):
    rows = mixing.mix_sizes(odd).collect()
    assert sorted(r["size"] for r in rows) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, *_ in odd_rows)
    assert mixing.mixed_rows(odd).columns == odd.columns
    assert mixing.mix_sizes(nothing).count() == mixing.mixed_rows(nothing).count() == 0


def test_slots_have_no_gaps(odd, odd_rows, nothing):
    rows = sharding.shard_slots(odd, [1.0, 2.0, 0.0]).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert 2 not in slots and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted((r["size"], r.text_crc32) for r in rows) == sorted(
        (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for _, t, *_ in odd_rows)
    assert sharding.shard_slots(nothing, [1.0]).count() == 0


def test_shards_follow_weights_and_grow(spark):
    ids = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    rows = sharding.shard_slots(ids, [1.0, 3.0]).collect()
    assert sum(r.shard for r in rows) / len(rows) == pytest.approx(0.75, abs=0.02)
    assert all(r.grown_shard in (r.shard, 2) for r in rows)
    assert sum(r.grown_shard == 2 for r in rows) / len(rows) == pytest.approx(1 / 3, abs=0.02)
    placed = {r.doc_id: r.shard for r in sharding.sharded(ids, [1.0, 3.0]).collect()}
    assert placed == {r.doc_id: r.shard for r in rows}


def test_weights_must_be_usable():
    with pytest.raises(ValueError):
        sharding.shard_of(F.lit(1), [0.0, 0.0])
