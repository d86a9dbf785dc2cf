"""Exact and near copies against direct comparison of all pairs."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from touchline.llm import simhash
from touchline.llm.components import connected_components
from touchline.llm.exact_dedup import exact_duplicates


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("hash_all", [True, False])
def test_exact_copies(odd, odd_rows, hash_all):
    got = sorted(map(str, map(tuple, exact_duplicates(odd, hash_all=hash_all).collect())))
    expected = []
    for doc, text, *_ in odd_rows:
        same = [d for d, t, *_ in odd_rows if plain(t) == plain(text)]
        keep = min((d for d in same if d is not None), default=None)
        digest = hashlib.sha256(plain(text).encode()).hexdigest()
        expected.append(str((doc, keep, len(same), doc == keep, digest if hash_all or len(same) > 1 else None)))
    assert got == sorted(expected)


def test_empty_tables(nothing):
    assert exact_duplicates(nothing).count() == 0
    assert simhash.near_duplicates(nothing).count() == 0
    assert simhash.without_near_duplicates(nothing).count() == 0


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: dict, most_bits: int) -> dict:
    """Smallest id reachable over links, for each id."""
    root = {i: i for i in values}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(values)
    for a in ids:
        for b in ids:
            if a < b and (values[a] ^ values[b]).bit_count() <= most_bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def test_near_copies_of_odd_rows(odd, odd_rows):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd).collect() if r.doc_id}
    values = {d: slow_fingerprint(t) for d, t, *_ in odd_rows if d}
    roots = components(values, 3)
    assert got == {d: (f"{v:016x}", roots[d]) for d, v in values.items()}


@pytest.mark.parametrize("block", [simhash.BLOCK, 5])
def test_no_link_is_lost(spark, block):
    """Made-up fingerprints in chains, whose neighbours differ in up to 4 bits."""
    draw = random.Random(3)
    values = {}
    for start in range(40):
        value = draw.getrandbits(64)
        for step in range(12):
            values[len(values)] = value
            for bit in draw.sample(range(64), draw.choice([0, 1, 2, 3, 3, 4])):
                value ^= 1 << bit
    signed = {i: int(np.uint64(v).astype(np.int64)) for i, v in values.items()}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in set(signed.values())], "value long"), 3, block)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    got, expected = {}, {}
    for i, root in components(values, 3).items():
        got.setdefault(roots.get(signed[i], signed[i]), set()).add(i)
        expected.setdefault(root, set()).add(i)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, expected.values()))


def test_one_row_of_each_group_stays(odd):
    kept = simhash.without_near_duplicates(odd)
    groups = {r.component_id for r in simhash.near_duplicates(odd).collect() if r.doc_id}
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == sorted(groups)
    assert kept.columns == odd.columns
