"""The manifest against a tree built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from touchline.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest("".join(last[i:i + 16])) for i in range(0, len(last), 16)])
    return levels


def path_of(levels, index):
    path = []
    for level in levels[:-1]:
        first = index // 16 * 16
        path.append(("".join(level[first:index]), "".join(level[index + 1:first + 16])))
        index //= 16
    return path


def expected(rows):
    """Leaf, top of the group, root and proof per (id, group, text)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels_of([leaf_of(r) for r in groups[g]]) for g in names}
    top = levels_of([trees[g][-1][0] for g in names])
    return sorted((leaf_of(r), trees[g][-1][0], top[-1][0], path_of(trees[g], i) + path_of(top, names.index(g)))
                  for g in names for i, r in enumerate(groups[g]))


@pytest.mark.parametrize("sizes", [[1], [16, 17], [1, 300, 4096, 4097], [70_000, 2], [3] * 40])
def test_proofs_match_a_tree_built_level_by_level(spark, sizes):
    rows = [(i, None if g == 1 else f"é{g}", f"Text {i}") for g, n in enumerate(sizes) for i in range(g * 100_000, g * 100_000 + n)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    blocks = merkle.manifest(table, ["doc_id", "source", "text"], claimed={"text": F.when(F.col("doc_id") % 5 > 0, F.col("text"))})
    found, want = merkle.audited(blocks).collect(), expected(rows)
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == [
        (leaf, sub, root, digest("".join(a + b for a, b in path))) for leaf, sub, root, path in want]
    assert all(r.verified == (r.doc_id % 5 > 0) == (r.folded_root == r.root) for r in found)
    if len(rows) < 500:
        proved = merkle.proofs(blocks).collect()
        assert sorted((r.leaf, r.root, [tuple(p) for p in r.proof]) for r in proved) == [(a, c, d) for a, _, c, d in want]
        assert all(merkle.folded(r.leaf, r.proof) == r.root for r in proved)


def test_places_in_the_log():
    for leaves in (1, 5, 16, 17, 256, 257, 5000):
        levels = levels_of([str(i) for i in range(leaves)])
        log = merkle.completed(levels[0], len(levels) - 1)
        assert len(log) == sum(map(len, levels))
        assert all(log[merkle.place(n, i, leaves)] == node for n, level in enumerate(levels) for i, node in enumerate(level))


def test_odd_rows(spark, odd, odd_rows, nothing):
    found = merkle.audited(merkle.manifest(odd, ["doc_id", "source", "text"])).collect()
    want = expected([(r[0], r[3], r[1]) for r in odd_rows])
    assert sorted((r.leaf, r.subroot, r.root) for r in found) == [w[:3] for w in want]
    assert all(r.verified for r in found)
    assert merkle.audited(merkle.manifest(nothing, ["doc_id", "source", "text"])).count() == 0


def test_every_document_is_proved(spark, small_tables):
    rows = merkle.document_manifest(spark, small_tables)
    assert rows.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    docs = {r.doc_id: r for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    found = rows.collect()
    assert sorted(r.doc_id for r in found) == sorted(docs)
    for r in found:
        d = docs[r.doc_id]
        assert r.leaf == leaf_of((d.doc_id, d.source, d.lang, d.n_chars, d.text))
