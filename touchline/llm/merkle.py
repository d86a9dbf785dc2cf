"""A Merkle manifest of a data set, with proofs for every record.

Records are leaves, ordered by id within their group.  Runs of 16 neighbours
become one node, again and again until one node is left; the groups' top nodes
form a tree of their own, whose top is the manifest's root.

The nodes of a tree form a log in the order in which they are complete: a node
follows right after its subtree.  So the place of any node in the log follows
from the sizes of the subtrees before it, without reading the log.  Builders
take aligned blocks of leaves, whose part of the log nobody else writes, and a
proof looks up the digests of its siblings by their places.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.tables import column, documents, settled
from touchline.operators.joins import broadcast_if_small

BITS = 4
FAN_OUT = 1 << BITS
# A builder takes the leaves below one node of this level.
BLOCK_LEVEL = 3
BLOCK_BITS = BITS * BLOCK_LEVEL
MOST_LEVELS = 15
DIGEST_CHARS = 64
# Groups whose proofs travel to all tasks, at most; each takes a few kilobytes.
MOST_BROADCAST_GROUPS = 10_000


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a record: every value as its UTF-8 length, a colon and its text, ``-`` if missing."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def place(level: int, index: int, leaves: int) -> int:
    """Place in the log of node ``index`` of ``level`` in a tree of so many leaves.

    Before it lie all leaves up to its last one and every node complete by then.
    """
    last = min((index + 1) << (BITS * level), leaves) - 1
    return level + sum(last >> (BITS * i) for i in range(MOST_LEVELS + 1))


def place_column(level: str, index: str, leaves: str) -> Column:
    """``place`` as an expression over columns."""
    last = f"(least(shiftleft({index} + 1, {BITS} * {level}), {leaves}) - 1)"
    return F.expr(" + ".join([level, *[f"shiftright({last}, {BITS * i})" for i in range(MOST_LEVELS + 1)]]))


def completed(leaves: Sequence[str], height: int) -> list[str]:
    """The log of a tree of ``height``: leaves and nodes in the order in which they are complete."""
    log, waiting = [], [[] for _ in range(height + 1)]

    def add(level: int, digest: str) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if len(waiting[level]) == FAN_OUT and level < height:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        add(level + 1, digest_of("".join(run)))

    for leaf in leaves:
        add(0, leaf)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


@dataclass(frozen=True)
class Tree:
    """``blocks``: per group and aligned block, the ids and claimed digests of its leaves and its part of the log.
    ``nodes``: level, place and digest of the tops of blocks and of all nodes above them.
    ``tops``: the top node of each group."""
    blocks: DataFrame
    nodes: DataFrame
    tops: DataFrame


def numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (_group, _id, _leaf, _claim) with ``_index`` within the group by
    id and the group's size ``_leaves``.

    Ranges of (group, id) are counted first, so a large group is numbered by many tasks.
    """
    ranges = settled(leaves.repartitionByRange(F.col("_group").asc_nulls_first(), F.col("_id").asc_nulls_first(), "_leaf")
                     .withColumn("_range", F.spark_partition_id()))
    of_group = Window.partitionBy("_group")
    starts = (ranges.groupBy("_group", "_range").agg(F.count("*").alias("_n"))
              .select(F.col("_group").alias("_g"), F.col("_range").alias("_r"), F.sum("_n").over(of_group).alias("_leaves"),
                      (F.sum("_n").over(of_group.orderBy("_range")) - F.col("_n")).alias("_start")))
    order = Window.partitionBy("_group", "_range").orderBy(F.col("_id").asc_nulls_first(), "_leaf")
    return (ranges.withColumn("_row", F.row_number().over(order) - 1)
            .join(broadcast_if_small(settled(starts)), F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_range") == F.col("_r")))
            .select("_group", "_id", "_leaf", "_claim", "_leaves", (F.col("_start") + F.col("_row")).alias("_index")))


def height_column(leaves: str) -> Column:
    """Levels above the leaves of a tree."""
    return F.expr(" + ".join(f"int({leaves} > {1 << (BITS * i)})" for i in range(MOST_LEVELS)))


def grow_tree(leaves: DataFrame) -> Tree:
    """The tree of every group of ``leaves`` (_group, _id, _leaf, _claim)."""
    group_type, id_type = (leaves.schema[c].dataType.simpleString() for c in ("_group", "_id"))

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_index", kind="stable")
        log = completed(rows["_leaf"].tolist(), int(rows["_level"].iloc[0]))
        first = {c: rows[c].iloc[:1].tolist() for c in ("_group", "_block", "_leaves", "_level")}
        return pd.DataFrame(first | {"_ids": [rows["_id"].tolist()], "_claims": [rows["_claim"].tolist()], "_log": [log]})

    height = height_column("_leaves")
    blocks = settled(numbered(leaves).withColumns({"_block": F.shiftright("_index", BLOCK_BITS),
                                                   "_level": F.least(height, F.lit(BLOCK_LEVEL))})
                     .groupBy("_group", "_block").applyInPandas(
                         block, f"_group {group_type}, _block long, _leaves long, _level int, _ids array<{id_type}>, "
                                "_claims array<string>, _log array<string>"))
    level = blocks.select("_group", "_leaves", "_level", F.col("_block").alias("_index"), F.element_at("_log", -1).alias("_digest"))
    nodes, highest = level, blocks.agg(F.max(height)).first()[0] or 0
    for below in range(BLOCK_LEVEL, highest):
        run = F.array_sort(F.collect_list(F.struct("_index", "_digest"))).getField("_digest")
        level = settled(level.where(height > below).groupBy("_group", "_leaves", F.shiftright("_index", BITS).alias("_above"))
                        .agg(F.sha2(F.array_join(run, "").cast("binary"), 256).alias("_digest"))
                        .select("_group", "_leaves", F.lit(below + 1).alias("_level"), F.col("_above").alias("_index"), "_digest"))
        nodes = nodes.unionByName(level)
    nodes = settled(nodes.withColumn("_place", place_column("_level", "_index", "_leaves")))
    tops = nodes.where(F.col("_level") == height).select("_group", F.col("_digest").alias("_top"))
    return Tree(blocks, nodes.select("_group", "_level", "_place", "_digest"), tops)


def log_of(tree: Tree) -> DataFrame:
    """The whole log: ``_group``, ``_place`` and ``_digest`` of every node."""
    start = place_column("0", f"shiftleft(_block, {BLOCK_BITS})", "_leaves")
    within = tree.blocks.select("_group", start.alias("_start"), F.posexplode("_log").alias("_at", "_digest"))
    return (within.select("_group", (F.col("_start") + F.col("_at")).alias("_place"), "_digest")
            .union(tree.nodes.where(F.col("_level") > BLOCK_LEVEL).select("_group", "_place", "_digest")))


def siblings(nodes: DataFrame, log: DataFrame) -> DataFrame:
    """Per node (_group, _level, _index, _leaves) its proof ``_path`` up to the top
    of the group: for each level the digests ``left`` and ``right`` of it in its run."""
    at = nodes.where(height_column("_leaves") > F.col("_level")).select(
        "*", F.explode(F.sequence("_level", height_column("_leaves") - 1)).alias("_l"))
    at = at.withColumn("_own", F.expr(f"shiftright(_index, {BITS} * (_l - _level))"))
    width = F.expr(f"shiftright(_leaves - 1, {BITS} * _l)")
    first = F.shiftleft(F.shiftright("_own", BITS), BITS)
    run = at.withColumn("_i", F.explode(F.sequence(first, F.least(first + (FAN_OUT - 1), width))))
    run = run.withColumn("_p", place_column("_l", "_i", "_leaves")).withColumnRenamed("_group", "_g")
    found = run.join(log, F.col("_g").eqNullSafe(F.col("_group")) & (F.col("_p") == F.col("_place")))
    side = lambda which: F.array_join(F.array_sort(F.collect_list(F.when(which, F.struct("_i", "_digest")))).getField("_digest"), "")
    levels = found.groupBy("_g", "_level", "_index", "_l").agg(side(F.col("_i") < F.col("_own")).alias("left"),
                                                             side(F.col("_i") > F.col("_own")).alias("right"))
    path = F.transform(F.array_sort(F.collect_list(F.struct("_l", "left", "right"))), lambda x: F.struct(x["left"], x["right"]))
    return levels.groupBy("_g", "_level", "_index").agg(path.alias("_path")).select("_g", "_index", "_path")


def manifest(rows: DataFrame, fields: Sequence[str], id_col: str = "doc_id", group_col: str = "source",
             claimed: dict[str, Column] | None = None) -> DataFrame:
    """Per aligned block of records all that their proofs need; see ``proofs`` and ``audited``.

    A record's digest covers the columns ``fields`` in their order.  ``claimed``
    gives columns of which someone holds other values; ``audited`` tells whether
    these records still prove to belong to the manifest.  Records without a group
    form a group, those without an id come first in theirs, and repeated records
    are leaves of their own.  Other columns are ignored, whatever their names; an
    empty table has no blocks.
    """
    leaf = record_digest([column(f) for f in fields])
    other = record_digest([(claimed or {}).get(f, column(f)) for f in fields]) if claimed else F.lit(None).cast("string")
    changed = F.lit(False)
    for field, value in (claimed or {}).items():
        changed = changed | ~value.eqNullSafe(column(field))
    leaves = rows.select(column(group_col).alias("_group"), column(id_col).alias("_id"), leaf.alias("_leaf"),
                         F.when(changed, other).alias("_claim"))
    tree = grow_tree(leaves)
    groups = grow_tree(tree.tops.select(F.lit(0).alias("_group"), F.col("_group").alias("_id"), F.col("_top").alias("_leaf"),
                                        F.lit(None).cast("string").alias("_claim")))
    top = groups.tops.first()

    at = groups.blocks.select("_group", "_block", "_leaves", F.posexplode("_ids").alias("_at", "_of")).select(
        "_group", F.lit(0).alias("_level"), (F.shiftleft("_block", BLOCK_BITS) + F.col("_at")).alias("_index"), "_leaves", "_of")
    to_root = at.join(siblings(at.drop("_of"), log_of(groups)).drop("_g").withColumnRenamed("_index", "_i"),
                      F.col("_index") == F.col("_i"), "left").select("_of", F.col("_path").alias("_to_root"))
    to_root = tree.tops.join(to_root, F.col("_group").eqNullSafe(F.col("_of"))).select("_of", F.col("_top").alias("subroot"), "_to_root")

    tops = tree.blocks.select("_group", "_level", F.col("_block").alias("_index"), "_leaves")
    to_top = siblings(tops, tree.nodes.drop("_level"))
    none = F.array().cast("array<struct<left: string, right: string>>")
    return (tree.blocks.join(to_top, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_block") == F.col("_index")), "left")
            .join(broadcast_if_small(settled(to_root), MOST_BROADCAST_GROUPS), F.col("_group").eqNullSafe(F.col("_of")))
            .select("_group", "_block", "_level", "_ids", "_claims", "_log", "subroot", F.lit(top and top[1]).cast("string").alias("root"),
                    F.concat(F.coalesce("_path", none), F.coalesce("_to_root", none)).alias("_above")))


def paths_in(log: Sequence[str], leaves: int, height: int) -> list[list[tuple[str, str]]]:
    """Per level below ``height`` and node, the digests left and right of it in its run."""
    found = []
    for level in range(height):
        width = ((leaves - 1) >> (BITS * level)) + 1
        digests, sides = [log[place(level, i, leaves)] for i in range(width)], []
        for first in range(0, width, FAN_OUT):
            run = digests[first:first + FAN_OUT]
            joined = "".join(run)
            sides += [(joined[:DIGEST_CHARS * i], joined[DIGEST_CHARS * (i + 1):]) for i in range(len(run))]
        found.append(sides)
    return found


def folded(digest: str, path: Sequence[tuple[str, str]]) -> str:
    """The root that follows from a record's digest and its proof."""
    for left, right in path:
        digest = digest_of(left + digest + right)
    return digest


def _records(block: pd.DataFrame) -> Iterator[tuple]:
    """Id, digest, claimed digest and proof of every record of a block."""
    row = block.iloc[0]
    log, leaves, height = row["_log"], len(row["_ids"]), int(row["_level"])
    within, above = paths_in(log, leaves, height), [(x["left"], x["right"]) for x in row["_above"]]
    for i, (key, claim) in enumerate(zip(row["_ids"], row["_claims"])):
        yield key, log[place(0, i, leaves)], claim, [sides[i >> (BITS * level)] for level, sides in enumerate(within)] + above


def _per_block(blocks: DataFrame, columns: str, rows_of, id_col: str) -> DataFrame:
    id_type = blocks.schema["_ids"].dataType.elementType.simpleString()
    found = blocks.groupBy("_group", "_block").applyInPandas(rows_of, f"_id {id_type}, {columns}")
    return found.withColumnRenamed("_id", id_col)


def proofs(blocks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every record's id, ``leaf`` digest, the ``root`` and its ``proof``: per level
    the digests left and right of it, joined."""
    def of(block: pd.DataFrame) -> pd.DataFrame:
        root = block["root"].iloc[0]
        return pd.DataFrame([(key, leaf, root, [{"left": a, "right": b} for a, b in path]) for key, leaf, _, path in _records(block)],
                            columns=["_id", "leaf", "root", "proof"])

    return _per_block(blocks, "leaf string, root string, proof array<struct<left: string, right: string>>", of, id_col)


def audited(blocks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every record's id, ``leaf``, ``subroot``, ``root``, the digest of its proof,
    the ``folded_root`` that its claimed values lead to, and whether that is the root."""
    def of(block: pd.DataFrame) -> pd.DataFrame:
        subroot, root, found = block["subroot"].iloc[0], block["root"].iloc[0], []
        for key, leaf, claim, path in _records(block):
            top = folded(claim or leaf, path)
            found.append((key, leaf, subroot, root, digest_of("".join([a + b for a, b in path])), top, top == root))
        return pd.DataFrame(found, columns=["_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return _per_block(blocks, "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
                      of, id_col)


FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its place in the manifest proved.  A fixed fifth of
    them is checked with its text in small letters, which the proof must expose."""
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    return audited(manifest(documents(spark, tables_dir), FIELDS, claimed={"text": altered}))
