"""How the tokens of two tokenizers line up.

Both tokenizers cut the same bytes.  Where tokens of both end at one byte, the
text falls into groups, and every token of one tokenizer is linked with every
token of the other in its group.  Linked ids are counted over the corpus by the
documents that hold them, which tells how well each link of a text is attested.

Texts are shuffled whole, so that each distinct one is cut and aligned once;
its links then count as often as the text occurs, and every document gets the
measures of its text.  A text is cut before each space that follows something
else.  Neither tokenizer joins anything across such a place, so pieces seen
before need no second look.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import column, documents, settled
from touchline.session import run_folder

# How byte-level BPE splits texts before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"
# Python counts all white space of both tokenizers, and more, as \s.
PIECES = re.compile(r"(?<=\S)(?= )")
# Pieces that a task remembers, and characters of texts that it aligns at once.
MOST_REMEMBERED, CHARS_AT_ONCE = 400_000, 4_000_000
# Linked ids looked up by broadcast; the rest, each in fewer documents than these, join by shuffle.
MOST_BROADCAST_PAIRS = 1_000_000
# Texts with more copies than this share of all documents join by broadcast.
COMMON_SHARE = 1e-4
ID_BITS = 32


@dataclass(frozen=True)
class Tokenizers:
    """Byte strings with their ids, and a SentencePiece model."""
    ranks: bytes
    model: bytes


def read_tokenizers(folder: str) -> Tokenizers:
    """The byte-level BPE and the SentencePiece BPE of a tokenizer folder."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks, open(
            os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return Tokenizers(ranks.read(), model.read())


def joins_across_spaces(pieces: list[str]) -> bool:
    """Whether any piece holds a space after something else, so that texts may not be cut there."""
    return any(SPACE in piece.lstrip(SPACE) for piece in pieces)


class Aligner:
    """Aligned pieces of text, each worked out when first seen.

    Per piece: tokens of both kinds, groups and links, the groups as text, and
    the pair of ids of every link.
    """

    def __init__(self, tokenizers: Tokenizers) -> None:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, tokenizers.ranks.splitlines())}
        self.first = tiktoken.Encoding("byte_bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.model)
        self.first_bytes = {i: b for b, i in ranks.items()}
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode()
                             for i, p in enumerate(names)]
        self.whole = joins_across_spaces([p for i, p in enumerate(names) if not self.second.is_byte(i)])
        self.forget()

    def forget(self) -> None:
        none = np.zeros(0, np.int64)
        self.known, self.groups, self.exact = {}, [], []
        self.measures, self.starts, self.pairs = none.reshape(0, 4), np.zeros(1, np.int64), none

    def pieces_of(self, text: str) -> list[str]:
        return [" " + text] if self.whole else PIECES.split(" " + text)

    def learn(self, pieces: list[str]) -> None:
        """Align the pieces not seen before.  Each begins with a space, which the second tokenizer adds by itself."""
        new = [p for p in dict.fromkeys(pieces) if p not in self.known]
        if not new:
            return
        measures, pairs = [], []
        for piece, b in zip(new, self.second.encode([p[1:] for p in new], num_threads=1)):
            self.known[piece] = len(self.known)
            a = self.first.encode_ordinary(piece)
            # The second tokenizer gives nothing, not even its space, for an empty text.
            b = b or [self.second.piece_to_id(SPACE)]
            left, right = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
            self.exact.append(b"".join(left) == piece.encode("utf-8", "surrogatepass") == b"".join(right))
            groups, before = [], len(pairs)
            for x, y in groups_of(a, b, left, right) if self.exact[-1] else ():
                groups.append(f"{x[0]}|{y[0]}" if len(x) == len(y) == 1 else ",".join(map(str, x)) + "|" + ",".join(map(str, y)))
                pairs += [i << ID_BITS | j for i in x for j in y]
            self.groups.append(";".join(groups))
            measures.append((len(a), len(b), len(groups), len(pairs) - before))
        self.measures = np.concatenate([self.measures, np.array(measures, np.int64)])
        self.starts = np.concatenate([[0], np.cumsum(self.measures[:, 3])])
        self.pairs = np.concatenate([self.pairs, np.array(pairs, np.int64)])


def groups_of(a: list[int], b: list[int], left: list[bytes], right: list[bytes]) -> Iterator[tuple[list[int], list[int]]]:
    """Ids of both kinds between places where tokens of both end, given their bytes."""
    i = j = 0
    while i < len(a):
        from_i, from_j, ahead = i, j, len(left[i]) - len(right[j])
        i, j = i + 1, j + 1
        while ahead:
            if ahead < 0:
                ahead, i = ahead + len(left[i]), i + 1
            else:
                ahead, j = ahead - len(right[j]), j + 1
        yield a[from_i:i], b[from_j:j]


MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def summed(row: np.ndarray, value: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, value) in order, with their summed times."""
    order = np.lexsort((value, row))
    row, value, times = row[order], value[order], times[order]
    new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (value[1:] != value[:-1])))[:len(row)])
    return row[new], value[new], np.add.reduceat(times, new) if len(new) else times


def aligned(texts: list[str], aligner: Aligner) -> pd.DataFrame:
    """Measures, digest of the groups, and linked ids with their numbers of every text."""
    if len(aligner.known) > MOST_REMEMBERED:
        aligner.forget()
    cut = [aligner.pieces_of(t) if t else [] for t in texts]
    aligner.learn([p for pieces in cut for p in pieces])
    at = [[aligner.known[p] for p in pieces] for pieces in cut]
    at = [where if all([aligner.exact[i] for i in where]) else [] for where in at]
    digests = [sha256(";".join([aligner.groups[i] for i in where]).encode()).hexdigest() if where else "" for where in at]
    # First every piece of a text once with its number, then every pair.
    row = np.repeat(np.arange(len(at)), [len(where) for where in at])
    row, piece, times = summed(row, np.fromiter(chain.from_iterable(at), np.int64, len(row)), np.ones(len(row), np.int64))
    sums = np.zeros((len(at), 4), np.int64)
    np.add.at(sums, row, aligner.measures[piece] * times[:, None])
    start, size = aligner.starts[piece], np.diff(aligner.starts)[piece]
    place = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())
    row, pairs, times = summed(np.repeat(row, size), aligner.pairs[place], np.repeat(times, size))
    ends = np.searchsorted(row, np.arange(1, len(at)))
    return pd.DataFrame(dict(zip(MEASURES, sums.T))).assign(
        groups_sha256=digests, pairs=np.split(pairs, ends), times=np.split(times, ends))


def align_texts(texts: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """``texts`` (_text, _key, _copies) with the text replaced by what ``aligned`` finds."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(tokenizers)
        for batch in batches:
            ends = np.cumsum([len(t or "") for t in batch["_text"]]) // CHARS_AT_ONCE
            for _, part in batch.groupby(ends, sort=False):
                part = part.reset_index(drop=True)
                yield pd.concat([part[["_key", "_copies"]], aligned(part["_text"].tolist(), aligner)], axis=1)

    counts = ", ".join(f"{m} long" for m in MEASURES)
    return texts.mapInPandas(of, f"_key binary, _copies long, {counts}, groups_sha256 string, pairs array<long>, times array<long>")


def pair_counts(found: DataFrame) -> DataFrame:
    """Per pair of linked ids, in how many documents they are linked, and whether
    no other partner of the first id is in more."""
    counts = settled(found.select("_copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("_copies").alias("count")))
    first = F.shiftright("pair", ID_BITS)
    highest = counts.groupBy(first.alias("_first")).agg(F.max("count").alias("_highest"))
    return counts.join(highest, first == F.col("_first")).select("pair", "count", (F.col("count") == F.col("_highest")).alias("best"))


def align_tokenizers(rows: DataFrame, tokenizers: Tokenizers, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, tokens of both kinds, groups, links, how many links are the
    best attested of their first id, the summed counts of all links, and the digest
    of the groups.

    Missing and empty texts, and those that a tokenizer alters, have no tokens.
    Every row counts as a document, also if it repeats another one or has no id.
    Other columns are ignored, whatever their names; an empty table gives an empty
    result.
    """
    spark, key = rows.sparkSession, F.unhex(F.sha2(F.col("_text").cast("binary"), 256))
    texts = rows.select(F.coalesce(column(text_col), F.lit("")).alias("_text"))
    distinct = texts.groupBy("_text").agg(F.count("*").alias("_copies")).select("_text", key.alias("_key"), "_copies")
    folder = run_folder(spark, "token_alignment")
    align_texts(distinct, tokenizers).write.parquet(f"{folder}/texts")
    found = spark.read.parquet(f"{folder}/texts")

    counts = settled(pair_counts(found))
    # The best attested pairs travel to the links, so that few links are left to shuffle, spread over many rare pairs.
    least = least_common_count(counts)
    links = found.select("_key", F.explode(F.arrays_zip("pairs", "times")).alias("_link")).select(
        "_key", F.col("_link.pairs").alias("_pair"), F.col("_link.times").alias("_times"))
    common = F.broadcast(counts.where(F.col("count") >= least))
    near = links.join(common, F.col("_pair") == F.col("pair"), "left")
    far = near.where(F.col("pair").isNull()).select("_key", "_pair", "_times").join(
        counts.where(F.col("count") < least), F.col("_pair") == F.col("pair"))
    scored = near.where(F.col("pair").isNotNull()).unionByName(far).groupBy("_key").agg(
        F.sum(F.when(F.col("best"), F.col("_times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("_times") * F.col("count")).alias("count_sum"))
    measured = settled(found.select("_key", "_copies", *MEASURES, "groups_sha256")
                       .join(scored.withColumnRenamed("_key", "_k"), F.col("_key") == F.col("_k"), "left")
                       .select("_key", "_copies", *MEASURES, F.coalesce("n_best", F.lit(0)).alias("n_best"),
                               F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
    keyed = settled(rows.select(column(id_col).alias("_id"), F.coalesce(column(text_col), F.lit("")).alias("_text"))
                    .select("_id", key.alias("_of")))
    return measures_of(keyed, measured).withColumnRenamed("_id", id_col)


def least_common_count(counts: DataFrame) -> int:
    """The least ``count`` that about ``MOST_BROADCAST_PAIRS`` pairs reach at most."""
    n = counts.count()
    if n <= MOST_BROADCAST_PAIRS:
        return 0
    return counts.agg(F.percentile_approx("count", 1 - MOST_BROADCAST_PAIRS / n, 100_000)).first()[0] + 1


def measures_of(keyed: DataFrame, measured: DataFrame) -> DataFrame:
    """Every row of ``keyed`` (_id, _of) with the measures of its text.

    Texts with a large share of the rows are few, whatever the number of rows;
    their measures travel to the rows instead of gathering these in one task.
    """
    total = measured.agg(F.sum("_copies")).first()[0] or 0
    often, columns = F.col("_copies") > COMMON_SHARE * total, ["_id", *MEASURES, "n_best", "count_sum", "groups_sha256"]
    near = keyed.join(F.broadcast(measured.where(often)), F.col("_of") == F.col("_key"), "left")
    far = near.where(F.col("_key").isNull()).select("_id", "_of").join(measured.where(~often), F.col("_of") == F.col("_key"))
    return near.where(F.col("_key").isNotNull()).select(columns).union(far.select(columns))


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of byte-level and SentencePiece BPE line up in every document.
    Their files are in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return align_tokenizers(documents(spark, tables_dir), read_tokenizers(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
