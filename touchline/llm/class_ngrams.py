"""Probabilities of texts from a class-based bigram model.

Every word belongs to a class.  A word's probability is that of its class after
the class of the word before, times its own share of the class.  Exchange
clustering chooses the classes: word by word it moves to the class in which
the pairs of neighbouring classes explain the texts best.

Words too rare to be judged by their neighbours are clustered together with all
others of the same ending, so the clustered items are bounded in number however
many words there are.  Within an ending a word counts by its share, and words
never seen before together count as much as those seen once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import column, documents, settled
from touchline.session import run_folder

# The mark after the last word; no word is empty.
END = b""
ENDING_BYTES = 2
# Least share of all tokens that makes a word or an ending an item of its own: at most 50,000 of either.
ITEM_SHARE = 2e-5
# Least share that makes a word's count known to all tasks: at most 500,000 words.
LISTED_SHARE = 2e-6
CLASSES, TURNS = 64, 8
EXCHANGE_PARTS = 8
UNSEEN = 0.1
# What a task holds at once: characters of texts, words with their counts, and neighbouring items.
CHARS_AT_ONCE, COUNTS_AT_ONCE, PAIRS_AT_ONCE = 1_000_000, 200_000, 1_000_000
NEIGHBOUR = ["item", "before", "other", "n"]


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A to Z in small letters, then the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def flat_texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes], np.ndarray]]:
    """Some rows at a time with all their words and the number of each row's."""
    for batch in batches:
        ends = np.cumsum([len(t or "") for t in batch["text"]]) // CHARS_AT_ONCE
        for _, part in batch.groupby(ends, sort=False):
            texts = [words_of(t) for t in part["text"]]
            yield part, [w for words in texts for w in words], np.array([len(words) for words in texts], np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and its number ``n`` in all ``texts`` (text)."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for _, words, _ in flat_texts(batches):
            found.update(words)
            if len(found) > COUNTS_AT_ONCE:
                yield pd.DataFrame(found.items(), columns=["word", "n"])
                found.clear()
        yield pd.DataFrame(found.items(), columns=["word", "n"])

    return texts.mapInPandas(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Places(dict):
    """Place of every listed word; for others the place of their ending, below zero."""

    def __init__(self, words: list[bytes], endings: dict[bytes, int], rest: int) -> None:
        super().__init__(zip(words, range(len(words))))
        self.endings, self.rest = endings, rest

    def __missing__(self, word: bytes) -> int:
        return -1 - self.endings.get(word[-ENDING_BYTES:], self.rest)


@dataclass(frozen=True)
class Words:
    """Listed words with their counts and items, and per item its tokens and the share of unseen words in it.

    The first item is the end, the last all rare words without an ending of their own.
    """
    tokens: int
    distinct: int
    listed: list[bytes]
    counts: np.ndarray
    items: np.ndarray
    endings: dict[bytes, int]
    sizes: np.ndarray
    unseen: np.ndarray

    def finder(self) -> Places:
        return Places(self.listed, self.endings, len(self.sizes) - 1)

    def places(self, words: list[bytes], finder: Places) -> tuple[np.ndarray, np.ndarray]:
        """Place in the list, below zero if not listed, and item of each word."""
        at = np.fromiter(map(finder.__getitem__, words), np.int64, len(words))
        return at, np.where(at >= 0, self.items[np.maximum(at, 0)], -1 - at)


def list_words(counts: DataFrame) -> Words:
    """Items of a table of word counts.  What reaches the driver is bounded by the two least shares."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_item = (F.col("n") >= ITEM_SHARE * total) | (F.col("word") == F.lit(END))
    listed = sorted(counts.where(is_item | (F.col("n") >= LISTED_SHARE * total)).collect(), key=lambda r: (-r.n, bytes(r.word)))
    ending = F.expr(f"substring(word, greatest(length(word) - {ENDING_BYTES - 1}, 1), {ENDING_BYTES})")
    rare = counts.where(~is_item).groupBy(ending.alias("ending")).agg(
        F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once"))
    rare = settled(rare.groupBy(F.when(F.col("n") >= ITEM_SHARE * total, F.col("ending")).alias("ending"))
                   .agg(F.sum("n").alias("n"), F.sum("once").alias("once")))
    found = sorted((bytes(r.ending), r.n, r.once) for r in rare.collect() if r.ending is not None)
    rest = [(r.n, r.once) for r in rare.where("ending IS NULL").collect()] or [(0, 0)]

    frequent = [bytes(r.word) for r in listed if r.n >= ITEM_SHARE * total and r.word != END]
    of_word = {word: i for i, word in enumerate([END, *frequent])}
    endings = {ending: len(of_word) + i for i, (ending, _, _) in enumerate(found)}
    words = [bytes(r.word) for r in listed]
    last = len(of_word) + len(endings)
    items = np.array([of_word.get(w, endings.get(w[-ENDING_BYTES:], last)) for w in words] or [last], np.int64)
    number = np.array([r.n for r in listed] or [0], np.int64)
    ends = sum(r.n for r in listed if r.word == END)
    sizes = np.array([ends, *[r.n for r in listed if bytes(r.word) in of_word and r.word != END], *[n for _, n, _ in found], rest[0][0]], float)
    once = np.array([0] * len(of_word) + [o for *_, o in found] + [rest[0][1]], float)
    unseen = np.where(np.arange(last + 1) < len(of_word), 0, (once + 0.5) / (sizes + 1))
    unseen[sizes == 0] = 1
    return Words(total, distinct, words, number, items, endings, sizes, unseen)


def neighbours(texts: DataFrame, words: Words) -> DataFrame:
    """Numbers ``n`` of neighbouring items, once for each of the two: ``item``,
    ``before`` (whether it comes first) and the ``other``.  All of an item are in one part."""
    many = len(words.sizes)

    def summed(found: list[np.ndarray]) -> pd.DataFrame:
        pairs, n = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
        return pd.DataFrame({"a": pairs // many, "b": pairs % many, "n": n})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder, found = words.finder(), []
        for _, flat, _ in flat_texts(batches):
            # Every text ends with the item that also stands before the first word.
            items = np.concatenate([[0], words.places(flat, finder)[1]])
            found.append(items[:-1] * many + items[1:])
            if sum(map(len, found)) > PAIRS_AT_ONCE:
                yield summed(found)
                found = []
        yield summed(found)

    pairs = texts.mapInPandas(counted, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    both = F.explode(F.array(F.struct(F.col("a").alias("item"), F.lit(1).alias("before"), F.col("b").alias("other")),
                             F.struct(F.col("b").alias("item"), F.lit(0).alias("before"), F.col("a").alias("other"))))
    return settled(pairs.select(both.alias("_p"), "n").select("_p.*", "n").select(NEIGHBOUR).repartition(EXCHANGE_PARTS, "item"))


def weight(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_class(after: np.ndarray, ahead: np.ndarray, own: int, pairs: np.ndarray) -> int:
    """The class in which an item explains its neighbours best.

    ``after`` and ``ahead`` count the classes that follow it and that it follows,
    ``pairs`` all neighbouring classes, with the item in its ``own`` (-1 for none).
    """
    pairs = pairs.copy()
    if own >= 0:
        pairs[own] -= after
        pairs[:, own] -= ahead
        np.maximum(pairs, 0, out=pairs)
    first, second, (right,), (left,) = pairs.sum(axis=1), pairs.sum(axis=0), after.nonzero(), ahead.nonzero()
    gain = (weight(pairs[:, right] + after[right]) - weight(pairs[:, right])).sum(axis=1)
    gain += (weight(pairs[left] + ahead[left, None]) - weight(pairs[left])).sum(axis=0)
    gain -= weight(first + after.sum()) - weight(first) + weight(second + ahead.sum()) - weight(second)
    # The end keeps the first class to itself.
    return int(gain[1:].argmax()) + 1


def class_pairs(near: DataFrame, classes: np.ndarray) -> np.ndarray:
    """Numbers of neighbouring classes; items without one are left out."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(CLASSES * CLASSES)
        for b in batches:
            a, c = classes[b["item"]], classes[b["other"]]
            some = (b["before"].to_numpy() == 1) & (a >= 0) & (c >= 0)
            found += np.bincount(a[some] * CLASSES + c[some], b["n"].to_numpy()[some], len(found))
        yield pd.DataFrame({"pair": np.flatnonzero(found), "n": found[found > 0]})

    # A few thousand numbers from each of the few parts.
    pairs = np.zeros(CLASSES * CLASSES)
    for pair, n in near.mapInPandas(counted, "pair int, n double").collect():
        pairs[pair] += n
    return pairs.reshape(CLASSES, CLASSES)


def exchange(near: DataFrame, sizes: np.ndarray, turns: int = TURNS) -> np.ndarray:
    """The class of every item.

    The most frequent items begin in classes of their own and all others join
    them.  Then every other turn each item may move, all at once, until few do.
    """
    classes = np.full(len(sizes), -1)
    classes[0] = 0
    frequent = np.argsort(-sizes[1:], kind="stable")[:CLASSES - 1] + 1
    classes[frequent] = np.arange(1, len(frequent) + 1)
    moved = [len(sizes)] * 2
    for turn in range(turns):
        pairs, now = class_pairs(near, classes), classes

        def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rows = pd.concat([b[(b["item"] > 0) & ((now[b["item"]] < 0) if turn == 0 else (b["item"] % 2 == turn % 2))]
                              for b in batches] or [pd.DataFrame({c: [] for c in NEIGHBOUR}, dtype=int)])
            items, at = np.unique(rows["item"], return_inverse=True)
            of, itself = now[rows["other"].to_numpy(int)], rows["item"].to_numpy() == rows["other"].to_numpy()
            some = (of >= 0) & ~itself
            cell = (at * 2 + rows["before"].to_numpy(int)) * CLASSES + of
            counts = np.bincount(cell[some], rows["n"].to_numpy()[some], len(items) * 2 * CLASSES).reshape(-1, 2, CLASSES)
            yield pd.DataFrame({"item": items, "class": [best_class(c[1], c[0], now[i], pairs) for i, c in zip(items, counts)]})

        classes = now.copy()
        for r in near.mapInPandas(chosen, "item int, class int").collect():
            classes[r["item"]] = r["class"]
        moved.append(int((classes != now).sum()))
        if max(moved[-2:]) <= len(sizes) / 1000:
            break
    # Items without any neighbour occur nowhere.
    classes[classes < 0] = CLASSES - 1
    return classes


@dataclass(frozen=True)
class ClassModel:
    """Log10 probabilities of classes after classes and of items in their class."""
    words: Words
    classes: np.ndarray
    follows: np.ndarray
    emits: np.ndarray


def fit_classes(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of all ``texts`` (text), and their word counts."""
    counts = settled(word_counts(texts))
    words = list_words(counts)
    near = neighbours(texts, words)
    classes = exchange(near, words.sizes)
    pairs, sizes = class_pairs(near, classes), np.bincount(classes, words.sizes, CLASSES)
    share = (sizes + 0.5) * (np.bincount(classes, minlength=CLASSES) > 0)
    follows = (pairs + share / share.sum()) / (pairs.sum(axis=1, keepdims=True) + 1)
    emits = (words.sizes + 0.5) / (sizes + 0.5 * np.bincount(classes, minlength=CLASSES))[classes]
    with np.errstate(divide="ignore"):
        return ClassModel(words, classes, np.log10(follows), np.log10(emits)), counts


def score_texts(rows: DataFrame, model: ClassModel, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``n_tokens``, the ``n_known`` among them, ``base_score`` of a
    model that knows only how frequent words are, and ``score`` of ``model``; both
    are log10 probabilities.

    A missing text is an empty one, which still has its end.  Repeated rows and
    rows without an id are scored on their own, other columns are ignored whatever
    their names, and an empty table gives an empty result.
    """
    words, folder = model.words, run_folder(rows.sparkSession, "text_scores")
    everything = words.tokens + UNSEEN * (words.distinct + 1)
    # What a word adds to its ending's score: this and the log of its count, or the other if it has none.
    with np.errstate(divide="ignore"):
        if_seen = np.log10((1 - words.unseen) / np.maximum(words.sizes, 1))
        if_unseen = np.log10(words.unseen)
    is_word = np.arange(len(words.sizes)) < len(words.sizes) - 1 - len(words.endings)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = words.finder()
        for part, flat, lengths in flat_texts(batches):
            at, items = words.places(flat, finder)
            row, classes, listed = np.repeat(np.arange(len(part)), lengths), model.classes[items], at >= 0
            count = words.counts[np.maximum(at, 0)]
            score = model.follows[np.concatenate([[0], classes[:-1]]), classes] + model.emits[items]
            own = np.where(listed & ~is_word[items], np.log10(np.maximum(count, 1)) + if_seen[items], 0)
            base = np.where(listed, np.log10((count + UNSEEN) / everything), 0)
            sums = {name: np.bincount(row, x, len(part)) for name, x in
                    (("n_known", listed & (count > 0)), ("base_score", base), ("score", score + own))}
            yield pd.DataFrame({"_row": part["_row"].to_numpy(), "_id": part["_id"].to_numpy(), "n_tokens": lengths, **sums})
            rare = np.flatnonzero(~listed)
            yield pd.DataFrame({"_row": part["_row"].to_numpy()[row[rare]], "_word": [flat[i] for i in rare],
                                "_if_seen": if_seen[items[rare]], "_if_unseen": if_unseen[items[rare]]})

    id_type = rows.schema[id_col].dataType.simpleString()
    # Rows of two kinds: one per text with the sums over listed words, and one for each other word.
    columns = {"_row": "long", "_id": id_type, "n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double",
               "_word": "binary", "_if_seen": "double", "_if_unseen": "double"}

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in scored(batches):
            yield found.reindex(columns=list(columns)).astype({"n_tokens": "Int64", "n_known": "Int64"})

    texts = rows.select(F.monotonically_increasing_id().alias("_row"), column(id_col).alias("_id"), column(text_col).alias("text"))
    texts.mapInPandas(complete, ", ".join(f"{c} {t}" for c, t in columns.items())).write.parquet(f"{folder}/parts")
    parts = rows.sparkSession.read.parquet(f"{folder}/parts")

    # No word left to look up is frequent, so none gathers many rows in a task.
    rare = parts.where("n_tokens IS NULL").join(counts.where(F.col("n") < LISTED_SHARE * words.tokens), F.col("_word") == F.col("word"), "left")
    count = F.coalesce("n", F.lit(0))
    rare = rare.groupBy("_row").agg(
        F.count("n").alias("_known"), F.sum(F.log10((count + UNSEEN) / everything)).alias("_base"),
        F.sum(F.when(count > 0, F.log10("n") + F.col("_if_seen")).otherwise(F.col("_if_unseen"))).alias("_score"))
    whole = parts.where("n_tokens IS NOT NULL").select("_row", "_id", "n_tokens", "n_known", "base_score", "score")
    added = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return whole.join(rare.withColumnRenamed("_row", "_r"), F.col("_row") == F.col("_r"), "left").select(
        F.col("_id").alias(id_col), "n_tokens", added("n_known", "_known").alias("n_known"),
        added("base_score", "_base").alias("base_score"), added("score", "_score").alias("score"))


def held_out(id_col: Column) -> Column:
    """A fixed tenth of the documents, by id, that no model learns from."""
    return F.crc32(id_col.cast("string")) % 10 == 0


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to a model of nine tenths of them."""
    docs = documents(spark, tables_dir)
    model, counts = fit_classes(docs.where(~held_out(F.col("doc_id"))).select("text"))
    return score_texts(docs, model, counts).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.words.tokens).cast("long").alias("train_tokens"), "base_score", "score")
