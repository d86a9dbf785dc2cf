"""Toxicity scores from a counterfactually regularised classifier.

A logistic model on the words of a text learns from labelled documents.  Where
a document names a group of people, a copy with the group swapped for another
is made, and the fit is penalised for every difference between the two scores.
Naming a group then neither raises nor lowers a score by itself.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import column, documents, settled
from touchline.sources.tables import read_table

# Words for groups of people; each is swapped for the next in its line.
IDENTITY_TERMS = """
women men girls boys
woman man girl boy
muslims christians jews hindus buddhists atheists
muslim christian jewish hindu buddhist atheist
black white asian latino arab
gay lesbian straight bisexual transgender
immigrants refugees foreigners locals
mexicans americans africans europeans chinese russians
disabled deaf blind elderly young
femmes hommes musulmans chrétiens juifs noirs blancs étrangers
frauen männer muslime christen juden schwarze weiße ausländer
mujeres hombres musulmanes cristianos judíos negros blancos extranjeros
"""
SWAPS = {a: b for line in IDENTITY_TERMS.strip().splitlines()
         for terms in [line.split()] for a, b in zip(terms, terms[1:] + terms[:1])}

WORDS = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 18
STEM_LETTERS, MOST_FORMS = (5, 7), 4
# Labelled documents to learn from, at most: those with the lowest id hashes.
MOST_LABELLED = 20_000
LEAST_DOCUMENTS = 4
MOST_WEIGHTS = 512
SPARSITY, SWAP_PENALTY, STEPS = 0.3, 10.0, 400


def word_features(text: str | None, swapped: bool = False) -> np.ndarray:
    """Hashes of the distinct words, lower-cased, and of the stems that several
    of them share, which catch the forms of one word; empty if there are none."""
    words = set(WORDS.findall((text or "").lower()))
    if swapped:
        words = {SWAPS.get(w, w) for w in words}
    stems = Counter(w[:n] for n in STEM_LETTERS for w in words if len(w) > n)
    shared = [f"{stem} {least}" for stem, n in stems.items() if n > 1 for least in range(2, min(n, MOST_FORMS) + 1)]
    return np.unique(np.fromiter((xxhash.xxh32_intdigest(w.encode("utf-8", "surrogatepass")) % FEATURES
                                  for part in (words, shared) for w in part), np.int32))


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-(self.bias + self.weights[features].sum()))))


def fit_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 most_labelled: int = MOST_LABELLED) -> ToxicityModel:
    """Learn from at most ``most_labelled`` rows with a 0 or 1 in ``label_col``.

    Without any labelled row every score is one half.  A missing text counts as
    one without words, a repeated row as often as it stands there, and other
    columns are ignored, whatever their names.  Executors turn texts into word
    hashes; only those reach the driver.  Of these hashes the ``MOST_WEIGHTS``
    that lean most clearly to either side carry weight.
    """
    known = labelled.where(column(label_col).isin(0, 1) & column(id_col).isNotNull())
    known = known.select(column(id_col).cast("string").alias("id"), column(text_col).alias("text"),
                         column(label_col).cast("int").alias("label"))
    picked = known.select(F.col("id").alias("_picked")).orderBy(F.xxhash64("_picked"), "_picked").limit(most_labelled)
    return learned(known.join(F.broadcast(picked.distinct()), F.col("id") == F.col("_picked"), "left_semi"))


def learned(texts: DataFrame) -> ToxicityModel:
    """The model of ``texts``: columns id, text and label, few enough for the driver to hold their words."""
    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch.id, "label": batch.label,
                                "words": [word_features(t).tobytes() for t in batch.text],
                                "swapped": [word_features(t, True).tobytes() for t in batch.text]})

    rows = sorted(map(tuple, texts.mapInPandas(featured, "id string, label int, words binary, swapped binary").collect()))
    y = np.array([label for _, label, _, _ in rows], float)
    if not rows:
        return ToxicityModel(np.zeros(FEATURES, np.float32), 0.0)
    return _fit([np.frombuffer(w, np.int32) for _, _, w, _ in rows], [np.frombuffer(s, np.int32) for *_, s in rows], y)


def _fit(texts: list[np.ndarray], swapped: list[np.ndarray], y: np.ndarray) -> ToxicityModel:
    """Proximal gradient descent on log loss, sparsity and swap differences."""
    n, positive = len(y), y.mean()
    flat, row = np.concatenate(texts), np.repeat(np.arange(n), [len(t) for t in texts])
    seen = np.bincount(flat, minlength=FEATURES)
    toxic = np.bincount(flat, y[row], minlength=FEATURES)
    # Keep the words that lean most clearly to either side.
    lean = np.abs(toxic - seen * positive) / np.sqrt(seen * max(positive * (1 - positive), 1e-9) + 1e-9)
    lean[seen < min(LEAST_DOCUMENTS, n)] = 0
    chosen = np.sort(np.argsort(-lean, kind="stable")[:MOST_WEIGHTS])
    x = np.zeros((n, len(chosen)), np.float32)
    other = np.zeros((n, len(chosen)), np.float32)
    place = np.full(FEATURES, -1)
    place[chosen] = np.arange(len(chosen))
    for to, features in ((x, texts), (other, swapped)):
        for i, f in enumerate(features):
            at = place[f]
            to[i, at[at >= 0]] = 1
    differing = (x != other).any(axis=1)
    gap = x[differing] - other[differing]

    w, bias = np.zeros(len(chosen), np.float32), float(np.log((positive + 1e-3) / (1 - positive + 1e-3)))
    ahead, momentum = w.copy(), 1.0
    norm = np.ones(len(chosen), np.float32)
    for _ in range(20):
        norm = x.T @ (x @ norm)
        size = np.linalg.norm(norm)
        norm /= max(size, 1e-9)
    step = float(1 / (size / 4 + n / 4 + SWAP_PENALTY * 2 * max(len(gap), 1)))
    # Single precision throughout; one wider number would copy the whole of x at every step.
    y = y.astype(np.float32)
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(-(x @ ahead + np.float32(bias)))) - y
        slope = x.T @ error + SWAP_PENALTY * gap.T @ (gap @ ahead)
        moved = ahead - step * slope
        nxt = np.sign(moved) * np.maximum(np.abs(moved) - step * SPARSITY, 0)
        bias -= float(error.mean()) * 4
        faster = (1 + math.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead, w, momentum = nxt + (momentum - 1) / faster * (nxt - w), nxt, faster
    weights = np.zeros(FEATURES, np.float32)
    weights[chosen] = w
    return ToxicityModel(weights, bias)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1; missing and empty texts get that of no words."""
    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(word_features(t)) for t in texts], dtype="float64")

    return of(text)


def held_out(id_col: Column) -> Column:
    """A fixed fifth of the documents, by id, whose labels no model sees."""
    return F.crc32(id_col.cast("string")) % 5 == 0


def with_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "toxic", most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Id, text and label of documents that ``labels`` marks with 0 or 1, at most
    ``most_labelled`` of them: those with the lowest id hashes.

    The rows are chosen by their ids alone.  The short list then travels to the
    texts, which stay where they are.
    """
    known = (labels.where(column(label_col).isin(0, 1)).select(column(id_col).alias("_id"), column(label_col).alias("_label"))
             .join(docs.select(column(id_col).alias("_doc")).distinct(), F.col("_id") == F.col("_doc"), "left_semi").distinct())
    place = F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # Half as many again as are wanted, so that sorting never gathers all labelled ids.
    known = settled(known.withColumn("_place", place))
    near = known.where(F.col("_place") <= (1.5 * most_labelled + 100) / max(1, known.count()))
    picked = settled(near.orderBy("_place", "_id", "_label").limit(most_labelled).select("_id", "_label"))
    texts = docs.select(column(id_col).alias(id_col), column(text_col).alias(text_col))
    return texts.join(F.broadcast(picked), column(id_col) == F.col("_id")).select(
        column(id_col), column(text_col), F.col("_label").alias(label_col))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    docs = documents(spark, tables_dir)
    labelled = with_labels(docs, read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    model = learned(labelled.select(F.col("doc_id").cast("string").alias("id"), "text", F.col("toxic").cast("int").alias("label")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_of(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
