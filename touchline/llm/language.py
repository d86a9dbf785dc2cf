"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit a binary classifier on
letter n-grams tells the languages with a 1 from those with a 0.  Decoding
adds up, per language, how badly its codeword fits the classifiers' margins,
each bit weighted by how well it was learned, and takes the best fit.  Since
codewords differ in many bits, single misjudged bits do no harm, and a narrow
lead over the next language marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.tables import column, documents

UNDETERMINED = "und"
FEATURE_BITS = 12
# Letter n-grams of 1, 2 and 3 are hashed by multiplying with odd 32-bit numbers.
FACTORS = np.array([2654435761, 2246822519, 3266489917], np.uint32)
CHARS_AT_ONCE = 1 << 20
# Whether each code point is a letter; there are none from this end on.
LETTERS_END = 0x40000
IS_LETTER = np.array([chr(i).isalpha() for i in range(LETTERS_END)])
# Labelled texts to learn from, at most, per language: those with the lowest id hashes.
TEXTS_PER_LANGUAGE = 500
RANK_PARTS = 64
PENALTY = 1.0
# A text is ambiguous if its language's share is below this.
CLEAR_SHARE = 0.6
SHARPNESS = 4.0


def ngram_profile(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed n-gram frequencies; None if there is no letter.

    Case, digits and punctuation do not count.  The whole text is read, in
    pieces that overlap by an n-gram's length.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    counts, found = np.zeros(1 << FEATURE_BITS), False
    for at in range(0, len(codes), CHARS_AT_ONCE):
        part = codes[max(0, at - len(FACTORS) + 1):at + CHARS_AT_ONCE]
        is_letter = IS_LETTER[np.minimum(part, LETTERS_END - 1)]
        found = found or bool(is_letter.any())
        part = np.where(is_letter, part, np.uint32(32))
        part = part[np.concatenate(([True], (part[1:] != 32) | (part[:-1] != 32)))]
        gram = np.zeros(len(part), np.uint32)
        for n, factor in enumerate(FACTORS):
            if len(part) > n:
                gram = gram[:len(part) - n] * np.uint32(31) + part[n:] * factor
                counts += np.bincount((gram * factor) >> np.uint32(32 - FEATURE_BITS), minlength=len(counts))
    if not found:
        return None
    roots = np.sqrt(counts)
    return (roots / np.linalg.norm(roots)).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language.

    Up to 5 languages get every way to divide them in two.  More get random
    divisions, of which the set with the most distant codewords is kept.
    """
    if languages <= 5:
        splits = range(1, max(2, 2 ** (languages - 1)))
        return np.array([[1 if s >> k & 1 else -1 for s in splits] for k in range(languages)])
    length, draws = int(np.ceil(10 * np.log2(languages))), np.random.default_rng(42)
    candidates = (draws.choice([-1, 1], (languages, length)) for _ in range(200))
    return max(candidates, key=lambda code: -np.max(code @ code.T - length * np.eye(languages)))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def shares(self, profiles: np.ndarray) -> np.ndarray:
        """Per text and language, a share from 0 to 1 that falls with the loss."""
        margins = profiles @ self.weights + self.bias
        misfit = np.log1p(np.exp(-SHARPNESS * margins[:, None, :] * self.codes[None])) @ self.trust
        fit = np.exp(-(misfit - misfit.min(axis=1, keepdims=True)))
        return fit / fit.sum(axis=1, keepdims=True)


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  most_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``most_per_language`` texts of each language.

    Rows without a language or without a letter in the text teach nothing.
    Executors turn texts into n-gram profiles; only those reach the driver.
    The bits are learned together by ridge regression on +1 and -1.
    """
    known = (labelled.where(column(lang_col).isNotNull())
             .select(column(id_col).alias("_id"), column(lang_col).alias("_lang"), F.xxhash64(column(id_col)).alias("_hash")))
    # First within parts of a language, so that a common one never meets in one task.
    for part in (F.pmod("_hash", F.lit(RANK_PARTS)), F.lit(0)):
        order = Window.partitionBy("_lang", part).orderBy("_hash", "_id")
        known = known.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most_per_language)
    picked = known.select(F.col("_id").alias("_picked")).distinct()
    texts = (labelled.where(column(lang_col).isNotNull())
             .select(column(id_col).alias("_id"), column(lang_col).alias("lang"), column(text_col).alias("text"))
             .join(F.broadcast(picked), F.col("_id") == F.col("_picked"), "left_semi").select("lang", "text"))

    def profiled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(lang, p.tobytes()) for lang, p in zip(batch.lang, map(ngram_profile, batch.text)) if p is not None]
            yield pd.DataFrame(found, columns=["lang", "profile"])

    rows = sorted((r.lang, bytes(r.profile)) for r in texts.mapInPandas(profiled, "lang string, profile binary").collect())
    languages = sorted({lang for lang, _ in rows})
    codes = codewords(len(languages))
    if not rows:
        return LanguageModel([], codes, np.zeros((1 << FEATURE_BITS, 1)), np.zeros(1), np.ones(1))
    x = np.array([np.frombuffer(p, np.float32) for _, p in rows], np.float64)
    known = np.array([languages.index(lang) for lang, _ in rows])
    # Every language counts alike, however many texts it has.
    weight = np.sqrt(1 / np.bincount(known)[known] * len(rows) / len(languages))[:, None]
    y, centre = codes[known].astype(float), x.mean(axis=0)
    weights = ridge((x - centre) * weight, y * weight)
    bias = -centre @ weights
    right = ((x @ weights + bias) * y > 0).mean(axis=0)
    return LanguageModel(languages, codes, weights, bias, right / right.sum() * min(len(right), 7))


def ridge(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Penalised least squares, solved over rows or columns, whichever are fewer."""
    rows, columns = x.shape
    if rows > columns:
        return np.linalg.solve(x.T @ x + PENALTY * np.eye(columns), x.T @ y)
    return x.T @ np.linalg.solve(x @ x.T + PENALTY * np.eye(rows), y)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` (its share, 0 to 1) and ``ambiguous``.

    Texts that are missing or hold no letter are ``und`` with score 0 and not
    ambiguous; so is everything if the model knows no language.
    """
    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                profile = ngram_profile(text) if model.languages else None
                if profile is None:
                    out.append((UNDETERMINED, 0.0, False))
                else:
                    shares = model.shares(profile[None])[0]
                    best = int(shares.argmax())
                    out.append((model.languages[best], float(shares[best]), bool(shares[best] < CLEAR_SHARE)))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "ambiguous"])

    return of(text)


def held_out(id_col: Column) -> Column:
    """A fixed quarter of the documents, by id, that no model learns from."""
    return F.crc32(id_col.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, tables_dir)
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language_of(F.col("text"), model).alias("_language"))
            .select("doc_id", "held_out", "_language.*"))
