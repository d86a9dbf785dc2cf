"""Token counts of a unigram tokenizer without tokenizing.

A unigram tokenizer cuts every word into the vocabulary pieces whose scores add
up highest.  To count tokens only the best sum and its number of pieces matter,
so one pass over a word carries these two per position.  An Aho-Corasick
automaton lists the pieces that end at each position, longest first; of equal
sums the one with the longest last piece stays, as in the tokenizer itself.

Scores are log probabilities.  A file made for merging pairs holds the order of
its merges instead, so its pieces get the probabilities that they have in the
texts at hand.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import column, documents

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Counts of words seen before that a task keeps, and the longest words among them.
MOST_REMEMBERED, LONGEST_REMEMBERED = 400_000, 40


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with scores.  With ``byte_fallback`` an unknown character counts
    as its UTF-8 bytes; without, each run of them as one token."""
    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool = True


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces and scores of a SentencePiece model file as they stand.

    Control, byte and unknown pieces stand for no text and are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return Vocabulary(tuple((model.id_to_piece(i), model.get_score(i)) for i in ids
                            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))),
                      any(model.is_byte(i) for i in ids))


def fitted_vocabulary(rows: DataFrame, path: str, text_col: str = "text") -> Vocabulary:
    """Pieces of a SentencePiece model file, scored by how often they occur in ``rows``.

    The file's own tokenizer cuts every text, and a piece's score is the log of
    its share of all pieces.  Each counts once more than it was found, so that
    none is impossible.
    """
    model, pieces = sentencepiece.SentencePieceProcessor(model_file=path), read_vocabulary(path)
    proto = model.serialized_model_proto()

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        space, found = model.piece_to_id(SPACE), np.zeros(model.get_piece_size(), np.int64)
        for batch in batches:
            words = Counter()
            for text in batch["text"]:
                words.update(words_of(text))
            cuts = [ids or [space] for ids in model.encode(list(words), num_threads=1)]
            times = np.repeat(np.fromiter(words.values(), np.int64), np.fromiter(map(len, cuts), np.int64))
            np.add.at(found, np.fromiter(chain.from_iterable(cuts), np.int64), times)
        seen = np.flatnonzero(found)
        yield pd.DataFrame({"piece": seen, "n": found[seen]})

    counts = (rows.select(column(text_col).alias("text")).mapInPandas(counted, "piece long, n long")
              .groupBy("piece").agg(F.sum("n").alias("n")).collect())
    found = {model.id_to_piece(r.piece): r.n for r in counts}
    times = [(piece, found.get(piece, 0) + 1) for piece, _ in pieces.pieces]
    total = sum(n for _, n in times)
    return Vocabulary(tuple((piece, math.log(n / total)) for piece, n in times), pieces.byte_fallback)


def words_of(text: str | None) -> list[str]:
    """A text cut before every space, without the spaces; none if it is missing or empty."""
    if not text:
        return []
    words = text.replace(" ", SPACE).split(SPACE)
    return words if words[0] else words[1:]


class TokenCounter(dict):
    """Tokens per word, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), score))
        if vocabulary.pieces:
            self.automaton.make_automaton()
        self.single = {piece for piece, _ in vocabulary.pieces if len(piece) == 1}
        self.unknown = min((score for _, score in vocabulary.pieces), default=0.0) - UNKNOWN_PENALTY
        self.by_byte = vocabulary.byte_fallback
        self.empty = not vocabulary.pieces

    def __missing__(self, word: str) -> int:
        n = self.count(word)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = n
        return n

    def count(self, word: str) -> int:
        """Tokens of one word with its leading space mark."""
        word = SPACE + word
        best, tokens = [0.0] + [None] * len(word), [0] * (len(word) + 1)
        open_run = [False] * (len(word) + 1)
        done = 0
        for last, (length, score) in () if self.empty else self.automaton.iter(word):
            while done < last:
                done += 1
                self._unknown_at(word, done, best, tokens, open_run)
            end = last + 1
            total = best[end - length] + score
            if best[end] is None or total > best[end]:
                best[end], tokens[end] = total, tokens[end - length] + 1
        while done < len(word):
            done += 1
            self._unknown_at(word, done, best, tokens, open_run)
        return tokens[-1]

    def _unknown_at(self, word: str, end: int, best: list, tokens: list, open_run: list) -> None:
        """Let a character without a piece of its own end at ``end``."""
        char = word[end - 1]
        if char in self.single:
            return
        total = best[end - 1] + self.unknown
        if best[end] is None or total > best[end]:
            width = len(char.encode("utf-8", "surrogatepass")) if self.by_byte else 1 - open_run[end - 1]
            best[end], tokens[end], open_run[end] = total, tokens[end - 1] + width, True

    def of_text(self, text: str | None) -> int:
        """Tokens of a whole text; 0 if it is missing or empty."""
        if len(self) > MOST_REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, words_of(text)))


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Number of tokens of each text."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            yield pd.Series([counter.of_text(t) for t in texts], dtype="int64")

    return of(text)


def count_tokens(rows: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id and ``n_tokens``.

    Rows are counted on their own, so repeated rows and ids stay as they are.
    Other columns are ignored; an empty table gives an empty result.
    """
    return rows.select(column(id_col).alias(id_col), token_count(column(text_col), vocabulary).alias("n_tokens"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document for a unigram tokenizer with the pieces of
    ``piece_bpe_32k.model``, scored by their shares in all documents.  The file
    is in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, tables_dir)
    return count_tokens(docs, fitted_vocabulary(docs, path))
