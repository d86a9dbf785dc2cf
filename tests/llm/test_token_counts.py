"""Token counts against the tokenizers library's unigram model."""

import math
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer, models, pre_tokenizers

from touchline.llm.tables import documents
from touchline.llm.token_counts import (TokenCounter, Vocabulary, count_tokens, document_token_counts,
                                        fitted_vocabulary, read_vocabulary)

SMALL = Vocabulary((("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -3.0), ("ba", -2.0),
                    ("abab", -4.0), ("bab", -3.0), ("é", -2.5)), byte_fallback=False)


def library_counts(vocabulary: Vocabulary, texts: list[str]) -> list[int]:
    extra = [("<unk>", 0.0)] + [(f"<0x{i:02X}>", 0.0) for i in range(256)] * vocabulary.byte_fallback
    model = models.Unigram(extra + list(vocabulary.pieces), unk_id=0, byte_fallback=vocabulary.byte_fallback)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def made_up_texts(alphabet: str, n: int) -> list[str]:
    draw = random.Random(7)
    return ["".join(draw.choice(alphabet) for _ in range(draw.randint(0, 40))) for _ in range(n)]


def test_ties_and_unknown_runs_match_the_library():
    texts = ["", " ", "  a", "abab", "zz a zzz", *made_up_texts("aabb zé", 2000)]
    counter = TokenCounter(SMALL)
    assert [counter.of_text(t) for t in texts] == library_counts(SMALL, texts)


def test_real_vocabulary_matches_the_library():
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["The quick brown fox.\nJumps  over", "naïve 東京 🙂🙂 ▁x", *made_up_texts("etaoin shrdlu ETA\n,.é漢🙂", 500)]
    counter = TokenCounter(vocabulary)
    assert [counter.of_text(t) for t in texts] == library_counts(vocabulary, texts)


def test_documents_are_counted_with_probabilities_of_their_own_pieces(spark, small_tables):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = {r.doc_id: r.text or "" for r in documents(spark, small_tables).select("doc_id", "text").collect()}
    cut = sentencepiece.SentencePieceProcessor(model_file=path).encode(list(texts.values()), out_type=str)
    seen, whole = Counter(piece for pieces in cut for piece in pieces), read_vocabulary(path)
    total = sum(seen[piece] + 1 for piece, _ in whole.pieces)
    scored = Vocabulary(tuple((piece, math.log((seen[piece] + 1) / total)) for piece, _ in whole.pieces))
    counts = {r.doc_id: r.n_tokens for r in document_token_counts(spark, small_tables).collect()}
    assert counts == dict(zip(texts, library_counts(scored, list(texts.values()))))


def test_no_texts_make_all_pieces_alike(nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert len({score for _, score in fitted_vocabulary(nothing, path).pieces}) == 1


@pytest.mark.parametrize("rows", [[], [(1, None, "x"), (1, "", "x"), (None, "ab ab", None), (2, "ab " * 50_000, "x")]])
def test_odd_rows(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    counter = TokenCounter(SMALL)
    expected = sorted((str(i), counter.of_text(t)) for i, t, _ in rows)
    assert sorted((str(r.doc_id), r.n_tokens) for r in count_tokens(df, SMALL).collect()) == expected
