"""Text scores against plain counts, and against what held-out texts show."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import class_ngrams as cn


def tokens(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", small), None]


def check_counts(found, learned, texts):
    """Compare tokens, known tokens and base score of (text, row) with a plain count."""
    seen = Counter(t for text in learned for t in tokens(text))
    n, distinct = sum(seen.values()), len(seen)
    for text, row in zip(texts, found):
        words = tokens(text)
        assert (row.n_tokens, row.n_known) == (len(words), sum(seen[w] > 0 for w in words))
        assert row.base_score == pytest.approx(sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (distinct + 1))) for w in words))
        assert row.score < 0


def test_scores_of_documents(spark, medium_tables):
    rows = {r.doc_id: r for r in cn.document_scores(spark, medium_tables).collect()}
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet").select("doc_id", "text", cn.held_out(F.col("doc_id")).alias("h")).collect()
    assert sorted(rows) == sorted(d.doc_id for d in docs)
    learned = [d.text for d in docs if not d.h]
    check_counts([rows[d.doc_id] for d in docs], learned, [d.text for d in docs])
    assert {r.train_tokens for r in rows.values()} == {sum(len(tokens(t)) for t in learned)}
    unseen = [rows[d.doc_id] for d in docs if d.h]
    assert all(r.held_out for r in unseen)
    # Classes must tell more than frequencies, by a fifth of a digit per word at least.
    assert sum(r.score - r.base_score for r in unseen) > 0.2 * sum(r.n_tokens for r in unseen)


@pytest.fixture(scope="module")
def sentences(spark):
    """Made-up sentences: a determiner, a noun, a verb, in one of two languages."""
    draw = random.Random(2)
    kinds = [[["the", "a"], [f"thing{i}" for i in range(20)], [f"does{i}" for i in range(20)]],
             [["der", "ein"], [f"ding{i}" for i in range(20)], [f"macht{i}" for i in range(20)]]]
    texts = [" ".join(draw.choice(words) for _ in range(5) for words in draw.choice(kinds)) for _ in range(400)]
    return spark.createDataFrame([(t,) for t in texts], "text string")


def test_words_of_a_kind_share_classes(sentences, monkeypatch):
    monkeypatch.setattr(cn, "CLASSES", 12)
    model, _ = cn.fit_classes(sentences)
    of = {w: model.classes[i] for w, i in zip(model.words.listed, model.words.items)}
    kinds = ["thing", "does", "ding", "macht"]
    shared = {k: {of[f"{k}{i}".encode()] for i in range(20)} for k in kinds}
    assert not any(shared[a] & shared[b] for a in kinds for b in kinds if a != b)


@pytest.mark.parametrize("item_share, listed_share", [(2e-5, 2e-6), (0.02, 0.01)])
def test_probabilities_add_up_to_one(spark, sentences, monkeypatch, item_share, listed_share):
    """All words and one unseen word per ending, each as a text of its own, after the start."""
    monkeypatch.setattr(cn, "ITEM_SHARE", item_share)
    monkeypatch.setattr(cn, "LISTED_SHARE", listed_share)
    model, counts = cn.fit_classes(sentences)
    words = [bytes(r.word).decode() for r in counts.collect()]
    unseen = ["zz" + e.decode() for e in model.words.endings] + ["zz?!"]
    found = cn.score_texts(spark.createDataFrame(list(enumerate(words + unseen)), "doc_id long, text string"), model, counts).collect()
    ends = {w: model.follows[model.classes[model.words.places([w.encode()], model.words.finder())[1][0]], 0] + model.emits[0] for w in words + unseen}
    total = sum(10 ** (r.score - (ends[w] if w else 0)) for r, w in zip(sorted(found), words + unseen))
    assert total == pytest.approx(1)
    assert np.allclose((10 ** model.follows).sum(axis=1), 1)
    check_counts(sorted(found), [r.text for r in sentences.collect()], words + unseen)


def test_odd_rows(odd, odd_rows, nothing):
    model, counts = cn.fit_classes(odd.select("text"))
    found = cn.score_texts(odd, model, counts).collect()
    order = lambda pairs: sorted(pairs, key=lambda p: (p[0] or 0, len(p[1] or "")))
    texts = order([(r[0], r[1]) for r in odd_rows])
    check_counts(sorted(found, key=lambda r: (r.doc_id or 0, r.n_tokens)), [r[1] for r in odd_rows], [t for _, t in texts])
    assert cn.score_texts(nothing, model, counts).count() == 0
    unlearned, none = cn.fit_classes(nothing.select("text"))
    assert all(r.n_known == 0 and r.base_score == 0 and r.score < 0 for r in cn.score_texts(odd, unlearned, none).collect())
