"""Alignments against whole texts cut by the libraries themselves."""

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from touchline.llm import token_alignment as ta
from touchline.llm.tables import documents

MEASURES = [*ta.MEASURES, "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def straight(texts, folder):
    """The measures of every text, without caches or shared work."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # Byte-level BPE shows bytes that are no printable Latin-1 character as the characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    chars = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
    groups = []
    for text in texts:
        groups.append([])
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        a_bytes = [bytes(chars[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            continue
        ends = [{end: i + 1 for i, end in enumerate(accumulate(map(len, of)))} for of in (a_bytes, b_bytes)]
        i = j = 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups[-1].append((a[i:ends[0][end]], b[j:ends[1][end]]))
            i, j = ends[0][end], ends[1][end]
    links = [[(x, y) for xs, ys in of for x in xs for y in ys] for of in groups]
    count = Counter(pair for of in links for pair in set(of))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(n, best.get(x, 0))
    join = lambda ids: ",".join(map(str, ids))
    return [(sum(len(x) for x, _ in of), sum(len(y) for _, y in of), len(of), len(pairs),
             sum(count[p] == best[p[0]] for p in pairs), sum(count[p] for p in pairs),
             sha256(";".join(f"{join(x)}|{join(y)}" for x, y in of).encode()).hexdigest() if of else "")
            for of, pairs in zip(groups, links)]


def checked(spark, folder, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: tuple(r[m] for m in MEASURES) for r in ta.align_tokenizers(rows, ta.read_tokenizers(folder)).collect()}
    assert [found[i] for i in range(len(texts))] == straight(texts, folder)


def test_odd_texts(spark, folder):
    texts = [None, "", " ", "  ", "a", "a ", " a", "a  b", "a   b \n c", "\n  x", "\t a", "<s>a</s> <unk> <|endoftext|>", "▁x", "a▁ b",
             "it's  they'll", "日本語 テキスト", "🙂🙂 é", "x\u00a0 y", "x \u00a0y", "!\x1c a", "\x1c b", "e\u0301 ﬁ", "a", "a", "12 345", "x" * 3000]
    draw = random.Random(3)
    texts += ["".join(draw.choices(["a", " ", "\n", "é", "\u3000", "1", "'s", ".", "ing", "\x1f"], k=draw.randint(1, 25))) for _ in range(400)]
    checked(spark, folder, texts)


def test_documents_and_copies(spark, folder, small_tables):
    checked(spark, folder, [r.text for r in documents(spark, small_tables).orderBy("doc_id").limit(60).collect()] * 2)


def test_rare_pairs_and_rare_texts_join_by_shuffle(spark, folder, monkeypatch):
    monkeypatch.setattr(ta, "MOST_BROADCAST_PAIRS", 5)
    monkeypatch.setattr(ta, "COMMON_SHARE", 0.3)
    checked(spark, folder, ["one two three"] * 5 + ["one two", "three four five six", "six", None, "seven one"])


def test_odd_rows(spark, folder, odd, odd_rows, nothing):
    tokenizers = ta.read_tokenizers(folder)
    found = ta.align_tokenizers(odd, tokenizers).collect()
    assert sorted((r.doc_id or 0, *[r[m] for m in MEASURES]) for r in found) == sorted(
        (row[0] or 0, *of) for row, of in zip(odd_rows, straight([r[1] for r in odd_rows], folder)))
    assert ta.align_tokenizers(nothing, tokenizers).count() == 0


def test_pieces_with_a_space_inside_are_not_cut():
    assert ta.joins_across_spaces(["a▁b"]) and not ta.joins_across_spaces(["▁a", "▁▁", "b"])


def test_every_document_has_measures(spark, small_tables):
    found = ta.document_alignments(spark, small_tables)
    assert found.columns == ["doc_id", *MEASURES]
    assert found.count() == documents(spark, small_tables).count()
