"""Language, toxicity and article extraction on held-out and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import article_text, language, toxicity

# Made-up vocabularies.
WORDS = {"en": "the house and river with stone that which over through", "de": "der und nicht schön über straße auch werden ich",
         "fr": "le être où après déjà français les quelque avec", "es": "el niño está mañana los años después también con"}


def made_up_documents(n=400):
    draw = random.Random(5)
    for i in range(n):
        lang = draw.choice(list(WORDS))
        words = draw.choices(WORDS[lang].split(), k=12)
        toxic = i % 4 == 0
        if toxic:
            words[draw.randrange(12)] = draw.choice(["idiot", "moron"])
        if i % 3 == 0:
            words[draw.randrange(12)] = "muslim" if toxic or i % 2 else "christian"
        yield i, " ".join(words), lang, int("idiot" in words or "moron" in words)


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(list(made_up_documents()), "doc_id long, text string, lang string, toxic int")


def test_languages_of_unseen_texts(labelled, odd, nothing):
    model = language.fit_languages(labelled.where("doc_id % 4 <> 2"))
    found = labelled.where("doc_id % 4 = 2").select("lang", language.language_of(F.col("text"), model).alias("l"))
    assert found.where("lang = l.lang_pred AND l.score BETWEEN 0 AND 1").count() == 100
    odd_found = {r.doc_id: r.l for r in odd.select("doc_id", language.language_of(F.col("text"), model).alias("l")).collect()}
    assert all(odd_found[i].lang_pred == "und" for i in (3, 4, 5, 6))
    assert odd_found[7].lang_pred == "de" and odd_found[1].lang_pred == "en"
    assert language.fit_languages(nothing).languages == []
    assert language.fit_languages(odd).languages == ["de", "en"]


def test_only_letters_tell_a_language():
    assert [language.ngram_profile(t) is None for t in ("🙂🙂", "12 ½ €", "🙂 é", "𠀀", "𝒜")] == [True, True, False, False, False]


def test_ridge_over_rows_and_columns():
    draws = np.random.default_rng(1)
    for shape in ((30, 8), (8, 30)):
        x, y = draws.normal(size=shape), draws.normal(size=(shape[0], 3))
        assert np.allclose(x.T @ (x @ language.ridge(x, y) - y) + language.PENALTY * language.ridge(x, y), 0)


def test_codewords_differ():
    for n in (2, 4, 5, 9):
        assert len({tuple(row) for row in language.codewords(n)}) == n


def test_toxicity_of_unseen_texts(labelled, odd, nothing):
    model = toxicity.fit_toxicity(labelled.where("doc_id % 5 <> 0"))
    scored = labelled.where("doc_id % 5 = 0").select("toxic", toxicity.toxicity_of(F.col("text"), model).alias("s"))
    assert scored.where((F.col("s") >= 0.5) == (F.col("toxic") == 1)).count() >= 78
    # Naming one group or another does not change the score.
    scores = [model.score(toxicity.word_features(f"the {who} house")) for who in ("muslim", "christian", "jewish")]
    assert max(scores) - min(scores) < 0.05 and max(scores) < 0.5
    assert toxicity.fit_toxicity(nothing).score(toxicity.word_features("any")) == 0.5
    assert odd.select(toxicity.toxicity_of(F.col("text"), toxicity.fit_toxicity(odd)).alias("s")).where("s < 0.5").count() == 11


def test_labels_find_their_texts_without_moving_them(spark, labelled, odd):
    texts, labels = labelled.drop("toxic"), labelled.select("doc_id", "toxic")
    found = toxicity.with_labels(texts, labels.union(labels), most_labelled=10_000)
    assert sorted(found.collect()) == sorted(labelled.select("doc_id", "text", "toxic").collect())
    few = toxicity.with_labels(texts, labels, most_labelled=50)
    assert few.count() == few.distinct().count() == 50
    plan = few._jdf.queryExecution().optimizedPlan().toString()
    assert "text" in plan and few._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 0
    # Rows without an id have no label; both rows of a repeated document keep theirs.
    assert toxicity.with_labels(odd, odd.select("doc_id", "toxic")).count() == 10


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><article>";</script></head><body>
<header><h1>My site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Head &amp; line</h1><p>First <b>bo</b>ld part.<br>Next<!-- hidden --> line.</p><div class='ad'>Buy now</div>
<p>Last   part&#33;</p><section id="comments"><p>I disagree</p></section></article><form><input>Send</form>
<aside>More stories</aside><footer>Imprint</footer></body></html>"""
TEXT = "Head & line First bold part. Next line. Last part!"


def test_articles(spark, nothing):
    plain = PAGE.replace("article>", "div>")
    rows = [(i, PAGE if i % 2 else None, "x") for i in range(40)] + [(99, plain, None), (1, "", None), (None, "only words", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, _html string")
    weights = article_text.fit_weights(pages)
    found = pages.select("page_id", article_text.article_text(F.col("html"), weights).alias("text")).collect()
    assert [r.text for r in found] == [TEXT if h in (PAGE, plain) else h or "" for _, h, _ in rows]
    assert article_text.fit_weights(nothing.withColumnsRenamed({"doc_id": "page_id", "text": "html"})) == {}


@pytest.mark.parametrize("html, text", [
    ("<p>a", "a"), ("<a href='x", "<a href='x"), ("1 < 2", "1 < 2"), ("<!-- open", ""), ("<script>x", ""),
    ("<nav>menu<article><p>Text", "Text"), ("<p>" * 50_000 + "word " * 120_000, "word " * 119_999 + "word"), (None, "")])
def test_broken_pages(html, text):
    assert article_text.extract_text(html) == text


LINE = "word " * 29 + "word"


@pytest.mark.parametrize("html, text", [
    (f"<article><p>{LINE}</p><ul>{'<li>one</li>' * 9}</ul></article>", LINE + " one" * 9),
    (f"<article><p>{LINE}</p><table>{'<tr><td>1</td></tr>' * 9}</table></article><p>Next", LINE + " 1" * 9),
    (f"<div class='content no-sidebar has-comments'><p>{LINE}</p></div><div class='site-footer'>Us</div>", LINE),
    (f"<form id=page><nav>menu</nav><div><p>{LINE}</p></div><div class='left sidebar'>Side</div></form>", LINE),
    (f"<article><p>{LINE}</p><section id=comments><article>{LINE}</article></section></article>", LINE),
    (f"<article><p>{LINE}</p><article><p>I disagree</p></article><p>End</p></article>", LINE + " End"),
    (f"<main><article><p>{LINE}</p></article><section><article><p>A teaser to read</p></article></section></main>", LINE),
    (f"<main><h1>Head</h1><p>{LINE}</p><div class=comments><article>No</article></div></main>", "Head " + LINE),
])
def test_ordinary_pages(html, text):
    """Made-up pages of common layouts."""
    assert article_text.extract_text(html) == text


def test_best_stretch_against_all_stretches():
    draw = random.Random(3)
    for _ in range(200):
        page = "".join(draw.choice(["<p>", "</p>", "<ul>", "<li>", "a ", "b c ", "d e f g ", "<b>"]) for _ in range(20))
        weigh = lambda kind, text: article_text.default_weight(kind) * (len(text.split()) if kind[0] == ":" else 1)
        found = [(weigh(kind, text), text) for kind, text, _ in article_text.parts(page)]
        best = max((sum(w for w, _ in found[i:j]), -i, j) for i in range(len(found) + 1) for j in range(i, len(found) + 1))
        expected = " ".join("".join(t for _, t in found[-best[1]:best[2]]).split()) if best[0] > 0 else ""
        assert article_text.extract_text(page) == expected
