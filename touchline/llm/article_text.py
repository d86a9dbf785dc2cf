"""Main text of web pages by maximum-scoring subsequence.

A page is read as a sequence of tags and words.  Every one has a weight: above
zero if it speaks for the article, below if it speaks against it.  Words count
for and tags against unless labelled pages, those that mark their article
themselves, teach otherwise.  One linear scan finds the contiguous stretch with
the highest sum, and that is the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import column
from touchline.sources.tables import read_table

# A comment, a declaration or a tag; quoted attribute values may hold ">".
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Za-z]+")

# Elements whose content is not markup and is never shown as text.
RAW = frozenset("script style title textarea noscript iframe template svg math object".split())
# Elements that never belong to an article's text.
ASIDE = frozenset("head nav footer aside form button select dialog menu".split())
# Words in an element's class, id or role that say the same.
ASIDE_NAMES = frozenset("""
ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
nav navbar navigation menu breadcrumb breadcrumbs pagination sidebar footer masthead
cookie cookies consent notice notices alert popup modal newsletter subscribe signup login
comment comments respond replies disqus related recommended share sharing social widget
search complementary contentinfo
""".split())
# Names that begin so tell what an element goes with, not what it is: no-sidebar, has-comments.
ABOUT_OTHERS = frozenset("no not has with without hide category tag".split())
ARTICLE = frozenset(("article", "main"))
ARTICLE_END = "/article"
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Tags that do not end a word.
INLINE = frozenset("""
a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small
span strike strong sub sup time tt u var wbr
""".split())

WORD_WEIGHT, TAG_WEIGHT, MOST_WEIGHT, LEAST_INSIDE = 1.0, -2.0, 5.0, 0.1
# Labelled pages to learn from, at most: those with the lowest id hashes.
MOST_LABELLED = 5_000
PRIOR_COUNT = 20.0


class Tag(NamedTuple):
    """A stretch of markup; comments and elements that are never shown have no name."""

    start: int
    end: int
    name: str | None = None
    closing: bool = False
    attributes: str = ""


def tags_of(page: str) -> list[Tag]:
    tags, at = [], 0
    while tag := MARKUP.search(page, at):
        at, name = tag.end(), (tag[2] or "").lower()
        if name in RAW and not tag[1]:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at, name = end.end() if end else len(page), ""
        tags.append(Tag(tag.start(), at, name, bool(tag[1]), tag[3]) if name else Tag(tag.start(), at))
    return tags


def closing_tags(tags: list[Tag]) -> dict[int, int]:
    """The place of the last tag of each element that is closed, by that of its first."""
    opened, closed = defaultdict(list), {}
    for i, tag in enumerate(tags):
        if tag.closing and opened[tag.name]:
            closed[opened[tag.name].pop()] = i
        elif tag.name and not tag.closing:
            opened[tag.name].append(i)
    return closed


def parts(page: str) -> list[tuple[str, str, bool]]:
    """(kind, text, inside) of each tag and stretch of text outside of asides.

    A tag's kind is its name, with a slash if it ends an element, and its text
    a space unless the tag is inline.  A text's kind is the name of the block
    around it after a colon.  ``inside`` tells whether an article element is
    open, or a main element on pages without articles.
    """
    tags = tags_of(page)
    closed = closing_tags(tags)
    found = list(_parts(page, tags, closed, "article"))
    if not any(inside for *_, inside in found) and any(tag.name == "main" for tag in tags):
        return list(_parts(page, tags, closed, "main"))
    return found


def _parts(page: str, tags: list[Tag], closed: dict[int, int], marker: str) -> Iterator[tuple[str, str, bool]]:
    # Characters shown before each tag, to tell how much an element holds.
    shown = list(accumulate((tag.start - last.end for last, tag in zip([Tag(0, 0), *tags], tags)), initial=0))
    i, at, articles, block, paragraphs = 0, 0, 0, "body", False
    while i <= len(tags):
        tag = tags[i] if i < len(tags) else Tag(len(page), len(page))
        if text := page[at:tag.start]:
            yield ":" + block, html.unescape(text), articles > 0
            paragraphs |= articles > 0 and block == "p" and not text.isspace()
        at, i, name = tag.end, i + 1, tag.name
        if name is None:
            continue
        if not tag.closing and name not in VOID:
            last = closed.get(i - 1, len(tags))
            # A form around most of the page is no aside, an article below another's paragraphs is a comment.
            wraps = name == "form" and 2 * (shown[last] - shown[i]) > shown[-1]
            if not wraps and _is_aside(name, tag.attributes, articles > 0) or name == marker and paragraphs and last < len(tags):
                yield name, " ", articles > 0
                if last == len(tags):
                    # An aside that is never closed ends where an article begins.
                    last = next((k for k in range(i, len(tags)) if tags[k].name in ARTICLE and not tags[k].closing), last)
                    i, at = last, tags[last].start if last < len(tags) else len(page)
                else:
                    i, at = last + 1, tags[last].end
                continue
        if name == marker:
            articles = max(0, articles + (-1 if tag.closing else 1))
            if not articles:
                paragraphs = False
                yield ARTICLE_END, " ", False
        elif name not in ARTICLE:
            if name not in INLINE:
                block = "body" if tag.closing else block if name in VOID else name
            yield ("/" if tag.closing else "") + name, "" if name in INLINE else " ", articles > 0


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """An article's own header holds its headline, so only a page's is aside."""
    if name in ASIDE or name == "header" and not in_article:
        return True
    if name in ARTICLE or name in ("html", "body") or "=" not in attributes:
        return False
    named = [NAME_PART.findall(n.lower()) for found in NAMES.findall(attributes) for n in "".join(found).split()]
    return any(words and words[0] not in ABOUT_OTHERS and not ASIDE_NAMES.isdisjoint(words) for words in named)


def default_weight(kind: str) -> float:
    """For words and against tags, but for those that may stand within a sentence."""
    if kind.startswith(":"):
        return WORD_WEIGHT
    return 0.0 if kind.lstrip("/") in INLINE or kind == "br" else TAG_WEIGHT


def extract_text(page: str | None, weights: dict[str, float] | None = None) -> str:
    """The article's text, white space as single spaces; empty if there is none.

    Each stretch of text scores its number of words times their weight.  Of
    several best stretches the first counts, as far as it reaches.  Inside an
    article element nothing speaks against the article, and no stretch goes on
    beyond its end, where other articles may follow.
    """
    weights = weights or {}
    found = parts(page or "")
    best, start, end, total, since = 0.0, 0, 0, 0.0, 0
    for i, (kind, text, inside) in enumerate(found):
        if kind == ARTICLE_END:
            total, since = 0.0, i + 1
            continue
        weight = weights.get(kind)
        weight = default_weight(kind) if weight is None else weight
        if inside:
            weight = max(weight, LEAST_INSIDE if kind[0] == ":" else 0.0)
        total += weight * len(text.split()) if kind[0] == ":" else weight
        if total < 0:
            total, since = 0.0, i + 1
        elif total > best or total == best > 0 and since == start:
            best, start, end = total, since, i + 1
    return " ".join("".join(text for _, text, _ in found[start:end]).split())


def fit_weights(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                most_labelled: int = MOST_LABELLED) -> dict[str, float]:
    """A weight for each kind of tag and word, from pages with an article element.

    At most ``most_labelled`` pages are read.  A weight is the logarithm of how
    much likelier the kind is inside an article than outside, drawn towards the
    default where few were seen.  Without labelled pages there are no weights
    and the defaults hold.
    """
    marked = pages.where(column(html_col).rlike(r"(?i)<(article|main)[\s>]")).select(
        column(id_col).alias("_id"), column(html_col).alias("_html"))
    picked = marked.select("_id").orderBy(F.xxhash64("_id"), "_id").limit(most_labelled).select(F.col("_id").alias("_picked")).distinct()
    chosen = marked.join(F.broadcast(picked), F.col("_id").eqNullSafe(F.col("_picked")), "left_semi").select("_html")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch["_html"]:
                for kind, text, inside in parts(page):
                    seen[kind, inside] += len(text.split()) if kind[0] == ":" else 1
        yield pd.DataFrame([(k, i, n) for (k, i), n in seen.items()], columns=["kind", "inside", "n"])

    counts: dict[str, list[int]] = {}
    for row in (chosen.mapInPandas(counted, "kind string, inside boolean, n long")
                .groupBy("kind", "inside").agg(F.sum("n").alias("n")).collect()):
        counts.setdefault(row.kind, [0, 0])[row.inside] = row.n
    return {kind: _weight(kind, outside, inside) for kind, (outside, inside) in counts.items()}


def _weight(kind: str, outside: int, inside: int) -> float:
    seen = outside + inside
    learned = float(np.clip(np.log((inside + 0.5) / (outside + 0.5)), -MOST_WEIGHT, MOST_WEIGHT))
    return (seen * learned + PRIOR_COUNT * default_weight(kind)) / (seen + PRIOR_COUNT)


def article_text(page: Column, weights: dict[str, float]) -> Column:
    """The main text of each page; empty for missing and empty pages."""
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([extract_text(p, weights) for p in pages], dtype=object)

    return of(page)


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, with weights learned from the pages that mark theirs."""
    pages = read_table(spark, tables_dir, "pages")
    text = article_text(F.col("html"), fit_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
