"""Benchmark decontamination by template canonicalisation.

Numbers, names and units become typed placeholders, so a question keeps its
template when only its values change.  Windows of template tokens are matched
by hash join.  A document leaks an item if it holds nearly all of the item's
windows and if every value that the item repeats was replaced by one value
throughout: the same person cannot turn into two.  A name at either end of an
item may have run together with a capitalised word beside the copy; that word
is not part of the value.

An item with too few template tokens for a window is looked for word by word, as
other values would make another question of it.

Capitals mark names only in text that has both cases.  So items are looked for
as written and in lower case, which is how texts all in capitals are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import column, documents, settled
from touchline.operators.joins import broadcast_if_small
from touchline.sources.tables import read_table

WINDOW_WORDS = 5
LEAST_COVERED = 0.8
# One or two words are no question; they turn up in any text.
LEAST_WORDS = 3

# A number with its separators, a run of capitalised words, or another word.
CAPITALISED = r"\p{Lu}[\p{Lu}\p{M}'’-]*+\p{Ll}[\p{L}\p{M}'’-]*+"
TOKEN = (r"\p{N}++(?:[.,:/]\p{N}++)*+"
         rf"|{CAPITALISED}(?: {CAPITALISED})*+"
         r"|[\p{L}\p{M}'’]++")
UNITS = (
    "mm cm km kg mg ml kb mb gb kwh mph kmh inch inches foot feet yard yards mile miles metre metres "
    "meter meters kilometre kilometres kilometer kilometers gram grams kilogram kilograms ounce ounces "
    "pound pounds ton tons tonne tonnes litre litres liter liters gallon gallons second seconds minute "
    "minutes hour hours day days week weeks month months year years dollar dollars cent cents euro euros "
    "percent degree degrees"
).split()
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"


def raw_tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))


def template_token(token: Column) -> Column:
    """The placeholder of a value, or the word in lower case."""
    first = F.substring(token, 1, 1)
    lowered, lowered_first = F.lower(token), F.lower(first)
    return (F.when((first != lowered_first) & (token != F.upper(token)), NAME)
            .when(first.rlike(r"^\p{N}"), NUMBER)
            .when(lowered.isin(UNITS), UNIT).otherwise(lowered))


def window_hashes(tokens: Column, words: int) -> Column:
    """One hash for each run of ``words`` template tokens; none if there are fewer."""
    starts = F.when(F.size(tokens) >= words, F.sequence(F.lit(1), F.size(tokens) - (words - 1)))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + (k - 1)) for k in range(words)]))


def exploded(rows: DataFrame, array: str, names: tuple[str, str, str], *kept: str) -> DataFrame:
    """(id, position, element) of an array's elements, and the ``kept`` columns.

    The outer form keeps Spark from testing the array's size in a filter below,
    which would build every array a second time.
    """
    return (rows.select(names[0], *kept, F.posexplode_outer(array).alias(names[1], names[2]))
            .where(F.col(names[1]).isNotNull()))


def template_windows(rows: DataFrame, id_col: str, text_col: str, words: int,
                     names: tuple[str, str, str]) -> DataFrame:
    """(id, position, hash) of every template window."""
    templates = (rows.where(column(id_col).isNotNull())
                 .select(column(id_col).alias(names[0]), raw_tokens(column(text_col)).alias("_raw"))
                 .select(names[0], F.transform("_raw", template_token).alias("_template"))
                 .select(names[0], window_hashes(F.col("_template"), words).alias("_hashes")))
    return exploded(templates, "_hashes", names)


def values(rows: DataFrame, id_col: str, text_col: str, names: tuple[str, str, str]) -> DataFrame:
    """(id, position, value) of every token that a placeholder stands for."""
    tokens = exploded(rows.select(column(id_col).alias(names[0]), raw_tokens(column(text_col)).alias("_raw")), "_raw", names)
    return tokens.where(template_token(F.col(names[2])).isin(NUMBER, NAME, UNIT))


def leaks(rows: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_id_col: str = "item_id", item_text_col: str = "text",
          words: int = WINDOW_WORDS, least_covered: float = LEAST_COVERED) -> DataFrame:
    """One row per document and benchmark item that it leaks: both ids, the
    item's ``n_windows`` and the ``n_found`` of them in the document.

    A leak holds at least ``least_covered`` of the item's windows and replaces
    each repeated value consistently.  Where a window occurs several times in a
    document, the occurrence in line with most of the item's others counts.

    Items with fewer tokens than a window leak where all of their words stand in
    a row.  Of these, items of less than ``LEAST_WORDS`` words match nothing, nor
    do missing or empty texts.  Rows without an id cannot be named and are left
    out; rows sharing an id count as one document.  Other columns are ignored.
    """
    verbatim = short_item_copies(rows, items, id_col, text_col, item_id_col, item_text_col, words)
    items = in_both_cases(items, item_id_col, item_text_col)
    item_windows = template_windows(items, item_id_col, item_text_col, words, ("_item", "_p", "_hash")).distinct()
    lengths = item_windows.groupBy("_item").agg(F.countDistinct("_p").alias("_n"))
    wanted = broadcast_if_small(item_windows.join(lengths, "_item"))
    found = template_windows(rows, id_col, text_col, words, ("_doc", "_q", "_hash")).join(wanted, "_hash")

    # Windows of one copy lie on one diagonal.  Per item window, keep the
    # occurrence on the fullest one.
    found = settled(found.select("_doc", "_item", "_n", "_p", "_q", (F.col("_q") - F.col("_p")).alias("_shift")))
    in_line = found.groupBy("_doc", "_item", "_shift").agg(F.count("*").alias("_line"))
    best = (found.join(in_line, ["_doc", "_item", "_shift"])
            .groupBy("_doc", "_item", "_n", "_p")
            .agg(F.max(F.struct("_line", (-F.col("_q")).alias("_q"))).alias("_best"))
            .select("_doc", "_item", "_n", "_p", (-F.col("_best._q")).alias("_q")))
    covered = (best.groupBy("_doc", "_item", "_n").agg(F.count("*").alias("_found"))
               .where(F.col("_found") >= least_covered * F.col("_n")))
    covered = settled(covered)

    inconsistent = inconsistent_pairs(best.join(covered.select("_doc", "_item"), ["_doc", "_item"], "left_semi"),
                                      rows, items, id_col, text_col, item_id_col, item_text_col, words)
    leaked = covered.join(inconsistent, ["_doc", "_item"], "left_anti").withColumn("_item", F.col("_item.id"))
    if verbatim is not None:
        leaked = leaked.unionByName(verbatim)
    return (leaked.groupBy("_doc", "_item")
            .agg(F.max(F.struct(F.col("_found") / F.col("_n"), "_n", "_found")).alias("_best"))
            .select(F.col("_doc").alias(id_col), F.col("_item").alias(item_id_col),
                    F.col("_best._n").alias("n_windows"), F.col("_best._found").alias("n_found")))


def short_item_copies(rows: DataFrame, items: DataFrame, id_col: str, text_col: str, item_id_col: str,
                      item_text_col: str, words: int) -> DataFrame | None:
    """Documents that hold all words of an item with fewer than ``words`` template
    tokens in a row, in any case; None if there are no such items.

    Long names count as one token but several words, so even these items are
    found by windows, of at most ``words`` words and all on one diagonal.
    """
    plain = raw_tokens(F.lower(column(item_text_col)))
    short = (items.where(column(item_id_col).isNotNull() & (F.size(raw_tokens(column(item_text_col))) < words))
             .select(column(item_id_col).alias("_id"), plain.alias("_raw")).where(F.size("_raw") >= LEAST_WORDS)
             .select(F.struct(F.col("_id").alias("id"), F.xxhash64("_raw").alias("text")).alias("_item"), "_raw",
                     F.least(F.size("_raw"), F.lit(words)).alias("_size")).distinct())
    sizes = sorted(r[0] for r in short.select("_size").distinct().collect())
    if not sizes:
        return None

    def windows(texts: DataFrame, names: tuple[str, str, str]) -> DataFrame:
        each = F.array(*[F.struct(F.lit(n).alias("size"), window_hashes(F.col("_raw"), n).alias("hashes")) for n in sizes])
        return exploded(texts.select(names[0], F.explode_outer(each).alias("_w")).select(names[0], "_w.*"), "hashes",
                        names, "size")

    wanted = windows(short.withColumn("_of", F.struct("_item", "_size", F.size("_raw").alias("_words"))), ("_of", "_p", "_hash"))
    wanted = broadcast_if_small(wanted.where(F.col("size") == F.col("_of._size")).select(
        "_of._item", (F.col("_of._words") - F.col("_of._size") + 1).alias("_n"), "_p", "size", "_hash"))
    texts = (rows.where(column(id_col).isNotNull())
             .select(column(id_col).alias("_doc"), raw_tokens(F.lower(column(text_col))).alias("_raw")))
    return (windows(texts, ("_doc", "_q", "_hash")).join(wanted, ["size", "_hash"])
            .groupBy("_doc", "_item", "_n", (F.col("_q") - F.col("_p")).alias("_shift"))
            .agg(F.countDistinct("_p").alias("_found")).where(F.col("_found") == F.col("_n"))
            .select("_doc", F.col("_item.id").alias("_item"), "_n", "_found").distinct())


def in_both_cases(items: DataFrame, item_id_col: str, item_text_col: str) -> DataFrame:
    """Every item as written and in lower case, told apart by its id's ``lowered``."""
    named = items.where(column(item_id_col).isNotNull())
    return named.select(
        F.explode(F.array(F.lit(False), F.lit(True))).alias("_lowered"), column(item_id_col).alias("_id"),
        column(item_text_col).alias("_text")).select(
        F.struct(F.col("_id").alias("id"), F.col("_lowered").alias("lowered")).alias(item_id_col),
        F.when(F.col("_lowered"), F.lower("_text")).otherwise(F.col("_text")).alias(item_text_col))


def inconsistent_pairs(matched: DataFrame, rows: DataFrame, items: DataFrame, id_col: str, text_col: str,
                       item_id_col: str, item_text_col: str, words: int) -> DataFrame:
    """Pairs in which one value of the item stands for several in the document."""
    last = (F.col("_n") + (words - 2)).alias("_last")
    aligned = (matched.select("_doc", "_item", last, F.explode(F.sequence(F.lit(0), F.lit(words - 1))).alias("_k"), "_p", "_q")
               .select("_doc", "_item", "_last", (F.col("_p") + F.col("_k")).alias("_p"), (F.col("_q") + F.col("_k")).alias("_q"))
               .distinct())
    item_values = broadcast_if_small(values(items, item_id_col, item_text_col, ("_item", "_p", "_value")))
    suspects = broadcast_if_small(matched.select(F.col("_doc").alias("_suspect")).distinct())
    reread = rows.select(column(id_col).alias(id_col), column(text_col).alias(text_col)).join(suspects, column(id_col) == F.col("_suspect"), "left_semi")
    doc_values = values(reread, id_col, text_col, ("_doc", "_q", "_other"))
    at_start, at_end = F.col("_p") == 0, F.col("_p") == F.col("_last")
    inside = F.when(~at_start & ~at_end, F.col("_other"))
    return (aligned.join(item_values, ["_item", "_p"]).join(doc_values, ["_doc", "_q"])
            .groupBy("_doc", "_item", "_value")
            .agg(F.min(inside).alias("_least"), F.max(inside).alias("_most"),
                 F.max(F.when(at_start, F.col("_other"))).alias("_start"), F.max(F.when(at_end, F.col("_other"))).alias("_end"))
            .where((F.col("_least") != F.col("_most")) | ~ends_agree(*map(F.col, ("_least", "_start", "_end"))))
            .select("_doc", "_item").distinct())


def ends_agree(inside: Column, start: Column, end: Column) -> Column:
    """Whether a copy's first value ends with, and its last begins with, the
    value ``inside`` it, or with a common one if there is none; NULL is no value."""
    space = F.lit(" ")
    first, last = F.split(start, " "), F.split(end, " ")
    shared = F.exists(F.sequence(F.lit(1), F.least(F.size(first), F.size(last))),
                      lambda n: F.slice(first, -n, n) == F.slice(last, F.lit(1), n))
    return F.when(inside.isNull(), start.isNull() | end.isNull() | shared).otherwise(
        F.coalesce(F.concat(space, start).endswith(F.concat(space, inside)), F.lit(True))
        & F.coalesce(F.concat(end, space).startswith(F.concat(inside, space)), F.lit(True)))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, as it stands or with other values."""
    return leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
