"""What the text jobs share: reading tables, counting words, and removing
listed rows without moving the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.joins import broadcast_if_small
from touchline.session import checkpoint_root
from touchline.sources.tables import read_table

# ASCII white space; everything else belongs to a word.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Rows of one narrow key column that every executor can hold (about 100 MB).
ID_LIST_LIMIT = 2_000_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def column(name: str) -> Column:
    """The column of exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``rows`` has no such column."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name += "_"
    return name


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so later
    steps neither repeat the work nor depend on any executor staying alive."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def without_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``rows`` whose id is not listed in ``ids`` (one column of the same name).

    A short list travels to the rows; a long one joins by shuffle.
    """
    name = free_name(rows, "_listed")
    listed = broadcast_if_small(ids.select(column(id_col).alias(name)), ID_LIST_LIMIT)
    return rows.join(listed, column(id_col) == F.col(name), "left_anti")
