"""The required and optional columns of the results file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.form import STAT_COLUMNS
from touchline.operators.odds import FEATURE_BOOKS, available_books

REQUIRED_COLUMNS = ("Date", "HomeTeam", "AwayTeam", "FTR") + STAT_COLUMNS
OPTIONAL_COLUMNS = ("Time",)
KEY_COLUMN = "match_id"


class MissingColumnsError(ValueError):
    """The input lacks columns the forecast needs."""

    def __init__(self, missing):
        self.missing = list(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


def check_required_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    """Fail early, naming every missing required column."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing)


def select_match_columns(df: DataFrame) -> DataFrame:
    """Project the columns the forecast uses, values unchanged.

    Date, teams, result and the fourteen statistics are required; Time is kept
    when present, and each bookmaker price triple only when all three of its
    columns exist.  The key is kept when present.  Every input row stays.
    """
    check_required_columns(df)
    cols = [KEY_COLUMN] if KEY_COLUMN in df.columns else []
    cols += ["Date"] + [c for c in OPTIONAL_COLUMNS if c in df.columns]
    cols += ["HomeTeam", "AwayTeam", "FTR", *STAT_COLUMNS]
    for triple in available_books(df.columns, FEATURE_BOOKS).values():
        cols += list(triple)
    return df.select(*[F.col(f"`{c}`") for c in cols])
