"""Rows with everything that real tables may hold."""

import pytest

# Made up: missing values in every column, repeated rows and ids, ties, empty and long texts.
ODD = [
    (1, "The house is on the hill, and the river runs by the old mill near the town.", "en", "b", "x"),
    (1, "The house is on the hill, and the river runs by the old mill near the town.", "en", "b", "x"),
    (2, "the house is on the hill, and the river runs by the old mill near the town!", "en", "a", None),
    (3, None, None, None, None), (4, "", "en", "a", "y"), (5, " \t\n ", "de", "a", "y"), (6, "12 34", None, None, "y"),
    (7, "Der alte Mann und das Meer waren gute Freunde.", "de", "b", "z"), (None, "no id here at all", "en", None, "z"),
    (8, "word " * 60_000, "en", "b", "z"), (9, "🙂🙂 é", "en", "c", "z"),
]


@pytest.fixture(scope="session")
def odd(spark):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame(ODD, "doc_id long, text string, lang string, source string, _id string").selectExpr(
        "*", "_id AS value", "_id AS `a.b`", "1 AS shard", "1 AS size", "'q' AS label", "0 AS toxic")


@pytest.fixture(scope="session")
def nothing(odd):
    return odd.where("false")


@pytest.fixture(scope="session")
def odd_rows():
    return ODD
