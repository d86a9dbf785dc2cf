"""Benchmark items found in documents, as they stand and with other values."""

import pytest

from touchline.llm.decontamination import leaks

# Made-up benchmark questions.
ITEMS = [
    (1, "Tom has 12 apples and gives 5 apples to Anna. How many apples does Tom have left after 3 days?"),
    (2, "A train leaves the station at 9 and drives 80 km every hour until the evening. How far does it get?"),
    (3, "Too short"), (4, None), (None, "An item without an id is never reported by anyone at all."), (5, ""),
]
SAME = ITEMS[0][1]
OTHER_VALUES = "Maria has 40 apples and gives 8 apples to Ben. How many apples does Maria have left after 2 days?"
TWO_PEOPLE = "Maria has 40 apples and gives 8 apples to Ben. How many apples does Peter have left after 2 days?"


@pytest.mark.parametrize("text, found", [
    (SAME, {1}), (f"Some words before. {SAME} And some after.", {1}), (SAME.upper(), {1}), (SAME.lower(), {1}),
    (OTHER_VALUES, {1}), (TWO_PEOPLE, set()), (f"{SAME} {ITEMS[1][1]}", {1, 2}), (SAME[:40], set()),
    ("filler words here " * 20_000 + SAME, {1}), (SAME.replace(" ", "!! "), {1}), (None, set()), ("", set()),
])
def test_leaks(spark, text, found):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = spark.createDataFrame([(7, text, "x"), (7, text, "x"), (8, "Nothing to see here, only clean words.", None),
                                  (None, text, None)], "doc_id long, text string, _item string")
    assert {(r.doc_id, r.item_id) for r in leaks(docs, items).collect()} == {(7, i) for i in found}


@pytest.mark.parametrize("item, text, found", [
    ("The train leaves at nine. The driver is late again today.", "Anna The train leaves at nine. The driver is late again today.", True),
    ("Tom gives five red apples to Anna and none to Tom", "Then Maria Lopez gives five red apples to Ben and none to Maria Lopez Later", True),
    ("Tom gives five red apples to Anna and none to Tom", "Then Maria gives five red apples to Ben and none to Peter Later", False),
    ("Tom gives five red apples to Anna while Tom eats", "Then Maria gives five red apples to Ben while Peter eats", False),
    ("We saw Tom give five red apples to Tom", "We saw Maria give five red apples to Maria Later", True),
])
def test_capitalised_words_beside_a_copy_are_not_part_of_its_names(spark, item, text, found):
    """Made-up items and documents."""
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(7, text)], "doc_id long, text string")
    assert leaks(docs, items).count() == found


@pytest.mark.parametrize("text, found", [
    ("Who wrote Don Quixote?", {1}), ("Ask Anna Who Wrote don quixote today", {1}), ("WHO WROTE DON QUIXOTE", {1}),
    ("Who wrote Don Giovanni? Not Quixote", set()), ("who wrote don", set()), (None, set()),
    ("the Royal Society of London for Improving Natural Knowledge", set()),
    ("By ROYAL SOCIETY LONDON IMPROVING NATURAL KNOWLEDGE now", {2}),
    ("Royal Society London Improving Natural. Society London Improving Natural Knowledge", set()),
    ("it was 1605 in spain", {3}), ("it was 1606 in spain", set()),
])
def test_items_shorter_than_a_window_are_found_word_by_word(spark, text, found):
    """Made-up items: a short question, one long name, a number among few words, and a single word."""
    items = spark.createDataFrame([(1, "Who wrote Don Quixote?"), (2, "Royal Society London Improving Natural Knowledge"),
                                   (3, "was 1605 in"), (4, "wrote"), (1, "Who wrote Don Quixote?")], "item_id long, text string")
    docs = spark.createDataFrame([(7, text), (7, text), (None, text)], "doc_id long, text string")
    rows = leaks(docs, items).collect()
    assert sorted(r.item_id for r in rows) == sorted(found)
    assert all(r.doc_id == 7 and r.n_found == r.n_windows for r in rows)


def test_odd_tables(spark, odd, nothing):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert leaks(odd, items).count() == leaks(nothing, items).count() == leaks(odd, items.where("false")).count() == 0
