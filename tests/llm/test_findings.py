"""Values that pseudonyms must find, link or leave alone, and number tables that are no benchmark questions.

All texts and values are made up for the tests.
"""

import re

import pytest
from pyspark.sql import functions as F

from reviewlake.llm import decontamination, pseudonyms, queries


def changed(spark, texts, back=False):
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    made = rows.withColumn("text", pseudonyms.pseudonymise(F.col("text"), b"k", back)).orderBy("n")
    return [r.text for r in made.collect()]


def test_values_link_however_they_are_written(spark):
    spaced, plain, other = changed(spark, ["+49 30 1234567", "+49301234567", "+1 (415) 5550100"])
    assert re.sub(r"\D", "", spaced) == re.sub(r"\D", "", plain) != "49301234567"
    assert plain.startswith("+49") and other.startswith("+1 (")
    american, iso = changed(spark, ["12/31/1999", "1999-12-31"])
    assert iso == f"{american[6:]}-{american[:2]}-{american[3:5]}"


def test_common_values_are_found_and_come_back(spark):
    values = ["555-010-9999", "(555) 010-9999", "123-45-6789", "3782 822463 10005", "12/31/1999", "31/12/1999", "fe80::1ff:fe23:4567:890a", "+420 777 123 456"]
    texts = [f"It is {v}." for v in values]
    made = changed(spark, texts)
    assert all(value not in text for value, text in zip(values, made))
    assert changed(spark, made, back=True) == texts


def test_ordinary_text_stays(spark):
    texts = ["Here is the secret: practice every day", "At 12:30:45 we met", "000-12-3456", "std::vector and a::b", None, "", "Page 99/99/1999"]
    assert changed(spark, texts) == texts
    assert changed(spark, ["secret: practice1"]) != ["secret: practice1"]


def test_pseudonyms_need_a_key(spark, tmp_path):
    with pytest.raises(ValueError):
        queries.pseudonymise(spark, str(tmp_path))


def test_number_tables_are_no_questions(spark):
    items = spark.createDataFrame([(1, "12 15 18 21 24 27"), (2, "Anna has 12 apples and gives 5 apples to Ben, how many are left?")], "item_id long, text string")
    texts = ["Sales 7 9 120 33 8 41 5 in May", "scores 7 7 7 7 7 7 7", "Continue the row 12 15 18 21 24 27 please",
             "Clara has 31 apples and gives 8 apples to Tom, how many are left?"]
    found = decontamination.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(2, 1), (3, 2)]
