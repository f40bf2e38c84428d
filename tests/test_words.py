from __future__ import annotations

import pytest

from sparkmine.operators.words import text_words
from sparkmine.plans import itemsets as jobs
from sparkmine.plans import itemsets_sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_matches_reference_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(jobs.text_basket_pairs(spark, d), duck(d), itemsets_sql.TEXT_BASKET_PAIRS_SQL)


def test_words_of_odd_texts(spark):
    texts = {1: "Didn\u2019t the DOG, the dog bark?", 2: None, 3: "", 4: "The -- it!", 5: "\u00c9t\u00e9 e\u0301 x_y 42nd \U0001d7d8", 6: "NULL null"}
    df = spark.createDataFrame([*texts.items(), (1, "dog cat"), (None, "dog"), (None, "dog")], "id long, text string")
    found = {}
    for row in text_words(df, "id", "text").collect():
        found.setdefault(row.basket_id, []).append(row.item)
    assert {k: sorted(v) for k, v in found.items()} == {
        None: ["dog"], 1: ["bark", "cat", "didnt", "dog"], 5: sorted(["\u00e9t\u00e9", "e\u0301", "x", "y", "42nd", "\U0001d7d8"]), 6: ["null"]}


def test_other_stop_words(spark):
    df = spark.createDataFrame([(1, "the dog")], "id long, text string")
    assert [r.item for r in text_words(df, "id", "text", ["dog"]).collect()] == ["the"]
    assert text_words(df, "id", "text", []).count() == 2
