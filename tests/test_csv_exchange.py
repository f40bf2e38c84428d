"""Tables come back from CSV unchanged. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkmine.sources.files import export_csv, import_csv

TEXTS = [
    None, "", '"', '""', "a,b", " x ", "\\", '\\"', "a\\", "line\nbreak", "\r\n", "a\rb", "\n", "NULL", "null", "\0",
    "é汉🙂", "'", "#x", " ", "\ta", "x\\n", '"q" , "r"', "-", "\\N", '"a', 'a"',
]
SCHEMA = "k bigint, t string, u string, at timestamp"


@pytest.mark.parametrize("header", [True, False])
def test_every_text_and_microsecond_survives(spark, tmp_out, header):
    pairs = [(a, b) for a in TEXTS for b in TEXTS]
    rows = [(k, a, b, dt.datetime(2024, 3, 10, 2, 30, 0, k, tzinfo=dt.UTC) if k % 7 else None) for k, (a, b) in enumerate(pairs)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = sorted(map(tuple, table.selectExpr("k", "t", "u", "unix_micros(at)").collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        export_csv(table, f"{tmp_out}/once", header)
        once = import_csv(spark, f"{tmp_out}/once", SCHEMA, header)
        export_csv(once, f"{tmp_out}/twice", header)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name in ("once", "twice"):
        got = import_csv(spark, f"{tmp_out}/{name}", SCHEMA, header)
        assert sorted(map(tuple, got.selectExpr("k", "t", "u", "unix_micros(at)").collect())) == want


def test_further_fields_and_unreadable_values(spark, tmp_out):
    spark.createDataFrame([("1", "a", "more"), ("one", "b", None)], "a string, b string, c string").write.csv(f"{tmp_out}/pairs")
    found = import_csv(spark, f"{tmp_out}/pairs", "basket_id bigint, item string", header=False)
    assert {tuple(r) for r in found.collect()} == {(1, "a"), (None, "b")}
