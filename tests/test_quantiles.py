from __future__ import annotations

import random

from sparkmine.operators.quantiles import group_quantiles


def test_quantiles_equal_sorting(spark):
    rng = random.Random(1)
    rows = [("hot", float(rng.randrange(400))) for _ in range(3000)] + [("tie", 7.0)] * 9 + [("one", -1.5), ("none", None)]
    rows += [(None, float(v)) for v in (3, 1, 2, 2)] + [(f"g{rng.randrange(30)}", rng.random()) for _ in range(200)]
    shares = {"low": "0.25", "mid": "0.5", "third": "1/3", "most": "1"}
    df = spark.createDataFrame(rows, "kind string, amount double").repartition(7)
    found = {r.kind: tuple(r)[1:] for r in group_quantiles(df, "kind", "amount", shares).collect()}
    want = {}
    for kind in {k for k, v in rows if v is not None}:
        own = sorted(v for k, v in rows if k == kind and v is not None)
        n = len(own)
        want[kind] = (n, own[-(-n // 4) - 1], own[-(-n // 2) - 1], own[-(-n // 3) - 1], own[-1])
    assert found == want


def test_no_rows(spark):
    df = spark.createDataFrame([], "kind string, amount double")
    assert group_quantiles(df, "kind", "amount", {"mid": "0.5"}).count() == 0
