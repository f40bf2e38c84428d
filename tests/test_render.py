from __future__ import annotations

import random

from sparkmine.functions import double_text


def test_doubles_read_back_from_as_few_digits_as_possible(spark):
    rng = random.Random(2)
    values = [round(rng.choice((-1, 1)) * 10 ** rng.uniform(-4, 22), 2) for _ in range(20000)]
    values += [6.5665447342805136e16, 2.0e-3, 1e23, 2e23, 0.1 + 0.2, 0.0, 22666.67, 2.01e7, 1e7, float("inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for v, text in df.select("v", double_text("v")).collect():
        if v is None or v == float("inf"):
            assert text == ("" if v is None else "Infinity")
            continue
        assert float(text) == v and "." in text and ("E" in text) == (v != 0 and not 1e-3 <= abs(v) < 1e7)
        digits = [t.replace("-", "").replace(".", "").strip("0") for t in (text.split("E")[0], repr(v).split("e")[0])]
        assert len(digits[0]) == len(digits[1]), (text, v)
