"""Top-k search against a full comparison."""

import random

from sparkmine.llm import vector_search
from sparkmine.llm.vector_search import top_k

SCHEMA = "id bigint, vector array<bigint>"


def test_same_answers_as_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TREE_ROWS", 400)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    rng = random.Random(7)
    centres = [[rng.randint(-300, 300) for _ in range(6)] for _ in range(9)]
    rows = {k: [x + rng.randint(-9, 9) for x in rng.choice(centres)] for k in range(1500)}
    rows |= {k: rows[3] for k in range(1500, 1900)} | {2000: [0] * 6, 2001: [5, 5]}
    vectors = spark.createDataFrame([*rows.items(), (None, [1] * 6), (9000, None), (9001, [1, None])], SCHEMA)
    found = top_k(vectors, vectors.filter("id % 50 = 0"), 10).orderBy("query_id", "rank").collect()
    want = []
    for q in sorted(k for k in rows if k % 50 == 0):
        scores = [(-sum(a * b for a, b in zip(rows[q], v, strict=False)), k) for k, v in rows.items() if k != q]
        want += [(q, n + 1, k, -s) for n, (s, k) in enumerate(sorted(scores)[:10])]
    assert [tuple(r) for r in found] == want


def test_few_and_no_rows(spark):
    two = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], SCHEMA)
    assert [tuple(r) for r in top_k(two, two.filter("id = 1")).collect()] == [(1, 1, 2, 11)]
    assert top_k(two.limit(0), two).count() == 0
    assert top_k(two, two.limit(0)).count() == 0
