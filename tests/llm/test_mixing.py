"""Exact budgets and repeatable choices of the source mix."""

import random

import pytest

from sparkmine.llm.mixing import capped_shares, mix_sources

SCHEMA = "doc_id bigint, text string, source string, taken int"


def weigh(sources):
    return {s: float(k + 1) for k, s in enumerate(sources)}


def test_sources_get_their_exact_budgets(spark):
    rng = random.Random(1)
    rows = [(k, " ".join(["w"] * rng.randint(0, 50)), rng.choice(["a", "b", "b", "b", None]), 1) for k in range(500)]
    rows += [(500, None, "a", 1), (None, "x \t y\n", "b", 1), (1, rows[1][1], rows[1][2], 1)]
    first = mix_sources(spark.createDataFrame(rows, SCHEMA), weigh).collect()
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5), weigh).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert len(first) == len(rows)
    for source in ("a", "b", None):
        own = [r for r in first if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
        assert sum(r.size for r in own) == own[0].source_size
        assert all(r.taken <= 3 * r.size for r in own)
    assert sum({r.source: r.target for r in first}.values()) == pytest.approx(sum(r.size for r in first))


def test_shares_above_the_cap_go_to_the_others():
    assert capped_shares({"a": 10, "b": 100, None: 0}, {"a": 9, "b": 1, None: 5}, 3) == {"a": 30, "b": 80, None: 0}


def test_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), weigh).count() == 0
