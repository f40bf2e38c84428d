from __future__ import annotations

import numpy as np
import pytest
from sparkmine.operators.recommend import best_unrated

FACTORS = "id int, features array<float>"


@pytest.mark.parametrize("block, group", [(25, 10), (4096, 1024)])
def test_best_unrated_equal_all_pairs(spark, block, group):
    rng = np.random.default_rng(3)
    # Vectors of very different lengths, so that most users need not meet the short ones.
    users = rng.normal(size=(60, 3)).astype(np.float32)
    items = (rng.normal(size=(300, 3)) * rng.pareto(1.5, (300, 1))).astype(np.float32)
    users[7] = 0
    rated = {(u, int(i)) for u in range(60) for i in rng.choice(300, rng.integers(0, 20), replace=False)}
    rated |= {(5, i) for i in range(295)}  # leaves fewer than ten
    frames = [spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], FACTORS) for x in (users, items)]
    known = spark.createDataFrame(sorted(rated), "user_code int, business_code int")
    found = best_unrated(*frames, known, 10, block, group).collect()
    scores = users @ items.T
    for user in range(60):
        own = sorted((r for r in found if r.user_code == user), key=lambda r: r.rank)
        open_items = [i for i in range(300) if (user, i) not in rated]
        assert [r.rank for r in own] == list(range(1, min(10, len(open_items)) + 1))
        assert len({r.business_code for r in own}) == len(own) and {r.business_code for r in own} <= set(open_items)
        best = sorted((float(scores[user, i]) for i in open_items), reverse=True)[: len(own)]
        assert [r.score for r in own] == pytest.approx(best, rel=1e-5, abs=1e-6)
    if block == 25:
        met = {r.user_code: r.n_blocks for r in found}
        assert np.mean(list(met.values())) < 6 and met[5] >= 12  # of twelve blocks or so


def test_no_pair_of_all_is_scored(spark, capsys):
    users = spark.createDataFrame([(1, [1.0, 0.5])], FACTORS)
    best_unrated(users, users, spark.createDataFrame([(1, 2)], "user_code int, business_code int")).explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
