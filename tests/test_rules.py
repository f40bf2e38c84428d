from __future__ import annotations

import random
from itertools import combinations

import pytest

from sparkmine.operators import itemsets
from sparkmine.operators.rules import association_rules


def _plain(baskets, support, numerator, denominator):
    held = {}
    for basket in baskets:
        for size in range(1, len(basket) + 1):
            for items in combinations(sorted(basket), size):
                held[items] = held.get(items, 0) + 1
    found = {}
    for items, n in held.items():
        for item in items if len(items) > 1 and n >= support else ():
            rest = tuple(x for x in items if x != item)
            if n * denominator >= held[rest] * numerator:
                share = n / held[rest]
                found[rest, item] = (n, pytest.approx(share), pytest.approx(share / (held[item,] / len(baskets))))
    return found


@pytest.mark.parametrize("confidence, numerator, denominator", [("0.5", 1, 2), ("0.7", 7, 10), ("1", 1, 1)])
def test_rules_equal_brute_force(spark, confidence, numerator, denominator):
    rng = random.Random(9)
    baskets = [{x for x in "abcdE é" if rng.random() < 0.6} or {"a"} for _ in range(60)]
    # "p" leads to "q" in exactly 7 of 10 baskets.
    baskets += [{"p", "q"}] * 7 + [{"p"}] * 3
    pairs = itemsets.basket_pairs(spark.createDataFrame(
        [(k, x) for k, basket in enumerate(baskets) for x in basket], "basket_id bigint, item string"))
    found = association_rules(itemsets.apriori(pairs, 5), len(baskets), confidence).collect()
    rules = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift) for r in found}
    assert len(rules) == len(found)
    assert rules == _plain(baskets, 5, numerator, denominator)
    assert ((("p",), "q") in rules) == (confidence != "1")
