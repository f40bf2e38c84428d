"""Near copies against a direct comparison of all fingerprints."""

import random

import xxhash
from pyspark.sql import functions as F

from sparkmine.llm.components import connected_components
from sparkmine.llm.simhash import near_copies, near_links


def slow_fingerprint(text, k=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_of(nodes, near):
    root = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if near(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
    return root


def test_components_match_all_pairs(documents):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(300)) for _ in range(4)]
    texts = [None, "", " \n", "One two", "one  TWO", "É a b c d", "é a b c d"]
    for text in base:
        for _ in range(12):
            words = text.split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(300)] = "new"
            texts.append(" ".join(words))
    prints = {k: slow_fingerprint(t) for k, t in enumerate(texts)}
    want = roots_of(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_copies(documents(texts)).collect()}
    assert got == {k: (f"{prints[k]:016x}", want[k]) for k in prints}
    assert len(set(want.values())) < len(texts) - 10


def test_links_connect_exactly_the_near_fingerprints(spark):
    rng = random.Random(4)
    numbers = [rng.getrandbits(64) for _ in range(20)]
    while len(numbers) < 400:
        flipped = rng.choice(numbers)
        for _ in range(rng.randint(2, 5)):
            flipped ^= 1 << rng.randrange(64)
        numbers.append(flipped)
    signed = [n - (1 << 64) if n >> 63 else n for n in set(numbers)]
    links = near_links(spark.createDataFrame([(n,) for n in signed], "p bigint"), 4)
    got = {r.node: r.root for r in connected_components(links).collect()}
    mask = (1 << 64) - 1
    want = roots_of(signed, lambda a, b: ((a ^ b) & mask).bit_count() <= 4)
    assert {n: got.get(n, n) for n in signed} == want


def test_long_chains_and_no_rows(spark, documents):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain).agg(F.count("*"), F.max("root")).first()
    assert tuple(found) == (300, 0)
    assert near_copies(documents(["a"]).limit(0)).count() == 0
    assert [r.component_id for r in near_copies(documents([(None, "a"), (5, "a"), (5, "a")])).collect()] == [None] * 3
