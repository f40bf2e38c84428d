"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from pyspark.sql import functions as F

from sparkmine.llm import spelling


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _plain(words, min_letters=7, min_count=2, factor=10):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= min_letters).items() if n >= min_count}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in best.items() if counts[v] >= factor * counts[w]}
    out = {}
    for w in counts:
        root = w
        while root in forms:
            root = forms[root]
        out[w] = (forms.get(w), root, counts[w], len(near[w]), counts.get(forms.get(w)))
    return out


def _found(spark, words, **settings):
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(5)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(df, **settings).collect()}


def _words():
    rng = random.Random(2)
    words = []
    for _ in range(60):
        stem = "".join(rng.choice("abé") for _ in range(rng.randint(5, 9)))
        for _ in range(6):
            i = rng.randrange(len(stem))
            words += [stem[:i] + rng.choice(["", "a", "b", "éb"]) + stem[i + rng.randint(0, 1) :]] * rng.choice([1, 2, 3, 30, 400])
        words += [stem] * rng.choice([2, 40])
    return [*words, *["aaaaaaa"] * 3, *["aaaaaaaa"] * 40, *["aaaaaaaaa"] * 500, None, None, "", "", "ab", "ab"]


def test_equals_all_pairs(spark, monkeypatch):
    words = _words()
    want = _plain(words)
    assert _found(spark, words) == want
    assert any(v[1] not in (w, v[0]) for w, v in want.items())  # some forms lead further
    monkeypatch.setattr(spelling, "RANGE_WORDS", 10)  # beginnings that go on over many ranges
    assert _found(spark, words) == want
    assert _found(spark, words, min_letters=5, min_count=1, factor=3) == _plain(words, 5, 1, 3)


def test_very_long_words_and_no_words(spark):
    long = "abcdefghij" * 800
    words = [long] * 30 + [long[:4000] + long[4001:]] * 3 + [long + "x"] * 2
    assert _found(spark, words) == _plain(words)
    assert _found(spark, []) == {}


def test_node_numbers_tell_beginnings_apart(spark, monkeypatch):
    monkeypatch.setattr(spelling, "RANGE_WORDS", 7)
    words = sorted({w for w in _words() if w})
    rows = spelling.number_nodes(spark.createDataFrame([(w,) for w in words], "word string"), len(words)).collect()
    numbers = {}
    for r in rows:
        assert len(r.nodes) == len(r.word) + 1
        for depth, node in enumerate(r.nodes):
            assert numbers.setdefault(node, r.word[:depth]) == r.word[:depth]
    assert len(numbers) == len({w[:k] for w in words for k in range(len(w) + 1)})
    assert [r.word for r in sorted(rows, key=lambda r: r.id)] == words


def test_runs_of_letters(spark):
    texts = [("Déjà-VU ÀÉÎ x1y ABCDÈFG", ["déjà", "vu", "ÀÉÎ", "x", "y", "abcdÈfg"]), (None, None), ("", [])]
    df = spark.createDataFrame([(t,) for t, _ in texts], "text string")
    got = df.select("text", spelling.letter_runs(F.col("text"), 1).alias("runs")).collect()
    assert {r.text: r.runs for r in got} == dict(texts)
