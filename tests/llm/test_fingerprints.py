"""Fingerprints estimate generalised Jaccard similarity and follow the next document."""

import hashlib
import random
import re
from collections import Counter

from sparkmine.llm import fingerprints
from sparkmine.llm.fingerprints import SAMPLES, compare_with_edits


def likeness(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_edits_and_similarities(documents, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 30)
    rng = random.Random(6)
    texts = [" ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 4) for _ in range(rng.randint(20, 200))) for _ in range(150)]
    texts[40:43] = [None, "", " é\n"]
    texts[60] = texts[59]
    rows = compare_with_edits(documents([(7 * k - 300, t) for k, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == [7 * k - 300 for k in range(150)]
    off = []
    for k, r in enumerate(rows):
        text, following = texts[k] or "", texts[(k + 1) % 150] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        if text.split() and following.split():
            off += [r.near_edited - likeness(text, edited), r.near_next - likeness(text, following)]
    assert rows[59].fingerprint == rows[60].fingerprint and rows[59].near_next == 1
    assert rows[40].fingerprint == "0" * 6 * SAMPLES and rows[40].near_next == 1 and rows[39].near_next == 0
    assert abs(sum(off) / len(off)) < 0.02 and (sum(x * x for x in off) / len(off)) ** 0.5 < 0.09


def test_one_row_copies_and_no_rows(documents):
    assert [r.near_next for r in compare_with_edits(documents(["a b"])).collect()] == [1.0]
    assert compare_with_edits(documents([(1, "a"), (1, "a"), (None, "b")])).count() == 3
    assert compare_with_edits(documents(["a"]).limit(0)).count() == 0


def test_long_texts_are_not_too_alike(spark, monkeypatch):
    """Texts of 200,000 words: a hundred frequent ones in both, and the others in one of them."""
    monkeypatch.setattr(fingerprints, "SAMPLES", 256)
    shared = [f"w{k}" for k in range(100)] * 1360
    own, other = (" ".join([*shared, *(f"{side}{k}" for k in range(64_000))]) for side in "ab")
    found = fingerprints.fingerprints(spark.createDataFrame([(1, own, other)], "key int, own string, other string"), ["key"]).first()
    same = sum(a == b for a, b in zip(found.own, found.other, strict=True)) / 256
    assert abs(same - likeness(own, other)) < 0.05


def test_the_jvm_compiles_the_generated_methods(spark, documents, capsys):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    fingerprints.compare_with_edits(documents(["a b", "b c"])).explain("codegen")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert len(sizes) > 3 and max(sizes) < 8000
