"""Passage and byte-string removal against direct searches over small made-up texts."""

import random

from sparkmine.llm.substrings import remove_repeated_passages
from sparkmine.llm.suffixes import remove_repeated_bytes


def made_up_texts(seed, joint, unit, count=60):
    """Texts that share pieces of many lengths, with copies, repetition, empty and null ones."""
    rng = random.Random(seed)
    shared = [[rng.choice(unit) for _ in range(rng.randint(3, 60))] for _ in range(12)]
    texts = [None, "", joint.join(["x"] * 40), joint.join(["x"] * 700), "é" * 90]
    for _ in range(count):
        parts = []
        for _ in range(rng.randint(0, 6)):
            piece = rng.choice(shared)
            at = rng.randint(0, len(piece) // 2)
            parts += piece[at : at + rng.randint(1, 60)] + [rng.choice(unit) for _ in range(rng.randint(0, 9))]
        texts.append(joint.join(parts))
    return texts + texts[5:9]


def expected(sequences, window, within):
    first = {}
    out = []
    for d, tokens in sorted(sequences.items()):
        gone = [False] * len(tokens)
        own = {}
        for s in range(len(tokens) - window + 1):
            key = tuple(tokens[s : s + window])
            if key in first or (within and key in own):
                gone[s : s + window] = [True] * window
            own.setdefault(key, s)
        first.update(own)
        out.append((d, len(tokens), sum(gone), [t for t, g in zip(tokens, gone, strict=True) if not g]))
    return out


def test_passages_match_a_direct_search(documents):
    texts = made_up_texts(1, " ", ["ab", "c", "dé", "f,", "G"]) + ["a\n b\t\tc  "]
    rows = remove_repeated_passages(documents(texts)).orderBy("doc_id").collect()
    want = expected({k: (t or "").encode().split() for k, t in enumerate(texts)}, 13, False)
    got = [
        (r.doc_id, r.n_words, sum(x["last"] - x["first"] + 1 for x in r.removed), r.kept.encode().split())
        for r in rows
    ]
    assert got == want
    assert any(n for _, _, n, _ in want)


def test_byte_strings_match_a_direct_search(documents):
    texts = made_up_texts(2, "", ["ab", "cde", "fé", "g\n"], 80)
    rows = remove_repeated_bytes(documents(texts), min_bytes=40, q=12).orderBy("doc_id").collect()
    want = expected({k: (t or "").encode() for k, t in enumerate(texts)}, 40, True)
    got = [(r.doc_id, r.n_bytes, sum(x["last"] - x["first"] + 1 for x in r.removed), list(r.kept)) for r in rows]
    assert got == want
    assert any(n for _, _, n, _ in want)


def test_copied_rows_null_ids_and_clashing_columns(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(1, text, "x"), (1, text, "x"), (None, text, "x"), (2, text, "x")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    out = {(r.doc_id, r.kept) for r in remove_repeated_passages(df).collect()}
    assert out == {(None, text), (1, ""), (2, "")}
    assert remove_repeated_bytes(df).count() == 4
    assert remove_repeated_passages(df.limit(0)).count() == 0
    assert remove_repeated_bytes(df.limit(0)).count() == 0
