"""Aligned tokens against a plain search for shared ends, and link counts against a plain count."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkmine.llm import alignment
from sparkmine.llm.vocabularies import tokenizer_file
from sparkmine.workspace import cut_lineage


@pytest.fixture(scope="module")
def files():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a, open(tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def _plain(pair, library, text):
    """Token ids by either tokenizer, and the ids of each group."""
    ids = [library.encode(f" {text}", add_special_tokens=False).ids, pair.second.encode(text)] if text else [[], []]
    tokens = [[v.join(np.array([k])).tobytes() for k in own] for v, own in zip(pair.vocabularies, ids)]
    if not text or any(b"".join(own) != f" {text}".encode() for own in tokens):
        return [], [], []
    ends = [list(accumulate(map(len, own))) for own in tokens]
    groups, low = [], (0, 0)
    for shared in sorted(set(ends[0]) & set(ends[1])):
        high = tuple(e.index(shared) + 1 for e in ends)
        groups.append(tuple(own[a:b] for own, a, b in zip(ids, low, high)))
        low = high
    return *ids, groups


def test_groups_and_counts_equal_a_plain_search(spark, documents, files):
    rng = random.Random(8)
    words = ["the", "tokenization", "ähnlich", "naïve", "汉字汉", "🙂", "\n", "  ", "x" * 30, "<s>", "<|endoftext|>", "12345", "don't", "."]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 30))) for _ in range(200)]
    texts += [None, "", " ", "▁", "a▁b", "\0", "é", *texts[:20], "many words of one long text " * 20_000]
    pair, library = alignment.shared_pair(*files), Tokenizer.from_str(files[0])
    library.encode_special_tokens = True
    want = [_plain(pair, library, t) for t in texts[:-1]]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    stored = cut_lineage(alignment.align_documents(documents(texts), *files))
    found = {r.doc_id: r for r in alignment.count_links(stored, pair.sizes).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(texts)
    long = found.pop(len(texts) - 1)
    assert long.n_links == long.n_groups == len(long.groups.split(";")) and long.n_a >= 6 * 20_000
    counts = Counter((a[-1], b[-1]) for *_, groups in want for a, b in groups)
    counts.update(tuple(int(side.split(",")[-1]) for side in g.split("|")) for g in long.groups.split(";"))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for k, (a, b, groups) in enumerate(want):
        r, links = found[k], [(x[-1], y[-1]) for x, y in groups]
        assert r.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(links))
        assert r.n_best == sum(counts[x] == most[x[1]] for x in links)
        assert r.count_sum == sum(counts[x] for x in links)


def test_cutless_intervals_stay_whole():
    ends, others = np.array([2, 4, 9, 10, 15, 20]), np.array([1, 4, 10, 11, 20])
    found = alignment.shared_ends(ends, others, np.array([0, 4]), np.array([4, 6]))
    assert found.tolist() == [1, 3, 5]
    assert alignment.shared_ends(ends[:1], others, np.array([0]), np.array([1])).tolist() == []


def test_empty_table(spark, documents, files):
    stored = cut_lineage(alignment.align_documents(documents([]), *files))
    assert alignment.count_links(stored, alignment.shared_pair(*files).sizes).count() == 0
