"""Encoding against the tiktoken library, and exact round trips."""

import base64
import os
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from sparkmine.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_same_ids_as_the_library_and_exact_round_trip(documents):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    rng = random.Random(5)
    units = ["'", "s", "re", "ll", "'ve", " ", "  ", "\n", "\t", "a", "É", "12", "½", "!", "?!", "　", "\x85", "\0", "汉字", "🙂", "\x1c", "the "]
    texts = ["".join(rng.choice(units) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += [None, "", " ", "'s", "<|endoftext|>", "x" * 5000, " " * 300, "don't'll  'ready"]
    df = documents(texts).select("doc_id", "text", bpe.encode(F.col("text"), ranks).alias("code"))
    rows = df.select("doc_id", "text", "code", bpe.decode(F.col("code.ids"), ranks).alias("decoded")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = np.frombuffer(r.code.ids, "<u4").tolist()
        assert ids == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
        ends = np.frombuffer(r.code.ends, "<u4").tolist()
        assert ends == sorted(set(ends)) and (ends[-1] if ends else 0) == len((r.text or "").encode())
