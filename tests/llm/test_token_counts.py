"""Token counts against the tokenizers library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmine.llm.token_counts import PairMerger, count_texts, count_tokens
from sparkmine.llm.vocabularies import tokenizer_file


@pytest.fixture(scope="module")
def content():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _texts():
    rng = random.Random(3)
    units = ["'", "s", "re", "'ve", " ", "  ", "\n", "\t", "a", "aa", "É", "12", "½", "!?", "　", "\x85", "\0", "汉字", "🙂",
             "the ", "ing", "tion", "<|endoftext|>", "<|endof", "\x1c", "ß"]
    texts = ["".join(rng.choice(units) for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    texts += ["".join(rng.choice("abcdeinorst") for _ in range(3000)), "a" * 5001, " " * 301, "汉字" * 2000]
    return [*texts, None, "", " ", "<|endoftext|>", "<|endoftext|><|endoftext|> x", "x" + " word" * 300_000]


def test_same_counts_as_the_library(documents, content):
    library, texts = Tokenizer.from_str(content), _texts()
    found = documents(texts).select("doc_id", count_tokens(F.col("text"), PairMerger(content)).alias("n")).collect()
    want = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert {r.doc_id: r.n for r in found} == dict(enumerate(want))


def test_empty_batch_and_overlapping_pairs(content):
    merger = PairMerger(content)
    assert len(count_texts(merger, pa.array([], pa.string()))) == 0
    library = Tokenizer.from_str(content)
    runs = [letter * k for letter in "a.-=" for k in range(1, 40)]
    assert np.array_equal(count_texts(merger, pa.array(runs)), [len(library.encode(r).ids) for r in runs])


def test_other_kinds_of_tokenizers_are_refused():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            PairMerger(file.read())
