"""Scoring documents by the difference of two language models' cross-entropies.

A target model and a background model, of the same order and smoothing, share the tokens of a
byte-level BPE vocabulary, so that no token is unknown to either in any language. Both count each
two tokens in a row over all documents. A document's score is the mean, over its tokens, of the
target model's loss less the background model's: the lower it is, the more the document is like
the target. Its own counts are taken off first, or rare pairs would only tell which model it is in.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm import bpe
from sparkmine.llm.columns import bound_batches, document_groups
from sparkmine.llm.token_counts import RankMerger, distinct_pieces
from sparkmine.workspace import cut_lineage

#: Weight of the single token's frequency in each conditional probability, in counts.
BACKOFF = 8.0
#: Bytes of token ids that are worked on at once.
_GROUP = 1 << 19
_TOKEN = (1 << 31) - 1


def _encode(documents: DataFrame, id_column: str, ranks: bytes, width: str) -> DataFrame:
    """``id``, ``is_target`` and ``tokens`` of each document, as numbers of type ``width``, and the
    ``part`` it is scored in."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, task = _shared_merger(ranks), TaskContext.get().partitionId()
        for k, batch in enumerate(batches):
            tokens = list(_token_bytes(merger, batch.column("text"), width))
            part = pa.array(np.full(len(tokens), task << 32 | k))
            yield pa.RecordBatch.from_arrays(
                [part, batch.column("id"), batch.column("is_target"), pa.array(tokens, pa.binary())],
                ["part", "id", "is_target", "tokens"],
            )

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce("is_target", F.lit(False)).alias("is_target"), "text")
    return rows.mapInArrow(over, f"part bigint, id {kind}, is_target boolean, tokens binary")


@cache
def _shared_merger(ranks: bytes) -> RankMerger:
    """One for each vocabulary in a Python worker, which keeps it between tasks."""
    return RankMerger(ranks)


def _token_bytes(merger: RankMerger, texts: pa.Array, width: str) -> Iterator[bytes]:
    """The ids of each text. Distinct pieces are merged once for a group of texts."""
    for _, data, bounds in document_groups(texts, 1 << 20):
        own = [data[a:b].tobytes().decode() for a, b in pairwise(bounds.tolist())]
        ids, ends = merger.encode(*distinct_pieces(own))
        ids = ids.astype(width)
        for a, b in pairwise([0, *ends.tolist()]):
            yield ids[a:b].tobytes()


def _token_groups(rows: pa.RecordBatch | pa.Table, width: str) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Some documents at a time: their rows, tokens, the document of each token, and which are of the target."""
    target = np.array(rows.column("is_target").to_pylist(), bool)
    for row, data, bounds in document_groups(rows.column("tokens"), _GROUP):
        own = slice(row, row + len(bounds) - 1)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds) // np.dtype(width).itemsize)
        yield own, data.view(width).astype(np.int64), text, target[own]


def _pairs(tokens: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each two tokens in a row, and their document."""
    inside = text[1:] == text[:-1]
    return (tokens[:-1] << 31 | tokens[1:])[inside], text[1:][inside]


def count_tokens(encoded: DataFrame, size: int, width: str) -> np.ndarray:
    """How often each of ``size`` tokens occurs in the background (first row) and in the target."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * size, np.int64)
        for batch in batches:
            for _, tokens, text, target in _token_groups(batch, width):
                counts += np.bincount(target[text] * size + tokens, minlength=2 * size)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["token", "n"])

    sums = encoded.select("is_target", "tokens").mapInArrow(over, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * size, np.int64)
    counts[sums["token"].to_numpy()] = sums["n"].to_numpy()
    return counts.reshape(2, size)


def count_pairs(encoded: DataFrame, width: str) -> DataFrame:
    """``part``, ``code``, ``background`` and ``target``: each pair of tokens in a part, and how often
    either kind of document holds it in the whole corpus. Each part sends a pair once or twice,
    so that the commonest pair has no more rows than there are parts."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                found: list[tuple[np.ndarray, np.ndarray]] = []
                for _, tokens, text, target in _token_groups(batch.slice(low, high - low), width):
                    codes, text = _pairs(tokens, text)
                    found.append(np.unique(codes << 1 | target[text], return_counts=True))
                if not found:
                    continue
                codes, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([f[1] for f in found]), len(codes)).astype(np.int64)
                of_target = codes & 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(codes), parts[low])), pa.array(codes >> 1), pa.array(counts * (1 - of_target)), pa.array(counts * of_target)],
                    ["part", "code", "background", "target"],
                )

    pairs = encoded.select("part", "is_target", "tokens").mapInArrow(over, "part bigint, code bigint, background bigint, target bigint")
    corpus = Window.partitionBy("code")
    return pairs.select("part", "code", *(F.sum(kind).over(corpus).alias(kind) for kind in ("background", "target")))


def _loss_differences(tokens, text, target, codes, pairs, singles) -> np.ndarray:
    """Sum of the target's loss less the background's over each document's tokens but the first."""
    found, text_of = _pairs(tokens, text)
    own, n = np.unique(text_of << 32 | np.searchsorted(codes, found), return_counts=True)
    held, times = np.unique(text << 32 | tokens, return_counts=True)
    text_of, place = own >> 32, own & 0xFFFFFFFF
    first, second = codes[place] >> 31, codes[place] & _TOKEN
    before, after = (times[np.searchsorted(held, text_of << 32 | token)] for token in (first, second))
    sizes, logs = np.bincount(text, minlength=len(target)), []
    for kind in (0, 1):
        mine = target[text_of] == kind
        single = (singles[kind][second] - after * mine + 1) / (singles[kind].sum() - sizes[text_of] * mine + singles.shape[1])
        logs.append(np.log((pairs[kind][place] - n * mine + BACKOFF * single) / (singles[kind][first] - before * mine + BACKOFF)))
    return np.bincount(text_of, n * (logs[0] - logs[1]), len(target))


def score_documents(documents: DataFrame, id_column: str = "doc_id", ranks: bytes | None = None) -> DataFrame:
    """Id, ``n_tokens`` (tokens with one before them) and ``loss_difference`` for each document.

    ``documents`` has the id, ``text`` and ``is_target``; ``ranks`` is the content of a rank file, by
    default the one in TOKENIZER_DIR. Both models are counted over all whole texts. Counts of pairs
    stay in a table; only those of single tokens, one for each in the vocabulary, pass through the
    driver. A null text is empty; texts of fewer than two tokens have difference 0, as have all texts
    if there is no target or no background.
    """
    bound_batches(documents.sparkSession)
    ranks = bpe.default_ranks() if ranks is None else ranks
    size = len(_shared_merger(ranks).joined)
    width = "<u2" if size <= 1 << 16 else "<u4"
    encoded = cut_lineage(_encode(documents, id_column, ranks, width))
    singles = count_tokens(encoded, size, width)
    usable = bool(singles.sum(axis=1).all())

    def over(rows: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["code"].to_numpy())
        codes, *pairs = (known[c].to_numpy()[order] for c in ("code", "background", "target"))
        count, scores = np.zeros(len(rows), np.int64), np.zeros(len(rows))
        for own, tokens, text, target in _token_groups(rows, width):
            count[own] = np.maximum(np.bincount(text, minlength=len(target)) - 1, 0)
            if usable and count[own].any():
                scores[own] = _loss_differences(tokens, text, target, codes, pairs, singles) / np.maximum(count[own], 1)
        return pa.table({id_column: rows["id"], "n_tokens": count, "loss_difference": scores})

    kind = documents.schema[id_column].dataType.simpleString()
    return encoded.groupBy("part").cogroup(count_pairs(encoded, width).groupBy("part")).applyInArrow(
        over, f"`{id_column}` {kind}, n_tokens bigint, loss_difference double"
    )
