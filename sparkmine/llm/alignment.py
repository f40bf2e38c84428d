"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cover a text's bytes, with one space in front. Where a token of each ends, the text
can be cut. The cuts are found by dividing: an interval of tokens is cut at the shared end next to its
middle, which is looked up by bisection, and both halves are divided in turn; an interval without a
shared end stays whole. All intervals of one depth, of all texts at hand, are looked up together.

Two tokens that end together are a link. How often two ids are linked in the whole corpus tells which
token of the one vocabulary stands for a token of the other.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.columns import bound_batches, document_groups, utf8
from sparkmine.llm.token_counts import PairMerger, cut_bytes, distinct_pieces, spread
from sparkmine.llm.vocabularies import byte_letters

#: Bytes of text that are encoded and aligned together.
_GROUP = 1 << 20


class Vocabulary:
    """The bytes of each token id, laid behind one another."""

    def __init__(self, tokens: list[bytes]):
        self.offsets = np.zeros(len(tokens) + 1, np.int64)
        np.cumsum([len(t) for t in tokens], out=self.offsets[1:])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        return self.offsets[ids + 1] - self.offsets[ids]

    def join(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes(ids)
        ends = np.cumsum(sizes)
        return self.bytes[np.repeat(self.offsets[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class TokenizerPair:
    """A byte-level BPE tokenizer, which gets a space in front of each text, and a SentencePiece model,
    which adds that space itself. Special tokens inside texts are plain text."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor

        self.first, self.second = PairMerger(byte_level), SentencePieceProcessor(model_proto=pieces)
        letters, names = byte_letters(), json.loads(byte_level)["model"]["vocab"]
        tokens = [b""] * (max(names.values()) + 1)
        for name, k in names.items():
            tokens[k] = bytes(letters[c] for c in name)
        count = self.second.get_piece_size()
        parts = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(k) else p.replace("▁", " ").encode()
            for k in range(count) if (p := self.second.id_to_piece(k)) is not None
        ]
        self.space = [self.second.piece_to_id("▁")]
        self.vocabularies, self.sizes = (Vocabulary(tokens), Vocabulary(parts)), (len(tokens), count)
        # Without a token that goes on from a word into the space behind it, words are encoded apart.
        self.words_apart = not any(re.search("[^▁]▁", self.second.id_to_piece(k)) for k in range(count))
        # Ids of both as text, each followed by one of three marks.
        self.names = np.array([f"{k}{mark}" for mark in ",|;" for k in range(max(len(tokens), count))], object)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """By either tokenizer, the ids of all texts in a row and where those of each text end.

        Both make the same tokens of a word wherever it stands, so each distinct word is encoded once.
        """
        spaced = [f" {t}" for t in texts]
        pieces, stops = distinct_pieces(spaced)
        first = self.first.encode(pieces, stops)
        chunks, stops = self._chunks(spaced)
        # The model puts a space in front of a word itself, but makes nothing of a single space.
        words = pc.utf8_slice_codeunits(chunks.dictionary.cast(pa.string()), 1).to_pylist()
        ids = [own or self.space for own in self.second.encode(words, num_threads=1)]
        sizes = np.array([len(own) for own in ids], np.int64)
        flat = np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum()))
        return [first, spread(flat, sizes, chunks, stops)]

    def _chunks(self, spaced: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Texts cut before each run of spaces, and the place of the extra chunk that follows each text."""
        data = "\0".join([*spaced, ""]).encode()
        letters = np.frombuffer(data, np.uint8)
        stops = np.cumsum([len(t.encode()) + 1 for t in spaced]) - 1
        starts = np.zeros(len(letters) + 1, bool)
        if self.words_apart:
            starts[1:-1] = (letters[1:] == 32) & (letters[:-1] != 32)
        starts[[0, *stops, *(stops + 1)]] = True
        offsets = np.flatnonzero(starts)
        return cut_bytes(data, offsets), np.searchsorted(offsets, stops)


@cache
def shared_pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    """One pair for each two files in a Python worker, which keeps it between tasks."""
    return TokenizerPair(byte_level, pieces)


def shared_ends(ends: np.ndarray, others: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Places in ``ends`` of the values that ``others`` holds too; both ascend.

    Interval k of ``ends`` runs from ``low[k]`` up to, but not including, ``high[k]``.
    """
    cuts = [np.zeros(0, np.int64)]
    while len(low):
        middle, at = (low + high) // 2, np.full(len(low), -1)
        open_intervals, step = np.arange(len(low)), 0
        while len(open_intervals):
            for side in (1, -1):
                place = middle[open_intervals] + side * step
                inside = (place >= low[open_intervals]) & (place < high[open_intervals])
                value = ends[np.where(inside, place, 0)]
                near = np.minimum(np.searchsorted(others, value), len(others) - 1)
                hit = inside & (others[near] == value)
                at[open_intervals[hit]] = place[hit]
                open_intervals = open_intervals[~hit]
            step += 1
            center = middle[open_intervals]
            more = (center - step >= low[open_intervals]) | (center + step < high[open_intervals])
            open_intervals = open_intervals[more]
        found = at >= 0
        cuts.append(at[found])
        low, high = np.concatenate([low[found], at[found] + 1]), np.concatenate([at[found], high[found]])
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(cuts))


def align_texts(pair: TokenizerPair, texts: list[str]) -> list[tuple[int, int, int, str, np.ndarray]]:
    """For each text its number of tokens by either tokenizer, its number of groups, the groups as text,
    and a number for each link: the first id times the size of the second vocabulary, plus the second id."""
    ids, stops = zip(*pair.encode(texts), strict=True)
    joined = [v.join(i) for v, i in zip(pair.vocabularies, ids, strict=True)]
    offsets = [np.cumsum(v.sizes(i)) for v, i in zip(pair.vocabularies, ids, strict=True)]
    same, begun = [], [0, 0]
    for k, text in enumerate(texts):
        own = np.frombuffer(b" " + text.encode(), np.uint8)
        ended = [int(o[s[k] - 1]) if s[k] else 0 for o, s in zip(offsets, stops, strict=True)]
        same.append(bool(text) and all(np.array_equal(j[a:b], own) for j, a, b in zip(joined, begun, ended, strict=True)))
        begun = ended
    kept = np.array(same, bool)
    for k in (0, 1):  # texts that a tokenizer changes leave both arrays
        token = np.repeat(kept, np.diff(stops[k], prepend=0))
        ids = (*ids[:k], ids[k][token], *ids[k + 1 :])
    first, second = ids
    counts = [np.where(kept, np.diff(s, prepend=0), 0) for s in stops]
    ends, others = (np.cumsum(v.sizes(i)) for v, i in zip(pair.vocabularies, ids, strict=True))
    last = np.cumsum(counts[0])
    low = last - counts[0]
    cuts = shared_ends(ends, others, low[kept], last[kept])
    matches = np.searchsorted(others, ends[cuts])
    links = first[cuts] * pair.sizes[1] + second[matches]
    # Each group is written as its ids of the first vocabulary, then those of the second.
    size = len(pair.names) // 3
    marks = np.zeros(len(first), np.int64), np.zeros(len(second), np.int64)
    marks[0][cuts], marks[1][matches] = 1, 2
    order = np.zeros(len(first) + len(second), np.int64)
    taken = np.append(0, matches + 1)[np.searchsorted(cuts, np.arange(len(first)))]
    order[np.arange(len(first)) + taken] = first + size * marks[0]
    taken = (cuts + 1)[np.searchsorted(matches, np.arange(len(second)))] if len(cuts) else taken[:0]
    order[np.arange(len(second)) + taken] = second + size * marks[1]
    out, places, groups = [], np.append(0, np.cumsum(counts[0] + counts[1])).tolist(), np.append(0, np.searchsorted(cuts, last)).tolist()
    for k, (a, b) in enumerate(zip(counts[0].tolist(), counts[1].tolist(), strict=True)):
        written = "".join(pair.names[order[places[k] : places[k + 1]]].tolist())[:-1]
        out.append((a, b, groups[k + 1] - groups[k], written, links[groups[k] : groups[k + 1]]))
    return out


def _width(sizes: tuple[int, int]) -> str:
    """The type of a link's number."""
    return "<u4" if sizes[0] * sizes[1] < 1 << 32 else "<u8"


def align_documents(documents: DataFrame, byte_level: str, pieces: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, ``n_a`` and ``n_b`` (tokens by either tokenizer), ``n_groups``, ``groups``, and for
    ``count_links`` the document's ``part`` and ``links``.

    ``byte_level`` is the content of a tokenizers file and ``pieces`` that of a SentencePiece model.
    ``groups`` holds the token ids between two cuts: ``a1,a2|b1;a3|b2,b3``. A text that is null or
    empty, or that a tokenizer does not give back byte for byte, has no tokens. Rows with equal or
    null ids are aligned each for itself.
    """
    bound_batches(documents.sparkSession)
    names = [id_column, "part", "n_a", "n_b", "n_groups", "groups", "links"]

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, task = shared_pair(byte_level, pieces), TaskContext.get().partitionId()
        width = _width(pair.sizes)
        for k, batch in enumerate(batches):
            for row, data, bounds in document_groups(batch.column(1), _GROUP):
                texts = [data[a:b].tobytes().decode() for a, b in pairwise(bounds.tolist())]
                *found, links = zip(*align_texts(pair, texts), strict=True)
                columns = [pa.array(np.full(len(texts), task << 32 | k)), *map(pa.array, found)]
                columns.append(pa.array([own.astype(width).tobytes() for own in links], pa.binary()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), *columns], names)

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(
        over, f"`{id_column}` {kind}, part bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary"
    )


def _links(column: pa.Array, width: str) -> tuple[np.ndarray, np.ndarray]:
    """All links in a row, and where those of each text end."""
    data, bounds = utf8(column)
    return data[bounds[0] : bounds[-1]].view(width).astype(np.int64), (bounds[1:] - bounds[0]) // np.dtype(width).itemsize


def count_links(aligned: DataFrame, sizes: tuple[int, int]) -> DataFrame:
    """The rows of ``align_documents``, which should be read from a stored table, with ``n_links``, ``n_best``
    and ``count_sum`` instead of ``part`` and ``links``.

    The count of two ids is the number of their links in all rows. ``n_best`` are the links whose count
    is the highest, or one of the highest, that their id of the second vocabulary has; ``count_sum``
    adds up the counts of a document's links. Each part of the input sends two ids once, however often
    it links them, and gets their count back. ``sizes`` are those of the two vocabularies.
    """
    width = _width(sizes)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").to_numpy()
            edges = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
            for low, high in pairwise(edges.tolist()):
                codes, n = np.unique(_links(batch.column("links").slice(low, high - low), width)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), parts[low])), pa.array(codes), pa.array(n)], ["part", "code", "n"])

    found = aligned.select("part", "links").mapInArrow(distinct, "part bigint, code bigint, n bigint")
    counts = found.groupBy("code").agg(F.sum("n").alias("count"))
    # At most as many rows for each second id as there are first ids.
    same = Window.partitionBy(F.col("code") % sizes[1])
    ranked = counts.select("code", "count", (F.col("count") == F.max("count").over(same)).alias("best"))
    known = found.select("part", "code").join(ranked, "code")
    kept = [c for c in aligned.columns if c not in ("part", "links")]

    def over(rows: pa.Table, counted: pa.Table) -> pa.Table:
        order = np.argsort(counted["code"].to_numpy())
        codes, count, best = (counted[c].to_numpy()[order] for c in ("code", "count", "best"))
        own, ends = _links(rows["links"], width)
        place = np.searchsorted(codes, own)
        values = np.ones(len(own), np.int64), best[place], count[place]
        sums = [np.diff(np.append(0, np.cumsum(v, dtype=np.int64))[ends], prepend=0) for v in values]
        return pa.table([*(rows[c] for c in kept), *map(pa.array, sums)], [*kept, "n_links", "n_best", "count_sum"])

    fields = [f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept]
    schema = ", ".join([*fields, "n_links bigint", "n_best bigint", "count_sum bigint"])
    return aligned.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(over, schema)
