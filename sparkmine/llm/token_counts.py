"""Counting the tokens of whole texts without making them.

Texts are cut into pieces; the distinct pieces of a group of texts lie behind one another in a single
array of symbols, at first their bytes. In each round every piece joins all pairs of its own lowest
rank at once, and pieces without a pair to join leave the array. What remains of a piece is its count.
"""

from __future__ import annotations

import base64
import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmine.llm.columns import document_groups, utf8
from sparkmine.llm.splitting import piece_starts
from sparkmine.llm.vocabularies import byte_letters

#: Bytes of text whose pieces are merged together.
_GROUP = 1 << 20
#: The rank of a pair that is never joined.
_NEVER = np.iinfo(np.int32).max


class PairMerger:
    """The merges of a byte-level BPE tokenizer file, and the strings that it keeps whole."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
        odd = [t for t in spec["added_tokens"] if t["single_word"] or t["lstrip"] or t["rstrip"]]
        if model["type"] != "BPE" or spec["normalizer"] or not plain or odd or model.get("ignore_merges"):
            raise ValueError("only byte-level BPE without a normalizer or a space in front can be counted")
        vocabulary = model["vocab"]
        self.bytes = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.bytes[byte] = vocabulary[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        codes = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.joined = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.rank = np.argsort(codes)
        self.codes = codes[self.rank]
        self.whole = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols."""
        codes = left << 32 | right
        place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[place] == codes, self.rank[place], _NEVER)

    def merge(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols that are left of the pieces ``data[bounds[k]:bounds[k + 1]]``, and the piece of each.
        No piece is empty. Those that were done first come first."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        piece = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        symbols = self.bytes[data[bounds[0] : bounds[-1]]]
        ranks = np.full(len(symbols), _NEVER)
        inner = np.flatnonzero(piece[:-1] == piece[1:])
        ranks[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            sizes = np.diff(starts, append=len(symbols))
            least = np.minimum.reduceat(ranks, starts)
            done = least == _NEVER
            least[done] = -1
            hits = np.flatnonzero(ranks == np.repeat(least, sizes))
            # Of pairs that overlap, as in a run of one letter, every other one is joined.
            order = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, order, 0))
            hits = hits[(order - run) % 2 == 0]
            symbols[hits] = self.joined[ranks[hits]]
            keep = np.repeat(~done, sizes)
            found.append((symbols[~keep], piece[~keep]))
            keep[hits + 1] = False
            place = np.cumsum(keep) - 1
            symbols, ranks, piece = symbols[keep], ranks[keep], piece[keep]
            for left in (place[hits], place[hits] - 1):
                left = left[left >= 0]
                right = np.minimum(left + 1, len(symbols) - 1)
                inside = (piece[left] == piece[right]) & (left < right)
                ranks[left] = np.where(inside, self.ranks(symbols[left], symbols[right]), _NEVER)
        symbols, pieces = (np.concatenate(x) for x in zip(*found, strict=True))
        return symbols, pieces

    def encode(self, pieces: pa.DictionaryArray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces of all texts in a row, and where those of each text end."""
        ids, owner = self.merge(*utf8(pieces.dictionary))
        return spread(ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(pieces.dictionary)), pieces, stops)


class RankMerger(PairMerger):
    """The same for a rank file, in which any two tokens that make another can be joined."""

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bytes = np.array([tokens[bytes([byte])] for byte in range(256)])
        pairs = [
            (tokens[t[:k]] << 32 | tokens[t[k:]], rank)
            for t, rank in tokens.items() for k in range(1, len(t)) if t[:k] in tokens and t[k:] in tokens
        ]
        self.codes, self.rank = np.array(sorted(pairs), np.int64).T
        self.joined, self.whole = np.arange(max(tokens.values()) + 1), []


def spread(ids: np.ndarray, sizes: np.ndarray, words: pa.DictionaryArray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of ``words`` in a row, without those at ``stops``, and where the ids before each stop end.
    ``ids`` has those of the distinct words behind one another, ``sizes[k]`` for word k."""
    begins, index = np.cumsum(sizes) - sizes, words.indices.to_numpy()
    taken = sizes[index]
    taken[stops] = 0
    ends = np.cumsum(taken)
    return ids[np.repeat(begins[index] - ends + taken, taken) + np.arange(ends[-1] if len(ends) else 0)], ends[stops]


def distinct_pieces(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts in a row, and the place of the extra one that follows each text."""
    joined = "\0".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    stops = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = piece_starts(points, stops)
    width = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
    before = np.zeros(len(points) + 1, np.int32)
    np.cumsum(width, out=before[1:])
    return cut_bytes(joined.encode(), before[np.append(starts, len(points))]), np.searchsorted(starts, stops)


def cut_bytes(data: bytes, offsets: np.ndarray) -> pa.DictionaryArray:
    """Values that lie behind one another in ``data``, each distinct one held once."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers).dictionary_encode()


def count_texts(merger: PairMerger, column: pa.Array) -> np.ndarray:
    """The number of tokens of each text."""
    counts = np.zeros(len(column), np.int64)
    whole = re.compile("|".join(map(re.escape, merger.whole))) if merger.whole else None
    for row, data, bounds in document_groups(column, _GROUP):
        texts = [data[a:b].tobytes().decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        parts = [whole.split(t) if whole else [t] for t in texts]
        sizes = np.array([len(p) for p in parts])
        pieces, ends = distinct_pieces([part for own in parts for part in own])
        _, left = merger.merge(*utf8(pieces.dictionary))
        tokens = np.bincount(left, minlength=len(pieces.dictionary))[pieces.indices.to_numpy()]
        tokens[ends] = 0
        last = ends[np.cumsum(sizes) - 1]
        # Each string that is kept whole lies between two parts of its text.
        counts[row : row + len(texts)] = np.diff(np.cumsum(tokens)[last], prepend=0) + sizes - 1
    return counts


def count_tokens(text: Column, merger: PairMerger) -> Column:
    """The number of tokens of a whole text, as the tokenizers library gives them without a template.

    Special strings inside a text are one token each. A null or empty text has none. Texts of any
    length are counted; one unbroken run of letters takes a round for each different pair it joins.
    """
    return F.arrow_udf(lambda texts: pa.array(count_texts(merger, texts)), "bigint")(text)
