"""Byte-level BPE encoding and decoding of whole texts with a given vocabulary."""

from __future__ import annotations

import base64
import heapq
import os
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmine.llm.columns import document_groups, utf8
from sparkmine.llm.splitting import piece_starts

#: Entries that a task keeps of pieces it has merged.
CACHE_PIECES = 100_000


def read_ranks(path: str) -> bytes:
    """A rank file: lines of a token in base64 and its rank, which is its id."""
    with open(path, "rb") as file:
        return file.read()


class Encoder(dict):
    """Ids of pieces as little-endian 32-bit numbers; unseen pieces are merged when asked for."""

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.offsets = np.zeros(size + 1, np.int64)
        np.cumsum([len(t) for t in tokens], out=self.offsets[1:])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __missing__(self, piece: str) -> bytes:
        text = piece.encode()
        rank = self.ranks.get(text)
        ids = np.array(self.merge(text) if rank is None else [rank], "<u4").tobytes()
        if len(text) <= 64:
            if len(self) >= CACHE_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, text: bytes) -> list[int]:
        """Join the neighbours of the lowest rank, the first of equals first, until none has one."""
        ranks, size = self.ranks, len(text)
        ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(r, k) for k in range(size - 1) if (r := ranks.get(text[k : k + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, k = heapq.heappop(heap)
            middle = ends[k]
            if not middle or middle >= size or ranks.get(text[k : ends[middle]]) != rank:
                continue  # one of the two has been joined to something else
            end = ends[k] = ends[middle]
            ends[middle] = 0
            if end < size:
                before[end] = k
                if (r := ranks.get(text[k : ends[end]])) is not None:
                    heapq.heappush(heap, (r, k))
            if (p := before[k]) >= 0 and (r := ranks.get(text[p:end])) is not None:
                heapq.heappush(heap, (r, p))
        out, k = [], 0
        while k < size:
            out.append(ranks[text[k : ends[k]]])
            k = ends[k]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        ends = np.cumsum(sizes)
        places = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.bytes[places].tobytes()


@cache
def shared_encoder(ranks: bytes) -> Encoder:
    """One encoder for each vocabulary in a Python worker, which keeps it between tasks."""
    return Encoder(ranks)


def encode_texts(encoder: Encoder, column: pa.Array) -> tuple[list[bytes], list[bytes]]:
    """For each text its ids, and the byte offsets at which its pieces end, both as 32-bit numbers."""
    ids: list[bytes] = []
    ends: list[bytes] = []
    for _, data, bounds in document_groups(column, 1 << 18):
        texts = [data[a:b].tobytes().decode() for a, b in pairwise(bounds.tolist())]
        joined = "\0".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        stops = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(points, stops)
        places = starts.tolist()
        pieces = [encoder[joined[a:b]] for a, b in pairwise([*places, len(joined)])]
        width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        before = np.concatenate([[0], np.cumsum(width)])
        low = 0
        for high, stop in zip(np.searchsorted(starts, stops).tolist(), stops.tolist(), strict=True):
            ids.append(b"".join(pieces[low:high]))
            inner = np.append(starts[low + 1 : high], stop) if high > low else starts[:0]
            ends.append((before[inner] - before[starts[low]]).astype("<u4").tobytes())
            low = high + 1
    return ids, ends


def encode(text: Column, ranks: bytes) -> Column:
    """``ids`` and ``ends`` of a text: token ids, and the byte offsets where its pieces end; and
    ``decodes``: whether the ids give the text back.

    Ids and ends are binary: little-endian unsigned 32-bit numbers. ``ranks`` is the content of a rank file.
    Special tokens are ordinary text. A null or empty text has no tokens.
    """

    def over(texts: pa.Array) -> pa.Array:
        encoder, (data, bounds) = shared_encoder(ranks), utf8(texts)
        ids, ends = encode_texts(encoder, texts)
        decodes = [
            encoder.decode(np.frombuffer(own, "<u4").astype(np.int64)) == data[a:b].tobytes()
            for own, (a, b) in zip(ids, pairwise(bounds.tolist()), strict=True)
        ]
        columns = [pa.array(ids, pa.binary()), pa.array(ends, pa.binary()), pa.array(decodes, pa.bool_())]
        return pa.StructArray.from_arrays(columns, ["ids", "ends", "decodes"])

    return F.arrow_udf(over, "ids binary, ends binary, decodes boolean").asNondeterministic()(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for, from the form that ``encode`` returns."""

    def over(column: pa.Array) -> pa.Array:
        encoder, (data, bounds) = shared_encoder(ranks), utf8(column)
        return pa.array(
            [encoder.decode(data[a:b].view("<u4").astype(np.int64)) for a, b in pairwise(bounds.tolist())],
            pa.binary(),
        )

    return F.arrow_udf(over, "binary")(ids)


def default_ranks() -> bytes:
    """The many-language vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
