"""Near copies by SimHash, found through an inverted index on byte positions.

Two 64-bit fingerprints that differ in at most b bits agree in at least 8 - b of their 8 bytes.
The index has a term for each choice of 8 - b byte positions with the bytes there, so that
fingerprints which share a term have reached this count, and no others are compared. (Terms of
one byte would each hold one fingerprint in 256.)
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.columns import NO_ID, bound_batches, row_key, utf8
from sparkmine.llm.components import connected_components
from sparkmine.workspace import cut_lineage

SEED = 42
_BLOCK = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Bits that are set in over half of the XXH64 hashes of the text's word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.insert(ends[:-1] + 1, 0, 0)
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK):
        part = list(zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK], strict=True))
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in part), np.uint64, len(part))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(starts)).view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text as a signed 64-bit number; 0 for a null text or one without words."""

    @F.arrow_udf("bigint")
    def over(texts: pa.Array) -> pa.Array:
        data, bounds = utf8(texts)
        return pa.array(
            [simhash(data[a:b].tobytes(), shingle_words) for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
            pa.int64(),
        )

    return over(text)


def _near(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Groups of fingerprints that near ones connect: the first, and the others."""
    while len(members) > 1:
        first, members, waiting, group = members[0], members[1:], [members[0]], []
        while waiting and len(members):
            near = np.bitwise_count(members ^ waiting.pop()) <= max_bits
            if near.any():
                group.append(members[near])
                waiting += list(members[near])
                members = members[~near]
        if group:
            yield first, np.concatenate(group)


def _links(max_bits: int):
    """Over sorted terms: links that connect all near fingerprints of a term, one less than those."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = tuple(np.zeros(0, t) for t in (np.int32, np.int64, np.int64))
        for batch in chain(batches, [None]):
            if batch is not None:
                new = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
                rest = tuple(np.concatenate(x) for x in zip(rest, new, strict=True))
            places, terms, prints = rest
            edges = np.flatnonzero((places[1:] != places[:-1]) | (terms[1:] != terms[:-1])) + 1
            starts, ends = np.insert(edges, 0, 0), np.append(edges, len(places))
            if batch is not None:  # the last term may go on in the next batch
                rest = tuple(x[starts[-1] :] for x in rest)
                starts, ends = starts[:-1], ends[:-1]
            prints = prints.view(np.uint64)
            pair = starts[ends - starts == 2]
            pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= max_bits]
            a, b = [prints[pair]], [prints[pair + 1]]
            large = ends - starts > 2
            for low, high in zip(starts[large].tolist(), ends[large].tolist(), strict=True):
                for first, others in _near(prints[low:high], max_bits):
                    a.append(np.full(len(others), first))
                    b.append(others)
            a, b = np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return over


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of one another.

    ``prints`` has one column of distinct signed 64-bit numbers.
    """
    masks = [
        sum(0xFF << (8 * p) for p in positions) for positions in combinations(range(8), 8 - max_bits)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    p = F.col(prints.columns[0])
    terms = prints.select(
        F.posexplode(F.array(*(p.bitwiseAND(F.lit(m)) for m in signed))).alias("place", "term"), p.alias("print")
    )
    dealt = terms.repartition("place", "term").sortWithinPartitions("place", "term", "print")
    return dealt.mapInArrow(_links(max_bits), "a bigint, b bigint").distinct()


def near_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """For each document its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Words are runs of characters other than ASCII white space, with A-Z in lower case; a text of
    fewer words than a shingle is one shingle, and one without words, or null, has fingerprint 0.
    Documents are linked if their fingerprints differ in at most ``max_bits`` (0 to 7) bits;
    ``component_id`` is the least id that links lead to. A null id sorts first and stays null.
    """
    bound_batches(documents.sparkSession)
    prints = cut_lineage(
        documents.select(row_key(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("print"))
    )
    classes = cut_lineage(prints.groupBy("print").agg(F.min("id").alias("least")))
    roots = connected_components(near_links(classes.select("print"), max_bits))
    rooted = cut_lineage(
        classes.join(roots.withColumnRenamed("node", "print"), "print", "left")
        .withColumn("root", F.coalesce("root", "print"))
    )
    least = cut_lineage(rooted.groupBy("root").agg(F.min("least").alias("component")))
    members = cut_lineage(rooted.join(least, "root").select("print", "component"))
    missing = F.lit(NO_ID)
    return prints.join(members, "print").select(
        F.nullif("id", missing).alias(id_column),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.nullif("component", missing).alias("component_id"),
    )
