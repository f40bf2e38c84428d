"""Which token windows of a corpus also start earlier, found without pairs of documents.

Runs of windows are put in buckets by the hash of their least seed and sorted by the hash
of all their text. A run whose whole text has an earlier holder is repeated. If a bucket
has runs of several texts, their windows may still agree in part; only these runs are cut
into shorter pieces and looked up again. Everything else, which is most of a corpus, is
done after the first sort.

One seed can be part of a third of all rows. Each task therefore compares its own runs
first and sends on one holder of each text per Arrow batch; what it has settled goes
along under a random key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.columns import bound_batches, document_groups, own_ids, utf8
from sparkmine.llm.windows import mix, text_hashes, window_runs
from sparkmine.workspace import cut_lineage

#: Token values and document offsets of some documents, from their bytes and byte offsets.
Tokens = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

#: A run of windows: its bucket, the hash of its text, the document's id and, in one number,
#: first start, number of windows, the seed's distance from the start, and whether it is settled.
RUN = "bucket bigint, content bigint, id bigint, place bigint"
_FIELDS = ("bucket", "content", "id", "place")
_START, _N, _SEED, _BITS = 23, 12, 1, (1 << 11) - 1
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _FIELDS)


def _earlier(ids, places, first_ids, first_places, within: bool) -> np.ndarray:
    """Whether a holder comes after the first one; ``within``: also inside one document."""
    other = ids != first_ids
    return other | (places >> _START != first_places >> _START) if within else other


def _settle(bucket, content, ids, start, n, seed, within: bool) -> pa.RecordBatch:
    """Rows for the runs; those whose text has an earlier holder among them are settled, and get
    buckets at random."""
    bucket = (bucket >> np.uint64(32)).astype(np.int64)
    content = content.view(np.int64)
    place = (start << _START) | (n << _N) | (seed << _SEED)
    order = np.argsort(content, kind="stable")
    same = content[order][1:] == content[order][:-1]
    several = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    if len(several):
        several = several[np.lexsort((place[several], ids[several], content[several]))]
        c, i, p = content[several], ids[several], place[several]
        new = np.insert(c[1:] != c[:-1], 0, True)
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        lone = several[_earlier(i, p, i[first], p[first], within)]
        place[lone] |= 1
        spread = mix(ids[lone].view(np.uint64) * _ODD + place[lone].view(np.uint64))
        bucket[lone] = (spread >> np.uint64(32)).astype(np.int64)
        content[lone] = spread.view(np.int64)
    return _batch(bucket, content, ids, place)


def _first_holders(within: bool, partly: bool):
    """Over sorted runs: pass on those with an earlier holder as settled and, if ``partly``, the
    first holders of each text where a bucket has several texts."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # bucket, text, first id, first place, whether the bucket has had several texts
        waiting: list[list[np.ndarray]] = []  # first holders of a bucket's only text so far
        for batch in batches:
            if not batch.num_rows:
                continue
            b, c, i, p = (batch.column(f).to_numpy(zero_copy_only=False) for f in _FIELDS)
            size = len(b)
            new_bucket, new_text = np.ones(size, bool), np.ones(size, bool)
            new_bucket[1:] = b[1:] != b[:-1]
            new_text[1:] = new_bucket[1:] | (c[1:] != c[:-1])
            if last and last[0] == b[0]:
                new_bucket[0] = False
                new_text[0] = last[1] != c[0]
            first = np.maximum.accumulate(np.where(new_text, np.arange(size), -1))
            first_id, first_place = i[first], p[first]
            if last:
                first_id[first < 0], first_place[first < 0] = last[2], last[3]
            settled = (p & 1 == 1) | _earlier(i, p, first_id, first_place, within)
            passed = settled.copy()
            own = np.cumsum(new_bucket)  # 0: goes on from the batch before
            texts = np.bincount(own, new_text, int(own[-1]) + 1)
            texts[0] += (1 + last[4]) if last else 0
            if partly:
                if waiting and texts[0] > 1 and own[0] == 0:
                    yield _batch(*(np.concatenate(x) for x in zip(*waiting, strict=True)))
                if texts[0] > 1 or own[-1] > 0:
                    waiting = []
                passed |= texts[own] > 1
                if texts[-1] == 1:
                    held = np.flatnonzero((own == own[-1]) & ~settled)
                    waiting.append([x[held] for x in (b, c, i, p)])
            last = (b[-1], c[-1], first_id[-1], first_place[-1], int(texts[-1] > 1))
            if passed.any():
                yield _batch(b[passed], c[passed], i[passed], (p | settled)[passed])

    return over


def _look_up(runs: DataFrame, within: bool, partly: bool) -> DataFrame:
    dealt = runs.repartition("bucket").sortWithinPartitions("bucket", "content", "id", "place")
    return dealt.mapInArrow(_first_holders(within, partly), RUN)


def _runs_of(tokens: Tokens, window: int, seed: int, within: bool):
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column("id").to_numpy(zero_copy_only=False), []
            for row, data, bounds in document_groups(batch.column("text")):
                values, own = tokens(data, bounds)
                start, n, away, anchor, content = window_runs(values, own, window, seed)
                document = np.searchsorted(own, start, "right") - 1
                parts.append((anchor, content, ids[row + document], start - own[document], n, away))
            if parts:
                yield _settle(*(np.concatenate(x) for x in zip(*parts, strict=True)), within)

    return over


def _pieces_of(tokens: Tokens, text: str, window: int, step: int, within: bool):
    """Cut runs at every ``step`` windows, counted from the seed, so that equal pieces are cut alike.
    A piece's bucket stands for the text that all windows of a whole piece have in common.
    """

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column("id").to_numpy(zero_copy_only=False), []
            runs = batch.column("runs")
            first = runs.offsets.to_numpy() - runs.offsets[0].as_py()
            places = runs.flatten().to_numpy(zero_copy_only=False)
            for row, data, bounds in document_groups(pc.struct_field(batch.column("row"), text)):
                values, own = tokens(data, bounds)
                size = np.diff(first[row : row + len(bounds)])
                part = slice(first[row], first[row + len(size)])
                document, p = np.repeat(np.arange(len(size)), size), places[part]
                start, n, seed = p >> _START, (p >> _N) & _BITS, (p >> _SEED) & _BITS
                top = seed // step
                count = top - (seed - n + 1) // step + 1
                each = np.repeat(np.arange(len(count)), count)
                k = top[each] - (np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count))
                most = np.minimum(k * step + step - 1, seed[each])
                least = np.maximum(k * step, (seed - n + 1)[each])
                local, n = start[each] + seed[each] - most, most - least + 1
                document = document[each]
                at, length = own[document] + local, n + window - 1
                order = np.argsort(at, kind="stable")
                order = order[(at + length)[order] <= own[document[order] + 1]]
                at, length, document = at[order], length[order], document[order]
                content = text_hashes(values, at, length)
                common = at + (most - k * step)[order]
                back = np.argsort(common, kind="stable")
                bucket = np.empty_like(content)
                bucket[back] = text_hashes(values, common[back], np.full(len(at), window - step + 1))
                parts.append((bucket, content, ids[row + document], local[order], n[order], most[order]))
            if parts:
                yield _settle(*(np.concatenate(x) for x in zip(*parts, strict=True)), within)

    return over


def join_repeats(
    documents: DataFrame, id_column: str, text_column: str,
    tokens: Tokens, window: int, seed: int, within: bool, steps: tuple[int, ...] = (1,),
) -> DataFrame:
    """Each document as ``row``, with ``runs``: (start, n) of its repeated windows, null if none.

    A window is repeated if the same tokens also start in a document with a smaller id or, if
    ``within``, earlier in the same one. Runs that agree with others only in part are cut into
    pieces of so many windows in turn; the last of ``steps`` is 1. A null id sorts first. Rows that
    share an id are documents of their own, one after the other.
    """
    bound_batches(documents.sparkSession)
    rows = own_ids(documents, id_column, text_column)
    texts = rows.select("id", F.col("row").getField(text_column).alias("text"))
    level = cut_lineage(_look_up(texts.mapInArrow(_runs_of(tokens, window, seed, within), RUN), within, True))
    is_settled = F.col("place").bitwiseAND(F.lit(1)) == 1
    repeated = level.filter(is_settled)
    for step in steps:
        open_runs = level.filter(~is_settled).groupBy("id").agg(F.collect_list("place").alias("runs"))
        pieces = rows.join(open_runs, "id").mapInArrow(
            _pieces_of(tokens, text_column, window, step, within), RUN
        )
        level = _look_up(pieces, within, step > 1)
        repeated = repeated.union(level.filter(is_settled))
    spans = repeated.groupBy("id").agg(
        F.collect_list(
            F.struct(
                F.shiftright("place", _START).alias("start"),
                F.shiftright("place", _N).bitwiseAND(F.lit(_BITS)).alias("n"),
            )
        ).alias("runs")
    )
    return rows.join(spans, "id", "left")


def covered(starts: np.ndarray, n: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal token ranges under windows given as (start, n)."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], (starts + n + window - 1)[order]
    reach = np.maximum.accumulate(ends)
    new = np.insert(starts[1:] > reach[:-1], 0, True)
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]


def cut_text(keep: Callable[[bytes, np.ndarray, np.ndarray], dict]):
    """An Arrow function over (text, spans) that calls ``keep`` for each whole text."""

    def over(text: pa.Array, spans: pa.Array) -> list[dict]:
        data, bounds = utf8(text)
        first = spans.offsets.to_numpy() - spans.offsets[0].as_py() if len(spans) else [0]
        start, n = (x.to_numpy(zero_copy_only=False) for x in spans.flatten().flatten())
        lengths = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        return [
            keep(data[bounds[k] : bounds[k + 1]].tobytes(), start[first[k] : first[k] + lengths[k]], n[first[k] : first[k] + lengths[k]])
            for k in range(len(text))
        ]

    return over
