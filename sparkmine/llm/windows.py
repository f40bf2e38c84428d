"""Hashes of token windows, and the runs of windows that share their least seed.

A token is any unsigned 64-bit value: a byte's or a word's. A *seed* is a short
sequence of tokens inside a longer *window*. Each window picks the seed with the
least hash (winnowing), so equal windows pick equal seeds wherever they stand, and
neighbouring windows mostly pick the same one. One row for each run of such windows,
about two for every ``window - seed`` tokens, is enough to find equal windows by a
shuffle on the seed's hash.
"""

from __future__ import annotations

from functools import cache

import numpy as np

SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 20) - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over 64 bits (a copy)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
WORD_BREAK = np.isin(np.arange(256), [32, *range(9, 14)])


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's powers and their inverses modulo 2**64."""
    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def _scale(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(19, int(size).bit_length()))


def _prefixes(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _scale(len(values))[0][: len(values)], out=sums[1:])
    return sums


def _span(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the tokens from each start to each end, wherever they stand."""
    return mix((prefixes[ends] - prefixes[starts]) * _scale(len(prefixes))[1][starts])


def _least(x: np.ndarray, width: int) -> np.ndarray:
    span, size = 1, len(x)
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: size - width + 1], x[width - span :]) if span < width else x


def window_runs(
    values: np.ndarray, bounds: np.ndarray, window: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Runs of windows with one least seed: first start, number of windows, the seed's distance
    from that start, its hash, and the hash of all tokens under the run. ``bounds`` are the
    documents' offsets; no window crosses one.
    """
    found: list[tuple[np.ndarray, ...]] = []
    for low in range(0, len(values) - window + 1, SEGMENT):
        part = values[low : low + SEGMENT + window - 1]
        size = len(part) - window + 1
        prefixes, inverse = _prefixes(part), _scale(len(part) + 1)[1]
        seeds = mix((prefixes[seed:] - prefixes[:-seed]) * inverse[: len(part) - seed + 1])
        places = np.arange(len(seeds), dtype=np.uint64)
        least = _least((seeds & ~_PLACE) | places, window - seed + 1)
        inside = np.ones(size, bool)
        first, last = np.searchsorted(bounds, [low + 1, low + len(part)])
        for end in (bounds[first:last] - low).tolist():
            inside[max(0, end - window + 1) : end] = False
        edge = np.ones(size, bool)
        edge[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
        starts = np.flatnonzero(edge)
        ends = np.append(starts[1:], size)
        keep = inside[starts]
        starts, ends = starts[keep], ends[keep]
        at = (least[starts] & _PLACE).astype(np.int64)
        content = _span(prefixes, starts, ends + window - 1)
        found.append((starts + low, ends - starts, at - starts, seeds[at], content))
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def text_hashes(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash of so many tokens at each start; the starts ascend."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        end = int(np.searchsorted(starts, low + SEGMENT))
        prefixes = _prefixes(values[low : low + SEGMENT + int(sizes[at:end].max())])
        own = starts[at:end] - low
        out[at:end] = _span(prefixes, own, own + sizes[at:end])
        at = end
    return out


def words(
    data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = WORD_BREAK
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of consecutive documents: byte starts, byte ends, and word offsets of the documents.

    ``breaks`` tells for each byte value whether it separates words.
    """
    solid = ~breaks[data]
    before = np.zeros(len(solid), bool)
    before[1:] = solid[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    before[inner] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.zeros(len(solid), bool)
    after[:-1] = solid[1:]
    after[inner - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit value for each word."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        end = max(int(np.searchsorted(ends, low + SEGMENT, "right")), at + 1)
        prefixes = _prefixes(BYTE_VALUES[data[low : int(ends[end - 1])]])
        out[at:end] = _span(prefixes, starts[at:end] - low, ends[at:end] - low)
        at = end
    return out
