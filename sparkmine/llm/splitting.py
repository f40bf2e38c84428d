"""Pre-tokenisation of byte-level BPE without a regular expression.

Each character becomes a transition function on a few scanner states. Composing functions is
associative, so the state before every character comes from a blocked prefix scan over numpy
arrays, and state and character together tell whether a piece starts there.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

#: Scanner states: a piece has ended; within letters, numbers, others; after a blank that joins the
#: next run; within white space; one or two letters of a contraction to come.
FRESH, LETTERS, NUMBERS, OTHERS, BLANK, SPACES, ONE_MORE, TWO_MORE = range(8)
#: Characters: the last two white-space ones are followed by something else than white space, and
#: the apostrophes by the one or two letters of a contraction.
LETTER, NUMBER, OTHER, SPACE, LAST_BLANK, LAST_SPACE, SHORT, LONG, END = range(9)

#: Unicode's White_Space property.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _next_state(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character, and whether a piece starts at it."""
    if kind == END:
        return FRESH, True
    if state in (ONE_MORE, TWO_MORE):
        return (FRESH if state == ONE_MORE else ONE_MORE), False
    if kind in (LETTER, NUMBER, OTHER):
        own = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS}[kind]
        return own, state not in (own, BLANK)
    if kind in (SHORT, LONG):
        if state in (OTHERS, BLANK):
            return OTHERS, False
        return (ONE_MORE if kind == SHORT else TWO_MORE), True
    if kind == SPACE:
        return SPACES, state != SPACES
    return (BLANK if kind == LAST_BLANK else FRESH), True


@cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the characters' functions (each kind's own come first): state by function
    and state, the index of each composition, and the starts by state and kind."""
    kinds = [tuple(_next_state(s, k)[0] for s in range(8)) for k in range(9)]
    found = list(dict.fromkeys([*kinds, tuple(range(8))]))
    for f in found:  # grows while it is read
        for g in kinds:
            both = tuple(g[s] for s in f)
            if both not in found:
                found.append(both)
    at = {f: i for i, f in enumerate(found)}
    composed = np.array([[at[tuple(g[s] for s in f)] for g in found] for f in found], np.int32)
    starts = np.array([[_next_state(s, k)[1] for k in range(9)] for s in range(8)])
    own = np.array([at[k] for k in kinds], np.int32)
    return np.array(found, np.int32), composed.ravel(), starts, own, at[tuple(range(8))]


def _states_before(functions: np.ndarray, state: int = FRESH, block: int = 64) -> np.ndarray:
    """The state before each character, from the characters' functions."""
    table, composed, _, _, same = _functions()
    size, count = len(functions), len(table)
    if size <= block:
        out = np.empty(size, np.int32)
        for k, f in enumerate(functions.tolist()):
            out[k] = state
            state = table[f, state]
        return out
    rows = -(-size // block)
    grid = np.full(rows * block, same, np.int32)
    grid[:size] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, block).T)
    for k in range(1, block):
        grid[k] = composed[grid[k - 1] * count + grid[k]]
    first = _states_before(grid[-1], state, block)
    out = np.empty((block, rows), np.int32)
    out[0] = first
    out[1:] = table.ravel()[grid[:-1] * 8 + first]
    return out.T.ravel()[:size]


@cache
def _kinds() -> np.ndarray:
    major = "".join(unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1))
    kinds = np.full(len(major), OTHER, np.uint8)
    letters = np.frombuffer(major.encode(), np.uint8)
    kinds[letters == ord("L")] = LETTER
    kinds[letters == ord("N")] = NUMBER
    kinds[WHITE_SPACE] = SPACE
    kinds[0] = END
    return kinds


def piece_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces start in the code points of several texts.

    ``ends`` are the positions of one extra character after each text; each is a start too.
    """
    kinds = _kinds()[points]
    kinds[points == 0] = OTHER
    kinds[ends] = END
    after = np.zeros((2, len(points)), np.uint32)
    after[0, :-1], after[1, :-2] = points[1:], points[2:]
    solid = np.zeros(len(kinds), bool)
    solid[:-1] = (kinds[1:] != SPACE) & (kinds[1:] != END)
    space = (kinds == SPACE) & solid
    quote = np.flatnonzero((points == ord("'")) & (kinds == OTHER))
    one, two = after[0, quote], after[1, quote]
    kinds[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    kinds[quote[np.any([(one == a) & (two == b) for a, b in pairs], axis=0)]] = LONG
    kinds[space] = np.where(points[space] == 32, LAST_BLANK, LAST_SPACE)
    _, _, starts, own, _ = _functions()
    return np.flatnonzero(starts[_states_before(own[kinds]), kinds])
