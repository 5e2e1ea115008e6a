"""Words of whole texts as 64-bit hashes, computed on Arrow batches with NumPy.

A word is a maximal run of bytes of one kind, so no text is ever decoded: UTF-8
keeps every non-ASCII character in bytes of 0x80 and above.  A word's hash is a
polynomial in its bytes modulo 2**64, read off prefix sums over the whole batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text is still handled whole.
PIECE_BYTES = 1 << 20

_BYTES = np.arange(256)
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_LETTER = ((_FOLDED >= 97) & (_FOLDED <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)

#: Kind of each byte; 0 separates words, and a change of kind ends one.
BY_SPACE = np.where(_SPACE, 0, 1).astype(np.uint8)
BY_LETTERS_AND_DIGITS = np.where(_LETTER | _DIGIT, 1, 0).astype(np.uint8)
BY_KIND = np.select([_SPACE, _LETTER, _DIGIT], [0, 1, 2], 3).astype(np.uint8)

_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; grown by doubling and kept."""
    table = _powers.get(base, np.ones(1, np.uint64))
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of some texts: ``hashes`` in order; text ``i`` owns ``offsets[i]:offsets[i+1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def string_column(column: pa.Array) -> pa.Array:
    """The column with nulls as empty texts and 64-bit offsets."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a ``string_column`` slice, and where each text starts (and the last ends)."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text each (one row at least)."""
    _, at = text_bytes(column)
    start, n = 0, len(column)
    while start < n:
        stop = max(start + 1, int(np.searchsorted(at, at[start] + limit, side="right")) - 1)
        yield start, min(stop, n)
        start = min(stop, n)


def split_words(column: pa.Array, kinds: np.ndarray, fold_case: bool) -> Words:
    """Words of every text of a ``string_column`` slice."""
    data, at = text_bytes(column)
    n = len(data)
    if n == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64))
    kind = kinds[data]
    change = np.empty(n, bool)
    change[0] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:])
    change[at[:-1][at[:-1] < n]] = True
    edges = np.flatnonzero(change)
    inside = kind[edges] != 0
    starts = edges[inside]
    ends = np.append(edges[1:], n)[inside]
    if fold_case:
        data = _FOLDED[data]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, n)[starts])
    return Words(hashes, np.searchsorted(starts, at))


def word_runs(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words inside one text, and the index of each run's first word."""
    n = len(words.hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    run = words.hashes[:n].copy()
    for j in range(1, k):
        run *= np.uint64(0xD6E8FEB86659FD93)
        run += words.hashes[j:n + j]
    text = words.text_of_word()
    whole = np.flatnonzero(text[:n] == text[k - 1:n + k - 1])
    return mix(run[whole]), whole


def hash_phrase(phrase: str, kinds: np.ndarray = BY_LETTERS_AND_DIGITS) -> np.ndarray:
    """Word hashes of one phrase, equal to those of the same words in a text."""
    return split_words(string_column(pa.array([phrase])), kinds, True).hashes
