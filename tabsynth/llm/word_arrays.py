"""Word and shingle hashes of whole Arrow text columns, without a Python loop over words.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  All hashes are 64 bits wide and the same on
every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACES = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SPACES] = False
_IS_IN_LINE = np.arange(256) != 0x0A
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
_IS_SIGN = np.zeros(256, dtype=bool)
_IS_SIGN[[ord(c) for c in "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"]] = True
_BYTE_VALUE = np.random.Generator(np.random.PCG64(20240101)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


@dataclass
class WordArrays:
    """Words of a text column: word ``i`` is ``data[starts[i]:ends[i]]``; row ``r`` holds words ``first[r]:first[r + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            k = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(self.base, k, 2**64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(self.inverse, k, 2**64))])
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the row offsets into them; nulls become empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    low, high = (int(offsets[0]), int(offsets[-1])) if len(offsets) else (0, 0)
    data = np.frombuffer(buffers[2], dtype=np.uint8)[low:high] if high > low else np.zeros(0, dtype=np.uint8)
    return data, offsets - low


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text; a longer text stands alone, whole."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        if not len(column):
            continue
        _, offsets = text_buffers(column)
        begin = 0
        while begin < len(column):
            end = int(np.searchsorted(offsets, offsets[begin] + max_bytes, side="right")) - 1
            end = min(max(end, begin + 1), len(column))
            yield batch.slice(begin, end - begin)
            begin = end


def word_arrays(column: pa.Array, fold_case: bool = False, cut_signs: bool = False) -> WordArrays:
    """Find and hash all words of a text column.

    ``fold_case`` treats A-Z as a-z.  ``cut_signs`` also begins a new word where
    an ASCII sign follows a Latin letter, but for the apostrophe, ``<``, ``>`` and ``|``.
    """
    return _arrays(column, _IS_WORD, _FOLDED_VALUE if fold_case else _BYTE_VALUE, cut_signs)


def line_arrays(column: pa.Array) -> WordArrays:
    """Find and hash all non-empty lines of a text column; only line feeds end a line."""
    return _arrays(column, _IS_IN_LINE, _BYTE_VALUE, False)


def _arrays(column: pa.Array, is_inside: np.ndarray, values: np.ndarray, cut_signs: bool) -> WordArrays:
    data, offsets = text_buffers(column)
    inside = is_inside[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    if cut_signs:
        letter = _IS_LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut = letter[:-1] & _IS_SIGN[data[1:]]
        before[1:] &= ~cut
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    if cut_signs:
        after[:-1] &= ~cut
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = _BYTE_POWERS.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * down[starts])
    return WordArrays(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every ``width`` consecutive word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = _WORD_POWERS.upto(len(words) + 1)
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[: len(words)], out=total[1:])
    return mixed((total[width:] - total[:n]) * down[:n])


def shingle_sets(words: WordArrays, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each row.

    A row with fewer than ``width`` words has its whole sequence as one
    shingle; a row without words has none.
    """
    windows = window_hashes(words.hashes, width)
    out = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        n = high - low
        if n >= width:
            out.append(np.unique(windows[low : high - width + 1]))
        elif n:
            out.append(mixed(window_hashes(words.hashes[low:high], n) + np.uint64(n)))
        else:
            out.append(windows[:0])
    return out
