"""Vectorised words, lines and shingles of Arrow text columns.

Texts are handled as one UTF-8 byte buffer per block of rows, so a word costs a few array
operations instead of a Python object. A word is a run of bytes other than space and the
controls 9 to 13; no UTF-8 sequence holds those bytes, so bytes and code points agree.
Keys are 64-bit hashes of whole words, lines or shingles and are the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 16
_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)
_ODD_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_CODES = np.arange(256, dtype=np.uint8)
IS_SPACE = (_CODES == 0x20) | ((_CODES >= 0x09) & (_CODES <= 0x0D))
IS_FIRST = (_CODES & 0xC0) != 0x80  # the first byte of a code point
LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTE_VALUE = mix(_CODES.astype(np.uint64) + _U(1))
_BYTE_VALUE_LOWER = _BYTE_VALUE[LOWER]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_ODD, 1 << 21)
_INVERSES = _powers(_ODD_INVERSE, 1 << 21)


@dataclass
class Block:
    """Some rows' texts: ``data`` holds their bytes, row i those from ``ends[i]`` to ``ends[i+1]``."""

    first: int
    data: np.ndarray
    ends: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.ends) - 1

    def per_row(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each row ``mask`` marks."""
        return np.diff(running(mask)[self.ends])

    def keys(self, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
        """A hash of the bytes from each start to its end."""
        n = len(self.data)
        powers, inverses = (_POWERS, _INVERSES) if n < len(_POWERS) else (
            _powers(_ODD, n + 1), _powers(_ODD_INVERSE, n + 1))
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((_BYTE_VALUE_LOWER if lower else _BYTE_VALUE)[self.data] * powers[:n], out=total[1:])
        return mix((total[end] - total[start]) * inverses[start] + (end - start).astype(np.uint64))


def running(mask: np.ndarray) -> np.ndarray:
    """Counts of marks before each position, and of all marks at the end."""
    out = np.zeros(len(mask) + 1, dtype=np.int64)
    np.cumsum(mask, out=out[1:])
    return out


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``size`` bytes; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64 if wide else np.int32)
    ends = ends[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + size - 1, side="left"))
        last = min(max(last - 1, first + 1), len(texts))
        yield Block(first, data[ends[first]: ends[last]], ends[first: last + 1] - ends[first])
        first = last


@dataclass
class Words:
    """Words of a block in order: their row, first byte, end and key."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def words_of(block: Block, lower: bool = True) -> Words:
    inside = ~IS_SPACE[block.data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = block.ends[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    row = np.searchsorted(block.ends, start, side="right") - 1
    return Words(row, start, end, block.keys(start, end, lower))


def lines_of(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every line; a text has one more line than line feeds."""
    feeds = np.flatnonzero(block.data == 0x0A)
    row = np.concatenate([np.arange(block.rows), np.searchsorted(block.ends, feeds, side="right") - 1])
    start = np.concatenate([block.ends[:-1], feeds + 1])
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    last = np.append(row[1:] != row[:-1], True)
    end = np.append(start[1:] - 1, 0)
    end[last] = block.ends[1:][row[last]]
    return row, start, end


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of every run of ``size`` words that lies in one row."""
    n = len(words.key) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * _ODD + words.key[k: k + n]
    at = np.flatnonzero(words.row[:n] == words.row[size - 1:])
    return at, mix(total[at])


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's sorted distinct shingle keys.

    A text of fewer words than ``size`` has its whole word sequence as one shingle, and a text
    without words has none.
    """
    for block in blocks(texts):
        words = words_of(block)
        at, key = windows(words, size)
        cut = np.searchsorted(words.row[at], np.arange(block.rows + 1))
        word_cut = np.searchsorted(words.row, np.arange(block.rows + 1))
        for i in range(block.rows):
            a, b = cut[i], cut[i + 1]
            if a < b:
                found = np.sort(key[a:b])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif word_cut[i] < word_cut[i + 1]:
                whole = np.zeros(1, dtype=np.uint64)
                for k in words.key[word_cut[i]: word_cut[i + 1]]:
                    whole = whole * _ODD + k
                yield mix(whole + _U(word_cut[i + 1] - word_cut[i]))
            else:
                yield np.zeros(0, np.uint64)
