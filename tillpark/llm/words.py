"""Vectorised word hashing over Arrow text columns, shared by the operators that compare word sequences.

A word is a maximal run of bytes other than space and the controls 0x09-0x0D. Every word gets a 64-bit
hash that depends on its bytes alone, so all executors agree on it without a shared dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser); returns a new array."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_UP = _powers(_BASE, 2 * _PIECE)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 2 * _PIECE)


@dataclass
class Words:
    """Words of consecutive texts. first[i]:first[i + 1] are the words of text i; begin and end are byte positions."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text begins in them; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _word_end(data: np.ndarray, cuts: np.ndarray, at: int) -> int:
    """Where the word that holds the byte before `at` ends: at white space or with its text."""
    cut = np.searchsorted(cuts, at, "left")
    limit = int(cuts[cut]) if cut < len(cuts) else len(data)
    for piece in range(at, limit, _PIECE):
        spaces = np.flatnonzero(_IS_SPACE[data[piece : min(piece + _PIECE, limit)]])
        if len(spaces):
            return piece + int(spaces[0])
    return limit


def _last_start(data: np.ndarray, cuts: np.ndarray, at: int, stop: int) -> int:
    """Where the last word before `stop` begins, `at` at the earliest."""
    spaces = np.flatnonzero(_IS_SPACE[data[at:stop]])
    cut = np.searchsorted(cuts, stop, "left")
    return max(at, at + int(spaces[-1]) + 1 if len(spaces) else at, int(cuts[cut - 1]) if cut else at)


def _long_hash(word: np.ndarray, lower: bool) -> np.ndarray:
    total = 0
    for at in range(0, len(word), _PIECE):
        piece = word[at : at + _PIECE]
        part = (_BYTE[_LOWER[piece] if lower else piece] * _UP[: len(piece)]).sum(dtype=_U)
        total += int(part) * pow(_BASE, at, 1 << 64)
    return mix(np.array([total % (1 << 64)], _U))


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Split texts into words and hash each; lower: A-Z count as a-z.

    Works through the bytes in bounded pieces; a word longer than two of them is hashed piece by piece.
    """
    hashes, begins, ends = [], [], []
    at, size = 0, len(data)
    cuts = offsets[1:-1]
    while at < size:
        stop = min(at + _PIECE, size)
        if stop < size and not _IS_SPACE[data[stop - 1]]:
            close = _word_end(data, cuts, stop)
            if close - at > 2 * _PIECE:
                start = _last_start(data, cuts, at, stop)
                if start == at:
                    hashes.append(_long_hash(data[at:close], lower))
                    begins.append(np.array([at]))
                    ends.append(np.array([close]))
                    at = close
                    continue
                close = start
            stop = close
        piece = data[at:stop]
        solid = ~_IS_SPACE[piece]
        edge = np.zeros(len(piece) + 1, bool)
        edge[cuts[np.searchsorted(cuts, at, "left") : np.searchsorted(cuts, stop, "left")] - at] = True
        before = np.concatenate([[False], solid[:-1]])
        after = np.concatenate([solid[1:], [False]])
        begin = np.flatnonzero(solid & (~before | edge[:-1]))
        end = np.flatnonzero(solid & (~after | edge[1:])) + 1
        total = np.zeros(len(piece) + 1, _U)
        np.cumsum(_BYTE[_LOWER[piece] if lower else piece] * _UP[: len(piece)], out=total[1:])
        hashes.append(mix((total[end] - total[begin]) * _DOWN[begin]))
        begins.append(begin + at)
        ends.append(end + at)
        at = stop
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, _U), none, none, np.zeros(len(offsets), np.int64))
    begin = np.concatenate(begins)
    return Words(np.concatenate(hashes), begin, np.concatenate(ends), np.searchsorted(begin, offsets, "left"))


def text_groups(batch: pa.RecordBatch, column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about `most` bytes of text, so that working arrays stay small."""
    size = batch.num_rows
    if not size:
        return
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < size:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def chain(*parts: np.ndarray) -> np.ndarray:
    """One hash for aligned sequences of hashes; their order counts."""
    total = mix(parts[0])
    for part in parts[1:]:
        total = mix(total * _U(_BASE) + part)
    return total


def range_hashes(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each range of words; different seeds give independent hashes."""
    out = np.zeros(len(begin), _U)
    if not len(begin):
        return out
    base = 2 * seed + 1 + (_BASE ^ (seed << 20))
    base |= 1
    up, down = _powers(base, len(hashes) + 1), _powers(pow(base, -1, 1 << 64), len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, _U)
    np.cumsum(mix(hashes + _U(seed)) * up[:-1], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin] + (end - begin).astype(_U))
