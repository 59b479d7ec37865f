"""Vectorised text primitives over the UTF-8 bytes of an Arrow string column.

All words and hashes of a batch are found with a few numpy passes over its bytes,
without a Python step per word. Words are runs of bytes other than ASCII white
space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_LETTER = np.ones(256, bool)  # letters: A-Z, a-z and all bytes beyond ASCII
NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 5
_CODE = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)
_CODE_LOWER = _CODE[LOWER]
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Piece(NamedTuple):
    """Neighbouring documents of one batch: rows first..first+len(offsets)-1."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def pieces(column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """The column's bytes in runs of whole documents of about ``limit`` bytes (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Piece(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit finaliser: every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """64-bit hashes of data[start:end] for many spans at once, equal for equal bytes."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CODE_LOWER if fold_case else _CODE)[data] * up[:-1], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start])


def words(piece: Piece, between: np.ndarray = SPACE) -> Words:
    """Every run of bytes not in ``between``, with the row (within the piece) that holds it."""
    data, offsets = piece.data, piece.offsets
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cuts))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cuts))
    doc = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, doc, span_hashes(data, start, end))


def windows(hashes: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, document) of every run of ``size`` neighbouring words within one document."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, doc.dtype)
    total = hashes[:n].copy()
    for i in range(1, size):
        total = total * np.uint64(_BASE) + hashes[i : i + n]
    same = doc[:n] == doc[size - 1 :]
    return mixed(total[same]), doc[:n][same]
