"""A pair of Bloom filters that tells hashes seen once from hashes seen again.

Every hash sets two bits. The first filter holds the bits set by anyone, the
second the bits set at least twice. A hash that two documents share has both of
its bits in the second filter, so testing against it never misses a repeat. A hash
seen once passes only when other hashes happen to cover both of its bits.

The filters have a fixed size, whatever the input. More hashes make more of the
unrepeated ones pass, which costs callers a larger exact step and never changes
their result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

BITS = 1 << 29
_SEGMENT = 1 << 22  # bits of the filter that are merged together

Hashes = Callable[[pa.RecordBatch], np.ndarray]


def positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash, as bit numbers below BITS."""
    mask = np.uint64(BITS - 1)
    return (hashes & mask).astype(np.uint32), (hashes >> np.uint64(35) & mask).astype(np.uint32)


def _has(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _set(bits: np.ndarray, at: np.ndarray) -> None:
    """Set bit numbers that hold no number twice."""
    np.bitwise_or.at(bits, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))


def _packed(at: np.ndarray) -> bytes:
    """Sorted bit numbers of a segment in two bytes each, behind the count of each 2**16 of them."""
    return np.bincount(at >> 16, minlength=_SEGMENT >> 16).astype(np.uint32).tobytes() + at.astype(np.uint16).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    blocks = _SEGMENT >> 16
    counts = np.frombuffer(data, np.uint32, blocks)
    return np.repeat(np.arange(blocks, dtype=np.uint32) << 16, counts) | np.frombuffer(data, np.uint16, offset=4 * blocks)


def seen_again(filter_bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may have been seen more than once."""
    one, two = positions(hashes)
    return _has(filter_bits, one) & _has(filter_bits, two)


def repeated(docs: DataFrame, hashes: Hashes) -> Broadcast:
    """The broadcast second filter over ``hashes`` of every batch of ``docs``.

    ``hashes`` returns each hash once for each document that has it.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = positions(hashes(batch))
            again = one != two  # a hash whose bits coincide still sets the bit once
            at, count = np.unique(np.concatenate([one, two[again]]), return_counts=True)
            cuts = np.flatnonzero(np.diff(at // _SEGMENT)) + 1
            for bits, n in zip(np.split(at, cuts), np.split(count, cuts)):
                if len(bits):
                    segment, inner = int(bits[0]) // _SEGMENT, bits % _SEGMENT
                    yield pa.record_batch(
                        {"segment": [segment], "once": [_packed(inner)], "twice": [_packed(inner[n > 1])]}
                    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["segment"] not in filters:
                    filters[row["segment"]] = np.zeros(_SEGMENT // 8, np.uint8), np.zeros(_SEGMENT // 8, np.uint8)
                once, twice = filters[row["segment"]]
                at = _unpacked(row["once"])
                _set(twice, at[_has(once, at)])
                _set(twice, _unpacked(row["twice"]))
                _set(once, at)
        for segment, (_, twice) in filters.items():
            yield pa.record_batch({"segment": [segment], "bits": [twice.tobytes()]})

    marked = docs.mapInArrow(mark, "segment long, once binary, twice binary")
    merged = marked.repartition("segment").mapInArrow(merge, "segment long, bits binary")
    bits = np.zeros(BITS // 8, np.uint8)
    for row in merged.collect():  # BITS / 8 bytes at most
        at = row["segment"] * (_SEGMENT // 8)
        bits[at : at + _SEGMENT // 8] = np.frombuffer(row["bits"], np.uint8)
    return docs.sparkSession.sparkContext.broadcast(bits)
