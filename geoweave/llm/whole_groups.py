"""Reading a sorted stream of Arrow batches in pieces that never part a group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows (the last: any number), each holding whole groups of equal ``key``.

    Equal keys must be neighbours. A table is larger than asked by one group at most.
    """
    held: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        n += batch.num_rows
        if n < rows:
            continue
        keys = np.concatenate([b.column(key).to_numpy(zero_copy_only=False) for b in held])
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if len(cuts):
            table = pa.Table.from_batches(held)
            yield table.slice(0, cuts[-1])
            held = table.slice(cuts[-1]).to_batches()
            n -= int(cuts[-1])
    if n:
        yield pa.Table.from_batches(held)
