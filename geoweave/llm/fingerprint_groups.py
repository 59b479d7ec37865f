"""Groups of texts whose SimHash fingerprints differ in few bits, found with BK-trees.

A text's fingerprint has 64 bits; a bit is set when it is set in over half of the hashes
of the text's runs of ``SHINGLE`` words. Two fingerprints are linked when they differ in at
most ``RADIUS`` bits.

Equal fingerprints count once. The others are dealt into shards by some of their bits. With the
bits cut into more blocks than the radius, two linked fingerprints agree on whole blocks, so
each choice of blocks gives one division into shards, and every link lies within a shard of at
least one of them. The number of blocks grows with the number of fingerprints, so that shards
stay small. Each shard has a BK-tree: a node's children are keyed by their Hamming distance to it, and
a search that stands ``d`` bits from a node follows only the edges from ``d - RADIUS`` to
``d + RADIUS``. A shard of many alike fingerprints gets several trees, which are sent to all its
searches, so that no task holds a whole crowded shard. A task returns one link
for each fingerprint that joins others there, not every pair, which is all that groups need.

Defined results: null and empty texts have the fingerprint zero and are linked like any other;
a text of fewer words than a run is one run; repeated rows and repeated or null ids each give
a row; extra columns are ignored.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.near_duplicates import classes
from geoweave.llm.storage import stored
from geoweave.llm.whole_groups import whole_groups

SHINGLE = 4
SEED = 42
RADIUS = 4
SHARD = 1024  # fingerprints of a usual shard
LARGEST_TREE = 4096
_PIECE = 1 << 16


def fingerprint(text: bytes) -> int:
    """The 64-bit SimHash of one text."""
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    counts, last = np.zeros(64, np.int64), ends[SHINGLE - 1 :] or ends[-1:]
    for at in range(0, len(last), _PIECE):
        hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts[at : at + _PIECE], last[at : at + _PIECE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and the fingerprint of its text, as a signed 64-bit number."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            prints = np.array([fingerprint(t.as_py() or b"") for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": prints})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, "doc_id long, fingerprint long")


def shard_masks(n: int, radius: int = RADIUS, shard: int = SHARD) -> list[int]:
    """The bits that each division into shards looks at, for ``n`` fingerprints.

    Any two fingerprints that differ in at most ``radius`` bits agree on all bits of one mask.
    """
    wanted = max(0, math.ceil(math.log2(max(n, 1) / shard)))
    if not wanted:
        return [0]
    blocks = radius + 1
    while blocks < 16 and 64 // blocks * (blocks - radius) < wanted:
        blocks += 1
    parts = np.array_split(np.arange(64), blocks)
    chosen = (np.concatenate(some)[:wanted] for some in itertools.combinations(parts, blocks - radius))
    return sorted({sum(1 << int(bit) for bit in bits) for bits in chosen})


class Forest(NamedTuple):
    """BK-trees over ``prints``: edges sorted by (parent, distance), and each node's root."""

    prints: np.ndarray
    edges: np.ndarray  # parent * 65 + distance
    children: np.ndarray


def plant(prints: np.ndarray, roots: np.ndarray) -> Forest:
    """One tree for each root; ``roots`` gives the root's place for every fingerprint."""
    at, place = roots.copy(), np.arange(len(prints))
    edges = np.full(len(prints), -1)
    rest = place[roots != place]
    while len(rest):  # all trees grow by one level
        edge = at[rest] * 65 + np.bitwise_count(prints[rest] ^ prints[at[rest]])
        _, first, follow = np.unique(edge, return_index=True, return_inverse=True)
        grown = rest[first]
        edges[grown] = edge[first]
        at[rest] = grown[follow]
        rest = rest[at[rest] != rest]
    order = np.argsort(edges, kind="stable")
    order = order[edges[order] >= 0]
    return Forest(prints, edges[order], order)


def search(forest: Forest, prints: np.ndarray, roots: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """All (place in ``prints``, node) within the radius, each search starting at its root."""
    asked, node = np.flatnonzero(roots >= 0), roots[roots >= 0]
    found = []
    while len(asked):
        apart = np.bitwise_count(prints[asked] ^ forest.prints[node]).astype(np.int64)
        near = apart <= radius
        found.append((asked[near], node[near]))
        low = np.searchsorted(forest.edges, node * 65 + np.maximum(apart - radius, 0))
        high = np.searchsorted(forest.edges, node * 65 + np.minimum(apart + radius, 64), "right")
        n = high - low
        asked = np.repeat(asked, n)
        node = forest.children[np.repeat(low - np.cumsum(n) + n, n) + np.arange(len(asked))]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([n for _, n in found])


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` after joining a[i] with b[i]: the smallest place reachable."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(x[apart], y[apart]), np.minimum(x[apart], y[apart]))
        while (labels != (further := labels[labels])).any():
            labels = further


def _links(table: pa.Table, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of whole shards, each with one that it reaches over links within them."""
    shard, prints, planted, asks = (table.column(c).to_numpy() for c in ("shard", "fingerprint", "planted", "asks"))
    prints = prints.view(np.uint64)
    nodes, searches = np.flatnonzero(planted), np.flatnonzero(asks)
    firsts, root, size = np.unique(shard[nodes], return_index=True, return_counts=True)
    if not len(firsts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    forest = plant(prints[nodes], np.repeat(root, size))
    own = np.minimum(np.searchsorted(firsts, shard[searches]), len(firsts) - 1)
    start = np.where(firsts[own] == shard[searches], root[own], -1)
    distinct, number = np.unique(prints, return_inverse=True)
    labels = np.arange(len(distinct))
    step = max(1, (1 << 22) // int(size.max()))
    for at in range(0, len(searches), step):  # bounds the nodes that are open at once
        some = searches[at : at + step]
        asked, node = search(forest, prints[some], start[at : at + step], radius)
        labels = join_labels(labels, number[some[asked]], number[nodes[node]])
    moved = np.flatnonzero(labels != np.arange(len(labels)))
    return distinct[moved], distinct[labels[moved]]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links a, b between distinct fingerprints that join all within ``radius`` bits."""
    prints = stored(prints.select("fingerprint").distinct(), "fingerprints")
    n = prints.count()
    masks = shard_masks(n, radius)
    division = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.lit(m - (m >> 63 << 64)).alias("mask")) for i, m in enumerate(masks))))
    dealt = prints.select("fingerprint", division.alias("d")).select(
        "fingerprint", F.xxhash64("d.i", F.col("fingerprint").bitwiseAND(F.col("d.mask"))).alias("key")
    )
    crowded = dealt.groupBy("key").count().where(F.col("count") > LARGEST_TREE)
    trees = F.coalesce(F.ceil(F.col("count") / LARGEST_TREE), F.lit(1))
    # Each tree of a crowded shard meets the searches from every part of it once.
    met = (
        dealt.join(crowded, "key", "left")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), trees))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), trees - 1)))
        .select(
            F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("shard"),
            "fingerprint",
            (F.col("part") <= F.col("other")).alias("planted"),
            (F.col("part") >= F.col("other")).alias("asks"),
        )
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard", _PIECE):
            a, b = _links(table, radius)
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    tasks = max(prints.sparkSession.sparkContext.defaultParallelism, n * len(masks) >> 18)
    return stored(met.repartition(tasks, "shard").sortWithinPartitions("shard").mapInArrow(link, "a long, b long"), "links")


def fingerprint_groups(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id for every row of ``doc_id, text``.

    ``component_id`` is the smallest doc_id that links reach, over any number of steps.
    """
    prints = stored(fingerprints(docs), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    label = classes(fingerprint_links(distinct, radius)).select(F.col("doc_id").alias("fingerprint"), F.col("class_id").alias("label"))
    joined = distinct.join(label, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    least = joined.groupBy("label").agg(F.min("first").alias("component_id"))
    known = joined.join(least, "label").select("fingerprint", "component_id")
    return prints.join(known, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
