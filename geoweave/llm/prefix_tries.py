"""Prefix tries of conversations: which openings they share, and what sharing them saves.

A node stands for a distinct opening: the first ``depth`` turns (role and text) of one or more
conversations. Equal conversations are merged first. Openings that more than ``CROWD`` different
conversations share, and the root, are upper nodes; below them the trie falls into subtrees of bounded width, the
shards. Each task packs its shards into a double array: turns get dense ids, and the child of node ``s``
by turn ``c`` lies at ``BASE[s] + c`` with ``CHECK`` naming ``s``, so following a turn is one addition and one comparison.
All conversations of the shards are then followed through the arrays to count what passes each node. Upper
nodes lie on the paths of many shards; their counts are merged from those of all shards in a grouped sum.

Defined results: a null role or text counts as empty; a null turn number comes first; turns of one
number are ordered by role and then by a hash of their text; rows without conv_id are left out; extra columns are ignored;
without conversations there are no nodes, not even the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.llm.storage import stored
from geoweave.llm.whole_groups import whole_groups

CROWD = 1000
BROADCAST_NODES = 1 << 20  # at about 40 bytes each
_PIECE = 1 << 16
_IDS_A_LINE = 1 << 14
NODE = ["a", "b"]  # a node's name: two independent hashes of its turns


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and node on its path, from the root on.

    Columns: conv_id, depth, a, b (the node), pa, pb (its parent), words of its last text and ``last``, whether the
    conversation ends there. ``conversations`` names those without turns too.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        "conv_id",
        F.lit(1).alias("level"),
        "turn",
        role.alias("role"),
        *(F.xxhash64(F.lit(i), role, text).alias(n) for i, n in enumerate(("ta", "tb"))),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    roots = conversations.where("conv_id is not null").select("conv_id").distinct().withColumn("level", F.lit(0))
    row = Window.partitionBy("conv_id").orderBy("level", "turn", "role", "ta", "tb")
    placed = roots.unionByName(said, allowMissingColumns=True).withColumn("depth", (F.row_number().over(row) - 1).cast("long"))
    # The exclusive or of hashes that include the place names the turns so far in their order.
    names = (F.bit_xor(F.when(F.col("level") == 0, F.lit(0)).otherwise(F.xxhash64("depth", t))).over(row) for t in ("ta", "tb"))
    return (
        placed.withColumns(dict(zip(NODE, names)))
        .withColumns({f"p{n}": F.lag(n).over(row) for n in NODE})
        .select("conv_id", "depth", *NODE, "pa", "pb", F.coalesce("words", F.lit(0)).cast("long").alias("words"), F.lead("depth").over(row).isNull().alias("last"))
    )


def _dense(*columns: np.ndarray) -> np.ndarray:
    """A number from 0 for each distinct row of the columns, in order of first appearance."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[order][1:] != c[order][:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    first = np.minimum.reduceat(order, np.flatnonzero(new)) if len(order) else order
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    return rank[group]


class DoubleArray:
    """A trie in two arrays. State 0 is the root; child = base[state] + turn id, if check[child] is the state."""

    def __init__(self):
        self.base, self.check, self.free = [0], [0], 1

    def _grow(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            self.base += [0] * more
            self.check += [-1] * more

    def add(self, state: int, turns: list[int]) -> None:
        """Give a state without children one for each turn id; ids ascend."""
        self._grow(self.free + 1)
        at = self.free
        for _ in range(16):  # a free place that suits the first child and, by luck, the others
            self._grow(at + turns[-1] - turns[0] + 1)
            if all(self.check[at + t - turns[0]] < 0 for t in turns):
                break
            at += 1
            while at < len(self.check) and self.check[at] >= 0:
                at += 1
        else:
            at = len(self.check)
            self._grow(at + turns[-1] - turns[0] + 1)
        self.base[state] = at - turns[0]
        for t in turns:
            self.check[at + t - turns[0]] = state
        while self.free < len(self.check) and self.check[self.free] >= 0:
            self.free += 1


def pack(turn: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BASE and CHECK for the sequences turn[start : start + length]."""
    trie, at, level = DoubleArray(), np.zeros(len(start), np.int64), 0
    while len(start := start[length > level]):
        at, length = at[length > level], length[length > level]
        step = turn[start + level]
        edges = np.unique(np.stack([at, step], 1), axis=0)
        cuts = np.flatnonzero(np.diff(edges[:, 0])) + 1
        for children in np.split(edges, cuts):
            trie.add(int(children[0, 0]), children[:, 1].tolist())
        at = np.array([trie.base[s] for s in at.tolist()]) + step
        level += 1
    return np.array(trie.base), np.array(trie.check)


def follow(base: np.ndarray, check: np.ndarray, turn: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The state that each turn of the sequences leads to."""
    states, at, level = np.zeros(len(turn), np.int64), np.zeros(len(start), np.int64), 0
    while len(start := start[length > level]):
        at, length = at[length > level], length[length > level]
        then = base[at] + turn[start + level]
        if (check[then] != at).any():
            raise KeyError("a sequence that the trie does not hold")
        at = states[start + level] = then
        level += 1
    return states


_SUBTREE = "a long, b long, pa long, pb long, depth long, conv_id long, parent long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _subtrees(table: pa.Table) -> pa.RecordBatch:
    """All nodes of whole shards with their counts; ``parent`` is null at the top of a shard."""
    c = {n: table.column(n).to_numpy() for n in ("conv_id", "depth", "a", "b", "pa", "pb", "words", "copies")}
    start = np.flatnonzero(np.diff(c["conv_id"], prepend=c["conv_id"][0] - 1))
    length = np.diff(start, append=len(table))
    by_parent = np.lexsort((c["pb"], c["pa"], c["depth"]))  # gives siblings neighbouring ids
    turn = np.empty(len(table), np.int64)
    said = {n: c[n] ^ c[f"p{n}"] for n in NODE}
    for n in NODE:
        said[n][start] = c[n][start]  # the top of a shard also stands for the turns above it
    turn[by_parent] = _dense(*(said[n][by_parent] for n in NODE))
    base, check = pack(turn, start, length)
    states = follow(base, check, turn, start, length)

    nodes, shown, state = np.unique(states, return_index=True, return_inverse=True)
    n_convs = np.bincount(state, c["copies"], len(nodes)).astype(np.int64)
    first = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(first, state, c["conv_id"])
    above = check[nodes]
    parent = np.where(above > 0, np.searchsorted(nodes, above), -1)
    n_children = np.bincount(parent[parent >= 0], minlength=len(nodes))
    leaves, saved = (n_children == 0).astype(np.int64), (n_convs - 1) * c["words"][shown]
    depth = c["depth"][shown]
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):  # from the deepest nodes up
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    return pa.record_batch(
        {n: c[n][shown] for n in ("a", "b", "pa", "pb")}
        | {"depth": depth, "conv_id": first, "parent": pa.array(first[parent], mask=parent < 0)}
        | {"n_convs": n_convs, "n_children": n_children, "n_leaves": leaves, "saved_tokens": saved}
    )


def _small(nodes: DataFrame) -> DataFrame:
    """``nodes`` marked for broadcast while they are few, so that rows of a common opening need not meet in one task."""
    return F.broadcast(nodes) if nodes.count() <= BROADCAST_NODES else nodes


def prefix_nodes(on_path: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Every node of the trie over stored ``paths``.

    Columns: a, b (its name), conv_id (the smallest conversation through it), depth, parent_conv_id, n_convs,
    n_children, n_leaves (childless nodes in its subtree) and saved_tokens: the words of its subtree that need
    not be read again where conversations share them.
    """
    whole = on_path.where("last").groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    distinct = stored(on_path.join(whole.select("conv_id", "copies"), "conv_id"), "distinct-paths")
    crowded = distinct.where("depth > 0").groupBy(*NODE).agg(F.count("*").alias("n")).where(F.col("n") > crowd)
    crowded = _small(stored(crowded.select(*NODE, F.lit(True).alias("crowded")), "crowded"))
    upper = F.when((F.col("depth") == 0) | F.col("crowded"), True)
    marked = distinct.join(crowded, NODE, "left").withColumn("upper", upper).drop("crowded")
    top = F.min(F.when(F.col("upper").isNull(), F.struct("depth", *NODE))).over(Window.partitionBy("conv_id"))
    marked = stored(marked.withColumn("shard", F.xxhash64(top)), "shards")

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard", _PIECE):
            yield _subtrees(table)

    spark = on_path.sparkSession
    below = marked.where("upper is null").drop("upper", "last")
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = below.repartition(tasks, "shard").sortWithinPartitions("shard", "conv_id", "depth")
    lower = stored(dealt.mapInArrow(subtrees, _SUBTREE), "subtrees")

    shared = marked.where("upper")
    upper = shared.groupBy(*NODE, "pa", "pb", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("copies").alias("n_convs"), F.max("words").alias("words")
    )
    upper = all_upper = stored(upper, "upper-nodes")
    tops = lower.where("parent is null").select("pa", "pb", "n_leaves", "saved_tokens")
    inner = upper.where("depth > 0").select("pa", "pb", F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"))
    children = tops.unionByName(inner).groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    own = upper.join(children, NODE, "left").select(
        *NODE,
        "conv_id",
        "depth",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.coalesce("saved_tokens", F.lit(0)) + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    own = stored(own, "upper-counts")
    # What an upper node adds counts for every node on the path of its smallest conversation down to it.
    added = own.select("conv_id", F.col("depth").alias("reach"), "n_leaves", "saved_tokens")
    merged = (
        shared.select("conv_id", "depth", *NODE)
        .join(added, "conv_id")
        .where("depth <= reach")
        .groupBy(*NODE)
        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    )
    upper = upper.drop("words").join(own.select(*NODE, "n_children"), NODE).join(merged, NODE).withColumn("parent", F.lit(None).cast("long"))
    above = _small(all_upper.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("from_above")))
    return lower.unionByName(upper).join(above, ["pa", "pb"], "left").select(
        *NODE,
        "conv_id",
        "depth",
        F.coalesce("parent", "from_above").alias("parent_conv_id"),
        "n_convs",
        F.col("n_children").cast("long").alias("n_children"),
        F.col("n_leaves").cast("long").alias("n_leaves"),
        F.col("saved_tokens").cast("long").alias("saved_tokens"),
    )


def end_digests(on_path: DataFrame) -> DataFrame:
    """Per node where conversations end: the SHA-256 of their ids, ascending and joined by commas.

    Sorting and joining the ids of a node that very many conversations end at spreads over tasks;
    only the finished lines meet in one.
    """
    ends = on_path.where("last").select(*NODE, "conv_id")

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (batch.column(n).to_numpy() for n in (*NODE, "conv_id"))
            start = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(a) else np.zeros(0, np.int64)
            start = np.unique(np.append(start, np.arange(0, len(a), _IDS_A_LINE)))
            joined = [",".join(map(str, part.tolist())) for part in np.split(ids, start[1:])] if len(a) else []
            yield pa.record_batch({"a": a[start], "b": b[start], "first": ids[start], "line": pa.array(joined, pa.string())})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for a, b, line in zip(*(batch.column(n).to_pylist() for n in (*NODE, "line"))):
                if (a, b) == node:
                    sha.update(b",")
                else:
                    if sha:
                        done.append((*node, sha.hexdigest()))
                    node, sha = (a, b), hashlib.sha256()
                sha.update(line.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "sha256"])
        if sha:
            yield pa.record_batch({"a": [node[0]], "b": [node[1]], "sha256": [sha.hexdigest()]})

    joined = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInArrow(lines, "a long, b long, first long, line string")
    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "first").drop("first").mapInArrow(digest, "a long, b long, sha256 string")
