"""Similarity join of texts by a forest of MinHash tries.

Two texts are linked when their sets of ``SHINGLE`` neighbouring words have a Jaccard
similarity of at least ``THRESHOLD``. Texts with equal shingles collapse into one
representative first, so copies cost one comparison between them.

Each representative gets one MinHash signature for each of ``TREES`` tries. Documents below
the same node of a trie share that prefix of their signatures. Matching starts at full
depth, where partners are most alike, and shortens the prefix until the expected recall
at the threshold reaches ``TARGET_RECALL``. A node links its smallest document to the smallest
of each child, and a node with few documents links them all, so that the candidates
grow with the documents, not with the square of a group. Every candidate is verified on the
whole shingle sets. Where a crowded node turns out to hold texts of several classes, these
are compared with one another in blocks, so no link between classes is lost to the
shortcut, and only the links found leave the comparison. Once the classes are known, all texts
of a class are compared in the same way to count the links of each; only the counts leave
that comparison, so its output does not grow with the square of a class.

Defined results: a text of fewer words than a shingle is one shingle; a text without
words is alone in its class; ``class_id`` is the smallest id of the class; ``n_links`` counts
the other documents of the class that are similar enough to the document itself; repeated rows are copies; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoweave.llm import bytetext
from geoweave.llm.storage import stored

SHINGLE = 5
THRESHOLD = 0.8
TREES = 24
DEPTH = 7
TARGET_RECALL = 0.9999
FEW = 8  # documents of a node that are all compared with each other at once
BLOCK = 512
BROADCAST_IDS = 1 << 22  # at about 24 bytes each
_COLUMNS = 4096

_random = np.random.Generator(np.random.PCG64(7))
_FACTORS = _random.integers(0, 2**31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, TREES * DEPTH, dtype=np.uint32)


def shortest_prefix(threshold: float, recall: float = TARGET_RECALL) -> int:
    """The longest prefix that still finds ``recall`` of the pairs at the threshold."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** TREES < recall:
        depth -= 1
    return depth


def shingles(piece: bytetext.Piece) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row in the piece) of every shingle, in the order of the text."""
    words = bytetext.words(piece)
    hashes, doc = bytetext.windows(words.hash, words.doc, SHINGLE)
    n = len(piece.offsets) - 1
    count = np.bincount(words.doc, minlength=n)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    if len(short):
        first = np.searchsorted(words.doc, short)
        whole = np.array([hash(tuple(words.hash[f : f + c].tolist())) for f, c in zip(first, count[short])], np.int64)
        order = np.argsort(np.concatenate([doc, short]), kind="stable")
        hashes, doc = np.concatenate([hashes, whole.view(np.uint64)])[order], np.concatenate([doc, short])[order]
    return hashes, doc


def _sketch(docs: DataFrame, depth: int) -> DataFrame:
    """doc_id, key (equal for equal shingles) and, for each tree, one hash for each prefix length."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in bytetext.pieces(batch.column("text")):
                hashes, doc = shingles(piece)
                ids = batch.column("doc_id").slice(piece.first, len(piece.offsets) - 1)
                if not len(doc):
                    continue
                start = np.flatnonzero(np.diff(doc, prepend=-1))
                low = (hashes >> np.uint64(32)).astype(np.uint32)
                least = np.stack([np.minimum.reduceat((low + b) * a, start) for a, b in zip(_FACTORS, _SHIFTS)], 1)
                least = least.reshape(len(start), TREES, DEPTH).astype(np.uint64)
                prefix, levels = np.zeros((len(start), TREES), np.uint64), []
                for level in range(DEPTH):
                    prefix = bytetext.mixed(prefix + least[:, :, level] + np.uint64(level + 1))
                    if level + 1 >= depth:
                        levels.append(prefix)
                prefixes = np.stack(levels, 2).reshape(len(start), -1)
                yield pa.record_batch(
                    {
                        "doc_id": ids.take(pa.array(doc[start])),
                        "key": np.add.reduceat(hashes, start).view(np.int64),
                        "n": np.diff(start, append=len(doc)).astype(np.int64),
                        "prefixes": pa.ListArray.from_arrays(
                            np.arange(len(start) + 1, dtype=np.int32) * prefixes.shape[1], pa.array(prefixes.view(np.int64).ravel())
                        ),
                    }
                )

    return docs.mapInArrow(sketch, "doc_id long, key long, n long, prefixes array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    """doc_id and its distinct shingles."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in bytetext.pieces(batch.column("text")):
                hashes, doc = shingles(piece)
                n = len(piece.offsets) - 1
                own = [np.unique(part) for part in np.split(hashes, np.searchsorted(doc, np.arange(1, n)))]
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(piece.first, n),
                        "shingles": pa.ListArray.from_arrays(
                            np.cumsum([0, *map(len, own)]).astype(np.int32), pa.array(np.concatenate(own).view(np.int64))
                        ),
                    }
                )

    return docs.mapInArrow(collect, "doc_id long, shingles array<long>")


def _verified(pairs: DataFrame, docs: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The pairs a < b whose whole shingle sets are similar enough, and the sets of all texts in pairs."""
    pairs = stored(pairs, "pairs")
    involved = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "involved")
    if involved.count() <= BROADCAST_IDS:  # then only texts in pairs leave their partition
        involved = F.broadcast(involved)
    sets = stored(_sets(docs.join(involved, "doc_id")), "shingles")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    similar = common >= threshold * (F.size("left") + F.size("right") - common)
    near_size = F.least(F.size("left"), F.size("right")) >= threshold * F.greatest(F.size("left"), F.size("right"))
    return stored(pairs.join(right, "b").join(left, "a").where(near_size & similar).select("a", "b"), "links"), sets


def _common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """[left, right]: the number of shingles that each two sets share."""
    if not left or not right:
        return np.zeros((len(left), len(right)), np.float32)
    (a, row_a), (b, row_b) = ((np.concatenate(x), np.repeat(np.arange(len(x)), [*map(len, x)])) for x in (left, right))
    shared = np.intersect1d(a, b)
    counts = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(shared), _COLUMNS):
        part = shared[at : at + _COLUMNS]
        sides = []
        for values, rows, n in ((a, row_a, len(left)), (b, row_b, len(right))):
            column = np.minimum(np.searchsorted(part, values), len(part) - 1)
            present = part[column] == values
            side = np.zeros((n, len(part)), np.float32)
            side[rows[present], column[present]] = 1
            sides.append(side)
        counts += sides[0] @ sides[1].T
    return counts


def _in_blocks(members: DataFrame, group: list[str], sets: DataFrame) -> DataFrame:
    """The members of each group with their shingles, once for each ``pair`` of blocks they meet in.

    A group's texts are dealt into blocks of bounded size, and each two blocks meet once.
    """
    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = members.withColumn("block", F.pmod(F.xxhash64("doc"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    )
    pair = F.xxhash64(*group, F.least("block", "other"), F.greatest("block", "other"))
    return dealt.withColumn("pair", pair).drop("size").join(sets.withColumnRenamed("doc_id", "doc"), "doc")


def _similar(group: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows of either block of a pair, and [left, right]: whether the two texts are similar enough."""
    block, other = (group.column(c).to_numpy() for c in ("block", "other"))
    sets = [s.values.to_numpy() for s in group.column("shingles").combine_chunks()]
    left, right = np.flatnonzero(block <= other), np.flatnonzero(block >= other)
    common = _common_counts([sets[i] for i in left], [sets[i] for i in right])
    size = np.array([*map(len, sets)])
    return left, right, common >= threshold * (size[left][:, None] + size[right] - common)


def _links_across(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links between texts of different classes below one crowded node."""
    mixed = members.groupBy("tree", "p0").agg(F.min("class_id").alias("lo"), F.max("class_id").alias("hi")).where("lo < hi")
    members = stored(members.join(mixed.select("tree", "p0"), ["tree", "p0"]), "members")

    def compare(group: pa.Table) -> pa.Table:
        doc, label = (group.column(c).to_numpy() for c in ("doc", "class_id"))
        left, right, similar = _similar(group, threshold)
        x, y = np.nonzero(similar & (label[left][:, None] != label[right]))
        a, b = doc[left[x]], doc[right[y]]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    grouped = _in_blocks(members, ["tree", "p0"], sets).select("pair", "block", "other", "doc", "class_id", "shingles")
    found = grouped.groupBy("pair").applyInArrow(compare, "a long, b long")
    return stored(found.distinct(), "links")


def _link_counts(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """doc_id and linked, the documents with other shingles that are similar enough to it.

    ``members`` holds doc, class_id and copies of every text that has links.
    """
    sizes = members.groupBy("class_id").agg(F.count("*").alias("size"), F.sum("copies").alias("total"))
    members = stored(members.join(sizes, "class_id"), "members")

    def count(group: pa.Table) -> pa.Table:
        doc, copies, block, other = (group.column(c).to_numpy() for c in ("doc", "copies", "block", "other"))
        left, right, similar = _similar(group, threshold)
        linked = similar @ copies[right]
        if block[0] == other[0]:  # a block with itself, where each text also meets itself
            return pa.table({"doc_id": doc, "linked": linked - copies})
        return pa.table({"doc_id": doc[np.append(left, right)], "linked": np.append(linked, copies[left] @ similar)})

    grouped = _in_blocks(members.where("size > 2"), ["class_id"], sets).select("pair", "block", "other", "doc", "copies", "shingles")
    counted = grouped.groupBy("pair").applyInArrow(count, "doc_id long, linked long")
    two = members.where("size = 2").select(F.col("doc").alias("doc_id"), (F.col("total") - F.col("copies")).alias("linked"))
    return counted.groupBy("doc_id").agg(F.sum("linked").alias("linked")).union(two)


def classes(links: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest id linked to it over any number of ``a, b`` links.

    Each round takes the least label among neighbours and then the label of that
    label, so chains shrink by more than half a round.
    """
    both = links.select(F.col("a").alias("doc_id"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("doc_id"), F.col("a").alias("other"))
    )
    labels = stored(both.groupBy("doc_id").agg(F.least("doc_id", F.min("other")).alias("class_id")), "labels")
    while True:
        near = both.join(labels.select(F.col("doc_id").alias("other"), F.col("class_id").alias("near")), "other")
        least = labels.join(near.groupBy("doc_id").agg(F.min("near").alias("near")), "doc_id")
        least = least.select("doc_id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("next"))
        jumps = labels.select(F.col("doc_id").alias("next"), F.col("class_id").alias("beyond"))
        moved = stored(least.join(jumps, "next").select("doc_id", "old", F.least("next", "beyond").alias("class_id")), "labels")
        labels = moved.select("doc_id", "class_id")
        if moved.where("old != class_id").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, class_id and n_links for every row of ``doc_id, text``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    depth = shortest_prefix(threshold)
    levels = DEPTH - depth + 1
    sketches = stored(_sketch(docs, depth), "sketches")
    texts = stored(
        sketches.groupBy("key", "n").agg(
            F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.min_by("prefixes", "doc_id").alias("prefixes")
        ),
        "texts",
    )
    # One row for each text and tree: the node at the shortest prefix, and the longer prefixes below it.
    tree = F.sequence(F.lit(0), F.lit(TREES - 1))
    at = texts.select(F.col("first_doc").alias("doc"), F.explode(tree).alias("tree"), "prefixes").select(
        "doc", "tree", *(F.get("prefixes", F.col("tree") * levels + i).alias(f"p{i}") for i in range(levels))
    )
    node = Window.partitionBy("tree", "p0")
    crowd = at.withColumn("size", F.count("*").over(node)).where("size > 1")
    for i in range(levels):
        crowd = crowd.withColumn(f"first{i}", F.min("doc").over(Window.partitionBy("tree", *(f"p{j}" for j in range(i + 1)))))
    crowd = stored(crowd, "nodes")
    steps = [("doc", f"first{levels - 1}"), *((f"first{i}", f"first{i - 1}") for i in range(1, levels))]
    upward = crowd.select(F.explode(F.array(*(F.struct(F.col(lo).alias("b"), F.col(hi).alias("a")) for lo, hi in steps))).alias("p"))
    few = crowd.where(F.col("size").between(3, FEW)).groupBy("tree", "p0").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
    among = few.select(
        F.explode(F.flatten(F.expr("transform(docs, (x, i) -> transform(slice(docs, i + 2, size(docs)), y -> struct(y as b, x as a)))"))).alias("p")
    )
    # Every text of a crowded node is in one of these pairs.
    links, sets = _verified(upward.union(among).select("p.a", "p.b").where("a < b").distinct(), docs, threshold)
    found = classes(links)

    own = found.withColumnRenamed("doc_id", "doc")
    members = crowd.where(F.col("size") > FEW).select("tree", "p0", "size", "doc").join(own, "doc", "left")
    more = _links_across(members.withColumn("class_id", F.coalesce("class_id", "doc")), sets, threshold)
    if not more.isEmpty():
        links = links.union(more).distinct()
        found = classes(links)

    copies = texts.select(F.col("first_doc").alias("doc"), "copies")
    degree = _link_counts(found.withColumnRenamed("doc_id", "doc").join(copies, "doc"), sets, threshold)
    known = (
        texts.select("key", "n", "copies", F.col("first_doc").alias("doc_id"))
        .join(found, "doc_id", "left")
        .join(degree, "doc_id", "left")
        .select(
            "key",
            "n",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    worded = sketches.select("doc_id", "key", "n").join(known, ["key", "n"]).select("doc_id", "class_id", "n_links")
    wordless = docs.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return worded.unionByName(wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))
