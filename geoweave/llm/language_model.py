"""Language-model scores from a hashed maximum-entropy model.

The probability of a token is factored: first its class given what precedes it, then the
token within its class. The class comes from a softmax over hashed features: the previous
token, the previous two, and the two before the previous one by skipping it. The most
frequent tokens are classes of their own; all others share classes by their last two
bytes. Within a class tokens start from their counts, less a discount that is kept for
unseen words of that class.

The frequent tokens of a class are the leaves of a binary tree, split where half of their
occurrences lie. At each fork, hashed features of the previous token and of the previous two,
trained like those of the classes, tell which side the token is on.

For all other tokens, n-gram features weigh the token itself: one for each token that
followed the same two tokens within its class. These features do not overlap, so their
maximum-entropy weights need no gradient steps: they are the logarithm of the discounted share of
the token after that context, mixed with its share of the class, over the latter. There is one for every
distinct n-gram of the training texts, counted where Spark brings all rows of its context together. All
probabilities sum to one.

Training passes over the corpus in rounds. In each, every task updates its own copy
of the weights by gradient steps on its texts, and the copies are averaged. Token counts
cover all training texts. Scoring looks frequent tokens up in a table of bounded size; only
the others are joined with the counts and then meet the n-grams of their context. A context that
very many texts share is read by one task, which spills it rather than hold it.

Tokens are runs of non-space characters with A-Z as a-z, and one end token a text.

Defined results: a null text is empty and consists of its end token; with nothing to
learn from, every token is unseen; repeated rows each count and each add to the score of
their id; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.llm import bytetext
from geoweave.llm.storage import stored

ROWS = 1 << 13  # hashed features
FORK_BITS = 18  # of a hashed feature of a fork
SINGLES = 15  # tokens that are classes of their own
SHARED = 17  # classes of other tokens
CLASSES = SINGLES + SHARED
FREQUENT = 1 << 18  # tokens with at least this part of all occurrences are looked up without a join
LEAST_FREQUENT = 16  # and at least so many occurrences
NGRAM_DISCOUNT = 0.7
SLOTS = 1 << 20
NGRAMS_HELD = 1 << 22  # by a task before it passes their counts on
ROUNDS = 2
BATCH = 1 << 15
TOKEN_BITS = 20  # of an n-gram's hash; the others tell its context
CONTEXT_BITS = 64 - TOKEN_BITS
RATE = 0.3
_SEGMENTS = 64
END = np.uint64(0x5851F42D4C957F2D)
BEGIN = np.uint64(0x14057B7EF767814F)


class Tokens(NamedTuple):
    hash: np.ndarray
    shared: np.ndarray  # class by spelling, below SHARED
    doc: np.ndarray


class Forks(NamedTuple):
    """Binary trees, one for each class, whose leaves are its frequent tokens in order.

    A fork is named by the first leaf on its right.
    """

    first: np.ndarray  # by leaf: where its forks begin in ``path``
    path: np.ndarray
    odds: np.ndarray  # by fork: log of the odds, by counts alone, that a token is on the right


class Model(NamedTuple):
    n_tokens: int
    n_distinct: int
    discount: float
    singles: np.ndarray  # hashes of the tokens with classes of their own
    class_tokens: np.ndarray  # by class: tokens and distinct tokens in training
    class_distinct: np.ndarray
    slot_hash: np.ndarray  # frequent tokens by the top bits of their hash
    slot_count: np.ndarray
    open_share: np.ndarray  # by class: the share of tokens that are not looked up
    weights: np.ndarray  # [ROWS, CLASSES]
    bias: np.ndarray
    slot_leaf: np.ndarray  # -1: none, as for tokens with classes of their own
    forks: Forks
    fork_weights: np.ndarray  # [1 << FORK_BITS]


def tokens(piece: bytetext.Piece) -> Tokens:
    """The words of each text and its end token, in order."""
    words = bytetext.words(piece)
    n = len(piece.offsets) - 1
    place = np.arange(len(words.doc)) + words.doc
    hashes = np.full(len(place) + n, END, np.uint64)
    hashes[place] = words.hash
    shared = np.zeros(len(hashes), np.int64)
    last = words.end - 1
    low, before = (bytetext.LOWER[piece.data[at]].astype(np.int64) for at in (last, np.maximum(last - 1, words.start)))
    shared[place] = (low * 31 + before * 7) % SHARED
    counts = np.bincount(words.doc, minlength=n) + 1
    return Tokens(hashes, shared, np.repeat(np.arange(n), counts))


def _classes(found: Tokens, singles: np.ndarray) -> np.ndarray:
    result = found.shared + SINGLES
    for i, single in enumerate(singles):
        result[found.hash == single] = i
    return result


def _before(found: Tokens) -> list[np.ndarray]:
    """The hashes of the three tokens before each token, nearest first."""
    before = []
    for back in (1, 2, 3):
        past = np.full(len(found.hash), BEGIN, np.uint64)
        past[back:] = np.where(found.doc[back:] == found.doc[:-back], found.hash[:-back], BEGIN)
        before.append(past)
    return before


def _contexts(before: list[np.ndarray], classes: np.ndarray) -> np.ndarray:
    """One hash for the two tokens before a token and its class, with room for the token's own bits."""
    hashes = bytetext.mixed(before[0] * np.uint64(3) + before[1] * np.uint64(5) + classes.astype(np.uint64))
    return hashes >> np.uint64(TOKEN_BITS) << np.uint64(TOKEN_BITS)


def _features(before: list[np.ndarray]) -> list[np.ndarray]:
    """The weight rows that speak for each token's class."""
    one, two, three = before
    keys = (one, bytetext.mixed(one * np.uint64(3) + two), two * np.uint64(5), three * np.uint64(7))
    return [(key >> np.uint64(20)).astype(np.int64) & (ROWS - 1) for key in keys]


def _log_shares(rows: list[np.ndarray], weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """log P(class) for each token."""
    total = weights.take(rows[0], 0)
    for row in rows[1:]:
        total += weights.take(row, 0)
    total += bias
    total -= total.max(1, keepdims=True)
    total -= np.log(np.exp(total).sum(1, keepdims=True))
    return total


def _update(weights: np.ndarray, seen: np.ndarray, bias: np.ndarray, rows: list[np.ndarray], target: np.ndarray) -> None:
    """One gradient step on a batch of tokens, scaled for each weight by its past slopes."""
    miss = -np.exp(_log_shares(rows, weights, bias))
    miss[np.arange(len(target)), target] += 1
    for row in rows:
        slope = np.zeros(weights.size, np.float32)
        np.add.at(slope, (row[:, None] * CLASSES + np.arange(CLASSES)).ravel(), miss.ravel())  # far faster than by whole rows
        slope = slope.reshape(weights.shape)
        seen += slope * slope
        weights += RATE * slope / np.sqrt(seen + 1)


def _forks(sizes: np.ndarray, classes: np.ndarray) -> Forks:
    """The trees over leaves of these sizes, which lie by class."""
    total = np.concatenate([[0.0], np.cumsum(sizes)])
    low, high = np.searchsorted(classes, classes), np.searchsorted(classes, classes, "right")
    odds, levels = np.zeros(len(sizes), np.float32), [np.zeros(len(sizes), np.int32)]
    while (parted := high - low > 1).any():
        fork = np.clip(np.searchsorted(total, (total[low] + total[high]) / 2), low + 1, high - 1)
        at, start, end = fork[parted], low[parted], high[parted]
        odds[at] = np.log((total[end] - total[at]) / (total[at] - total[start]))
        levels.append(np.where(parted, fork, 0).astype(np.int32))
        right = np.arange(len(sizes)) >= fork
        low, high = np.where(parted & right, fork, low), np.where(parted & ~right, fork, high)
    path = np.stack(levels, 1)
    return Forks(np.concatenate([[0], np.cumsum((path > 0).sum(1))]), path[path > 0], odds)


def _steps(leaf: np.ndarray, before: list[np.ndarray], forks: Forks) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """For each fork above each leaf: the leaf's row, whether it is on the right, the fork's odds and its features."""
    sizes = forks.first[leaf + 1] - forks.first[leaf]
    row = np.repeat(np.arange(len(leaf)), sizes)
    fork = forks.path[np.arange(len(row)) + np.repeat(forks.first[leaf] - np.cumsum(sizes) + sizes, sizes)]
    own = (fork.astype(np.uint64) + np.uint64(1)) * END
    keys = (before[0], before[0] * np.uint64(3) + before[1] * np.uint64(5))
    features = [((key[row] ^ own) * BEGIN >> np.uint64(64 - FORK_BITS)).astype(np.int64) for key in keys]
    return row, leaf[row] >= fork, forks.odds[fork], features


def _right(odds: np.ndarray, features: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """The log odds that a token is on the right of a fork."""
    return np.clip(odds + weights[features[0]] + weights[features[1]], -30, 30)


def _log_leaves(leaf: np.ndarray, before: list[np.ndarray], forks: Forks, weights: np.ndarray) -> np.ndarray:
    """log P(token) among the frequent tokens of its class."""
    row, right, odds, features = _steps(leaf, before, forks)
    odds = _right(odds, features, weights)
    return -np.bincount(row, np.log(1 + np.exp(np.where(right, -odds, odds))), len(leaf))


def _update_forks(weights: np.ndarray, seen: np.ndarray, leaf: np.ndarray, before: list[np.ndarray], forks: Forks) -> None:
    """One gradient step on a batch of frequent tokens, scaled as in :func:`_update`."""
    _, right, odds, features = _steps(leaf, before, forks)
    miss = right - 1 / (1 + np.exp(-_right(odds, features, weights)))
    for feature in features:
        slope = np.bincount(feature, miss, len(weights)).astype(np.float32)
        seen += slope * slope
        weights += RATE * slope / np.sqrt(seen + 1)


def _leaves(hashes: np.ndarray, model: Model) -> np.ndarray:
    """The tokens' leaves, -1 for those that have none."""
    slots = (hashes >> np.uint64(44)).astype(np.int64)
    return np.where(model.slot_hash[slots] == hashes, model.slot_leaf[slots], -1)


def _trained(docs: DataFrame, model: Model) -> Model:
    """The model with weights after ROUNDS passes, each over its share of the texts."""
    weights = np.concatenate([model.weights.ravel(), model.fork_weights])

    def parted(weights: np.ndarray) -> dict[str, np.ndarray]:
        return {"weights": weights[: ROWS * CLASSES].reshape(ROWS, CLASSES), "fork_weights": weights[ROWS * CLASSES :]}

    for turn in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast((weights, model))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, model = shared.value
            own, seen, n = start.copy(), np.zeros_like(start), 0
            (own_classes, own_forks), (seen_classes, seen_forks) = parted(own).values(), parted(seen).values()
            for batch in batches:
                for piece in bytetext.pieces(batch.column("text")):
                    found = tokens(piece)
                    before, leaf = _before(found), _leaves(found.hash, model)
                    rows, target = _features(before), _classes(found, model.singles)
                    for at in range(0, len(target), BATCH):
                        _update(own_classes, seen_classes, model.bias, [row[at : at + BATCH] for row in rows], target[at : at + BATCH])
                        frequent = at + np.flatnonzero(leaf[at : at + BATCH] >= 0)
                        _update_forks(own_forks, seen_forks, leaf[frequent], [b[frequent] for b in before], model.forks)
                    n += len(target)
            if n:
                parts = np.split((own - start) * np.float32(n), _SEGMENTS)
                yield pa.record_batch(
                    {"segment": [*range(_SEGMENTS)], "change": [p.tobytes() for p in parts], "n": [n] * _SEGMENTS}
                )

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, list] = {}
            for batch in batches:
                for row in batch.to_pylist():
                    own = sums.setdefault(row["segment"], [0.0, 0])
                    own[0] = own[0] + np.frombuffer(row["change"], np.float32).astype(float)
                    own[1] += row["n"]
            for segment, (change, n) in sums.items():
                yield pa.record_batch({"segment": [segment], "change": [(change / n).astype(np.float32).tobytes()], "n": [n]})

        schema = "segment long, change binary, n long"
        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn) if ROUNDS > 1 else docs
        merged = part.select("text").mapInArrow(train, schema).repartition("segment").mapInArrow(average, schema).collect()
        weights = weights.copy()
        for row in merged:  # the weights' size, whatever the corpus
            weights.reshape(_SEGMENTS, -1)[row.segment] += np.frombuffer(row.change, np.float32)
    return model._replace(**parted(weights))


def _counted(docs: DataFrame) -> DataFrame:
    """hash, shared, count of every distinct token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(piece)[:2] for piece in bytetext.pieces(batch.column("text"))]
            if found:
                hashes, shared = map(np.concatenate, zip(*found))
                distinct, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.record_batch({"hash": distinct.view(np.int64), "shared": shared[first], "count": counts})

    counted = docs.select("text").mapInArrow(count, "hash long, shared long, count long")
    return stored(counted.groupBy("hash").agg(F.min("shared").alias("shared"), F.sum("count").alias("count")), "token-counts")


def _looked_up(hashes: np.ndarray, slot_hash: np.ndarray) -> np.ndarray:
    return slot_hash[(hashes >> np.uint64(44)).astype(np.int64)] == hashes


def _ngrams(docs: DataFrame, model: Model) -> DataFrame:
    """ngram, times of the n-grams that end in a token that is not looked up.

    An n-gram has one row for each part of the texts that holds it. Its rows are added up where they
    meet the texts to be scored, so n-grams are shuffled once.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.singles, model.slot_hash))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        singles, slot_hash = shared.value
        held, n = [], 0

        def counted() -> pa.RecordBatch:
            distinct, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch({"ngram": distinct.view(np.int64), "times": times})

        for batch in batches:
            for piece in bytetext.pieces(batch.column("text")):
                found = tokens(piece)
                rest = ~_looked_up(found.hash, slot_hash)
                contexts = _contexts(_before(found), _classes(found, singles))
                held.append(contexts[rest] | found.hash[rest] % np.uint64(1 << TOKEN_BITS))
                n += len(held[-1])
                if n >= NGRAMS_HELD:
                    yield counted()
                    held, n = [], 0
        if n:
            yield counted()

    return docs.select("text").mapInArrow(find, "ngram long, times long")


def learn(docs: DataFrame) -> tuple[Model, DataFrame, DataFrame]:
    """The model of the texts, the counts of all their tokens, and those of their n-grams."""
    counts = _counted(docs)
    sizes = counts.groupBy("count").agg(F.count("*").alias("n")).orderBy(F.desc("count")).collect()  # distinct frequencies
    least = max(LEAST_FREQUENT, sum(row.n * row["count"] for row in sizes) / FREQUENT)
    table = counts.where(F.col("count") >= least).toArrow()  # at most FREQUENT rows
    hashes, shared, count = (table.column(c).to_numpy() for c in ("hash", "shared", "count"))
    hashes = hashes.view(np.uint64)
    order = np.lexsort((hashes, count))
    slot_hash, slot_count = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int64)
    slots = (hashes >> np.uint64(44)).astype(np.int64)
    slot_hash[slots[order]], slot_count[slots[order]] = hashes[order], count[order]  # the most frequent stays
    top = order[::-1][:SINGLES]
    class_tokens, class_distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counts.groupBy("shared").agg(F.sum("count").alias("tokens"), F.count("*").alias("distinct")).collect():
        class_tokens[SINGLES + row.shared], class_distinct[SINGLES + row.shared] = row.tokens, row.distinct
    n_tokens, n_distinct = int(class_tokens.sum()), int(class_distinct.sum())
    for i, at in enumerate(top):
        class_tokens[i], class_distinct[i] = count[at], 1
        class_tokens[SINGLES + shared[at]] -= count[at]
        class_distinct[SINGLES + shared[at]] -= 1
    rare = {row["count"]: row.n for row in sizes}
    once, twice = rare.get(1, 0) + 1, rare.get(2, 0) + 1
    discount = once / (once + 2 * twice)
    kept = _looked_up(hashes, slot_hash) & ~np.isin(hashes, hashes[top])
    taken = np.bincount(shared[kept] + SINGLES, count[kept] - discount, CLASSES)
    leaves = np.flatnonzero(kept)[np.lexsort((hashes[kept], -count[kept], shared[kept]))]
    slot_leaf = np.full(SLOTS, -1, np.int32)
    slot_leaf[slots[leaves]] = np.arange(len(leaves))
    model = Model(
        n_tokens,
        n_distinct,
        discount,
        hashes[top],
        class_tokens,
        class_distinct,
        slot_hash,
        slot_count,
        1 - taken / np.maximum(class_tokens, 1),
        np.zeros((ROWS, CLASSES), np.float32),
        np.log((class_tokens + 0.5) / (n_tokens + 0.5 * CLASSES)).astype(np.float32),
        slot_leaf,
        _forks(count[leaves] - discount, shared[leaves]),
        np.zeros(1 << FORK_BITS, np.float32),
    )
    return _trained(docs, model), counts, _ngrams(docs, model)


def score(docs: DataFrame, model: Model, counts: DataFrame, ngrams: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score (by counts alone) and score, in log10."""
    shared_model = docs.sparkSession.sparkContext.broadcast(model)
    base_total = model.n_tokens + 0.5 * (model.n_distinct + 1)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared_model.value
        for batch in batches:
            for piece in bytetext.pieces(batch.column("text")):
                found = tokens(piece)
                n, ids = len(piece.offsets) - 1, batch.column("doc_id").slice(piece.first, len(piece.offsets) - 1)
                target = _classes(found, model.singles)
                before = _before(found)
                rows = _features(before)
                logs = np.concatenate(
                    [
                        _log_shares([r[at : at + BATCH] for r in rows], model.weights, model.bias)[
                            np.arange(len(target[at : at + BATCH])), target[at : at + BATCH]
                        ]
                        for at in range(0, len(target), BATCH)
                    ]
                ) / np.log(10)
                frequent = _looked_up(found.hash, model.slot_hash)
                count = model.slot_count[(found.hash[frequent] >> np.uint64(44)).astype(np.int64)]
                doc = found.doc[frequent]
                leaf = _leaves(found.hash, model)
                for at in range(0, len(target), BATCH):
                    own = at + np.flatnonzero(leaf[at : at + BATCH] >= 0)
                    among = _log_leaves(leaf[own], [b[own] for b in before], model.forks, model.fork_weights)
                    logs[own] += among / np.log(10) + np.log10(1 - model.open_share[target[own]])
                spread = bytetext.mixed(np.arange(n, dtype=np.uint64) + found.hash[:1])  # matches nothing
                yield pa.record_batch(
                    {
                        "doc_id": ids,
                        "hash": spread.view(np.int64),
                        "place": (spread >> np.uint64(TOKEN_BITS)).view(np.int64) | np.int64(-1) << CONTEXT_BITS,
                        "n_tokens": np.bincount(found.doc, minlength=n),
                        "n_known": np.bincount(doc, minlength=n),
                        "base": np.bincount(doc, np.log10((count + 0.5) / base_total), n),
                        "model": np.bincount(found.doc, logs, n),
                    }
                )
                rest = np.flatnonzero(~frequent)
                if len(rest):
                    contexts = _contexts(before, target)
                    none, zero = np.zeros(len(rest), np.int64), np.zeros(len(rest))
                    yield pa.record_batch(
                        {
                            "doc_id": ids.take(pa.array(found.doc[rest])),
                            "hash": found.hash[rest].view(np.int64),
                            "place": (contexts[rest] >> np.uint64(TOKEN_BITS)).view(np.int64) | target[rest] << CONTEXT_BITS,
                            "n_tokens": none,
                            "n_known": none,
                            "base": zero,
                            "model": zero,
                        }
                    )

    # ``place`` holds the context's hash and, above it, the class (-1: a text's sums). Columns that differ from row
    # to row stand together, here and below, as shuffled rows then compress best.
    schema = "doc_id long, hash long, place long, n_tokens long, n_known long, base double, model double"
    parts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rate, schema)
    rare = F.col("class") >= 0
    known = rare & F.col("count").isNotNull()
    array = lambda values: F.array(*(F.lit(float(v)) for v in values))
    size = F.get(array(np.maximum(model.class_tokens, 1)), F.col("class").cast("int"))
    unseen = F.get(
        array(np.where(model.class_distinct > 0, model.discount * model.class_distinct / np.maximum(model.class_tokens, 1), 1.0)),
        F.col("class").cast("int"),
    )
    by_class = F.when(known, (F.col("count") - model.discount) / size).otherwise(unseen)
    open_share = F.get(array(model.open_share), F.col("class").cast("int"))
    followed = F.greatest(F.coalesce("own", F.lit(0)) - NGRAM_DISCOUNT, F.lit(0)) * open_share
    after_context = (followed + NGRAM_DISCOUNT * F.col("distinct") * by_class) / F.col("total")
    within = F.log10(F.coalesce(after_context, by_class))
    base = F.log10((F.coalesce("count", F.lit(0)) + 0.5) / base_total)
    last_token = (1 << TOKEN_BITS) - 1
    context = F.col("ngram").bitwiseAND(F.lit(~last_token))
    one_an_ngram = F.when(F.col("times").isNotNull(), 1 / F.col("rows"))  # added up over its rows
    by_context, by_ngram = Window.partitionBy("context"), Window.partitionBy("context", "ngram")
    return (
        parts.join(counts.select("hash", "count"), "hash", "left")
        .withColumn("class", F.shiftright("place", CONTEXT_BITS))
        .withColumn("ngram", F.shiftleft("place", TOKEN_BITS).bitwiseOR(F.col("hash").bitwiseAND(F.lit(last_token))))
        .select("n_tokens", "n_known", "base", "model", "class", "count", "ngram", "doc_id")
        .unionByName(ngrams, allowMissingColumns=True)
        .repartition(context)  # the one shuffle that both windows need
        .withColumn("context", context)
        .withColumns({"own": F.sum("times").over(by_ngram), "rows": F.count("times").over(by_ngram)})
        .withColumns({"total": F.sum("times").over(by_context), "distinct": F.round(F.sum(one_an_ngram).over(by_context))})
        .where(F.col("class").isNotNull())  # the texts' own rows
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + known.cast("long")).alias("n_known"),
            F.sum(F.when(rare, base).otherwise(F.col("base"))).alias("base_score"),
            F.sum(F.when(rare, within).otherwise(F.col("model"))).alias("score"),
        )
    )


def scored_documents(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model that never saw one fifth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model, counts, ngrams = learn(docs.where(~held_out))
    return score(docs, model, counts, ngrams).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
