"""Toxicity scores by weak supervision.

Many noisy voters judge a bounded sample of texts: word lists, patterns and stems found
to be frequent in texts marked toxic. A generative model with the true label as its
hidden variable, and people's marks as fallible prior belief, estimates how often each
voter fires on toxic and on other texts, and weakens voters that repeat each other beyond what
the label explains. Its posterior labels train a linear classifier over hashed words
and word beginnings, which then scores every text.

Defined results: a null or empty text has the score of a text without any known
feature; labels without a text or with a null mark teach nothing; without any label
the word lists decide alone; repeated rows and extra columns are harmless.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm import bytetext
from geoweave.llm.storage import stored

MAX_LABELLED = 20_000
BUCKETS = 1 << 20
PREFIXES = (4, 5, 6, 7)  # bytes of a word's beginning that are features besides the whole word
FEATURES = 4096
STEM_VOTERS = 48
LEAST_TEXTS = 3
LEAST_GAIN = 10.0  # log-odds summed over a feature's toxic texts; chance alone stays below
MARK_ACCURACY = 0.97  # how often a person's mark is taken to be right before any voter is heard

# Word lists and patterns, one voter each, matched without regard to case.
VOTERS = {
    "stupidity": r"\b(idiots?|morons?|stupid|dumb(ass)?|imbeciles?|fools?|brainless|cretins?)\b",
    "contempt": r"\b(pathetic|worthless|losers?|useless|clowns?|nobod(y|ies)|laughable)\b",
    "disgust": r"\b(disgusting|scum|trash|garbage|filth|vermin|vile|repulsive)\b",
    "profanity": r"\b(fuck\w*|shit\w*|bitch\w*|assholes?|bastards?|crap)\b",
    "threat": r"\b(kill you|hurt you|beat you|hunt you|burn in hell|go to hell|drop dead)\b",
    "dismissal": r"\b(shut up|get lost|screw you|nobody (likes|wants) you)\b",
    "hatred": r"\b(i hate (you|them)|you people|subhuman|go back to)\b",
    "second person": r"\byou('re| are) (an? |such an? |so )?(idiot|moron|stupid|pathetic|loser|worthless|trash|clown|disgusting|scum)",
    "other tongues": r"\b(idioten?|dumm(kopf)?|abschaum|connards?|imbéciles?|ordures?|idiotas?|estúpid[oa]s?|basura|escoria)\b",
}
_PATTERNS = [re.compile(p, re.IGNORECASE) for p in VOTERS.values()]


class Classifier(NamedTuple):
    weights: np.ndarray
    bias: float


def features(piece: bytetext.Piece) -> tuple[np.ndarray, np.ndarray]:
    """(document, bucket) of each word and of its beginnings, repeats included."""
    words = bytetext.words(piece, bytetext.NOT_LETTER)
    docs, hashes = [words.doc], [words.hash]
    for size in PREFIXES:
        longer = words.end - words.start > size
        start = words.start[longer]
        docs.append(words.doc[longer])
        hashes.append(bytetext.span_hashes(piece.data, start, start + size) ^ np.uint64(size))
    return np.concatenate(docs), (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64)


def _observed(sample: DataFrame) -> DataFrame:
    """toxic, votes (of the fixed voters) and the distinct features of each labelled text."""

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_pylist()
            for piece in bytetext.pieces(batch.column("text")):
                doc, bucket = np.divmod(np.unique(np.multiply(*(x := features(piece))[:1], BUCKETS) + x[1]), BUCKETS)
                n = len(piece.offsets) - 1
                texts = [piece.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(piece.offsets, piece.offsets[1:])]
                yield pa.record_batch(
                    {
                        "toxic": pa.array(toxic[piece.first : piece.first + n], pa.int32()),
                        "votes": pa.array(["".join("01"[bool(p.search(t))] for p in _PATTERNS) for t in texts]),
                        "features": pa.ListArray.from_arrays(
                            np.searchsorted(doc, np.arange(n + 1)).astype(np.int32), pa.array(bucket.astype(np.int32))
                        ),
                    }
                )

    return sample.select("text", F.col("toxic").cast("int")).mapInArrow(observe, "toxic int, votes string, features array<int>")


def _telling_features(observed: DataFrame, n_toxic: int, n_other: int) -> list[int]:
    """Buckets that separate the marked texts best, the most telling signs of toxic text first."""
    in_toxic, in_other = F.col("in_toxic"), F.col("in_other")
    odds = F.log(((in_toxic + 0.5) / (n_toxic + 1)) / ((in_other + 0.5) / (n_other + 1)))
    return [
        r.feature
        for r in observed.select(F.explode("features").alias("feature"), "toxic")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_other"))
        .where(in_toxic >= LEAST_TEXTS)
        .withColumn("gain", in_toxic * odds)
        .where((odds > 1.5) & (F.col("gain") > LEAST_GAIN))
        .orderBy(F.desc("gain"), "feature")
        .limit(FEATURES)
        .collect()
    ]


def label_model(votes: np.ndarray, prior: np.ndarray, rounds: int = 30) -> np.ndarray:
    """P(toxic) of each row of votes and prior belief, by expectation maximisation.

    A voter either fires (1) or abstains (0). Abstaining says nothing: most lists
    know one language and one kind of insult only.
    A voter's weight falls with its correlation to the others within the classes,
    so that copies of one signal count about once.
    """
    posterior, weight = prior.astype(float), np.ones(votes.shape[1])
    for turn in range(rounds):
        fires = [np.clip((p @ votes + 0.1) / (p.sum() + 1), 1e-4, 1 - 1e-4) for p in (posterior, 1 - posterior)]
        ratio = votes @ (weight * np.log(fires[0] / fires[1]))
        posterior = 1 / (1 + np.exp(-np.clip(ratio + np.log(prior / (1 - prior)), -30, 30)))
        if turn == rounds // 2:
            rest = votes - np.outer(posterior, fires[0]) - np.outer(1 - posterior, fires[1])
            scale = np.sqrt((rest**2).mean(0)) + 1e-9
            related = np.abs(rest.T @ rest / len(rest) / np.outer(scale, scale))
            weight = 1 / np.maximum(1, np.where(related > 0.3, related, 0).sum(0))
    return posterior


def _fit(rows: list[np.ndarray], target: np.ndarray, n: int, steps: int = 400, decay: float = 2e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on the presence of features, by gradient steps scaled for each weight."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    weights, bias, seen, seen_bias = np.zeros(n), 0.0, np.full(n, 1e-8), 1e-8
    for _ in range(steps):
        miss = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[feature], len(rows)) + bias, -30, 30))) - target
        slope = np.bincount(feature, miss[row], n) / len(rows) + decay * weights
        seen += slope**2
        seen_bias += miss.mean() ** 2
        weights -= 0.5 * slope / np.sqrt(seen)
        bias -= 0.5 * miss.mean() / np.sqrt(seen_bias)
    return weights, bias


def _word_list_classifier() -> Classifier:
    weights = np.zeros(BUCKETS, np.float32)
    listed = re.findall(r"[^\W\d_]{4,}", " ".join(VOTERS[k] for k in ("stupidity", "contempt", "disgust", "profanity")))
    for _, bucket in [features(p) for p in bytetext.pieces(pa.array(listed))]:
        weights[bucket[: len(listed)]] = 4.0
    return Classifier(weights, -3.0)


def learn(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> Classifier:
    """Fit on the texts of at most about ``limit`` labels of ``doc_id, toxic``."""
    labels = labels.select("doc_id", "toxic").where("toxic in (0, 1)").distinct()
    share = min(1.0, limit / max(1, labels.count()))
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")  # limit rows of two numbers
    observed = stored(_observed(sample), "observed")
    counts = {r.toxic: r["count"] for r in observed.groupBy("toxic").count().collect()}
    if not counts.get(1) or not counts.get(0):
        return _word_list_classifier()
    telling = _telling_features(observed, counts[1], counts[0])
    # One constant, where thousands of literals would slow planning.
    chosen = F.filter(F.split(F.lit(",".join(map(str, telling))), ","), lambda f: f != "").cast("array<int>")
    kept = F.array_intersect("features", chosen)
    rows = observed.select("toxic", "votes", kept.alias("features")).collect()  # limit rows at most
    place = {bucket: i for i, bucket in enumerate(telling)}
    found = [np.array([place[f] for f in r.features], np.int64) for r in rows]
    marks = np.array([r.toxic for r in rows], float)
    votes = np.zeros((len(rows), len(VOTERS) + STEM_VOTERS))
    votes[:, : len(VOTERS)] = [[*map(int, r.votes)] for r in rows]
    for i, own in enumerate(found):
        votes[i, len(VOTERS) + own[own < STEM_VOTERS]] = 1
    posterior = label_model(votes, np.clip(marks, 1 - MARK_ACCURACY, MARK_ACCURACY))
    weights, bias = _fit(found, posterior, len(telling))
    everywhere = np.zeros(BUCKETS, np.float32)
    everywhere[telling] = weights
    return Classifier(everywhere, float(bias))


def _scores(batch: pa.RecordBatch, classifier: Classifier) -> np.ndarray:
    weights, bias = classifier
    total = np.full(batch.num_rows, bias)
    for piece in bytetext.pieces(batch.column("text")):
        doc, bucket = features(piece)
        known = weights[bucket] != 0
        doc, bucket = np.divmod(np.unique(doc[known] * BUCKETS + bucket[known]), BUCKETS)
        n = len(piece.offsets) - 1
        total[piece.first : piece.first + n] += np.bincount(doc, weights[bucket], n)
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """doc_id and P(toxic) of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(_scores(batch, shared.value), pa.float64())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": scores})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judge, "doc_id long, score double")


def without_toxic(docs: DataFrame, classifier: Classifier, limit: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``limit``, with all their columns and without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch, shared.value) < limit))

    return docs.mapInArrow(keep, docs.schema)


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents by a classifier that never saw one fifth of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score(docs, learn(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
