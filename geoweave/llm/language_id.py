"""Language identification for texts that mix languages.

Each word gets a score for every language from its byte trigrams and its whole form.
The word's script, told by byte ranges, first narrows the languages to those that
use it. Viterbi decoding with a penalty for each switch then labels the words of
a text, so that single ambiguous words follow their surroundings and real changes
of language form spans. The language with most of the text's bytes is the prediction.

The scores are log-likelihoods from counts over labelled texts, at most
``MAX_LABELLED`` of them, chosen by a hash of their id.

Defined results: a null text, or one without a letter, is ``und`` with score 0;
rows without a language teach nothing; without any labelled text all are ``und``;
ties go to the language first in order; repeated rows and extra columns are harmless.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm import bytetext

MAX_LABELLED = 40_000
BUCKETS = 1 << 17
SWITCH_PENALTY = 12.0
LEAST_SHARE = 0.002  # a language that uses a script less than this is no candidate for its words

# Lead bytes of UTF-8 and the scripts they open: Latin 1, Greek 2, Cyrillic 3, Hebrew and
# Arabic 4, Indic and other South Asian 5, Han and kana 6, Hangul 7, all else 8.
_RANGES = {(0xC3, 0xCA): 1, (0xCD, 0xCF): 2, (0xD0, 0xD4): 3, (0xD6, 0xDF): 4, (0xE0, 0xE1): 5, (0xE3, 0xE9): 6, (0xEA, 0xED): 7, (0xEE, 0xF4): 8}
_SCRIPT = np.zeros(256, np.uint8)
for (_low, _high), _script in _RANGES.items():
    _SCRIPT[_low : _high + 1] = _script
SCRIPTS = 9


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # [BUCKETS, languages] log-likelihoods
    allowed: np.ndarray  # [SCRIPTS, languages] 0 for candidates, else a large penalty


def _trigrams(piece: bytetext.Piece) -> np.ndarray:
    """The bucket of the trigram around each byte; other white space counts as a blank."""
    data = np.full(len(piece.data) + 2, 32, np.uint32)
    data[1:-1] = np.where(bytetext.SPACE[piece.data], 32, bytetext.LOWER[piece.data])
    key = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    return key >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _word_buckets(words: bytetext.Words) -> np.ndarray:
    return (words.hash % np.uint64(BUCKETS)).astype(np.int64)


def _scripts(piece: bytetext.Piece, words: bytetext.Words) -> np.ndarray:
    if not len(words.start):
        return np.zeros(0, np.uint8)
    return np.maximum.reduceat(_SCRIPT[piece.data], words.start)


def learn(labelled: DataFrame) -> Model | None:
    """Count trigrams, words and scripts by language over rows of ``text, lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                own = sums.setdefault(lang, np.zeros(BUCKETS + SCRIPTS, np.int64))
                for piece in bytetext.pieces(batch.column("text").filter(pa.array(langs == lang))):
                    words = bytetext.words(piece)
                    own[:BUCKETS] += np.bincount(_trigrams(piece)[~bytetext.SPACE[piece.data]], minlength=BUCKETS)
                    own[:BUCKETS] += np.bincount(_word_buckets(words), minlength=BUCKETS)
                    own[BUCKETS:] += np.bincount(_scripts(piece, words), minlength=SCRIPTS)
        for lang, own in sums.items():
            yield pa.record_batch({"lang": [lang], "counts": [own.tobytes()]})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[lang] = sums.get(lang, 0) + np.frombuffer(counts, np.int64)
        for lang, own in sums.items():
            yield pa.record_batch({"lang": [lang], "counts": [own.tobytes()]})

    schema = "lang string, counts binary"
    rows = labelled.select("text", "lang").mapInArrow(count, schema).repartition("lang").mapInArrow(total, schema).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: r.lang)
    counts = np.stack([np.frombuffer(r["counts"], np.int64) for r in rows], axis=1).astype(float)
    grams, scripts = counts[:BUCKETS], counts[BUCKETS:]
    weights = np.log((grams + 0.5) / (grams.sum(0) + 0.5 * BUCKETS))
    weights -= weights.mean(1, keepdims=True)  # what all languages share decides nothing
    # A language may hold few of a script's words only because it is rare, so its own use of the script
    # counts too, beside that of the language that uses it most. Half a word more keeps short samples from ruling any out.
    held = scripts >= LEAST_SHARE * scripts.sum(1, keepdims=True)
    size = np.maximum(scripts.sum(0), 1)
    used = (scripts + 0.5) / size >= LEAST_SHARE * (scripts / size).max(1, keepdims=True)
    allowed = np.where(held | used, 0, -1e3)
    return Model([r.lang for r in rows], weights.astype(np.float32), allowed.astype(np.float32))


def word_scores(piece: bytetext.Piece, words: bytetext.Words, model: Model) -> np.ndarray:
    """[words, languages]: the likelihood of each word's trigrams and form, by candidates of its script."""
    scores = model.weights[_word_buckets(words)] + model.allowed[_scripts(piece, words)]
    grams = _trigrams(piece)
    for k in range(len(model.languages)):
        sums = np.zeros(len(grams) + 1)
        np.cumsum(model.weights[:, k][grams], out=sums[1:])
        scores[:, k] += sums[words.end] - sums[words.start]
    return scores


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of every word; ``lengths`` words of each text follow one another in ``scores``.

    All texts advance together, one word a step, the longest first, so that
    the texts still running are always a prefix.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(steps), "left")
    states = scores.shape[1]
    came_from = np.zeros(scores.shape, np.uint8 if states < 256 else np.uint16)
    stay = np.arange(states)
    total = np.zeros((len(lengths), states), np.float32)
    for t in range(steps):
        n = running[t]
        now = total[:n]
        best = now.argmax(1)
        switched = (now[np.arange(n), best] - penalty)[:, None]
        came_from[first[:n] + t] = np.where(switched > now, best[:, None], stay)
        np.maximum(now, switched, out=now)
        now += scores[first[:n] + t]
    labels = np.zeros(len(scores), came_from.dtype)
    state = total.argmax(1)
    for t in range(steps - 1, -1, -1):
        n = running[t]
        at = first[:n] + t
        labels[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return labels


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


_ASCII_LETTER = ~bytetext.NOT_LETTER
_ASCII_LETTER[128:] = False


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, lang_pred, score (its share of the text's bytes) and spans of neighbouring words."""
    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang:string,first_word:int,n_words:int>>"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if model is None:
        return docs.selectExpr("doc_id", "'und' as lang_pred", "double(0) as score", f"cast(array() as {schema.split('spans ')[1]}) as spans")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span_type = pa.struct({"lang": pa.string(), "first_word": pa.int32(), "n_words": pa.int32()})

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            n = batch.num_rows
            scores, sizes, doc, letters = [], [], [], np.zeros(n, bool)
            for piece in bytetext.pieces(batch.column("text")):
                words = bytetext.words(piece)
                scores.append(word_scores(piece, words, model))
                sizes.append(words.end - words.start)
                doc.append(words.doc + piece.first)
                counts = np.concatenate([[0], np.cumsum(_ASCII_LETTER[piece.data])])[piece.offsets]
                found = np.diff(counts) > 0
                for i in np.flatnonzero(~found & (np.diff(piece.offsets) > 0)):
                    found[i] = _has_letter(piece.data[piece.offsets[i] : piece.offsets[i + 1]].tobytes())
                letters[piece.first : piece.first + len(found)] = found
            doc = np.concatenate(doc)
            lengths = np.bincount(doc, minlength=n)
            labels = viterbi(np.concatenate(scores), lengths)
            L = len(model.languages)
            shares = np.bincount(doc * L + labels, np.concatenate(sizes), minlength=n * L).reshape(n, L)
            best = np.where(letters, shares.argmax(1), L)
            score = np.where(letters, shares.max(1) / np.maximum(shares.sum(1), 1), 0.0)
            opens = np.flatnonzero(np.diff(labels, prepend=-1).astype(bool) | np.diff(doc, prepend=-1).astype(bool))
            opens = opens[letters[doc[opens]]]
            ends = np.append(opens[1:], len(doc))
            ends = np.minimum(ends, np.cumsum(lengths)[doc[opens]])
            spans = pa.StructArray.from_arrays(
                [
                    pa.array(names[labels[opens]], pa.string()),
                    pa.array((opens - (np.cumsum(lengths) - lengths)[doc[opens]]).astype(np.int32)),
                    pa.array((ends - opens).astype(np.int32)),
                ],
                fields=list(span_type),
            )
            offsets = np.concatenate([[0], np.cumsum(np.bincount(doc[opens], minlength=n))]).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "lang_pred": pa.array(names[best], pa.string()),
                    "score": pa.array(score, pa.float64()),
                    "spans": pa.ListArray.from_arrays(pa.array(offsets), spans),
                }
            )

    return docs.mapInArrow(label, schema)


def labelled_sample(docs: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """About ``limit`` of the rows at most, chosen by a hash of doc_id."""
    share = min(1.0, limit / max(1, docs.select("doc_id").count()))
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)) if share < 1 else docs


def identified_documents(docs: DataFrame) -> DataFrame:
    """Predictions for all documents by a model that never saw one fifth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn(labelled_sample(docs.where(~held_out & F.col("lang").isNotNull())))
    return identify(docs, model).withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score", "spans")
