"""Remove passages that earlier documents already hold, byte for byte.

A byte goes when it lies in a string of ``MATCH`` bytes that also starts in a document
with a smaller id. Matches never cross documents.

The search uses a family of sorted suffix arrays. To spread it, neighbouring match
positions are dealt out in runs by the rarest-looking piece of text inside them
(the least hash of ``GRAM`` bytes), so that equal strings always meet in the same
task whatever surrounds them. Runs whose piece occurs in one document only are left out
beforehand by a pair of Bloom filters, and runs that repeat within a task's texts are
settled where they are read, so that a common passage costs each task one run.

Runs meet in buckets, whose number follows the session's shuffle partitions, and are
searched in order of document. Every batch becomes a suffix array,
is merge-scanned against the existing levels for matches, and joins the family as a new
level; levels of like size merge, so a task keeps a logarithmic number of them. Only the
first ``MATCH`` bytes of a suffix decide a match, and the arrays order suffixes by a 64-bit
fingerprint of those.

Defined results: a null text is empty; texts shorter than a match stay whole; rows
that repeat an id count as one document and match only smaller ids; rows without an
id stay whole; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm import bytetext, repeat_filter

MATCH = 50
GRAM = 16
_PIECE = 1 << 20


def gram_hashes(data: np.ndarray, size: int = GRAM) -> np.ndarray:
    """The hash of the ``size`` (a power of two) bytes that start at each position."""
    hashes, have = bytetext._CODE[data], 1
    while have < size:
        step = np.uint64(pow(bytetext._BASE, have, 2**64))
        hashes = hashes[:-have] * step + hashes[have:]
        have *= 2
    return bytetext.mixed(hashes)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    least, have = values, 1
    while have * 2 <= width:
        least = np.minimum(least[:-have], least[have:])
        have *= 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - have : width - have + n])


def runs(piece: bytetext.Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(least hash, row, first position, count) of neighbouring match positions with one least hash."""
    data, offsets = piece.data, piece.offsets
    n = len(data) - MATCH + 1
    if n <= 0:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    least = sliding_minimum(gram_hashes(data), MATCH - GRAM + 1)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = doc[:n] == doc[MATCH - 1 :]
    change = np.ones(n, bool)
    change[1:] = (least[1:] != least[:-1]) | (doc[1:n] != doc[: n - 1])
    start = np.flatnonzero(change & inside)
    stop = np.flatnonzero(np.append(change[1:] | ~inside[1:], True) & inside) + 1
    return least[start], doc[start], start, stop - start


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[bytetext.Piece, np.ndarray]]:
    """Pieces of the texts that have an id, with the ids."""
    batch = batch.filter(batch.column("doc_id").is_valid())
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    for piece in bytetext.pieces(batch.column("text"), _PIECE):
        yield piece, ids[piece.first : piece.first + len(piece.offsets) - 1]


def _anchors(batch: pa.RecordBatch) -> np.ndarray:
    found = []
    for piece, _ in _pieces(batch):
        least, doc, _, _ = runs(piece)
        _, first = np.unique(least + bytetext.mixed(doc.astype(np.uint64)), return_index=True)
        found.append(least[first])
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


class SuffixLevels:
    """Suffix arrays of (fingerprint, document), sorted, each more than twice the next one's size."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, prints: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Which of the batch's suffixes start in a smaller document, there or in earlier batches.

        Batches in ascending order of document find every match; in other orders a match
        may be missed, but none is reported wrongly.
        """
        order = np.lexsort((docs, prints))
        prints, docs = prints[order], docs[order]
        opens = np.flatnonzero(np.diff(prints, prepend=~prints[:1]) != 0)
        distinct, first = prints[opens], docs[opens]
        known = np.zeros(len(opens), bool)
        for level, level_docs in self.levels:
            at = np.minimum(np.searchsorted(level, distinct), len(level) - 1)
            same = level[at] == distinct
            known |= same
            first = np.where(same, np.minimum(first, level_docs[at]), first)
        repeated = np.zeros(len(prints), bool)
        repeated[order] = np.repeat(first, np.diff(opens, append=len(prints))) < docs
        new = (distinct[~known], first[~known])
        while len(new[0]) and self.levels and len(self.levels[-1][0]) <= 2 * len(new[0]):
            old = self.levels.pop()
            both = np.concatenate([old[0], new[0]])
            merged = np.argsort(both, kind="stable")  # merges two sorted runs
            new = (both[merged], np.concatenate([old[1], new[1]])[merged])
        if len(new[0]):
            self.levels.append(new)
        return repeated


def _spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Rows of doc_id, start, end, with overlapping or touching neighbours joined."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    opens = np.ones(len(doc), bool)
    opens[1:] = (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
    at = np.flatnonzero(opens)
    ends = np.maximum.reduceat(end, at) if len(at) else end
    return pa.record_batch({"doc_id": doc[at], "start": start[at], "end": ends})


# Runs that share a bucket, packed by column: ids, first positions, lengths and compressed bytes.
# Without bytes, the spans are known repeats on their way to the result.
_PACKED = "bucket long, docs binary, starts binary, sizes binary, text binary, text_size long"


def _packed(bucket: int, doc: np.ndarray, start: np.ndarray, size: np.ndarray, text: np.ndarray | None) -> pa.RecordBatch:
    packed = None if text is None else pa.compress(text.tobytes(), "zstd", asbytes=True)
    columns = [bucket, doc.astype(np.int64).tobytes(), start.astype(np.int64).tobytes(), size.astype(np.int32).tobytes(), packed]
    kinds = [pa.int64(), *[pa.binary()] * 4, pa.int64()]
    values = [*columns, 0 if text is None else len(text)]
    names = _PACKED.replace(",", "").split()[::2]
    return pa.record_batch([pa.array([v], kind) for v, kind in zip(values, kinds)], names)


def _together(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """data[start:start+size] of all spans, one behind the other."""
    shift = np.repeat(start - (np.cumsum(size) - size), size)
    return data[shift + np.arange(len(shift))]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, start, end of byte spans to remove; spans of one document may overlap."""
    suspects = repeat_filter.repeated(docs, _anchors)
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = SuffixLevels()
        for batch in batches:
            for piece, ids in _pieces(batch):
                least, row, start, count = runs(piece)
                again = repeat_filter.seen_again(suspects.value, least)
                least, row, start, size = least[again], row[again], start[again], count[again] + MATCH - 1
                doc, at = ids[row], start - piece.offsets[row]
                settled = family.add(bytetext.span_hashes(piece.data, start, start + size, fold_case=False), doc)
                if settled.any():
                    spans = _spans(doc[settled], at[settled], (at + size)[settled])
                    doc_id, begin, end = (spans.column(i).to_numpy() for i in range(3))
                    yield _packed(int(doc_id[0]) % buckets, doc_id, begin, end - begin, None)
                bucket = (least % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                order = order[~settled[order]]
                for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                    if len(own):
                        text = _together(piece.data, start[own], size[own])
                        yield _packed(int(bucket[own[0]]), doc[own], at[own], size[own], text)

    def search_bucket(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        family = SuffixLevels()
        doc, start, size = (
            np.concatenate([np.frombuffer(r[name], kind) for r in rows]).astype(np.int64)
            for name, kind in (("docs", np.int64), ("starts", np.int64), ("sizes", np.int32))
        )
        text = np.frombuffer(b"".join(pa.decompress(r["text"], r["text_size"], "zstd", asbytes=True) for r in rows), np.uint8)
        begin, order = np.cumsum(size) - size, np.argsort(doc, kind="stable")
        turns = np.cumsum(size[order]) // _PIECE
        for own in np.split(order, np.flatnonzero(np.diff(turns)) + 1):
            data, count = _together(text, begin[own], size[own]), size[own] - MATCH + 1
            run = np.repeat(np.arange(len(own)), count)
            within = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
            at = (np.cumsum(size[own]) - size[own])[run] + within
            found = family.add(bytetext.span_hashes(data, at, at + MATCH, fold_case=False), doc[own][run])
            first = (start[own][run] + within)[found]
            yield _spans(doc[own][run][found], first, first + MATCH)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["text"] is None:
                    doc, begin = (np.frombuffer(row[name], np.int64) for name in ("docs", "starts"))
                    yield pa.record_batch({"doc_id": doc, "start": begin, "end": begin + np.frombuffer(row["sizes"], np.int32)})
                    continue
                if waiting and waiting[0]["bucket"] != row["bucket"]:
                    yield from search_bucket(waiting)
                    waiting = []
                waiting.append(row)
        if waiting:
            yield from search_bucket(waiting)

    dealt = docs.mapInArrow(deal, _PACKED).repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(search, "doc_id long, start long, end long")


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, kept (the remaining bytes), n_bytes (before), n_removed and n_spans of every document."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = repeated_spans(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, counts = [], [], [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans")):
                text, parts, at, gone, n = text.as_py() or b"", [], 0, 0, 0
                if spans.is_valid:
                    starts, ends = (spans.values.field(i).to_pylist() for i in (0, 1))
                    for start, end in zip(starts, ends):
                        if start > at or not n:
                            n += 1
                            parts.append(text[at:start])
                            at = start
                        gone += max(0, end - at)
                        at = max(at, end)
                parts.append(text[at:])
                kept.append(b"".join(parts))
                sizes.append(len(text))
                removed.append(gone)
                counts.append(n)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "kept": pa.array(kept, pa.binary()),
                    **{k: pa.array(v, pa.int64()) for k, v in (("n_bytes", sizes), ("n_removed", removed), ("n_spans", counts))},
                }
            )

    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    return docs.join(found, "doc_id", "left").mapInArrow(cut, schema)
