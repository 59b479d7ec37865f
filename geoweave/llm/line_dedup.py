"""Drop lines that other documents have too, keeping each where it comes first.

Lines are compared without ASCII white space at their ends and with A-Z as a-z.
A line of at least ``MIN_CHARS`` characters that stands in two or more documents
stays only in the document with the smallest id.

A first pass marks line hashes in two Bloom filters (seen once, seen again). Only
lines that the second filter suspects are shuffled, with their text, to confirm
the repeat exactly and to find the first document. Rows of a very common line are
dealt into parts, so that no task gets them all.

Defined results: a null or empty text is one empty line; short lines always stay;
a line repeated within one document only is no repeat; rows with the same id
count as one document; rows without an id keep all lines; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm import repeat_filter
from geoweave.llm.storage import stored

MIN_CHARS = 10
PART_ROWS = 4096  # rows of one line that stay together
MAX_COMMON = 10_000
_SPACE = b" \t\n\v\f\r"
_hash = xxhash.xxh3_64_intdigest


def line_keys(text: bytes) -> list[bytes]:
    """The comparable form of every line; empty for lines too short to compare."""
    keys = [line.strip(_SPACE) for line in text.lower().split(b"\n")]
    return [k if len(k) >= MIN_CHARS and (len(k) >= 4 * MIN_CHARS or len(k.decode("utf-8", "replace")) >= MIN_CHARS) else b"" for k in keys]


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (text.as_py() or b"" for text in batch.column("text").cast(pa.binary()))


def _as_text(texts: list[bytes]) -> pa.Array:
    """The bytes as they came, also where they are not valid UTF-8."""
    return pc.cast(pa.array(texts, pa.binary()), options=pc.CastOptions(target_type=pa.string(), allow_invalid_utf8=True))


def _hashes(batch: pa.RecordBatch) -> np.ndarray:
    found: list[int] = []
    for doc_id, text in zip(batch.column("doc_id"), _texts(batch)):
        if doc_id.is_valid:
            found += [_hash(key) for key in set(line_keys(text)) if key]
    return np.array(found, np.uint64)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, text (the kept lines), n_lines (before) and n_dropped for every document."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    filter_bits = repeat_filter.repeated(docs, _hashes)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), _texts(batch)):
                if doc_id is not None:
                    own = [k for k in set(line_keys(text)) if k]
                    keys += own
                    ids += [doc_id] * len(own)
            hashes = np.array([_hash(k) for k in keys], np.uint64)
            keep = np.flatnonzero(repeat_filter.seen_again(filter_bits.value, hashes))
            for at in range(0, len(keep), 20_000):
                part = keep[at : at + 20_000]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array([ids[i] for i in part], pa.int64()),
                        "hash": hashes[part].view(np.int64),
                        "line": pa.array([keys[i] for i in part], pa.binary()),
                    }
                )

    suspected = stored(docs.mapInArrow(suspects, "doc_id long, hash long, line binary"), "lines")
    first = stored(
        suspected.groupBy("line")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.min("hash").alias("hash"), F.count("*").alias("n"))
        .where("first_doc < last_doc"),
        "repeated-lines",
    )
    # At most MAX_COMMON lines can each hold more than that part of all rows.
    together = max(PART_ROWS, suspected.count() / MAX_COMMON)
    parts = F.ceil(F.max("n") / together).alias("parts")
    common = F.broadcast(first.where(F.col("n") > together).groupBy("hash").agg(parts))
    n_parts = F.coalesce("parts", F.lit(1).cast("long"))
    dealt = suspected.join(common, "hash", "left").withColumn("part", F.pmod(F.xxhash64("doc_id"), n_parts))
    first = first.join(common, "hash", "left").select(
        "line", "first_doc", F.explode(F.sequence(F.lit(0).cast("long"), n_parts - 1)).alias("part")
    )
    dropped = (
        dealt.join(first, ["line", "part"])
        .where("doc_id > first_doc")
        .groupBy("doc_id")
        .agg(F.collect_set("hash").alias("dropped"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, hashes in zip(_texts(batch), batch.column("dropped")):
                lines = text.split(b"\n")
                n_lines.append(len(lines))
                if hashes.is_valid:
                    gone = set(hashes.values.to_numpy().view(np.uint64).tolist())
                    lines = [line for line, key in zip(lines, line_keys(text)) if not key or _hash(key) not in gone]
                n_dropped.append(n_lines[-1] - len(lines))
                texts.append(b"\n".join(lines))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "text": _as_text(texts),
                    "n_lines": pa.array(n_lines, pa.int64()),
                    "n_dropped": pa.array(n_dropped, pa.int64()),
                }
            )

    return docs.join(dropped, "doc_id", "left").mapInArrow(cut, "doc_id long, text string, n_lines long, n_dropped long")
