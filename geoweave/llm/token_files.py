"""Token ids in Arrow files of equal-length sequences.

A file is an Arrow IPC file. Each row is one sequence:

* ``ids``: fixed-size list of ``length`` token ids (16 bits where the vocabulary
  allows it, else 32);
* ``mask``: fixed-size list of ``length`` booleans, true for tokens and false for
  the padding behind the last token of a file;
* ``ends``: the documents that end in this sequence, each with its id and the
  position after its last token.

Both fixed-size lists are plain buffers, so a reader that maps a file reaches
sequence i of a batch at byte offset i * length * width without copying or decoding.
Documents lie in ascending order of their id, across and within the files.

Each task writes its own file under a name that no other attempt uses and
returns one manifest row. Only files in the manifest count, so retried or
speculative tasks leave at most unread files.

Defined results: a null text is an empty text; a null id sorts first; rows that
repeat an id are all kept; an empty table gives a manifest without rows; extra
columns are ignored.
"""

from __future__ import annotations

import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.storage import new_folder

LENGTH = 2048
ROWS_PER_BATCH = 256
WORDS_KEPT = 600_000  # at about 200 bytes each
MANIFEST = "part long, file string, n_tokens long, n_docs long"

# Words that the normaliser only lower-cases and the pre-tokeniser leaves whole,
# with at most one mark behind them. Everything else takes the full encoder.
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies write bytes without a printable Latin-1 character as U+0100 and up.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordEncoder:
    """Encodes texts word by word, remembering the ids of recent words.

    For tokenizers that drop white space and never merge across it, a text's ids
    are those of its words in order, so a word met again costs one lookup. Once ``WORDS_KEPT``
    words are known, those not met since the last such moment are forgotten.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.marks = {m.encode(): self._packed(self.tokenize(m)) for m in ".,;:!?"} | {b"": b""}

    def _packed(self, tokens: list) -> bytes:
        return array("H" if self.dtype is np.uint16 else "I", [t.id for t in tokens]).tobytes()

    def _ids(self, word: bytes) -> bytes:
        core, mark = (word[:-1], word[-1:]) if word[-1:] in self.marks else (word, b"")
        if core.isalpha():  # ASCII letters only
            if (plain := core.lower()) != word:  # often met before without the mark or in lower case
                return self._of(plain) + self.marks[mark]
            return self._packed(self.tokenize(plain.decode()))
        if _PLAIN.fullmatch(text := core.decode("utf-8", "replace")):
            return self._packed(self.tokenize(text.lower().encode().decode("latin-1").translate(_BYTE_CHARS))) + self.marks[mark]
        ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return array("H" if self.dtype is np.uint16 else "I", ids).tobytes()

    def _of(self, word: bytes) -> bytes:
        ids = self.known.get(word) or self.older.get(word) or self._ids(word)
        self.known[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > WORDS_KEPT // 2:
                self.older, self.known = known, {}
                known = self.known
            for w in words:
                if w not in known:
                    self._of(w)
            return b"".join([known[w] for w in words])


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _schema(dtype: type, length: int) -> pa.Schema:
    return pa.schema(
        {
            "ids": pa.list_(pa.from_numpy_dtype(dtype), length),
            "mask": pa.list_(pa.bool_(), length),
            "ends": pa.list_(pa.struct({"doc_id": pa.int64(), "end": pa.int32()})),
        }
    )


def _sequences(schema: pa.Schema, tokens: np.ndarray, ends: list[tuple[int | None, int]], length: int) -> pa.RecordBatch:
    """The rows for ``tokens`` (padded to whole rows); ends are positions in ``tokens``."""
    rows = max(1, -(-len(tokens) // length))
    ids = np.zeros(rows * length, tokens.dtype)
    ids[: len(tokens)] = tokens
    mask = np.arange(rows * length) < len(tokens)
    by_row: list[list[dict]] = [[] for _ in range(rows)]
    for doc_id, end in ends:
        row = max(0, end - 1) // length
        by_row[row].append({"doc_id": doc_id, "end": end - row * length})
    return pa.record_batch(
        [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            pa.array(by_row, schema.field("ends").type),
        ],
        schema=schema,
    )


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int | None = 1, length: int = LENGTH) -> DataFrame:
    """Encode ``doc_id, text`` into token files in ``folder``; return the stored manifest."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        tail = b"" if end_id is None else np.array([end_id], encoder.dtype).tobytes()
        width, schema = np.dtype(encoder.dtype).itemsize, _schema(encoder.dtype, length)
        part = TaskContext.get().partitionId()
        store, base = pafs.FileSystem.from_uri(folder) if ":" in folder else (pafs.LocalFileSystem(), folder)
        store.create_dir(base, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.arrow"
        waiting, held, ends, n_tokens, n_docs = [], 0, [], 0, 0
        full = ROWS_PER_BATCH * length
        with store.open_output_stream(f"{base}/{name}") as sink, pa.ipc.new_file(sink, schema) as out:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                    ids = encoder.encode(text.as_py() or b"") + tail
                    waiting.append(ids)
                    held += len(ids) // width
                    n_tokens += len(ids) // width
                    n_docs += 1
                    ends.append((doc_id, held))
                    if held >= full:
                        tokens = np.frombuffer(b"".join(waiting), encoder.dtype)
                        cut = held // length * length
                        out.write_batch(_sequences(schema, tokens[:cut], [e for e in ends if e[1] <= cut], length))
                        waiting, held = [tokens[cut:].tobytes()], held - cut
                        ends = [(d, e - cut) for d, e in ends if e > cut]
            if n_docs:
                if held or ends:
                    out.write_batch(_sequences(schema, np.frombuffer(b"".join(waiting), encoder.dtype), ends, length))
        if n_docs:
            yield pa.record_batch({"part": [part], "file": [name], "n_tokens": [n_tokens], "n_docs": [n_docs]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _documents(store: pafs.FileSystem, path: str) -> Iterator[tuple[int | None, list[np.ndarray]]]:
    """(doc_id, runs of ids) for each document of one file, in order."""
    source = store.open_input_file(path)
    if isinstance(store, pafs.LocalFileSystem):
        source = pa.memory_map(path)
    with source, pa.ipc.open_file(source) as file:
        runs: list[np.ndarray] = []
        for i in range(file.num_record_batches):
            batch = file.get_batch(i)
            length = batch.schema.field("ids").type.list_size
            ids = batch.column(0).flatten().to_numpy()
            used = batch.column(1).flatten().true_count
            at = 0
            for row, ends in enumerate(batch.column(2).to_pylist()):
                for end in ends:
                    stop = row * length + end["end"]
                    yield end["doc_id"], [*runs, ids[at:stop]]
                    runs, at = [], stop
            if at < used:
                runs.append(ids[at:used].copy())


def _read(spark: SparkSession, folder: str, make, schema: str) -> DataFrame:
    """make(doc_id, start, runs) for every document, one task a file."""
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").orderBy("part").collect()  # one row a file
    starts = np.cumsum([0, *(f.n_tokens for f in files)]).tolist()
    names = schema.replace(",", " ").split()[::2]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(folder) if ":" in folder else (pafs.LocalFileSystem(), folder)
        for batch in batches:
            for row in batch.to_pylist():
                start, rows = row["start"], []
                for doc_id, runs in _documents(store, f"{base}/{row['file']}"):
                    rows.append(make(doc_id, start, runs))
                    start += sum(map(len, runs))
                    if len(rows) == 2000:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    listed = spark.createDataFrame([(f.file, s) for f, s in zip(files, starts)], "file string, start long")
    spread = listed.repartition(max(1, len(files)), F.col("start")) if files else listed
    return spread.mapInArrow(read, schema)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's ids from the files: doc_id, start (ids before it), ids."""

    def whole(doc_id, start, runs):
        return doc_id, start, np.concatenate(runs).astype(np.int32)

    return _read(spark, folder, whole, "doc_id long, start long, ids array<int>")


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, length and CRC-32 over its ids as 32-bit little-endian numbers."""

    def digest(doc_id, start, runs):
        crc = 0
        for run in runs:
            crc = zlib.crc32(run.astype("<u4").tobytes(), crc)
        return doc_id, start, sum(map(len, runs)), crc

    return _read(spark, folder, digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the documents' token files to a new shared folder and report what they hold."""
    folder = new_folder(docs.sparkSession, "tokens")
    write_tokens(docs, tokenizer_path, folder)
    return token_checksums(docs.sparkSession, folder)
