"""Store a tokenised corpus as Arrow files of equal-length sequences, and read documents back from them.

Each data file holds record batches with two fixed-size lists a row: ``tokens``
(ids, as unsigned 16-bit integers where the vocabulary allows, else 32-bit) and ``mask`` (bits, true for a token, false for padding at the file's end).
Any sequence is a view into the mapped file, no copy. Beside each data file, an index
file has the first id's position and the number of ids of each document.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.llm.rows import text_slices, texts_of
from nutriseg.llm.vocabulary import id_bytes, text_encoder
from nutriseg.session import scratch_path, staged
from nutriseg.sources.tables import read_table

BATCH_ROWS = 1024
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
FILES = "part int, path string, n_tokens long"
DOCUMENTS = "doc_id long, start long, ids binary"


def data_schema(length: int, kind: np.dtype) -> pa.Schema:
    return pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Writes one data file and its index."""

    def __init__(self, path: str, length: int, vocabulary_size: int):
        system, path = fs.FileSystem.from_uri(path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.kind = np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")
        self.length, self.schema, self.written, self.waiting = length, data_schema(length, self.kind), 0, bytearray()
        self.out = [system.open_output_stream(path), system.open_output_stream(f"{path}.index")]
        self.data, self.index = pa.ipc.new_file(self.out[0], self.schema), pa.ipc.new_file(self.out[1], INDEX)

    def add(self, doc_ids: pa.Array, ids: list[bytes]) -> None:
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        starts = self.written + np.cumsum(sizes) - sizes
        self.index.write_batch(pa.record_batch([doc_ids, pa.array(starts), pa.array(sizes)], schema=INDEX))
        self.written += int(sizes.sum())
        size = 4 * self.length * BATCH_ROWS
        for x in ids:
            self.waiting += x
            while len(self.waiting) >= size:
                self._flush(bytes(self.waiting[:size]))
                del self.waiting[:size]

    def _flush(self, ids: bytes) -> None:
        tokens = np.frombuffer(ids, "<u4")
        mask = np.ones(-(-len(tokens) // self.length) * self.length, bool)
        mask[len(tokens) :] = False
        padded = np.zeros(len(mask), self.kind)
        padded[: len(tokens)] = tokens
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, mask)]
        self.data.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            self._flush(bytes(self.waiting))
        for x in (self.data, self.index, *self.out):
            x.close()


def open_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open a data or index file; a local one is mapped, so its arrays are views into the file."""
    system, path = fs.FileSystem.from_uri(path)
    local = isinstance(system, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else system.open_input_file(path))


def sequence(file: pa.ipc.RecordBatchFileReader, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
    """Tokens and mask of the file's ``i``-th sequence, as views."""
    batch = file.get_batch(i // BATCH_ROWS)
    tokens, mask = (batch.column(c)[i % BATCH_ROWS].values for c in (0, 1))
    return tokens.to_numpy(), mask


def write_sequences(docs: DataFrame, folder: str, vocabulary: str, end_id: int, length: int, vocabularies: str | None = None) -> DataFrame:
    """Write all documents' ids, in ascending ``doc_id`` order, each followed by ``end_id``.

    Returns the files written: ``part, path, n_tokens``, in corpus order. Files of lost
    or repeated tasks may remain in ``folder`` but are not in that list. A null text is
    empty and gives its end id alone. Rows with equal ids follow one another; null ids
    come first. An empty table gives no files. Other columns are not read.
    """
    end = id_bytes([end_id])

    def run(batches):
        task = TaskContext.get()
        path = f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        writer = None
        for part in text_slices(batches):
            encoder = text_encoder(vocabulary, vocabularies)
            writer = writer or SequenceWriter(path, length, max(encoder.tokenizer.get_vocab_size(), end_id + 1))
            ids = encoder.encode(texts_of(part.column("text")))
            writer.add(part.column("doc_id"), [x + end for x in ids])
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([task.partitionId()], pa.int32()), "path": [path], "n_tokens": [writer.written]})

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return staged(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, FILES), "token-files").orderBy("part")


def read_documents(files: DataFrame) -> DataFrame:
    """Read every document back: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian 32-bit)."""
    listed = files.orderBy("part").collect()  # one row for each file
    starts = accumulate((f.n_tokens for f in listed), initial=0)
    table = files.sparkSession.createDataFrame([(f.part, f.path, s) for f, s in zip(listed, starts)], "part int, path string, first long")

    def run(batches):
        for path, first in ((p, s) for b in batches for p, s in zip(b.column("path").to_pylist(), b.column("first").to_pylist())):
            data, index = open_file(path), open_file(f"{path}.index")
            size, at, tokens = 0, -1, None
            for batch in (index.get_batch(i) for i in range(index.num_record_batches)):
                ids = []
                for start, n in zip(batch.column("start").to_pylist(), batch.column("n_tokens").to_pylist()):
                    found = b""
                    while n:
                        if tokens is None or start >= (at + 1) * size:
                            at += 1
                            tokens = data.get_batch(at).column("tokens").flatten().to_numpy()
                            size = size or len(tokens)
                            continue
                        piece = tokens[start - at * size :][:n]
                        found += piece.astype("<u4").tobytes()
                        start, n = start + len(piece), n - len(piece)
                    ids.append(found)
                starts = pa.array(batch.column("start").to_numpy() + first)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), starts, pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    return table.repartitionByRange(max(1, len(listed)), "part").mapInArrow(run, DOCUMENTS)


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report each document as read back from them."""
    docs = read_table(spark, tables_dir, "documents")
    files = write_sequences(docs, scratch_path(spark, "sequences"), "word_bpe_49k.json", end_id=1, length=1024)
    return read_documents(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
