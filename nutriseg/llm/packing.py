"""Pack tokenised documents into sequences of a fixed length, by online best fit over a bounded set of open bins."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.llm.rows import text_slices, texts_of
from nutriseg.llm.vocabulary import id_bytes, text_encoder
from nutriseg.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids binary"
OPEN_BINS = 16384


class BestFit:
    """Bins with free space, kept in a bitset of the free spaces that occur.

    An item goes to the bin it fills most; if none has room, it opens a new one. When
    ``open_bins`` are open already, the fullest is closed first.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.open_bins = capacity, open_bins
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = self.open = self.opened = 0

    def _take(self, free: int) -> int:
        found = self.bins[free].pop()
        self.open -= 1
        if not self.bins[free]:
            self.spaces &= ~(1 << free)
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the offset in it for an item of ``length``, which is at most the capacity."""
        fits = self.spaces >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            found = self._take(free)
        else:
            free, found = self.capacity, self.opened
            self.opened += 1
        left = free - length
        if left:
            if self.open == self.open_bins:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.bins[left].append(found)
            self.spaces |= 1 << left
            self.open += 1
        return found, self.capacity - free


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int, folder: str | None = None) -> DataFrame:
    """Token ids of every document with ``end_id`` behind them, cut only where they exceed ``capacity``.

    Returns ``doc_id, piece, start, length, ids``: pieces count from 0, ``start`` is the
    number of the document's ids before the piece, ``ids`` are little-endian unsigned
    32-bit integers. Only the first piece of a long document may be shorter than
    ``capacity``. A null text is empty: one piece that holds the end id. Repeated rows
    give repeated pieces; other columns are not read.
    """
    end = id_bytes([end_id])

    def run(batches):
        encoder = text_encoder(vocabulary, folder)
        for part in text_slices(batches):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts_of(part.column("text")))):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                rows += [(doc_id, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def pack(items: DataFrame, capacity: int, order: list[str], open_bins: int = OPEN_BINS) -> DataFrame:
    """Put items of a ``length`` from 1 to ``capacity`` into sequences; adds ``sequence_id`` and ``offset``.

    Rows are dealt to tasks by a hash of the ``order`` columns, which should tell rows
    apart, and each task packs its rows alone, so a task leaves at most ``open_bins``
    sequences unfilled. Each Arrow batch is placed largest first. Sorting makes a
    repeated task give the same result. All columns are kept, but columns named
    ``sequence_id`` or ``offset`` are replaced.
    """
    items = items.drop("sequence_id", "offset")
    schema = items.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def run(batches):
        bins = BestFit(capacity, open_bins)
        task = TaskContext.get().partitionId() << 33
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            placed = np.empty((2, len(lengths)), np.int64)
            for i in np.argsort(-lengths, kind="stable").tolist():
                placed[:, i] = bins.place(int(lengths[i]))
            columns = [*batch.columns, pa.array(placed[0] + task), pa.array(placed[1])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "sequence_id", "offset"])

    spread = F.xxhash64(*order)
    return items.repartition(*order).sortWithinPartitions(spread, *order).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens, one row for each piece."""
    return pack_texts(read_table(spark, tables_dir, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids in place of the ids."""
    pieces = token_pieces(docs, "byte_bpe_50k.json", end_id=2, capacity=1024)
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(slim, 1024, order=slim.columns)
