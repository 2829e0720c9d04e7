"""Rearrange documents so that a model learns to fill in their middles, and put them back in order.

All texts of a batch are one run of bytes. Every piece of a text moves as a whole, so an
array with the change of displacement where each piece starts, summed up, says how far
each byte moves. One scatter writes all outputs; the inverse is a gather.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.llm.rows import text_slices
from nutriseg.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"PSM"  # each mark is one of these letters in angle brackets
MARK = 3
FORMS = np.array(["plain", "psm", "spm"])
BROKEN = "a rearranged text must hold each mark exactly once, in the order of its form"
ARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one array of bytes, and where each starts and the last ends. Null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def moved(size: int, starts: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Where each of ``size`` bytes goes when the pieces at ``starts``, in rising order, move by ``shifts``."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts.ravel(), np.diff(shifts.ravel(), prepend=0).astype(np.int32))
    places = np.cumsum(change[:-1], dtype=np.int32)
    places += np.arange(size, dtype=np.int32)
    return places


def marks(data: np.ndarray, letter: int) -> np.ndarray:
    """Where the mark with this letter stands."""
    inner = np.flatnonzero(data[1:-1] == letter)
    return inner[(data[inner] == ord("<")) & (data[inner + 2] == ord(">"))]


def draws(doc_ids: list[int | None], seed: int) -> np.ndarray:
    """Four random whole numbers for each document, which depend on ``seed`` and its id alone."""
    found = b"".join(sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids)
    return np.frombuffer(found, ">u4").reshape(-1, 4).astype(np.int64)


def arranged(part: pa.RecordBatch, seed: int, percent: int, spm_percent: int) -> pa.RecordBatch:
    data, bounds = joined(part.column("text"))
    first, last = bounds[:-1], bounds[1:]
    line_ends = np.unique(np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1, bounds]))
    before = np.searchsorted(line_ends, first)
    n = np.searchsorted(line_ends, last) - before
    random = draws(part.column("doc_id").to_pylist(), seed)
    cuts = np.sort(random[:, :2] % (n[:, None] + 1), axis=1)
    a, b = (line_ends[before + cuts[:, i]] for i in (0, 1))

    found = np.concatenate([marks(data, letter) for letter in (PREFIX, SUFFIX, MIDDLE)])
    owner = np.searchsorted(last, found, side="right")
    plain = (first == last) | (random[:, 2] % 100 >= percent)
    plain[owner[found + MARK <= last[owner]]] = True
    spm = ~plain & (random[:, 3] % 100 < spm_percent)
    a, b = np.where(plain, last, a), np.where(plain, last, b)

    sizes = last - first + 3 * MARK * ~plain
    ends = np.cumsum(sizes)
    start = ends - sizes + np.where(plain, 0, MARK)  # of the piece behind the first mark
    prefix_at = start + np.where(spm, last - b + MARK, 0)
    suffix_at = start + np.where(spm | plain, 0, a - first + MARK)
    middle_at = ends - (b - a)
    output = np.empty(int(sizes.sum()), np.uint8)
    pieces, places = np.stack([first, a, b], 1), np.stack([prefix_at, middle_at, suffix_at], 1)
    output[moved(len(data), pieces, places - pieces)] = data
    for letter, at in ((PREFIX, prefix_at), (SUFFIX, suffix_at), (MIDDLE, middle_at)):
        for back, sign in enumerate((ord(">"), letter, ord("<")), 1):
            output[at[~plain] - back] = sign

    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    length = lambda x, y: pa.array(chars[y] - chars[x], mask=plain)
    form = pa.array(FORMS[np.where(plain, 0, 1 + spm)])
    columns = [part.column("doc_id"), pa.array(n), form, length(first, a), length(a, b), strings(output, np.concatenate([[0], ends]))]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, percent: int = 100, spm_percent: int = 50, seed: int = 0) -> DataFrame:
    """Cut every whole text between lines into prefix, middle and suffix, and move the middle to the end.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``, one row for each input
    row; ``n`` is the number of lines. Of all texts, ``percent`` in a hundred are rearranged,
    and of these ``spm_percent`` have the form ``spm`` (suffix first), the others ``psm``. A
    text that is empty or null, or that holds one of the marks, stays ``plain``: the output is
    the text, and the lengths are null. The cuts depend on ``seed`` and the id, so rows that
    repeat an id are cut after the same draws. A null id draws like an empty one. Other
    columns are not read.
    """

    def run(batches):
        for part in text_slices(batches):
            yield arranged(part, seed, percent, spm_percent)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ARRANGED)


def put_back(part: pa.RecordBatch) -> pa.Array:
    data, bounds = joined(part.column("output"))
    first, last = bounds[:-1], bounds[1:]
    form = np.array(part.column("form").to_pylist(), object)
    cut, spm = (form == "psm") | (form == "spm"), form[(form == "psm") | (form == "spm")] == "spm"

    def behind(letter):
        at = marks(data, letter)
        owner = np.searchsorted(last, at, side="right")
        return at[cut[owner] & (at + MARK <= last[owner])] + MARK

    prefix, suffix, middle = (behind(letter) for letter in (PREFIX, SUFFIX, MIDDLE))
    if not len(prefix) == len(suffix) == len(middle) == cut.sum():
        raise ValueError(BROKEN)
    # Pieces in the order of the text: where each starts in the output, and its size.
    starts, sizes = np.stack([first, last, last], 1), np.stack([last - first, 0 * first, 0 * first], 1)
    starts[cut] = np.stack([prefix, middle, suffix], 1)
    prefix_end, suffix_end = np.where(spm, middle, suffix) - MARK, np.where(spm, prefix, middle) - MARK
    sizes[cut] = np.stack([prefix_end - prefix, last[cut] - middle, suffix_end - suffix], 1)
    if (sizes < 0).any():
        raise ValueError(BROKEN)
    ends = np.cumsum(sizes).reshape(sizes.shape)
    return strings(data[moved(int(sizes.sum()), ends - sizes, starts - ends + sizes)], np.concatenate([[0], ends[:, -1]]))


def restore(rows: DataFrame) -> DataFrame:
    """Add the original texts, as ``restored``, to rows that have the columns ``output`` and ``form``.

    A null output gives an empty text. All columns are kept, but one named ``restored`` is
    replaced. A rearranged text without its three marks ends the job with an error.
    """
    rows = rows.drop("restored")

    def run(batches):
        for part in text_slices(batches, "output"):
            yield pa.RecordBatch.from_arrays([*part.columns, put_back(part)], [*part.schema.names, "restored"])

    return rows.mapInArrow(run, rows.withColumn("restored", F.lit("")).schema)


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents rearranged for infilling, with checksums of the outputs and of the texts restored from them."""
    made = restore(fill_in_middle(read_table(spark, tables_dir, "documents"), seed=7))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
