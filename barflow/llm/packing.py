"""Packs tokenized documents into training sequences of a fixed capacity.

Bounded-space online best-fit: a piece goes to the open sequence it fills
best.  A bitset holds one bit per amount of free space that some open sequence
has, so the best fit is the lowest set bit at or above the piece's length.
The number of open sequences is fixed; when one more is needed, the fullest
is closed first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.tokens import encoder
from barflow.llm.words import freed
from barflow.session import new_work_path

#: With their ids, about 100 MB; the few sequences left open at the end of a task are all that is wasted.
PIECES_PER_TASK = 25_000


class OpenSequences:
    """The open sequences of one task, found by their free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free_bits, self.open, self.made = 0, 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        number = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits ^= 1 << free
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence number and offset for a piece of ``length`` tokens."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self.open == self.limit:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
            free, number = self.capacity, self.made
            self.made += 1
        left = free - length
        if left:
            self.by_free[left].append(number)
            self.free_bits |= 1 << left
            self.open += 1
        return number, self.capacity - free


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 0,
                 with_ids: bool = True) -> DataFrame:
    """Each document's tokens and an end id, cut into pieces of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are cut; their first piece takes
    the remainder, the others are full.  A null text counts as empty (one
    piece holding the end id).  Null and repeated ``doc_id`` values stay as
    they are.  Returns ``doc_id, piece, start, length, ids_crc32`` and, if
    asked for, ``ids`` (little-endian unsigned 32-bit integers).
    """
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 6 if with_ids else 5]
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(ranks_file)
        for whole in freed(batches):
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                rows = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    ids = memoryview((words.encode_marked(text.as_py()) if text.is_valid else b"") + end)
                    total, start, piece = len(ids) // 4, 0, 0
                    while start < total:
                        stop = start + ((total - start) % capacity or capacity)
                        part = ids[4 * start : 4 * stop]
                        rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), bytes(part) if with_ids else None))
                        start, piece = stop, piece + 1
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[i], kinds[i]) for i in range(len(names))], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 2048, open_sequences: int = 100_000,
                pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces, wasting as little of each sequence as it can.

    Pieces are dealt over tasks by a hash of their key, longest first within a
    task, so a retried task packs the same way.  Each task keeps at most
    ``open_sequences`` sequences open.  Equal rows are packed one by one.
    """
    pieces = _stored(pieces, "pieces")
    tasks = 1 + pieces.count() // pieces_per_task
    key = [F.col(c) for c in ("doc_id", "piece", "ids_crc32")]
    dealt = pieces.withColumn("_deal", F.pmod(F.xxhash64(*key), F.lit(1 << 30))).repartition(tasks, "_deal")
    dealt = dealt.drop("_deal").sortWithinPartitions(F.desc("length"), *key)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        bins = OpenSequences(capacity, open_sequences)
        for batch in freed(batches):
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            numbers, offsets = zip(*placed, strict=True) if placed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + n for n in numbers], pa.int64()), pa.array(offsets, pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dealt.schema)
    return dealt.mapInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 2048, with_ids: bool = True) -> DataFrame:
    """Token pieces of all documents with their place in training sequences."""
    return pack_pieces(token_pieces(docs, ranks_file, capacity, with_ids=with_ids), capacity)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps do not repeat it."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
