"""Best-fit packing of documents into training sequences without conflicts.

Two documents of one source, or of one cluster of duplicates, never share a
sequence.  Open sequences are kept in the order of the room left in them, each
with a bitmap of its sources and clusters.  From the first one with enough
room the search goes on to the next larger, until one without a conflict is
found: the tightest that is allowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.text_stats import with_text_columns
from rivulet.llm.words import NOT_SPACE

SEQUENCE_WORDS = 2048
#: Documents that are packed against each other.
LOT = 16_384

PLACED = "sequence_id long, doc_id long, first_word long, n_words long, source string, cluster long"


class _Sequences:
    """Open sequences by the room left."""

    def __init__(self, most: int, words: int):
        self.room, self.number = np.zeros(most, np.int64), np.zeros(most, np.int64)
        self.bits, self.open, self.made = np.zeros((most, words), np.uint64), 0, 0

    def place(self, need: int, capacity: int, bits: list[int]) -> int:
        """The number of the sequence that takes ``need`` words with these conflict bits."""
        marks = [(b >> 6, np.uint64(1 << (b & 63))) for b in bits]
        at, step = int(np.searchsorted(self.room[:self.open], need)), 64
        while at < self.open:
            numbers = self.number[at:min(at + step, self.open)]
            free = np.ones(len(numbers), bool)
            for word, mark in marks:
                free &= self.bits[numbers, word] & mark == 0
            k = int(free.argmax())
            if free[k]:
                at += k
                break
            at, step = at + len(numbers), step * 4
        if at < self.open:
            number, room = int(self.number[at]), int(self.room[at]) - need
        else:
            number, room = self.made, capacity - need
            self.made += 1
            self.open += 1
            at = self.open - 1
        to = int(np.searchsorted(self.room[:at], room))
        for values, new in ((self.room, room), (self.number, number)):
            values[to + 1:at + 1] = values[to:at].copy()
            values[to] = new
        for word, mark in marks:
            self.bits[number, word] |= mark
        return number


def best_fit(lengths: np.ndarray, conflicts: list[np.ndarray], capacity: int) -> np.ndarray:
    """A sequence number for each length (``capacity`` at most), longest first.
    Items with an equal value (0 or more) in one of the ``conflicts`` never meet."""
    numbers, width = [], 0
    for values in conflicts:
        kinds, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
        bit = np.full(len(kinds), -1)
        shared = (counts > 1) & (kinds >= 0)
        bit[shared] = width + np.arange(shared.sum())
        width += int(shared.sum())
        numbers.append(bit[inverse])
    sequences, out = _Sequences(len(lengths), width // 64 + 1), np.zeros(len(lengths), np.int64)
    bits = np.column_stack(numbers).tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        out[i] = sequences.place(int(lengths[i]), capacity, [b for b in bits[i] if b >= 0])
    return out


def packed(documents: DataFrame, capacity: int = SEQUENCE_WORDS) -> DataFrame:
    """Where each part of each document (doc_id, text, source, cluster) goes.

    Returns a row per part: PLACED.  Texts longer than ``capacity`` words fill
    whole sequences, and their rest is packed.  A null or empty text takes one
    row of no words, and conflicts like any other.  A null source or
    cluster conflicts with nothing.  Documents are dealt into lots by a hash, so
    a frequent source is spread evenly.
    """
    def lengths(texts):
        return [pa.array(np.diff(texts.runs(NOT_SPACE).bounds).astype(np.int64))]

    rows = with_text_columns(documents.select(
        F.col("doc_id").cast("long"), "text", F.col("source").cast("string"), F.col("cluster").cast("long"),
        F.xxhash64("doc_id", F.length("text")).alias("deal")), lengths, "length long").drop("text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held = TaskContext.get().partitionId() << 36, []

        def lot():
            nonlocal first
            table = pa.Table.from_batches(held)
            length = table["length"].to_numpy()
            full, rest = length // capacity, length % capacity
            empty = (full > 0) & (rest == 0)
            codes = [table[c].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
                     for c in ("source", "cluster")]
            last = np.flatnonzero(~empty)
            number = best_fit(rest[last], [c[last] for c in codes], capacity)
            whole = np.repeat(np.arange(len(length)), full)
            order = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
            used = int(number.max()) + 1 if len(number) else 0
            doc = np.concatenate([last, whole])
            made = pa.RecordBatch.from_arrays(
                [pa.array(first + np.concatenate([number, used + np.arange(len(whole))])),
                 table["doc_id"].combine_chunks().take(pa.array(doc)),
                 pa.array(np.concatenate([full[last], order]) * capacity),
                 pa.array(np.concatenate([rest[last], np.full(len(whole), capacity)])),
                 *(table[c].combine_chunks().take(pa.array(doc)) for c in ("source", "cluster"))],
                ["sequence_id", "doc_id", "first_word", "n_words", "source", "cluster"])
            first += used + len(whole)
            held.clear()
            return made

        for batch in batches:
            while len(batch):
                part = batch.slice(0, LOT - sum(map(len, held)))
                held.append(part)
                batch = batch.slice(len(part))
                if sum(map(len, held)) == LOT:
                    yield lot()
        if held:
            yield lot()

    return rows.repartition("deal").sortWithinPartitions("deal", "doc_id", "length", "source", "cluster") \
        .drop("deal").mapInArrow(pack, PLACED)


def text_cluster() -> F.Column:
    """A number shared by documents of equal text; null for null."""
    return F.when(F.col("text").isNotNull(), F.xxhash64("text"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences that mix sources and hold no two copies."""
    return packed(spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("cluster", text_cluster()))
