"""Benchmark decontamination with a positional inverted index.

``build_index`` stores, for every segment of a few thousand documents, the
positions of each term.  ``find_items`` looks benchmark items up in it: a
window's terms are taken from the rarest on, and the positions of the next
term, less its offset in the window, are intersected with what is left.  What
survives all terms is an exact phrase.  A proximity match asks only that all
terms of a window lie near the place of its rarest term, in any order.

Segments are independent, so a frequent term or a source with most documents
never meets in one task, and only the benchmark travels to the segments, in
blocks of a bounded number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.words import ALPHANUMERIC, blocks, lists
from rivulet.operators.joins import broadcast_if_small
from rivulet.session import ensure_checkpoint_dir, new_work_dir

WINDOW = 10
SLOP = 5
#: Words of benchmark items that are sent to the segments at once.
QUERY_WORDS = 2_000_000

INDEX = "segment long, doc_ids array<long>, bounds array<int>, terms array<long>, " \
        "heads array<int>, positions array<int>"
MATCHES = "segment long, place int, doc_id long, n_words long, hits array<int>, " \
          "items array<string>, near array<string>"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for batch, texts in blocks(batches):
        words = texts.runs(ALPHANUMERIC)
        codes = words.codes(folded=True)
        order = np.argsort(codes, kind="stable")
        ranked = codes[order]
        heads = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(ranked)])
        columns = [batch.column("doc_id"), words.bounds.astype(np.int32), ranked[heads].view(np.int64),
                   np.append(heads, len(ranked)).astype(np.int32), order.astype(np.int32)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([segment])] + [lists(x, np.array([0, len(x)])) for x in columns],
            ["segment", "doc_ids", "bounds", "terms", "heads", "positions"])
        segment += 1


def build_index(documents: DataFrame, path: str) -> DataFrame:
    """Write the index of all ``documents`` (doc_id, text) to ``path``.

    Words are runs of ASCII letters, digits and longer characters, with A-Z
    taken as a-z.  A null or empty text has no words but stays in the index.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # One row is a whole segment: the writer looks at its buffer after each.
    rows.mapInArrow(_segments, INDEX).write \
        .option("parquet.block.size.row.check.min", 1).option("parquet.block.size.row.check.max", 4) \
        .option("parquet.page.size.row.check.min", 1).parquet(path)
    return documents.sparkSession.read.schema(INDEX).parquet(path)


def _query_blocks(benchmark: DataFrame, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Distinct windows of the items as (codes, lengths, item numbers, item names),
    for a bounded number of words at a time."""
    def item_codes(batches):
        for batch, texts in blocks(batches):
            words = texts.runs(ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item"), lists(words.codes(folded=True).view(np.int64), words.bounds)],
                ["item", "codes"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string"))
    names, rows, sizes, owners, held = [], [], [], [], 0

    def made():
        return np.stack(rows), np.array(sizes), np.array(owners), np.array(names, object)

    for item, codes in items.mapInArrow(item_codes, "item string, codes array<long>").toLocalIterator():
        codes, seen = np.array(codes, np.int64).view(np.uint64), set()
        for i in range(max(1, len(codes) - window + 1) if len(codes) else 0):
            part = codes[i:i + window]
            if part.tobytes() in seen:
                continue
            seen.add(part.tobytes())
            rows.append(np.pad(part, (0, window - len(part))))
            sizes.append(len(part))
            owners.append(len(names))
        held += len(codes)
        names.append(item)
        if held >= QUERY_WORDS and rows:
            yield made()
            names, rows, sizes, owners, held = [], [], [], [], 0
    if rows:
        yield made()


#: Positions of rarest words that are compared together, about.
POSITIONS = 1 << 19


class _Segment:
    """One segment of the index, open for look-ups."""

    def __init__(self, bounds, terms, heads, positions):
        self.bounds, self.terms, self.heads, self.positions = bounds, terms.view(np.uint64), heads, positions
        owners = np.repeat(np.arange(len(terms), dtype=np.int64), np.diff(heads))
        self.keys = (owners << 32) | positions

    def within(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether ``term`` has a position from ``low`` to ``high``."""
        at = np.searchsorted(self.keys, (term << 32) | np.maximum(low, 0))
        found = self.keys[np.minimum(at, len(self.keys) - 1)]
        return (at < len(self.keys)) & (found <= ((term << 32) | high))

    def search(self, codes: np.ndarray, sizes: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """(window, start, exact) of each phrase or proximity match, for a bounded
        number of positions at a time."""
        width = codes.shape[1]
        used = np.arange(width) < sizes[:, None]
        term = np.searchsorted(self.terms, codes).astype(np.int64)
        term = np.minimum(term, len(self.terms) - 1)
        known = np.flatnonzero(((self.terms[term] == codes) | ~used).all(axis=1))
        term, used, sizes = term[known], used[known], sizes[known]
        counts = np.where(used, self.heads[term + 1] - self.heads[term], np.iinfo(np.int32).max)
        by_rarity = np.argsort(counts, axis=1, kind="stable")
        first = by_rarity[:, 0] if len(known) else np.zeros(0, np.int64)
        rows = np.arange(len(known))
        n = counts[rows, first]
        piece = (np.cumsum(n) - n) // POSITIONS
        for some in np.split(rows, np.flatnonzero(np.diff(piece)) + 1):
            yield from self._compared(known, some, term, sizes, by_rarity, n, slop)

    def _compared(self, known, rows, term, sizes, by_rarity, n, slop) -> Iterator[tuple[np.ndarray, ...]]:
        """The matches of some windows, from the positions of their rarest words."""
        if not len(rows):
            return
        n, first = n[rows], by_rarity[rows, 0]
        window = np.repeat(rows, n)
        inner = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n)
        start = self.positions[np.repeat(self.heads[term[rows, first]], n) + inner].astype(np.int64) - np.repeat(first, n)
        owner = np.searchsorted(self.bounds, start + np.repeat(first, n), "right") - 1
        low, high = self.bounds[owner].astype(np.int64), self.bounds[owner + 1].astype(np.int64) - 1
        exact = (start >= low) & (start + sizes[window] - 1 <= high)
        for k in range(1, term.shape[1]):
            offset = by_rarity[window, k]
            live = k < sizes[window]
            asked = term[window, offset]
            near = ~live | self.within(asked, np.maximum(low, start - slop),
                                       np.minimum(high, start + sizes[window] - 1 + slop))
            exact &= ~live | self.within(asked, start + offset, start + offset)
            window, start, exact, low, high = (x[near] for x in (window, start, exact, low, high))
        yield known[window], start, exact


def _matches(query: tuple[np.ndarray, ...] | None, slop: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield one(batch.slice(i, 1))

    def one(row: pa.RecordBatch) -> pa.RecordBatch:
        ids = row.column("doc_ids").flatten()
        bounds, terms, heads, positions = (
            row.column(c).flatten().to_numpy() for c in ("bounds", "terms", "heads", "positions"))
        n = len(ids)
        cover, found, near = np.zeros(bounds[-1] + 1, np.int32), set(), set()
        if query is not None and len(terms):
            codes, sizes, owners, names = query
            segment = _Segment(bounds, terms, heads, positions)
            for k, (window, start, exact) in ((k, match) for k in range(0, len(codes), 20_000)
                                              for match in segment.search(codes[k:k + 20_000], sizes[k:k + 20_000], slop)):
                window = window + k
                np.add.at(cover, start[exact], 1)
                np.add.at(cover, start[exact] + sizes[window[exact]], -1)
                place = np.searchsorted(bounds, np.maximum(start, 0), "right") - 1
                found.update(zip(place[exact].tolist(), owners[window[exact]].tolist()))
                near.update(zip(place.tolist(), owners[window].tolist()))
        hit = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
        hit_bounds = np.searchsorted(hit, bounds)
        hit = hit - np.repeat(bounds[:-1], np.diff(hit_bounds))

        def items(pairs):
            out = [[] for _ in range(n)]
            for place, item in pairs:
                if names[item] is not None:
                    out[place].append(names[item])
            return pa.array(out, pa.list_(pa.string()))

        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(row.column("segment").to_numpy(), n)), pa.array(np.arange(n, dtype=np.int32)), ids,
             pa.array(np.diff(bounds).astype(np.int64)), lists(hit.astype(np.int32), hit_bounds),
             items(found), items(near)],
            ["segment", "place", "doc_id", "n_words", "hits", "items", "near"])
    return run


def find_items(index: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Benchmark items (item_id, text) that occur in the indexed documents.

    A window is ``window`` consecutive words of an item; an item of fewer
    words is one window, one without words none.  Items without an id
    count for ``hits`` but are not named.  Returns a
    row for each indexed document: doc_id, n_words, ``hits`` (numbers of the
    words inside any occurrence), ``items`` (ids with an exact phrase, as
    text) and ``near_items`` (ids with a proximity match, exact ones
    included).
    """
    passes = None
    for query in _query_blocks(benchmark, window):
        found = index.mapInArrow(_matches(query, slop), MATCHES)
        passes = found if passes is None else passes.unionAll(found)
    if passes is None:
        passes = index.mapInArrow(_matches(None, slop), MATCHES)

    def merged(c):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(c))))

    return passes.groupBy("segment", "place", "doc_id", "n_words") \
        .agg(merged("hits").alias("hits"), merged("items").alias("items"), merged("near").alias("near_items")) \
        .drop("segment", "place")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Index ``documents`` and look all ``benchmark`` items up in them."""
    path = new_work_dir(documents.sparkSession, "phrase-index")
    return find_items(build_index(documents, path), benchmark)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how many of its words lie in passages of benchmark items."""
    found = contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those whose text holds a window of a benchmark item.

    The index knows texts by their hash here, so rows without an id and
    repeated ids are judged by their own text.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    found = contamination(texts, benchmark).where(F.size("hits") > 0).select(F.col("doc_id").alias("hash")) \
        .distinct().checkpoint()
    return documents.join(broadcast_if_small(found), F.xxhash64(documents["text"]) == F.col("hash"), "left_anti")
