"""Runs of words that repeat themselves: "no no no no", or a chorus again and again.

A square is a stretch of words that follows itself at once.  Squares are caught
by blocks of 1, 2, 4, ... words: as soon as such a block is complete, a catcher
for it looks at each word that is appended and compares the last words with the
block.  Where they agree at a distance of about two to four blocks, the
comparison goes on to both sides, and overlapping squares of one distance merge
into a run.  Any square of distance p holds a whole block of a quarter of p to
half of p words, so none is missed.  The catchers of all blocks of one size
advance together, in arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.text_stats import with_text_columns
from rivulet.llm.words import NOT_SPACE, Runs, Texts, mixed

#: What counts as a run by default: so many words, and so many periods, at least.
LEAST_WORDS = 6
LEAST_PERIODS = 4
RUNS = "array<struct<start: long, length: long, period: long>>"


def _doubled(codes: np.ndarray, size: int) -> np.ndarray:
    """Codes of 2 * ``size`` words from those of ``size``, by first word."""
    out = codes * np.uint64(0x9E3779B97F4A7C15)
    out[:-size] += codes[size:]
    return mixed(out)


def _caught(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(block, distance) wherever a block of ``size`` words comes again at a
    distance of 2 * size - 1 to 4 * size - 2; in the order of distance and block."""
    count = -(-len(codes) // size)
    padded = np.concatenate([codes, np.zeros(5 * size, np.uint64)])
    later = np.lib.stride_tricks.as_strided(padded[2 * size - 1:], (count, 2 * size), (8 * size, 8), writeable=False)
    distance, block = np.nonzero((later == padded[:count * size:size, None]).T)
    return block * size, distance + 2 * size - 1


def find_runs(codes: np.ndarray, bounds: np.ndarray, least_periods: int = 2) -> np.ndarray:
    """All runs in texts given as word codes; text i has the words ``bounds[i]``
    to ``bounds[i + 1]``.

    A run has the least period with which it repeats and goes on as far as that
    period holds.  Returns rows (text, start, length, period), in this order.
    """
    number, found, size, levels = np.arange(len(bounds) - 1), [np.zeros((0, 4), np.int64)], 1, [codes]
    while True:
        counts = np.diff(bounds)
        long = counts >= least_periods * (2 * size - 1)
        if not long.any():
            break
        if counts[long].sum() <= len(codes) // 2:
            kept = np.repeat(long, counts)
            levels, number = [level[kept] for level in levels], number[long]
            bounds = np.concatenate([[0], np.cumsum(counts[long])])
        codes = levels[-1]
        first, distance = _caught(codes, size)
        text = np.searchsorted(bounds, first, "right") - 1
        inside = first + distance + size <= bounds[text + 1]
        first, distance, text = first[inside], distance[inside], text[inside]
        # Blocks one after the other with the same distance belong together.
        fresh = np.ones(len(first) + 1, bool)
        fresh[1:-1] = (np.diff(first) != size) | (np.diff(distance) != 0) | (np.diff(text) != 0)
        end = first[fresh[1:]] + size
        first, distance, text = first[fresh[:-1]], distance[fresh[:-1]], text[fresh[:-1]]
        able = end - first + 2 * (size - 1) >= (least_periods - 1) * distance
        first, end, distance, text = first[able], end[able], distance[able], text[able]
        # The next block does not agree, so less than a block is left on each side.
        for k in range(len(levels) - 2, -1, -1):
            step, level = 1 << k, levels[k]
            right = end + distance + step <= bounds[text + 1]
            right[right] = level[end[right]] == level[(end + distance)[right]]
            end += right * step
            left = first - step >= bounds[text]
            left[left] = level[first[left] - step] == level[(first + distance)[left] - step]
            first -= left * step
        length = end - first + distance
        whole = length >= least_periods * distance
        found.append(np.column_stack([number[text], first - bounds[text], length, distance])[whole])
        levels.append(_doubled(codes, size))
        size *= 2
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    # A run comes again at multiples of its period.
    least = np.ones(len(rows), bool)
    least[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    rows = rows[least]
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _joined(texts: Texts, words: Runs, keep: np.ndarray) -> pa.Array:
    """The words to ``keep`` of each text, joined by single spaces."""
    data, inside = texts.data.copy(), NOT_SPACE[texts.data]
    taken = np.zeros(len(data), bool)
    taken[inside] = np.repeat(keep, words.ends - words.starts)
    kept, owners = np.flatnonzero(keep), words.owners()[keep]
    gaps = words.ends[kept[:-1][owners[1:] == owners[:-1]]]
    taken[gaps], data[gaps] = True, 0x20
    bounds = np.concatenate([[0], np.cumsum(texts.sums(taken))])
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(data[taken])).cast(pa.string())


def with_runs(documents: DataFrame, least_periods: int = LEAST_PERIODS, least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents`` with two more columns, from the words of each whole ``text``.

    ``runs`` lists its runs of ``least_periods`` periods and ``least_words``
    words or more, by start and period.  ``collapsed`` is the text with the first
    period of each run only, its words joined by one space.  Words are told apart
    by white space of ASCII.  A null or empty text has no runs and is empty once
    collapsed.  Columns of these two names are replaced; rows may repeat.
    """
    def made(texts: Texts) -> list[pa.Array]:
        words = texts.runs(NOT_SPACE)
        found = find_runs(words.codes(folded=False), words.bounds, least_periods)
        found = found[found[:, 2] >= least_words]
        text, start, length, period = found.T
        # Each run drops what comes after its first period.
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, words.bounds[text] + start + period, 1)
        np.add.at(change, words.bounds[text] + start + length, -1)
        each = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], ["start", "length", "period"])
        ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), each), _joined(texts, words, np.cumsum(change[:-1]) == 0)]

    return with_text_columns(documents, made, f"runs {RUNS}, collapsed string")


def run_summary(documents: DataFrame) -> DataFrame:
    """One row for each document (doc_id, text): the number of its runs, the run
    with most periods (null if there is none; exponent_milli is a thousand times
    that number), and SHA-256 digests of all runs and of the collapsed text."""
    line = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("periods"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length"))))
    return with_runs(documents.select("doc_id", "text")).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), "most.length",
        (-F.col("most.period")).alias("period"),
        F.expr("(1000 * most.length) div -most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(line, lambda x: F.concat(x, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
