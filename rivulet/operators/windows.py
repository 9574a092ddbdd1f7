"""Event-time and arrival-time windows, window joins and count windows.

Time windows are epoch-aligned and half-open ``[start, end)`` in UTC, which
is what ``F.window`` produces.  Batch and streaming inputs share the same
functions: on a stream, pass ``watermark`` and Spark keeps window state only
until the watermark passes the window end.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_bounds(name: str = "window") -> list[Column]:
    return [F.col(f"{name}.start").alias("window_start"),
            F.col(f"{name}.end").alias("window_end")]


def window_aggregate(df: DataFrame, keys: Sequence[str], ts: str, size: str,
                     aggs: Sequence[Column], slide: str | None = None,
                     watermark: str | None = None) -> DataFrame:
    """Aggregate per key and time window; one row per non-empty window.

    Built-in aggregates merge partial results map-side, so a hot key is
    pre-aggregated per task before the shuffle.
    """
    if watermark is not None and df.isStreaming:
        df = df.withWatermark(ts, watermark)
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    grouped = df.groupBy(*keys, win.alias("window")).agg(*aggs)
    agg_names = [c for c in grouped.columns if c not in (*keys, "window")]
    return grouped.select(*keys, *window_bounds(), *agg_names)


def sliding_counts(df: DataFrame, keys: Sequence[str], ts: str, seconds: int) -> DataFrame:
    """Rows per key in windows of some ``seconds`` that start every second.

    Windows are counted in blocks of ``seconds`` consecutive starts: a row
    belongs to windows of two blocks at most, so it is grouped twice and not
    once for each of its windows.
    """
    second = F.unix_seconds(F.date_trunc("second", ts))
    offset = F.pmod(second, F.lit(seconds))
    # Of its own block, a row is in the windows up to its second; of the block before, in those after it.
    blocks = F.when(offset == seconds - 1, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    spread = df.where(F.col(ts).isNotNull()).select(*keys, (second - offset).alias("_own"), offset.alias("_offset"),
                                                    F.explode(blocks).alias("_back"))
    counts = spread.groupBy(*keys, (F.col("_own") - F.col("_back") * seconds).alias("_block")).agg(*[
        F.count_if((F.col("_back") == 0) == (F.col("_offset") >= i)).alias(f"_{i}") for i in range(seconds)])
    starts = counts.select(*keys, "_block", F.posexplode(F.array(*[f"_{i}" for i in range(seconds)])).alias("_start", "count"))
    start = F.col("_block") + F.col("_start")
    return starts.where("count > 0").select(
        *keys, F.timestamp_seconds(start).alias("window_start"), F.timestamp_seconds(start + seconds).alias("window_end"),
        "count")


def window_rows(df: DataFrame, ts: str, size: str, keep: Sequence[str]) -> DataFrame:
    """Each row with the bounds of its tumbling window, no aggregation."""
    win = F.window(ts, size)
    return df.select(*keep[:1], win.start.alias("window_start"), win.end.alias("window_end"),
                     *keep[1:])


def window_join(left: DataFrame, right: DataFrame, on: Sequence[str], left_ts: str,
                right_ts: str, size: str) -> DataFrame:
    """Inner join of rows sharing the keys and the same tumbling window.

    The window start becomes an equi-join key, so the join shuffles on
    (keys, window) and each task only pairs rows of one window: the output
    is the set of pairs the operator defines, nothing wider.
    """
    lw = left.withColumn("window_start", F.window(left_ts, size).start)
    rw = right.withColumn("window_start", F.window(right_ts, size).start)
    return lw.join(rw, on=[*on, "window_start"], how="inner")


def window_cogroup(df: DataFrame, keys: Sequence[str], ts: str, size: str,
                   side: Column, value: Column, sides: Sequence[str]) -> DataFrame:
    """Per key and window, one aggregate per side, side by side.

    Both inputs share one shuffle: rows are tagged with their side and a
    single grouping computes ``avg`` per side; a window where only one side
    has rows keeps a null (never NaN) for the other.
    """
    aggs = [F.avg(F.when(side == F.lit(s), value)).alias(f"{s}_avg") for s in sides]
    tagged = df.where(side.isin(*sides))
    return window_aggregate(tagged, keys, ts, size, aggs)


def count_blocks(df: DataFrame, keys: Sequence[str], position: str, size: int) -> DataFrame:
    """Attach the 1-based block of ``size`` consecutive positions."""
    return df.withColumn("block", ((F.col(position) - 1) / size).cast("long") + 1)


def count_window(df: DataFrame, keys: Sequence[str], position: str, size: int,
                 aggs: Sequence[Column]) -> DataFrame:
    """Aggregate every full block of ``size`` consecutive rows per key.

    ``position`` numbers each key's rows from 1 in order (see ``ordered_scan``).
    Blocks are grouping keys, so groups are bounded by ``size``; an incomplete
    last block is dropped.
    """
    blocked = count_blocks(df, keys, position, size)
    grouped = blocked.groupBy(*keys, "block").agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return grouped.where(F.col("_rows") == size).drop("_rows")


def sliding_count_window(df: DataFrame, keys: Sequence[str], position: str, size: int,
                         slide: int, sums: Sequence[str]) -> DataFrame:
    """Every ``slide`` rows of a key, aggregate the last up to ``size`` rows.

    Requires ``size`` to be a multiple of ``slide``.  Rows are first summed
    per block of ``slide`` positions; each block then feeds the
    ``size / slide`` windows that cover it, so the fan-out is applied to the
    block table (one row per ``slide`` input rows) instead of the rows.
    A window at position ``k`` exists only when block ``k / slide`` is full.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    span = size // slide
    blocks = (df.withColumn("_block", ((F.col(position) - 1) / slide).cast("long") + 1)
                .groupBy(*keys, "_block")
                .agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.sum(c).alias(c) for c in sums]))
    fanned = blocks.withColumn("_window", F.explode(F.sequence(F.col("_block"),
                                                             F.col("_block") + span - 1)))
    windows = fanned.groupBy(*keys, "_window").agg(
        F.sum("_rows").alias("events"),
        F.max(F.when((F.col("_block") == F.col("_window")) & (F.col("_rows") == slide),
                     F.lit(True))).alias("_full"),
        *[F.sum(c).alias(c) for c in sums])
    return (windows.where(F.col("_full"))
                   .select(*keys, (F.col("_window") * slide).cast("int").alias("position"),
                           F.col("events").cast("int").alias("events"), *sums))
