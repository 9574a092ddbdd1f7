"""Order-dependent operators: running totals, positions, count batches,
marker segments, message pairing, inactivity alerts and row indexes.

Each operator is stated over an explicit total order (an arrival sequence or
an event time plus a unique tie-breaker) rather than over the order rows
happen to reach a task.  The order-dependent part is an ``ordered_scan``,
which stays balanced when one key holds a large share of the rows; the rest
is grouping on keys the scan produces.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators import scan as S


def running_sum(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                name: str = "running", rows_per_bucket: int = S.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For every row, the sum of ``value`` over its key's rows so far
    (inclusive; nulls add 0; 64-bit)."""
    return S.ordered_scan(df, [S.running_sum(name, F.col(value).cast("long"))], order, keys,
                          rows_per_bucket)


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  name: str = "position", rows_per_bucket: int = S.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order``."""
    return S.ordered_scan(df, [S.running_count(name)], order, keys, rows_per_bucket)


def zip_with_index(df: DataFrame, order: Sequence[str], name: str = "idx",
                   rows_per_bucket: int = S.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Consecutive ids 0 .. n-1 in a total ``order``, without a single-task sort:
    bucket counts give each bucket its offset."""
    scanned = S.ordered_scan(df, [S.running_count("_pos")], order, (), rows_per_bucket)
    return scanned.withColumn(name, F.col("_pos") - 1).drop("_pos")


def zip_with_unique_id(df: DataFrame, name: str = "uid") -> DataFrame:
    """Unique non-negative 64-bit ids with gaps, computed inside each task
    (partition index in the upper bits, row number in the lower bits)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def count_batch_average(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                        n: int = 3, rows_per_bucket: int = S.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per key, every ``n`` rows emit the integer mean of their values
    (truncated toward zero) and start over; an incomplete tail emits nothing."""
    pos = with_position(df.where(F.col(value).isNotNull()), keys, order, "_pos", rows_per_bucket)
    batches = pos.withColumn("batch", (((F.col("_pos") - 1) / n).cast("long") + 1).cast("int"))
    grouped = batches.groupBy(*keys, "batch").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.col(value).cast("long")).alias("_sum"))
    # ``div`` truncates toward zero, as integer division in the event code does.
    return (grouped.where(F.col("_rows") == n)
                   .select(*keys, "batch", F.expr(f"_sum div {n}").alias("avg_cents")))


def segment_of_rows(df: DataFrame, keys: Sequence[str], is_marker: Column, order: Sequence[str],
                    rows_per_bucket: int = S.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Attach ``_segment`` (markers from the row on, itself included, per key) and
    ``_is_marker``.  The marker closing segment ``s`` has ``_segment = s``; rows
    after a key's last marker have 0."""
    flagged = df.withColumn("_is_marker", F.coalesce(is_marker.cast("boolean"), F.lit(False)))
    splits = S.bucket_splits(flagged, order[0], rows_per_bucket, keys) or []
    return S.ordered_scan(flagged, [S.running_sum("_segment", F.col("_is_marker").cast("long"))],
                          order, keys, splits=splits, descending=True)


def segment_sizes(segmented: DataFrame, keys: Sequence[str], order: Sequence[str],
                  marker_id: str, *also: Column) -> DataFrame:
    """Per closed segment: the closing marker's id and the number of
    non-marker rows in it (0 allowed).  Open segments have no marker and are
    left out before anything is gathered.  Further aggregates (``also``) are
    computed in the same pass."""
    order_struct = F.struct(*[F.col(c) for c in order])
    sizes = segmented.where(F.col("_segment") > 0).groupBy(*keys, "_segment").agg(
        F.max_by(F.col(marker_id), F.when(F.col("_is_marker"), order_struct)).alias(marker_id),
        F.sum(F.when(F.col("_is_marker"), 0).otherwise(1)).cast("int").alias("segment_size"), *also)
    return sizes.where(F.col(marker_id).isNotNull())


def marker_segments(df: DataFrame, keys: Sequence[str], is_marker: Column, text: str,
                    order: Sequence[str], marker_id: str,
                    rows_per_bucket: int = S.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """At each marker row, the rows buffered since the previous marker.

    A row's segment is the number of markers from it on (per key), so rows
    after a key's last marker are known without a second look and never
    gathered.  One aggregate gives each segment's size and its text (each text
    followed by one space, in order).  Rows with a null key give nothing.
    """
    for key in keys:
        df = df.where(F.col(key).isNotNull())
    segmented = segment_of_rows(df, keys, is_marker, order, rows_per_bucket)
    item = F.struct(F.struct(*[F.col(c) for c in order]).alias("o"), F.col(text).alias("t"))
    closed = segment_sizes(segmented, keys, order, marker_id,
                           F.collect_list(F.when(~F.col("_is_marker"), item)).alias("_items")).where(F.col("segment_size") > 0)
    path = F.concat_ws("", F.transform(F.array_sort("_items"), lambda it: F.concat(it["t"], F.lit(" "))))
    return closed.select(*keys, marker_id, "segment_size", path.alias("path"))


def pair_messages(df: DataFrame, keys: Sequence[str], text: str, order: Sequence[str],
                  rows_per_bucket: int = S.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per key, odd-numbered rows pass their text; even-numbered rows emit
    ``<previous text>_<own text>`` (the stored text is then cleared)."""
    scanned = S.ordered_scan(
        df, [S.running_count("_pos"), S.last_value("_prev", F.col(text), inclusive=False)],
        order, keys, rows_per_bucket)
    out = F.when(F.col("_pos") % 2 == 0, F.concat(F.col("_prev"), F.lit("_"), F.col(text))) \
           .otherwise(F.col(text))
    return scanned.withColumn("out", out).drop("_pos", "_prev")


def inactivity_alerts(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str],
                      gap_seconds: int, rows_per_bucket: int = S.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """After a row, alert when the key's next row is more than ``gap_seconds``
    later (or there is none), with the key's cumulative row count so far."""
    scanned = S.ordered_scan(
        df, [S.running_count("event_count"), S.next_value("_next_ts", F.col(ts))],
        order, keys, rows_per_bucket)
    alert_at = F.col(ts) + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    due = F.col("_next_ts").isNull() | (F.col("_next_ts") > alert_at)
    return scanned.where(due).select(*keys, alert_at.alias("alert_time"), "event_count")
