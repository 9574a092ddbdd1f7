"""Watermarks, lateness tags, late-row capture and window refirings.

A watermark here is a function of arrival order: before a row arrives it is
the greatest event time of all earlier rows minus a delay, across all keys.
That is a global prefix maximum, computed with the bucketed ``ordered_scan``
so no single task sorts the whole feed.

Lateness is judged by the row's window, not its own time: with ``last`` the
window end minus 1 ms, a row is on time if the watermark before it is below
``last``, accepted late if ``last <= watermark < last + lateness``, and
expired otherwise.  Spark's streaming watermark silently drops expired rows,
so rows are tagged here first and every output is a filter on the tag.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators import scan as S

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
EXPIRED = "expired"


def _seconds(n: float) -> Column:
    return F.expr(f"INTERVAL '{n}' SECOND")


def bounded_watermark(df: DataFrame, ts: str, order: Sequence[str], delay_seconds: float,
                      name: str = "watermark", inclusive: bool = True,
                      rows_per_bucket: int = S.DEFAULT_ROWS_PER_BUCKET,
                      start: Column | None = None) -> DataFrame:
    """Greatest event time seen so far (including the row when ``inclusive``,
    else strictly before it) minus the delay; null before the first row.
    ``start`` is the greatest event time seen before these rows (a stream's
    earlier batches)."""
    scanned = S.ordered_scan(df, [S.running_max("_max_ts", F.col(ts), inclusive)], order, (),
                             rows_per_bucket)
    seen = F.col("_max_ts") if start is None else F.greatest(F.col("_max_ts"), start)
    return scanned.withColumn(name, seen - _seconds(delay_seconds)).drop("_max_ts")


def punctuated_watermark(df: DataFrame, ts: str, order: Sequence[str], delay_seconds: float,
                         name: str = "watermark",
                         rows_per_bucket: int = S.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """A watermark of ``ts - delay`` only on rows whose time reaches or ties
    every earlier row's time; null elsewhere."""
    scanned = S.ordered_scan(df, [S.running_max("_prev_max", F.col(ts), inclusive=False)],
                             order, (), rows_per_bucket)
    emits = F.col("_prev_max").isNull() | (F.col(ts) >= F.col("_prev_max"))
    return (scanned.withColumn(name, F.when(emits, F.col(ts) - _seconds(delay_seconds)))
                   .drop("_prev_max"))


def behind_flags(df: DataFrame, ts: str, order: Sequence[str], name: str = "late",
                 rows_per_bucket: int = S.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For time assumed ascending: flag rows strictly behind the greatest
    earlier time (ties are not late)."""
    scanned = S.ordered_scan(df, [S.running_max("_prev_max", F.col(ts), inclusive=False)],
                             order, (), rows_per_bucket)
    late = F.coalesce(F.col(ts) < F.col("_prev_max"), F.lit(False))
    return scanned.withColumn(name, late).drop("_prev_max")


def lateness_tags(df: DataFrame, ts: str, order: Sequence[str], size: str,
                  delay_seconds: float, lateness_seconds: float,
                  rows_per_bucket: int = S.DEFAULT_ROWS_PER_BUCKET,
                  start: Column | None = None) -> DataFrame:
    """Every row with its window bounds, the watermark it met, and its tag.
    ``start`` is the greatest event time seen before these rows."""
    marked = bounded_watermark(df, ts, order, delay_seconds, "watermark", inclusive=False,
                               rows_per_bucket=rows_per_bucket, start=start)
    win = F.window(ts, size)
    marked = marked.withColumn("window_start", win.start).withColumn("window_end", win.end)
    last = F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")
    wm = F.col("watermark")
    tag = (F.when(wm.isNull() | (wm < last), F.lit(ON_TIME))
            .when(wm < last + _seconds(lateness_seconds), F.lit(LATE_ACCEPTED))
            .otherwise(F.lit(EXPIRED)))
    return marked.withColumn("tag", tag)


def late_rows(tagged: DataFrame) -> DataFrame:
    """The separate output of rows whose window had already expired."""
    return tagged.where(F.col("tag") == EXPIRED)


def window_firings(tagged: DataFrame, keys: Sequence[str], order: Sequence[str],
                   value: str) -> DataFrame:
    """Every firing of every (key, window) under allowed lateness.

    A window with on-time rows fires once when the watermark passes its last
    millisecond (or at end of input) over its on-time rows; each accepted
    late row then fires it again at once over everything accepted so far,
    itself included.  A window whose first rows are late starts firing with
    the first of them.  Each firing reports a running count and sum, which is
    a per-window scan; windows are small, so a plain window function serves.
    """
    from pyspark.sql import Window

    accepted = tagged.where(F.col("tag") != EXPIRED)
    on_time = (accepted.where(F.col("tag") == ON_TIME)
                       .groupBy(*keys, "window_start", "window_end")
                       .agg(F.count(F.lit(1)).alias("_n0"), F.sum(value).alias("_s0")))
    first = on_time.select(*keys, "window_start", "window_end", F.lit(1).alias("firing"),
                           F.col("_n0").alias("row_count"), F.col("_s0").alias("score_sum"))

    late = accepted.where(F.col("tag") == LATE_ACCEPTED)
    w = (Window.partitionBy(*keys, "window_start").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    refired = (late.join(on_time, [*keys, "window_start", "window_end"], "left")
                   .select(*keys, "window_start", "window_end",
                           (F.row_number().over(Window.partitionBy(*keys, "window_start")
                                                .orderBy(*order))
                            + F.when(F.col("_n0").isNotNull(), 1).otherwise(0)).alias("firing"),
                           (F.coalesce(F.col("_n0"), F.lit(0)) + F.count(F.lit(1)).over(w))
                           .alias("row_count"),
                           _null_sum(F.col("_s0"), F.sum(value).over(w)).alias("score_sum")))
    return first.unionByName(refired).withColumn("firing", F.col("firing").cast("int"))


def _null_sum(a: Column, b: Column) -> Column:
    """a + b where a null side counts as absent; null only if both are."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)
