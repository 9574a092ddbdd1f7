"""Ordered scans: running aggregates over rows in a fixed order.

Running sums, positions, watermarks (prefix maxima), "latest value so far"
lookups and next-row lookups are all scans over rows in a fixed order,
optionally restarted per key.  A plain window
``Window.partitionBy(keys).orderBy(order)`` puts all rows of a key (or of the
whole table when there is no key) into one task, which does not survive a
hot key holding a third of the data.

The scan here splits the order into value ranges ("buckets") first:

1. one aggregate pass counts the rows and estimates equi-depth quantiles of
   the leading order column (a bounded list of numbers, like the sample a
   range sort takes);
2. rows get a bucket from those boundaries, a pure function of the value, so
   every recomputation after a lost executor assigns the same bucket;
3. each (key, bucket) group is scanned with an ordinary window; its size is
   bounded by the bucket size whatever the key distribution;
4. one summary row per (key, bucket) is scanned across buckets (at most one
   row per bucket per key) to get the value carried into each bucket;
5. a join on (key, bucket) combines the two.

When the whole input fits in one bucket the plain window is used directly.
All work stays in JVM window and aggregate expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_scan_bucket"
ORDER_VALUE = "_scan_order_value"

# Upper bound of rows in one (key, bucket) group; a sort of this many rows
# fits comfortably in one task's memory before spilling.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Bytes that a row takes at least, even compressed.
ROW_BYTES = 8
# Quantiles collected in the one pass that also counts the rows.  The sketch's
# cost grows with the number of probes: 1024 keeps the pass close to a plain
# count.  An input that needs more buckets than that gets a second pass.
QUANTILE_PROBES = 1024


@dataclass(frozen=True)
class Scan:
    """One output column of an ordered scan.

    kind: ``sum`` (nulls add 0), ``max``, ``last`` (last non-null value) or
    ``next`` (the value of the following row).  ``inclusive`` says whether
    the current row takes part (ignored for ``next``).
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True


def running_sum(name: str, expr: Column | str, inclusive: bool = True) -> Scan:
    return Scan(name, "sum", _col(expr), inclusive)


def running_count(name: str, inclusive: bool = True) -> Scan:
    return Scan(name, "sum", F.lit(1).cast("long"), inclusive)


def running_max(name: str, expr: Column | str, inclusive: bool = True) -> Scan:
    return Scan(name, "max", _col(expr), inclusive)


def last_value(name: str, expr: Column | str, inclusive: bool = True) -> Scan:
    return Scan(name, "last", _col(expr), inclusive)


def next_value(name: str, expr: Column | str) -> Scan:
    return Scan(name, "next", _col(expr), False)


def _col(expr: Column | str) -> Column:
    return F.col(expr) if isinstance(expr, str) else expr


def _order_number(df: DataFrame, column: str) -> Column:
    """The leading order column as a number that preserves its order."""
    dtype = df.schema[column].dataType.typeName()
    if dtype in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(F.col(column).cast("timestamp")).cast("double")
    if dtype == "date":
        return F.unix_date(F.col(column)).cast("double")
    if dtype in ("string", "binary"):
        # The first six bytes as a number: non-decreasing in byte order, so
        # rows that compare equal (or share a prefix) share a bucket.
        head = F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 6)), 12, "0")
        return F.conv(head, 16, 10).cast("double")
    return F.col(column).cast("double")


def bucket_splits(df: DataFrame, order_column: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                  keys: Sequence[str] = ()) -> list[float] | None:
    """Bucket boundaries for ``order_column``; None when one bucket suffices.

    One aggregate pass yields both the row count and ``QUANTILE_PROBES``
    approximate quantiles of the order value, so the (often shuffled) input
    is computed once here, not once for the count and again for the
    quantiles.  The count then decides how many buckets are needed, and
    every k-th quantile becomes a boundary; where it asks for more buckets
    than there are quantiles, a second pass takes one for each bucket.  Only
    that list of numbers reaches the driver.  An input that the optimizer knows
    to be small needs no pass at all.

    A scan that restarts for each of ``keys`` needs buckets only for a key with
    more rows than a bucket holds, however many rows there are in all.
    """
    if df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= ROW_BYTES * rows_per_bucket:
        return None
    if keys and (df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0) <= rows_per_bucket:
        return None
    value = _order_number(df, order_column)
    values = df.select(value.alias(ORDER_VALUE))

    def quantiles_of(parts: int) -> Column:
        # As text: a column for each of so many shares would take seconds to build.
        shares = ", ".join(f"{i / parts!r}D" for i in range(1, parts))
        return F.expr(f"percentile_approx({ORDER_VALUE}, array({shares}), {4 * parts})").alias("q")

    stats = values.agg(F.count(F.lit(1)).alias("n"), quantiles_of(QUANTILE_PROBES)).first()
    n, quantiles = stats["n"], stats["q"]
    if n <= rows_per_bucket or not quantiles:
        return None
    buckets, parts = math.ceil(n / rows_per_bucket), QUANTILE_PROBES
    if buckets > parts:
        quantiles, parts = values.agg(quantiles_of(buckets)).first()["q"], buckets
    step = parts / buckets
    picked = sorted({float(quantiles[round(i * step) - 1]) for i in range(1, buckets)})
    return picked or None


def with_buckets(df: DataFrame, order_column: str, splits: list[float] | None) -> DataFrame:
    """Attach the bucket of each row's leading order value."""
    if not splits:
        return df.withColumn(BUCKET, F.lit(0.0))
    staged = df.withColumn(ORDER_VALUE, _order_number(df, order_column))
    bucketizer = Bucketizer(splits=[-math.inf, *splits, math.inf],
                            inputCol=ORDER_VALUE, outputCol=BUCKET)
    return bucketizer.transform(staged).drop(ORDER_VALUE)


def _frame(window, inclusive: bool):
    end = Window.currentRow if inclusive else -1
    return window.rowsBetween(Window.unboundedPreceding, end)


def _within(spec: Scan, w: Window) -> Column:
    frame = _frame(w, spec.inclusive)
    if spec.kind == "sum":
        return F.sum(F.coalesce(spec.expr, F.lit(0))).over(frame)
    if spec.kind == "max":
        return F.max(spec.expr).over(frame)
    if spec.kind == "last":
        return F.last(spec.expr, ignorenulls=True).over(frame)
    if spec.kind == "next":
        return F.lead(F.struct(spec.expr.alias("v"))).over(w)
    raise ValueError(f"unknown scan kind {spec.kind}")


def _summary(spec: Scan, order: Column, descending: bool) -> Column:
    latest, earliest = (F.min_by, F.max_by) if descending else (F.max_by, F.min_by)
    if spec.kind == "sum":
        return F.sum(F.coalesce(spec.expr, F.lit(0)))
    if spec.kind == "max":
        return F.max(spec.expr)
    if spec.kind == "last":
        return latest(spec.expr, F.when(spec.expr.isNotNull(), order))
    if spec.kind == "next":
        return earliest(F.struct(spec.expr.alias("v")), order)
    raise ValueError(f"unknown scan kind {spec.kind}")


def _carry(spec: Scan, summary: str, wb: Window) -> Column:
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    if spec.kind == "sum":
        return F.coalesce(F.sum(summary).over(before), F.lit(0))
    if spec.kind == "max":
        return F.max(summary).over(before)
    if spec.kind == "last":
        return F.last(summary, ignorenulls=True).over(before)
    if spec.kind == "next":
        return F.lead(summary).over(wb)
    raise ValueError(f"unknown scan kind {spec.kind}")


def _combine(spec: Scan, within: Column, carried: Column) -> Column:
    if spec.kind == "sum":
        return F.coalesce(within, F.lit(0)) + carried
    if spec.kind == "max":
        return F.greatest(carried, within)
    if spec.kind == "last":
        return F.coalesce(within, carried)
    if spec.kind == "next":
        return F.coalesce(within, carried).getField("v")
    raise ValueError(f"unknown scan kind {spec.kind}")


def _final_plain(spec: Scan, within: Column) -> Column:
    if spec.kind == "sum":
        return F.coalesce(within, F.lit(0))
    if spec.kind == "next":
        return within.getField("v")
    return within


def ordered_scan(df: DataFrame, scans: Sequence[Scan], order_by: Sequence[str],
                 partition_by: Sequence[str] = (),
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 splits: Sequence[float] | None = None, descending: bool = False) -> DataFrame:
    """Add the ``scans`` columns to ``df``, scanning rows in ``order_by`` order.

    ``order_by`` must give a total order within each partition (add a unique
    tie-breaker); the first column decides buckets, so rows that tie on it
    always share a bucket.  ``partition_by`` restarts the scan per key; null
    keys form their own group.  Scans that follow each other in one order can
    share the ``splits`` of ``bucket_splits`` (none: an empty list), so that the
    rows are counted only once.  With ``descending``, rows are scanned from the
    last to the first.
    """
    def directed(column: str) -> Column:
        return F.desc(column) if descending else F.asc(column)

    order_cols = [directed(c) for c in order_by]
    keys = list(partition_by)
    if splits is None:
        splits = bucket_splits(df, order_by[0], rows_per_bucket)
    if not splits:
        w = Window.partitionBy(*keys).orderBy(*order_cols) if keys else Window.orderBy(*order_cols)
        return df.select("*", *[_final_plain(s, _within(s, w)).alias(s.name) for s in scans])

    staged = with_buckets(df, order_by[0], splits)
    w_in = Window.partitionBy(*keys, BUCKET).orderBy(*order_cols)
    order_struct = F.struct(*order_by)
    within_names = [f"_w_{s.name}" for s in scans]
    scanned = staged.select("*", *[_within(s, w_in).alias(n) for s, n in zip(scans, within_names)])

    summary_names = [f"_s_{s.name}" for s in scans]
    summaries = staged.groupBy(*keys, BUCKET).agg(
        *[_summary(s, order_struct, descending).alias(n) for s, n in zip(scans, summary_names)])
    wb = Window.partitionBy(*keys).orderBy(directed(BUCKET)) if keys else Window.orderBy(directed(BUCKET))
    carried_names = [f"_c_{s.name}" for s in scans]
    carried = summaries.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col(BUCKET).alias("_k_bucket"),
        *[_carry(s, sn, wb).alias(cn) for s, sn, cn in zip(scans, summary_names, carried_names)])

    cond = [scanned[k].eqNullSafe(carried[f"_k_{k}"]) for k in keys]
    cond.append(scanned[BUCKET] == carried["_k_bucket"])
    joined = scanned.join(carried, on=cond, how="inner")
    finals = [_combine(s, F.col(wn), F.col(cn)).alias(s.name)
              for s, wn, cn in zip(scans, within_names, carried_names)]
    return joined.select(*[scanned[c] for c in df.columns], *finals)
