"""Changelogs: parsing signed INSERT/DELETE rows, net aggregates, retraction
streams, and merging per-batch changes into a target table.

A changelog row adds (+1) or removes (-1) one row.  Sums, counts and means
over a changelog are signed sums; a group exists while its net row count is
positive.  Keeping the row count beside the sum tells an empty group from a
group whose sum happens to be zero.
"""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators import scan as S

INSERT = "INSERT"
DELETE = "DELETE"
# An optional sign followed by decimal digits.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def parse_int_strict(text: Column) -> Column:
    """The integer value of ``text`` if it is an optional sign and digits
    within the 32-bit range, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_changelog(lines: DataFrame, line: str = "line", delimiter: str = "|",
                    kinds: Sequence[str] = (INSERT, DELETE)) -> DataFrame:
    """Split ``KIND|name|score`` lines into signed rows.

    Adds ``_valid``, ``kind``, ``name``, ``score`` and ``sign``.  A line is
    valid when it has at least three fields, the kind is one of ``kinds``
    exactly, and the score is an integer; further fields are ignored.
    """
    fields = F.split(F.col(line), re.escape(delimiter), -1)
    kind = F.get(fields, 0)
    name = F.get(fields, 1)
    score = parse_int_strict(F.get(fields, 2))
    valid = (F.size(fields) >= 3) & kind.isin(*kinds) & score.isNotNull()
    sign = F.when(kind == INSERT, F.lit(1)).otherwise(F.lit(-1))
    return lines.select("*", F.coalesce(valid, F.lit(False)).alias("_valid"),
                        kind.alias("kind"), name.alias("name"),
                        score.alias("score"), sign.alias("sign"))


def signed_totals(parsed: DataFrame, keys: Sequence[str], value: str = "score") -> DataFrame:
    """Net signed sum and net row count per key over valid rows, before
    dropping groups; a partial aggregate, so hot keys combine map-side."""
    valid = parsed.where("_valid")
    return valid.groupBy(*keys).agg(
        F.sum(F.col("sign") * F.col(value).cast("long")).alias("total_score"),
        F.sum(F.col("sign").cast("long")).alias("row_count"))


def live_groups(totals: DataFrame) -> DataFrame:
    """Groups whose net row count is above zero."""
    return totals.where(F.col("row_count") > 0)


def retractions(parsed: DataFrame, key: str, order: Sequence[str], value: str = "score",
                rows_per_bucket: int = S.DEFAULT_ROWS_PER_BUCKET,
                start: DataFrame | None = None) -> DataFrame:
    """Every change to a key's signed sum as a retraction of the old value
    followed by the new one.

    Per key the running (sum, count) after each row comes from a bucketed
    ordered scan; the state before a row is the state after minus the row's
    own effect.  A row that leaves a live group's sum unchanged emits
    nothing; otherwise the old value is retracted if the group was live and
    the new value added if it still is.  ``start`` gives each key's
    (total_score, row_count) before these rows, as carried by a stream from
    earlier batches; keys it lacks start at (0, 0).
    """
    valid = parsed.where("_valid").select(
        *order, key, (F.col("sign") * F.col(value).cast("long")).alias("_delta"),
        F.col("sign").cast("long").alias("_dn"))
    scanned = S.ordered_scan(valid, [S.running_sum("_s1", F.col("_delta")),
                                     S.running_sum("_n1", F.col("_dn"))], order, [key],
                             rows_per_bucket)
    s1, n1 = F.col("_s1"), F.col("_n1")
    if start is not None:
        from rivulet.operators.joins import broadcast_if_small

        base = start.select(key, F.col("total_score").alias("_sb"), F.col("row_count").alias("_nb"))
        scanned = scanned.join(broadcast_if_small(base), key, "left")
        s1 = s1 + F.coalesce(F.col("_sb"), F.lit(0))
        n1 = n1 + F.coalesce(F.col("_nb"), F.lit(0))
    s0 = s1 - F.col("_delta")
    n0 = n1 - F.col("_dn")
    unchanged = (n0 > 0) & (n1 > 0) & (s0 == s1)
    events = F.array(
        F.when(~unchanged & (n0 > 0), F.struct(F.lit(False).alias("is_add"), s0.alias("total"))),
        F.when(~unchanged & (n1 > 0), F.struct(F.lit(True).alias("is_add"), s1.alias("total"))))
    return (scanned.select(*order, key, F.explode(F.filter(events, lambda e: e.isNotNull())).alias("_e"))
                   .select(*order, key, "_e.is_add", "_e.total"))


def replayed(parsed: DataFrame, keys: Sequence[str], order: Sequence[str],
             rows_per_bucket: int = S.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Valid rows with ``orphan``: a delete of a row that is not there when it
    comes, which changes nothing.

    The number of equal rows never falls below zero.  So it is the running sum
    of the signs less the least value (0 at most) that this sum has had, and a
    delete is an orphan where it takes the sum to a new least value.  Both are
    ordered scans, which split a row value that occurs very often.
    """
    summed = S.ordered_scan(parsed.where("_valid"), [S.running_sum("_sum", F.col("sign").cast("long"))], order, keys, rows_per_bucket)
    lowest = S.ordered_scan(summed, [S.running_max("_lowest", -F.col("_sum"), inclusive=False)], order, keys, rows_per_bucket)
    orphan = -F.col("_sum") > F.greatest(F.coalesce("_lowest", F.lit(0).cast("long")), F.lit(0).cast("long"))
    return lowest.withColumn("orphan", orphan).drop("_sum", "_lowest")


def carry_totals(previous: DataFrame | None, parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-key (total_score, row_count) after adding the valid rows of
    ``parsed`` to ``previous`` (keys only in ``previous`` keep their values;
    groups are kept even when their count is not positive, since later rows
    continue from them)."""
    delta = signed_totals(parsed, keys)
    if previous is None:
        return delta
    both = previous.select(*keys, "total_score", "row_count").unionByName(delta)
    return both.groupBy(*keys).agg(F.sum("total_score").alias("total_score"),
                                   F.sum("row_count").alias("row_count"))
