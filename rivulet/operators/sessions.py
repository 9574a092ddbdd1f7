"""Sessions: stretches of a key's events without a long pause."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators import scan as S

SESSION = "session"
STARTS = "_starts"


def with_sessions(events: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str], gap_seconds: int,
                  rows_per_bucket: int = S.DEFAULT_ROWS_PER_BUCKET, also: Sequence[S.Scan] = ()) -> DataFrame:
    """``events`` with the number (from 1) of the session that each belongs to.

    A session starts at a key's first event and at every event more than
    ``gap_seconds`` after the one before it.  Both steps, the time of the event
    before and the count of starts so far, are ordered scans, so the events of a
    busy key are split over many tasks and a session may go on from one to the
    next.  ``order`` starts with ``ts`` and is total within a key.  Further scans
    (``also``) share the second step; they can use STARTS, true where a session starts.
    """
    splits = S.bucket_splits(events, ts, rows_per_bucket, keys) or []
    timed = S.ordered_scan(events, [S.last_value("_before", F.unix_micros(ts), inclusive=False)],
                           order, keys, splits=splits)
    starts = F.col("_before").isNull() | (F.unix_micros(ts) - F.col("_before") > gap_seconds * 1_000_000)
    numbered = S.ordered_scan(timed.withColumn(STARTS, starts), [S.running_sum(SESSION, F.col(STARTS).cast("long")), *also],
                              order, keys, splits=splits)
    return numbered.drop("_before", STARTS)
