"""Joins and lookups: fills for unmatched sides, size-checked broadcasts,
semi-joins against key sets, and as-of (version in force) joins.

Equi-joins are left to Catalyst and adaptive execution: a side whose measured
size is small becomes a broadcast at run time, and skewed partitions of a
shuffled join are split.  An explicit broadcast is only requested after the
side's row count and byte size have been checked against bounds.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators import scan as S

# Largest side that is copied to every task on request: at most this many
# rows, and at most this many bytes of column values rendered as text.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
# Versions of a dimension that are few enough to be copied with their time ranges.
RANGE_JOIN_ROWS = 200_000


def broadcast_if_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT,
                       byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``row_limit`` rows
    and its values take at most ``byte_limit`` bytes.

    The row count is one cheap aggregate; only a side that passes it is
    measured (the summed text length of its values, a second aggregate over
    at most ``row_limit`` rows).  A side over either bound is left to a
    shuffled join (and to adaptive execution's own runtime size check).
    """
    if df.count() > row_limit:
        return df
    widths = [F.coalesce(F.length(F.col(f"`{c}`").cast("string")), F.lit(0)) + 1 for c in df.columns]
    size = df.select(sum(widths, F.lit(0)).alias("_w")).agg(F.sum("_w")).first()[0] or 0
    return F.broadcast(df) if size <= byte_limit else df


def join_with_fill(left: DataFrame, right: DataFrame, on: Sequence[str], how: str,
                   fills: dict[str, Column]) -> DataFrame:
    """Outer join where ``fills`` replace columns of the missing side.

    A fill applies only when the other side has no matching row (detected
    through a marker column), never to a null stored in a matched row.
    """
    lmark = left.withColumn("_left_present", F.lit(True))
    rmark = right.withColumn("_right_present", F.lit(True))
    joined = lmark.join(rmark, on=list(on), how=how)
    out = joined
    for name, fill in fills.items():
        present = "_right_present" if name in right.columns and name not in on else "_left_present"
        out = out.withColumn(name, F.when(F.col(present).isNull(), fill).otherwise(F.col(name)))
    return out.drop("_left_present", "_right_present")


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str] | Column) -> DataFrame:
    """Rows of ``df`` with at least one matching key; each row at most once."""
    return df.join(keys, on=on, how="left_semi")


def keys_from_text(lines: DataFrame, name: str, line_col: str = "value",
                   cast: str = "long") -> DataFrame:
    """Keys from ragged comma-separated text lines, one row per key."""
    ids = lines.select(F.explode(F.split(F.col(line_col), ",")).alias("_raw"))
    ids = ids.select(F.trim("_raw").alias("_raw")).where(F.col("_raw") != "")
    return ids.select(F.col("_raw").cast(cast).alias(name)).distinct()


#: A task compares each event with all versions of its key.
VERSIONS_PER_KEY = 64


def _few_versions(versions: DataFrame, key: str) -> bool:
    """Whether versions may be copied to every task and compared one by one."""
    total, most = versions.groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
    return (total or 0) <= RANGE_JOIN_ROWS and (most or 0) <= VERSIONS_PER_KEY


def _range_join(events: DataFrame, versions: DataFrame, key: str, event_ts: str, version_ts: str,
                version_tiebreak: Sequence[str], value: Column, value_name: str) -> DataFrame:
    """The version in force at each event, by the time ranges of the versions."""
    from rivulet.operators.dimensions import validity_ranges

    narrow = versions.select(F.col(key).alias("_key"), F.col(version_ts).alias("_at"), value.alias("_value"),
                             *[F.col(c).alias(f"_tb{i}") for i, c in enumerate(version_tiebreak)])
    ranges = validity_ranges(narrow, ["_key"], "_at", [f"_tb{i}" for i in range(len(version_tiebreak))]) \
        .select("_key", "valid_from", "valid_to", F.col("_value").alias(value_name))
    in_force = (F.col(event_ts) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(event_ts) < F.col("valid_to")))
    return events.join(F.broadcast(ranges), F.col(key).eqNullSafe(F.col("_key")) & in_force, "left") \
                 .select(*events.columns, value_name)


def as_of_join(events: DataFrame, versions: DataFrame, key: str | None, event_ts: str, version_ts: str,
               event_order: Sequence[str], version_tiebreak: Sequence[str],
               value: Column, value_name: str,
               rows_per_bucket: int = S.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Attach to each event the ``value`` of the latest version of its key
    with ``version_ts <= event_ts``; null when no version is in force yet.
    With ``key`` None there is one timeline for all events.

    Where there are few versions, they are copied to every task with the time
    range in which each is in force, and the events stay where they are.
    Otherwise versions and events are merged into one timeline per key and the value is
    carried forward with a "last non-null" ordered scan.  At equal times a
    version comes before the event (it is already in force); versions sharing
    a time are ordered by ``version_tiebreak`` so the greatest one wins.  The
    scan is bucketed by time, so a key with a large share of the events is
    still split over many tasks, and no event is ever paired with more than
    the single value it needs.
    """
    if key and _few_versions(versions, key):
        return _range_join(events, versions, key, event_ts, version_ts, version_tiebreak, value, value_name)
    # The value is wrapped in a struct so a version whose value is null still
    # replaces the one before it.
    keys = [key] if key else []
    ver = versions.select(*keys, F.col(version_ts).alias("_t"), F.lit(0).alias("_side"),
                          *[F.col(c).alias(f"_tb{i}") for i, c in enumerate(version_tiebreak)],
                          F.struct(value.alias("v")).alias("_value"))
    ev = events.select("*", F.col(event_ts).alias("_t"), F.lit(1).alias("_side"),
                       *[F.lit(None).cast(ver.schema[f"_tb{i}"].dataType).alias(f"_tb{i}")
                         for i in range(len(version_tiebreak))],
                       F.lit(None).cast(ver.schema["_value"].dataType).alias("_value"))
    ev_cols = [c for c in events.columns if c not in keys]
    for c in ev_cols:
        ver = ver.withColumn(c, F.lit(None).cast(events.schema[c].dataType))
    timeline = ev.unionByName(ver.select(*ev.columns))
    tb = [f"_tb{i}" for i in range(len(version_tiebreak))]
    order = ["_t", "_side", *tb, *event_order]
    carried = S.ordered_scan(timeline, [S.last_value(value_name, F.col("_value"))], order, keys,
                             rows_per_bucket)
    return (carried.where(F.col("_side") == 1)
                   .select(*events.columns, F.col(value_name).getField("v").alias(value_name)))


def lookup_kv(df: DataFrame, key: str, client_factory, value_name: str = "value",
              value_type: str = "string", batch_size: int = 1000) -> DataFrame:
    """Fetch each row's value for ``key`` from an external key-value store.

    ``client_factory()`` is called once per partition inside the task and
    returns a client with ``get_many(keys) -> dict`` (missing keys absent)
    and optionally ``close()``.  Distinct keys of each Arrow batch are fetched
    in chunks of ``batch_size``, so round trips scale with distinct keys per
    batch, not with rows.  A key the store lacks gives null.  When the store
    can be read as a table, a plain join against it is preferable.
    """
    import pandas as pd

    out_schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields),
                            f"`{value_name}` {value_type}"])

    def run(batches):
        client = client_factory()
        try:
            for pdf in batches:
                wanted = pd.unique(pdf[key].dropna())
                found: dict = {}
                for start in range(0, len(wanted), batch_size):
                    found.update(client.get_many(list(wanted[start:start + batch_size])))
                pdf[value_name] = pdf[key].map(lambda k: found.get(k))
                yield pdf
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    return df.mapInPandas(run, out_schema)
