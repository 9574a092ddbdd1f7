"""Jobs over the user activity feed: windows, projections, filters,
running totals, segments, indexes and count windows."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import ordered, relational, windows
from rivulet.operators.scan import DEFAULT_ROWS_PER_BUCKET
from rivulet.plans.common import table, user_events

# Arrival order of the feed, with the event id as tie-breaker.
ARRIVAL = ["arrival_seq", "event_id"]


def hourly_event_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type and UTC hour of event time: event count and amount."""
    ev = user_events(spark, tables_dir)
    return windows.window_aggregate(
        ev, ["event_type"], "event_time", "1 hour",
        [F.count(F.lit(1)).alias("events"), F.sum("amount_cents").alias("amount_cents")])


def dedupe_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole row per event id; replays are exact copies."""
    return user_events(spark, tables_dir)


def project_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick, rename, compute and add a literal, row by row."""
    ev = table(spark, tables_dir, "user_events")
    return relational.project(ev, {
        "event_id": "event_id",
        "user_id": "user_id",
        "kind": "event_type",
        "amount": F.col("amount_cents") / F.lit(100.0),
        "source": F.lit("user_events"),
    })


def filter_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases only, rows as delivered."""
    ev = table(spark, tables_dir, "user_events")
    return (relational.filter_rows(ev, F.col("event_type") == "purchase")
                      .select("event_id", "user_id", "event_time", "amount_cents"))


def filter_by_param(spark: SparkSession, tables_dir: str, limit: int = 1) -> DataFrame:
    """Events whose amount exceeds a job parameter (default 1)."""
    ev = table(spark, tables_dir, "user_events")
    return relational.filter_by_param(ev, "amount_cents", limit).select("event_id", "amount_cents")


def flatten_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product code of each event's list, with its position."""
    ev = user_events(spark, tables_dir)
    return relational.flatten(ev, "sku_list", ["event_id"], "pos", "sku")


def split_select_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag events by amount parity and keep those tagged 'even'."""
    ev = user_events(spark, tables_dir)
    amount = F.col("amount_cents")
    tagged = relational.split_select(ev, {"even": amount % 2 == 0, "odd": amount % 2 != 0}, "even")
    return tagged.select("event_id", "amount_cents", "tags")


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the feed as a view, query it in SQL and continue from the
    result: distinct users and events per channel."""
    table(spark, tables_dir, "user_events").createOrReplaceTempView("user_events")
    per_channel = spark.sql(CHANNEL_USERS_SQL)
    return per_channel.select("channel", F.col("users").cast("long"), F.col("events").cast("long"))


# Distinct users and events per channel (null channel is one group).
CHANNEL_USERS_SQL = """
SELECT channel, count(DISTINCT user_id) AS users, count(DISTINCT event_id) AS events
FROM user_events
GROUP BY channel
"""


def time_exprs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch milliseconds and seconds of event time, and its hour as text."""
    ev = user_events(spark, tables_dir)
    return ev.select(
        "event_id",
        F.unix_millis("event_time").alias("epoch_ms"),
        F.unix_seconds("event_time").alias("epoch_s"),
        F.date_format(F.window("event_time", "1 hour").start, "yyyy-MM-dd HH:mm:ss").alias("hour_start"),
    )


def running_amount_per_user(spark: SparkSession, tables_dir: str,
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each user's amount so far, in arrival order."""
    ev = user_events(spark, tables_dir).select("event_id", "user_id", "arrival_seq", "amount_cents")
    out = ordered.running_sum(ev, ["user_id"], "amount_cents", ARRIVAL, "running_cents",
                              rows_per_bucket)
    return out.select("event_id", "user_id", "running_cents")


def running_amount_total(spark: SparkSession, tables_dir: str,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The amount of all events so far in global arrival order, no key."""
    ev = user_events(spark, tables_dir).select("event_id", "arrival_seq", "amount_cents")
    out = ordered.running_sum(ev, [], "amount_cents", ARRIVAL, "running_cents", rows_per_bucket)
    return out.select("event_id", "arrival_seq", "running_cents")


def zip_with_index(spark: SparkSession, tables_dir: str,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Consecutive index from 0 in arrival order."""
    ev = user_events(spark, tables_dir).select("event_id", "arrival_seq")
    return ordered.zip_with_index(ev, ARRIVAL, "idx", rows_per_bucket).select("event_id", "idx")


def zip_with_unique_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A unique 64-bit id per event, gaps allowed."""
    ev = user_events(spark, tables_dir).select("event_id")
    return ordered.zip_with_unique_id(ev, "uid")


def count_batch_average(spark: SparkSession, tables_dir: str,
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per user, the integer mean of every three amounts in arrival order."""
    ev = user_events(spark, tables_dir).select("event_id", "user_id", "arrival_seq", "amount_cents")
    return ordered.count_batch_average(ev, ["user_id"], "amount_cents", ARRIVAL, 3, rows_per_bucket)


def purchase_segments(spark: SparkSession, tables_dir: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per user, at each purchase: events since the previous purchase and
    their types as text."""
    return segments_at_purchases(user_events(spark, tables_dir), ["user_id"], rows_per_bucket)


def segments_at_purchases(ev: DataFrame, keys: list[str],
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    ev = ev.select("event_id", *keys, "arrival_seq", "event_type")
    return ordered.marker_segments(ev, keys, F.col("event_type") == "purchase", "event_type", ARRIVAL,
                                   "event_id", rows_per_bucket)


def global_marker_segments(spark: SparkSession, tables_dir: str,
                           rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Without a key, at each purchase: events since the previous purchase."""
    return segments_at_purchases(user_events(spark, tables_dir), [], rows_per_bucket)


def inactivity_alerts(spark: SparkSession, tables_dir: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Alert 9 s of event time after a user's last activity, with the user's
    cumulative event count."""
    return alerts_after_silence(user_events(spark, tables_dir), rows_per_bucket)


def alerts_after_silence(ev: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    ev = ev.select("event_id", "user_id", "event_time")
    return ordered.inactivity_alerts(ev, ["user_id"], "event_time", ["event_time", "event_id"], 9,
                                     rows_per_bucket)


def ascending_watermark_flags(spark: SparkSession, tables_dir: str,
                              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Flag events whose time is behind the greatest earlier event time."""
    from rivulet.operators import lateness

    ev = user_events(spark, tables_dir).select("event_id", "arrival_seq", "event_time")
    flagged = lateness.behind_flags(ev, "event_time", ARRIVAL, rows_per_bucket=rows_per_bucket)
    return flagged.select("event_id", "arrival_seq", "late")


def _positions(spark: SparkSession, tables_dir: str, rows_per_bucket: int) -> DataFrame:
    ev = user_events(spark, tables_dir).select("event_id", "user_id", "arrival_seq",
                                               "event_type", "amount_cents")
    return ordered.with_position(ev, ["user_id"], ARRIVAL, "position", rows_per_bucket)


def count_window_totals(spark: SparkSession, tables_dir: str,
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per user, totals of every full block of 1,000 consecutive events."""
    pos = _positions(spark, tables_dir, rows_per_bucket)
    out = windows.count_window(pos, ["user_id"], "position", 1000, [
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases"),
        F.sum("amount_cents").alias("amount_cents")])
    return out.select("user_id", F.col("block").cast("int").alias("block"), "purchases", "amount_cents")


def sliding_count_window_totals(spark: SparkSession, tables_dir: str,
                                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per user, every 100 events, totals of the last up to 1,000 events."""
    pos = _positions(spark, tables_dir, rows_per_bucket)
    return windows.sliding_count_window(pos, ["user_id"], "position", 1000, 100, ["amount_cents"])


def global_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One window per user over the whole input: events, purchases, amount."""
    return totals_by_user(user_events(spark, tables_dir))


def totals_by_user(ev: DataFrame) -> DataFrame:
    return ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases"),
        F.sum("amount_cents").alias("amount_cents"))


def count_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per partition of the raw feed, 0 for empty partitions."""
    return relational.count_per_partition(table(spark, tables_dir, "user_events"))


def _partition_summary(index: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, first, last = 0, None, None
    for batch in batches:
        if len(batch):
            low, high = int(batch["arrival_seq"].min()), int(batch["arrival_seq"].max())
            first, last = (low, high) if rows == 0 else (min(low, first), max(high, last))
            rows += len(batch)
    yield pd.DataFrame({"partition_id": [index], "rows": [rows], "first_arrival_seq": [first],
                        "last_arrival_seq": [last]})


def map_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A function over each partition's rows that knows its partition index:
    per partition of the feed, its row count and arrival range."""
    ev = table(spark, tables_dir, "user_events").select("arrival_seq")
    return relational.map_partitions(
        ev, _partition_summary,
        "partition_id int, rows long, first_arrival_seq long, last_arrival_seq long")


def sort_within_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each partition sorted by user ascending, then amount descending and
    arrival ascending; no global order, no shuffle."""
    ev = table(spark, tables_dir, "user_events").select("event_id", "user_id", "amount_cents",
                                                        "arrival_seq")
    return relational.sort_within_partitions(
        ev, [F.col("user_id").asc(), F.col("amount_cents").desc_nulls_last(),
             F.col("arrival_seq").asc()])


def _burst_summary(burst: list[Row]) -> list[tuple]:
    types = [r.event_type for r in sorted(burst, key=lambda r: (r.arrival_seq, r.event_id))]
    return [(len(types), types[0], types[-1], len(set(types)))]


def group_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user function over each whole group: per user and second of event
    time, the burst's size and its first and last event types."""
    ev = (user_events(spark, tables_dir)
          .select("event_id", "user_id", "arrival_seq", "event_type",
                  F.date_trunc("second", "event_time").alias("second")))
    return relational.group_reduce(
        ev, ["user_id", "second"], _burst_summary,
        "events long, first_type string, last_type string, distinct_types long")


def preview_rows(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """Print the schema and the first rows of the feed for a person to read;
    returns the table that was previewed."""
    from rivulet.sources.io import preview

    return preview(table(spark, tables_dir, "user_events"), rows)


# The shopping funnel stage of each event type, given as literal rows.
FUNNEL_STAGES = [
    ("login", 0, "visit"),
    ("view", 1, "browse"),
    ("search", 1, "browse"),
    ("share", 1, "browse"),
    ("cart_add", 2, "cart"),
    ("cart_remove", 2, "cart"),
    ("purchase", 3, "buy"),
]


def from_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal rows as a table: the funnel stage of each event type, joined
    to the feed to count events per stage (types without a stage count
    under a null stage)."""
    from rivulet.sources.io import from_rows as literal_rows

    stages = literal_rows(spark, FUNNEL_STAGES, "event_type string, stage int, stage_name string")
    ev = user_events(spark, tables_dir).select("event_type")
    joined = ev.join(F.broadcast(stages), "event_type", "left")
    return joined.groupBy("stage", "stage_name").agg(F.count(F.lit(1)).alias("events"))
