"""Jobs over a few made-up rows with answers written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from rivulet.functions import avro
from rivulet.plans import dimensions, events, topics
from rivulet.sources.tables import SCHEMAS
from table_rows import rows_of


def at(second: float) -> dt.datetime:
    return dt.datetime(2026, 3, 2) + dt.timedelta(seconds=second)


@pytest.fixture
def tables(spark, tmp_path):
    """Two files of events, two rule versions, and encoded names."""
    def event(i, second, user, kind, cents=None, channel="app"):
        return (i, i, at(second), user, channel, kind, cents, None, None)

    parts = [[event(0, 0, 1, "view"), event(1, 0.5, 1, "purchase", 7), event(2, 3, 2, "dance", None, "tv")],
             [event(3, 0.9, 1, "view", 9, None), event(4, 3, 1, "login", 3), event(1, 0.5, 1, "purchase", 7)]]
    for part in parts:
        spark.createDataFrame(part, SCHEMAS["user_events"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/user_events.parquet")
    rules = [("app", "2026-01-01", 1, 5, at(9)), ("app", "2026-01-01", 1, 4, at(0)), ("fax", "2026-01-01", 1, 1, at(0))]
    spark.createDataFrame(rules, SCHEMAS["purchase_config"]).write.parquet(f"{tmp_path}/purchase_config.parquet")
    names = [(1, 2**31 - 1, "li", 0), (2, 1, "li", 9.9), (3, 1, "li", 10), (4, 1, "", 3)]
    messages = spark.createDataFrame([(i, topics.NAME_TOPIC, "p", i, at(s), None, (n, name)) for i, n, name, s in names],
                                     "message_id long, topic string, producer string, sequence_id long, publish_time timestamp, "
                                     "msg_key string, record struct<id: int, fname: string>")
    broken = spark.createDataFrame([(5, topics.NAME_TOPIC, "p", 5, at(0), None, bytearray(b"\x02"))], SCHEMAS["topic_messages"])
    messages.withColumn("payload", avro.to_avro_record(messages["record"], topics.NAME_RECORD)).drop("record") \
            .unionByName(broken).write.parquet(f"{tmp_path}/topic_messages.parquet")
    return str(tmp_path)


def test_events_by_stage_of_literal_rows(spark, tables):
    assert rows_of(events.from_rows(spark, tables)) == sorted(
        [(0, "visit", 1), (1, "browse", 2), (3, "buy", 1), (None, None, 1)], key=repr)


def test_rule_versions_of_seen_channels(spark, tables):
    assert rows_of(dimensions.config_versions_per_channel(spark, tables)) == [("app", [(at(0), 4), (at(9), 5)]), ("tv", [])]


def test_rows_and_arrivals_by_partition(spark, tables):
    assert sum(r["rows"] for r in events.count_per_partition(spark, tables).collect()) == 6
    summary = list(events._partition_summary(4, iter([_frame([1, 0]), _frame([]), _frame([2, 3])])))[0]
    assert summary.values.tolist() == [[4, 4, 0, 3]]
    assert sum(r["rows"] for r in events.map_partitions(spark, tables).collect()) == 6


def _frame(values):
    import pandas as pd

    return pd.DataFrame({"arrival_seq": values})


def test_bursts_by_user_and_second(spark, tables):
    assert rows_of(events.group_reduce(spark, tables)) == [
        (1, at(0), 3, "view", "view", 2), (1, at(3), 1, "login", "login", 1), (2, at(3), 1, "dance", "dance", 1)]


def test_partitions_are_sorted_on_their_own(spark, tables):
    out = events.sort_within_partitions(spark, tables)
    for part in out.rdd.glom().collect():
        keys = [(r["user_id"], -(r["amount_cents"] if r["amount_cents"] is not None else -1), r["arrival_seq"]) for r in part]
        assert keys == sorted(keys)


def test_sums_and_window_counts_of_names(spark, tables):
    assert rows_of(topics.name_id_sum_udaf(spark, tables)) == [("", 1, 1), ("li", 2**31 + 1, 3)]
    assert rows_of(topics.tumbling_name_counts_sql(spark, tables).select("id", "fname", "window_start", "window_end", "cnt")) == sorted([
        (2**31 - 1, "li", at(0), at(10), 1), (1, "li", at(0), at(10), 1), (1, "li", at(10), at(20), 1), (1, "", at(0), at(10), 1)], key=repr)
