"""Readers for the workload's tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  Readers
always pass the fixed schema below instead of trusting file footers, so a
batch read, a streaming read and a restarted stream all see the same types.
Only columns a query selects are read: Parquet column pruning and filter
pushdown apply below these readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("amount_cents", T.LongType()),
    T.StructField("sku_list", T.ArrayType(T.StringType())),
    T.StructField("detail", T.StringType()),
])

ADDRESS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("home", T.StructType([
        T.StructField("building", T.StringType()),
        T.StructField("number", T.IntegerType()),
    ])),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("money", T.IntegerType()),
    T.StructField("address", ADDRESS),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("is_deleted", T.BooleanType()),
])

PURCHASE_CONFIG = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("register_date", T.StringType()),
    T.StructField("history_purchase_times", T.IntegerType()),
    T.StructField("max_purchase_path_length", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

SCORE_EVENTS = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("student", T.StringType()),
    T.StructField("class_id", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

CLASS_LABELS = T.StructType([
    T.StructField("class_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])

RATE_HISTORY = T.StructType([
    T.StructField("rowtime", T.TimestampType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.IntegerType()),
])

LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SMS_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("msisdn", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

ALLOWLIST_VERSIONS = T.StructType([
    T.StructField("version_time", T.TimestampType()),
    T.StructField("msisdn", T.StringType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("producer", T.StringType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "user_events": USER_EVENTS,
    "accounts": ACCOUNTS,
    "purchase_config": PURCHASE_CONFIG,
    "score_events": SCORE_EVENTS,
    "class_labels": CLASS_LABELS,
    "rate_history": RATE_HISTORY,
    "log_lines": LINES,
    "changelog_lines": LINES,
    "sms_messages": SMS_MESSAGES,
    "allowlist_versions": ALLOWLIST_VERSIONS,
    "topic_messages": TOPIC_MESSAGES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
