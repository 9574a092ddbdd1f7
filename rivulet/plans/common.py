"""Inputs shared by many jobs: de-duplicated events, the current account
table, and the other cleaned views of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.relational import distinct_by, latest_per_key
from rivulet.session import ensure_utc
from rivulet.sources.tables import read_table

# Tie-break of account versions sharing one update time: greatest money,
# then name, then age; nulls rank lowest.
ACCOUNT_VERSION_ORDER = ["updated_at", "money", "name", "age"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


def user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User events with replayed deliveries removed (one row per event_id)."""
    return distinct_by(table(spark, tables_dir, "user_events"), ["event_id"])


def score_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rows with repeated deliveries removed (one row per arrival_seq)."""
    return distinct_by(table(spark, tables_dir, "score_events"), ["arrival_seq"])


def current_accounts(accounts: DataFrame) -> DataFrame:
    """The account table as of its latest change: per account the newest
    version, dropped when that version is a deletion."""
    latest = latest_per_key(accounts, ["account_id"], ACCOUNT_VERSION_ORDER)
    return latest.where(~F.col("is_deleted"))


def upserted_accounts(accounts: DataFrame) -> DataFrame:
    """The account table as kept by upsert reloads: deletions are never
    applied, so each account keeps its newest non-deleted version."""
    return latest_per_key(accounts.where(~F.col("is_deleted")), ["account_id"],
                          ACCOUNT_VERSION_ORDER)


def accounts_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_accounts(table(spark, tables_dir, "accounts"))
