"""Jobs joining the activity feed with the account database, and jobs over
the account table itself."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import iterate, joins, relational
from rivulet.operators.scan import DEFAULT_ROWS_PER_BUCKET
from rivulet.plans.common import (ACCOUNT_VERSION_ORDER, accounts_now, current_accounts, table,
                                  upserted_accounts, user_events)
from rivulet.sources import io


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_events(spark, tables_dir).select("event_id", "user_id", "event_type")


def _accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts_now(spark, tables_dir).select("account_id", "name")


def event_account_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events joined to their current account: event, user, type, name."""
    ev, acc = _events(spark, tables_dir), _accounts(spark, tables_dir)
    joined = ev.join(acc, ev.user_id == acc.account_id, "inner")
    return joined.select("event_id", "user_id", "event_type", "name")


def event_account_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with its account's name, or 'NO_ACCOUNT' when there is no
    current account (a stored null name stays null)."""
    ev = _events(spark, tables_dir)
    acc = _accounts(spark, tables_dir).withColumnRenamed("account_id", "user_id")
    out = joins.join_with_fill(ev, acc, ["user_id"], "left", {"name": F.lit("NO_ACCOUNT")})
    return out.select("event_id", "user_id", "event_type", "name")


def event_account_right_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current account with each of its events, or one 'NO_EVENT' row."""
    ev = _events(spark, tables_dir).withColumnRenamed("user_id", "account_id")
    acc = _accounts(spark, tables_dir)
    # As an inner join and the accounts without events, since adaptive
    # execution can't split the left side of a right join at a busy account.
    active = ev.join(acc, "account_id").select("account_id", "event_id", "event_type", "name")
    idle = acc.join(ev.select("account_id").distinct(), "account_id", "left_anti").select(
        "account_id", F.lit(None).cast("long").alias("event_id"), F.lit("NO_EVENT").alias("event_type"), "name")
    return active.unionAll(idle)

def account_activity_full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts full-joined with per-user event counts; the key comes from
    whichever side exists and a missing account's name is the text 'null'."""
    counts = user_events(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"))
    acc = _accounts(spark, tables_dir).withColumnRenamed("account_id", "user_id")
    out = joins.join_with_fill(acc, counts, ["user_id"], "full", {"name": F.lit("null")})
    return out.select("user_id", "name", "events")


def money_by_name_age(accounts: DataFrame, max_age: int = 30) -> DataFrame:
    """Money per (name, age) over accounts aged ``max_age`` or less."""
    young = accounts.where(F.col("age").isNotNull() & (F.col("age") <= max_age))
    return young.groupBy("name", "age").agg(F.sum(F.col("money").cast("long")).alias("money_sum"))


def account_money_by_name_age_from_db(spark: SparkSession, url: str, db_table: str) -> DataFrame:
    """Young-account money totals over the account change log kept in a
    database table: the current table is derived from the versions read."""
    versions = io.read_jdbc(spark, url, db_table, partition_column="account_id")
    return money_by_name_age(current_accounts(versions))


def write_current_accounts(spark: SparkSession, tables_dir: str, url: str,
                           db_table: str = "accounts", run_id: str | None = None) -> DataFrame:
    """Write the current account table into a database table (created if
    absent, every row appended, no upsert) and read the table back.  A retry
    under the same ``run_id`` adds nothing twice, and a later run appends all
    its accounts."""
    current = accounts_now(spark, tables_dir).select("account_id", "name", "age", "money")
    io.append_run(current, url, db_table, run_id or uuid.uuid4().hex)
    return io.read_jdbc(spark, url, db_table, partition_column="account_id").select(
        F.col("ACCOUNT_ID").alias("account_id"), F.col("NAME").alias("name"),
        F.col("AGE").alias("age"), F.col("MONEY").alias("money"))


def account_money_by_name_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Young-account money totals over the current account table."""
    return money_by_name_age(accounts_now(spark, tables_dir))


def top_accounts_per_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two richest current accounts of each age (ties by account id)."""
    acc = accounts_now(spark, tables_dir).where(F.col("age").isNotNull())
    top = relational.top_n_per_group(
        acc, ["age"], [F.col("money").desc_nulls_last(), F.col("account_id").asc()], 2)
    return top.select("age", F.col("rank").cast("int").alias("rank"), "account_id", "money")


def key_by_city_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current accounts keyed by '<address.city>_<age>', counted per key."""
    acc = accounts_now(spark, tables_dir)
    keyed = relational.key_by(acc, F.concat(F.col("address.city"), F.lit("_"),
                                            F.col("age").cast("string")))
    return keyed.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count(F.lit(1)).alias("accounts"))


def math_exprs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncating division, remainder, float division and max(money, 0)."""
    acc = accounts_now(spark, tables_dir)
    money = F.col("money")
    quotient = F.expr("money div 3").cast("int")
    return acc.select(
        "account_id",
        quotient.alias("quotient"),
        (money - F.lit(3) * quotient).cast("int").alias("remainder"),
        (money / F.lit(3.0)).alias("ratio"),
        F.when(money.isNotNull(), F.greatest(money, F.lit(0))).alias("nonneg"),
    )


def iterate_add_rounds(spark: SparkSession, tables_dir: str, rounds: int = 10) -> DataFrame:
    """Add 1 to each current account's money, ``rounds`` times."""
    acc = accounts_now(spark, tables_dir).select(
        "account_id", F.col("money").cast("long").alias("result"))
    out = iterate.iterate(acc, lambda df: df.withColumn("result", F.col("result") + 1), rounds)
    return out.select("account_id", "result")


def iterate_until_nonpositive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, subtract 1 from money while it stays positive; the final
    value and the number of rounds."""
    acc = accounts_now(spark, tables_dir).where(F.col("money").isNotNull())
    out = iterate.countdown(acc, "money", 1, 0, "final", "rounds")
    return out.select("account_id", "final", "rounds")


def account_snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account snapshot after upserting every change: deletions are
    never applied, so each account keeps its newest non-deleted version."""
    snap = upserted_accounts(table(spark, tables_dir, "accounts"))
    return snap.select("account_id", "name", "age", "money", "updated_at")


def enrich_with_accounts(events: DataFrame, accounts: DataFrame,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each event with the name and age of the account version in force at
    its time under upsert reloads; events with no version in force are
    dropped.  Later versions never change an earlier event's row."""
    versions = accounts.where(~F.col("is_deleted"))
    ev = events.select("event_id", "event_time", "user_id")
    enriched = joins.as_of_join(
        ev, versions.withColumnRenamed("account_id", "user_id"), "user_id", "event_time",
        "updated_at", ["event_id"], ACCOUNT_VERSION_ORDER[1:],
        F.struct("name", "age"), "_account", rows_per_bucket)
    return (enriched.where(F.col("_account").isNotNull())
                    .select("event_id", "event_time", "user_id",
                            F.col("_account.name").alias("name"),
                            F.col("_account.age").alias("age")))


def account_enrichment(spark: SparkSession, tables_dir: str,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Events enriched with the account version in force at the event."""
    return enrich_with_accounts(user_events(spark, tables_dir), table(spark, tables_dir, "accounts"),
                                rows_per_bucket)


def lookup_account_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event, '<id>_<name>' of its current account, '' when there is none."""
    ev = _events(spark, tables_dir).select("event_id", "user_id")
    acc = _accounts(spark, tables_dir).withColumn("_found", F.lit(True))
    joined = ev.join(acc, ev.user_id == acc.account_id, "left")
    lookup = F.when(F.col("_found").isNull(), F.lit("")).otherwise(
        F.concat(F.col("account_id").cast("string"), F.lit("_"), F.col("name")))
    return joined.select("event_id", lookup.alias("lookup"))


def attach_constant(spark: SparkSession, tables_dir: str, account_id: int = 4242) -> DataFrame:
    """Every log line with one fixed account appended as
    '<line> : <id>_<name>'; no output when that account is absent.

    The predicate selects at most one current account (ids are unique), so
    that single row is fetched once and attached as a literal.
    """
    logs = table(spark, tables_dir, "log_lines")
    chosen = _accounts(spark, tables_dir).where(F.col("account_id") == account_id).limit(1).collect()
    if not chosen:
        return logs.where(F.lit(False)).select("seq", F.lit(None).cast("string").alias("out"))
    suffix = None if chosen[0]["name"] is None else f" : {account_id}_{chosen[0]['name']}"
    return logs.select("seq", F.concat(F.col("line"), F.lit(suffix).cast("string")).alias("out"))


def young_account_keys(spark: SparkSession, tables_dir: str, max_age_exclusive: int = 18) -> DataFrame:
    """Ids of current accounts younger than ``max_age_exclusive``."""
    acc = accounts_now(spark, tables_dir)
    return acc.where(F.col("age").isNotNull() & (F.col("age") < max_age_exclusive)).select("account_id")


def events_of_listed_users(spark: SparkSession, events: DataFrame, key_file: str) -> DataFrame:
    """Events whose user id is listed in a text file of ragged
    comma-separated id lines; each event at most once."""
    keys = joins.keys_from_text(spark.read.text(key_file), "user_id")
    return joins.semi_join(events, keys, ["user_id"]).select("event_id", "user_id")


def multi_sink_insert(spark: SparkSession, tables_dir: str, targets: list[str]) -> DataFrame:
    """Young-account money totals written to every target; returns the last."""
    result = money_by_name_age(accounts_now(spark, tables_dir))
    return io.insert_into(result, targets)[-1]


def account_history(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each account version with the time range in which it was in force.  A
    deletion ends the version before it and has no row itself."""
    from rivulet.operators.dimensions import validity_ranges

    versions = table(spark, tables_dir, "accounts").select(
        "account_id", "name", "age", "money", "updated_at", "is_deleted", (~F.col("is_deleted")).alias("_live"))
    ranges = validity_ranges(versions, ["account_id"], "updated_at", ["money", "name", "age", "_live"], rows_per_bucket)
    return ranges.where("_live").select("account_id", "name", "age", "money", "valid_from", "valid_to")
