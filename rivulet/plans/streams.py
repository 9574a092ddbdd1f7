"""Jobs that consume their feed as a stream and keep a table current.

Each function runs its streaming job to the end of the available input
(with a fresh checkpoint and output folder below the work root) and returns
the resulting table as a DataFrame.  Run again with the same folders, a job
resumes from its checkpoint instead of starting over.
"""

from __future__ import annotations

import itertools
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import space_tokens
from rivulet.plans import events, topics
from rivulet.plans.common import table
from rivulet.session import ensure_utc, new_work_dir
from rivulet.streaming import history, jobs
from rivulet.streaming.target import KeyedTarget


def ingest_user_events(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None,
                       dedupe_within: str | None = None) -> DataFrame:
    """The event topic written once per event into a date-partitioned table.
    ``dedupe_within`` bounds the de-duplication state by an event-time
    watermark (rows later than it are dropped); by default no row is."""
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "ingest_user_events")
    feed = jobs.read_feed(spark, tables_dir, "user_events", max_files_per_trigger)
    jobs.ingest_events(feed, f"{work}/table", f"{work}/checkpoint", dedupe_within)
    return spark.read.parquet(f"{work}/table")


def changelog_totals_upsert_sink(spark: SparkSession, tables_dir: str,
                                 work_dir: str | None = None) -> DataFrame:
    """Per-name live score totals merged into a target table batch by batch."""
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "changelog_totals")
    lines = jobs.read_feed(spark, tables_dir, "changelog_lines")
    target = KeyedTarget(spark, f"{work}/target", ["name"])
    jobs.changelog_totals_sink(lines, target, f"{work}/quarantine", f"{work}/checkpoint")
    return target.read().select("name", "total_score", "row_count")


def continuous_word_count(spark: SparkSession, tables_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """Word counts over the log stream (space-separated), final state."""
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "continuous_word_count")
    lines = jobs.read_feed(spark, tables_dir, "log_lines")
    target = KeyedTarget(spark, f"{work}/target", ["word"])
    jobs.continuous_word_counts(lines, space_tokens, target, f"{work}/checkpoint")
    return target.read().select("word", "count")


def decode_topic_payloads(spark: SparkSession, tables_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """Both topics read as a stream from the earliest message and decoded;
    undecodable messages are quarantined beside the decoded table."""
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "decode_topics")
    messages = jobs.read_feed(spark, tables_dir, "topic_messages")
    jobs.decode_topics_stream(messages, topics.decode_messages, topics.DECODED_COLUMNS,
                              f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out/decoded").select(*topics.DECODED_COLUMNS)


def _followed(spark: SparkSession, tables_dir: str, feed: str, keys: list[str], row_id: str, work_dir: str,
              compute: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None = None,
              aside: Callable[[DataFrame], DataFrame] | None = None, columns: Sequence[str] = ("*",)) -> DataFrame:
    """``compute`` over everything that a feed has brought so far; what the
    keys of new rows give is computed again, the rest stays.  Of the rows, only
    the ``columns`` that ``compute`` reads need to be kept."""
    ensure_utc(spark)
    rows = jobs.read_feed(spark, tables_dir, feed, max_files_per_trigger).select(*columns)
    return history.follow(rows, keys, row_id, work_dir, f"{work_dir}/checkpoint", compute, aside)


def global_window_totals(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-user totals over the whole input, emitted once the input ends.  Until
    then each batch adds its own totals to those of its users."""
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "global_window_totals")
    once = jobs.read_feed(spark, tables_dir, "user_events").select("event_id", "user_id", "event_type", "amount_cents") \
               .dropDuplicates(["event_id"])
    target = KeyedTarget(spark, f"{work}/totals", ["user_id"])
    add = jobs.merge_totals(target, lambda rows: rows.groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in ("events", "purchases", "amount_cents")]))
    jobs.run_to_end(once.writeStream.foreachBatch(lambda batch, n: add(events.totals_by_user(batch), n)), f"{work}/checkpoint")
    return target.read_or_empty("user_id long, events long, purchases long, amount_cents long")


def purchase_segments_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-user purchase segments of the event stream.  An event that arrives
    late changes the segments it belongs to."""
    return _followed(spark, tables_dir, "user_events", ["user_id"], "event_id",
                     work_dir or new_work_dir(spark, "purchase_segments"),
                     lambda ev: events.segments_at_purchases(ev, ["user_id"]), max_files_per_trigger,
                     columns=["event_id", "arrival_seq", "user_id", "event_type"])


def global_marker_segments_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase segments of the whole stream without a key."""
    return _followed(spark, tables_dir, "user_events", [], "event_id",
                     work_dir or new_work_dir(spark, "global_marker_segments"),
                     lambda ev: events.segments_at_purchases(ev, []), max_files_per_trigger)


def purchase_path_alerts_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Each purchase of the event stream against its channel's rule in force:
    path length since the (user, channel)'s previous purchase, and earlier
    purchases."""
    from rivulet.plans import dimensions

    rules = dimensions.channel_rules(spark, tables_dir)
    return _followed(spark, tables_dir, "user_events", ["user_id"], "event_id",
                     work_dir or new_work_dir(spark, "purchase_path_alerts"),
                     lambda ev: dimensions.purchase_paths(ev, rules), max_files_per_trigger)


def inactivity_alerts_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts 9 s of event time after a user's last activity, with the user's
    cumulative event count.  However late an event arrives, it is counted."""
    return _followed(spark, tables_dir, "user_events", ["user_id"], "event_id",
                     work_dir or new_work_dir(spark, "inactivity_alerts"), events.alerts_after_silence,
                     max_files_per_trigger)


def account_enrichment_stream(spark: SparkSession, tables_dir: str, url: str,
                              db_table: str = "enriched_events", work_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Events of the stream enriched with the name and age of the account
    version in force at each event (upsert reloads: deletions never
    remove an account), appended to a database table.

    Every micro-batch reads the account versions of its own users before
    enriching, so the snapshot is loaded before the first batch and each
    later batch sees the versions present by then.  Rows carry their batch
    id; a retried batch appends only the events that batch has not written
    yet.  Replayed deliveries are recognised by their event id, whatever
    their order.
    Returns the database table read back.
    """
    from rivulet.plans import accounts
    from rivulet.sources import io

    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "account_enrichment")
    feed = jobs.read_feed(spark, tables_dir, "user_events", max_files_per_trigger) \
               .select("event_id", "arrival_seq", "event_time", "user_id").dropDuplicates(["event_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            versions = table(spark, tables_dir, "accounts").join(
                rows.select(F.col("user_id").alias("account_id")).distinct(), "account_id",
                "left_semi")
            enriched = accounts.enrich_with_accounts(rows, versions)
            io.append_new_rows(enriched.withColumn("batch_id", F.lit(batch_id).cast("long")),
                               url, db_table, ["event_id"], scope=F.col("batch_id") == batch_id)
        finally:
            rows.unpersist()

    jobs.run_to_end(feed.writeStream.foreachBatch(process), f"{work}/checkpoint")
    return io.read_jdbc(spark, url, db_table, partition_column="event_id").select(
        F.col("EVENT_ID").alias("event_id"), F.col("EVENT_TIME").alias("event_time"),
        F.col("USER_ID").alias("user_id"), F.col("NAME").alias("name"), F.col("AGE").alias("age"))


def account_snapshot_upsert_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                   max_files_per_trigger: int | None = None,
                                   reload_wanted: Callable[[], bool] = lambda: False) -> DataFrame:
    """The account snapshot kept by upsert reloads of the account change
    feed: every reload writes the versions it sees by account id and never
    deletes, so deletion versions are ignored.

    Each micro-batch is one poll.  The first poll of a run loads the snapshot
    as it stands; a later one reloads only if ``reload_wanted`` says so (see
    ``reload_flag``).  Versions that arrive in between wait for the next
    reload.  Per account the stored version is replaced only by a newer one
    (greatest updated_at, ties: money, then name, then age).
    """
    from rivulet.plans.common import ACCOUNT_VERSION_ORDER

    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "account_snapshot")
    feed = jobs.read_feed(spark, tables_dir, "accounts", max_files_per_trigger)
    versions = feed.where(~F.col("is_deleted")).select("account_id", "name", "age", "money", "updated_at")
    target = KeyedTarget(spark, f"{work}/target", ["account_id"])
    merge, polls = jobs.merge_latest(target, ACCOUNT_VERSION_ORDER), itertools.count()

    def poll(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/arrived/batch={batch_id}")
        loaded = target.version()
        if next(polls) == 0 or reload_wanted():
            waiting = spark.read.schema(versions.schema.add("batch", "long")).parquet(f"{work}/arrived")
            merge(waiting.where(F.col("batch") > loaded).drop("batch"), batch_id)

    jobs.run_to_end(versions.writeStream.foreachBatch(poll), f"{work}/checkpoint")
    return target.read().select("account_id", "name", "age", "money", "updated_at")


def reload_flag(spark: SparkSession, path: str) -> Callable[[], bool]:
    """Whether the control table at ``path`` (JSON lines with a column
    ``up_status``) asks for a reload: any row holds 1.  No table asks for none."""
    def wanted() -> bool:
        if not history.path_exists(spark, path):
            return False
        return not spark.read.schema("up_status int").json(path).where("up_status = 1").isEmpty()

    return wanted


def publish_dedup_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic stream published under stable (producer, sequence id)
    keys: replays of a key are kept once, as the message with the smallest
    id, whichever copy arrives first.

    Each micro-batch is merged into the keyed target and committed with the
    checkpoint (a new target version per batch), so a restart neither loses
    nor repeats a message.
    """
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "publish_dedup")
    feed = jobs.read_feed(spark, tables_dir, "topic_messages", max_files_per_trigger)
    columns = ["producer", "sequence_id", "message_id", "topic", "publish_time", "payload"]
    staged = feed.select(*columns, (-F.col("message_id")).alias("_first_id"))
    target = KeyedTarget(spark, f"{work}/target", ["producer", "sequence_id"])
    jobs.run_to_end(staged.writeStream.foreachBatch(jobs.merge_latest(target, ["_first_id"])), f"{work}/checkpoint")
    return target.read().select(*columns)


def allowlist_message_filter_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Text messages of the stream that the allowlist snapshot in force when
    they were sent allows.

    The job holds the snapshots it has loaded.  Before each micro-batch it asks
    the allowlist for its newest version time and loads only snapshots newer
    than those it holds, so a new version changes later messages alone.
    """
    from rivulet.plans import dimensions
    from rivulet.sources.tables import SCHEMAS

    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "allowlist_message_filter")
    held = f"{work}/allowlist"

    def process(batch: DataFrame, batch_id: int) -> None:
        history.load_newer(table(spark, tables_dir, "allowlist_versions"), "version_time", held)
        snapshots = spark.read.schema(SCHEMAS["allowlist_versions"]).parquet(held)
        dimensions.allowed_messages(batch, snapshots).write.mode("overwrite") \
            .parquet(f"{work}/out/batch={batch_id:012d}")

    feed = jobs.read_feed(spark, tables_dir, "sms_messages", max_files_per_trigger)
    jobs.run_to_end(feed.writeStream.foreachBatch(process), f"{work}/checkpoint")
    return spark.read.schema(SCHEMAS["sms_messages"]).parquet(f"{work}/out").select(*feed.columns)


def changelog_retractions_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Retractions and additions of the per-name score sums, in line order,
    from the changelog stream.  Invalid lines also go to ``<work>/aside``."""
    from rivulet.operators.changelog import parse_changelog
    from rivulet.plans import changelog

    return _followed(spark, tables_dir, "changelog_lines", [], "seq",
                     work_dir or new_work_dir(spark, "changelog_retractions"), changelog.retractions_of,
                     max_files_per_trigger,
                     lambda lines: parse_changelog(lines).where(~F.col("_valid")).select("seq", "line"))


def lateness_window_firings_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Ten-second class windows over the score stream, fired on a 3-second
    watermark and again for each row up to 5 seconds late.  The watermark
    follows the order of arrival positions, not that of files."""
    from rivulet.operators import lateness
    from rivulet.plans import scores

    return _followed(spark, tables_dir, "score_events", [], "arrival_seq",
                     work_dir or new_work_dir(spark, "lateness_window_firings"),
                     lambda sc: lateness.window_firings(scores.tagged_scores(sc), ["class_id"], ["arrival_seq"], "score"),
                     max_files_per_trigger)


def config_change_events_stream(spark: SparkSession, tables_dir: str,
                                work_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Channel rule versions published only when their content changed, as
    the rule table is reloaded into a running stream.

    Each micro-batch is one reload.  Every channel's last version is carried
    between micro-batches in a versioned state table, so a version is
    compared with the one just before it even when the two arrive in
    different reloads, and a restart neither loses nor repeats a change.  A
    version ordered before its channel's carried version arrives after the
    published sequence moved past it; it goes to a late output
    (``<work>/late``) instead of being dropped.
    """
    from rivulet.operators.dimensions import changes_after
    from rivulet.plans.dimensions import CONFIG_CHANGE_ORDER, CONFIG_CONTENT
    from rivulet.sources.tables import SCHEMAS
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "config_change_events")
    feed = jobs.read_feed(spark, tables_dir, "purchase_config", max_files_per_trigger)
    columns = ["channel", "updated_at", *CONFIG_CONTENT]
    schema = SCHEMAS["purchase_config"]

    def process(batch: DataFrame, batch_id: int) -> None:
        carried = None
        if batch_id > 0:
            carried = spark.read.schema(schema).parquet(f"{work}/state/batch={batch_id - 1:012d}")
        changed, late, carried_next = changes_after(
            carried, batch, "channel", CONFIG_CHANGE_ORDER, CONFIG_CONTENT)
        changed.select(*columns).write.mode("overwrite").parquet(f"{work}/out/batch={batch_id:012d}")
        late.write.mode("overwrite").parquet(f"{work}/late/batch={batch_id:012d}")
        carried_next.write.mode("overwrite").parquet(f"{work}/state/batch={batch_id:012d}")

    jobs.run_to_end(feed.writeStream.foreachBatch(process), f"{work}/checkpoint")
    return spark.read.schema(schema).parquet(f"{work}/out").select(*columns)
