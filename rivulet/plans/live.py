"""Tables that are kept current while their feeds run.

Each job reduces a micro-batch to partial results by key and adds them to a
target, of which it rewrites only the buckets that hold those keys.  The partial
results add up to the same rows however the feed is cut and in whatever order it
arrives.  Events delivered twice are recognised by their id, which the stream's
own state keeps, also across a stop.  Run again with the same ``work_dir``, a
job goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators import ordered
from rivulet.plans import dimensions
from rivulet.plans.common import table
from rivulet.session import ensure_utc, new_work_dir
from rivulet.sources.tables import SCHEMAS
from rivulet.streaming import history, jobs
from rivulet.streaming.target import KeyedTarget


def _window(ts: str, length: str) -> list[Column]:
    window = F.window(ts, length)
    return [window.start.alias("window_start"), window.end.alias("window_end")]


def _start_after(spark: SparkSession, tables_dir: str, name: str, position: str, path: str) -> int | None:
    """Where a job that starts at the latest message begins: after the greatest
    ``position`` in the topic on its first run, which ``path`` keeps for later runs."""
    if not history.path_exists(spark, path):
        table(spark, tables_dir, name).agg(F.max(position).alias("position")).coalesce(1).write.parquet(path)
    return spark.read.schema("position long").parquet(path).first()[0]


def _publish_by_user(spark: SparkSession, work: str, keys: list[str], sums: list[Column], report: list[Column]):
    """A ``foreachBatch`` function for results that count distinct users.

    Partial results come by ``keys`` and user and are kept that way, since a user
    counts once however many batches bring events.  What changed is then
    published by ``keys`` alone.  Returns it with the published target."""
    by_user, published = (KeyedTarget(spark, f"{work}/{name}", keys) for name in ("by_user", "published"))
    add = jobs.merge_totals(by_user, lambda rows: rows.groupBy(*keys, "user_id").agg(*sums))
    publish = jobs.merge_updates(published, lambda rows: rows)

    def process(parts: DataFrame, batch_id: int) -> None:
        parts = parts.persist()
        try:
            add(parts, batch_id)
            changed = parts.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
            publish(by_user.near(parts).join(changed, same, "left_semi").groupBy(*keys).agg(*report), batch_id)
        finally:
            parts.unpersist()

    return process, published


def live_channel_activity(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per channel and minute of event time: events, users, purchases and amounts,
    of the messages that reach the topic after the job first started."""
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "live_channel_activity")
    start = _start_after(spark, tables_dir, "user_events", "arrival_seq", f"{work}/start")
    feed = jobs.read_feed(spark, tables_dir, "user_events", max_files_per_trigger)
    if start is not None:
        feed = feed.where(F.col("arrival_seq") > start)
    keys = ["channel", "window_start", "window_end"]
    sums = [F.sum(c).alias(c) for c in ("events", "purchases", "amount_cents")]
    publish, published = _publish_by_user(spark, work, keys, sums, [F.count(F.lit(1)).alias("users"), *sums])

    def process(batch: DataFrame, batch_id: int) -> None:
        publish(batch.groupBy("channel", *_window("event_time", "1 minute"), "user_id").agg(
            F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "purchase").alias("purchases"),
            F.sum("amount_cents").alias("amount_cents")), batch_id)

    events = feed.select("event_id", "event_time", "user_id", "channel", "event_type", "amount_cents").dropDuplicates(["event_id"])
    jobs.run_to_end(events.writeStream.foreachBatch(process), f"{work}/checkpoint")
    return published.read_or_empty("channel string, window_start timestamp, window_end timestamp, users long, events long, "
                                   "purchases long, amount_cents long") \
        .select(*keys, "events", "users", "purchases", "amount_cents")


def live_product_sales(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Per product: how often it was put in a cart and bought, by how many users,
    and when last."""
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "live_product_sales")
    sums = [F.sum("carts").alias("carts"), F.sum("purchases").alias("purchases"), F.max("last_purchase").alias("last_purchase")]
    publish, published = _publish_by_user(spark, work, ["sku"], sums, [*sums, F.count_if(F.col("purchases") > 0).alias("buyers")])
    bought = F.col("event_type") == "purchase"

    def process(batch: DataFrame, batch_id: int) -> None:
        products = batch.withColumn("sku", F.explode(F.array_distinct("sku_list"))).where("sku is not null")
        publish(products.groupBy("sku", "user_id").agg(
            F.count_if(~bought).alias("carts"), F.count_if(bought).alias("purchases"),
            F.max(F.when(bought, F.col("event_time"))).alias("last_purchase")), batch_id)

    events = jobs.read_feed(spark, tables_dir, "user_events", max_files_per_trigger).where("event_type in ('cart_add', 'purchase')") \
        .select("event_id", "event_time", "user_id", "event_type", "sku_list").dropDuplicates(["event_id"])
    jobs.run_to_end(events.writeStream.foreachBatch(process), f"{work}/checkpoint")
    return published.read_or_empty("sku string, carts long, purchases long, buyers long, last_purchase timestamp") \
        .select("sku", "carts", "purchases", "buyers", "last_purchase")


def log_error_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Each minute of the log, with an alert where its share of error lines is more
    than twice that of the hour before.  Late lines correct their minute and the
    hour that follows it."""
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "log_error_alerts")
    minutes, alerts = (KeyedTarget(spark, f"{work}/{name}", ["minute"]) for name in ("minutes", "alerts"))
    counts = [F.sum("lines").alias("lines"), F.sum("errors").alias("errors")]
    add, publish = jobs.merge_totals(minutes, lambda rows: rows.groupBy("minute").agg(*counts)), jobs.merge_updates(alerts, lambda rows: rows)
    error = F.col("line").contains(",") & (F.lower(F.substring_index("line", ",", 1)) == "error")

    def process(batch: DataFrame, batch_id: int) -> None:
        parts = batch.groupBy(F.floor(F.unix_micros("received_at") / 60_000_000).alias("minute")).agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(error).alias("errors")).persist()
        try:
            add(parts, batch_id)
            changed = parts.select(F.explode(F.expr("sequence(minute, minute + 60)")).alias("minute")).distinct()
            known = minutes.read()
            earlier = known.select(F.explode(F.expr("sequence(minute + 1, minute + 60)")).alias("minute"), "lines", "errors") \
                .groupBy("minute").agg(F.sum("lines").alias("earlier_lines"), F.sum("errors").alias("earlier_errors"))
            publish(known.join(changed, "minute", "left_semi").join(earlier, "minute", "left").fillna(0), batch_id)
        finally:
            parts.unpersist()

    lines = jobs.read_feed(spark, tables_dir, "log_lines", max_files_per_trigger).select("received_at", "line")
    jobs.run_to_end(lines.writeStream.foreachBatch(process), f"{work}/checkpoint")
    start = F.timestamp_seconds(F.col("minute") * 60)
    return alerts.read_or_empty("minute long, lines long, errors long, earlier_lines long, earlier_errors long").select(
        start.alias("window_start"), (start + F.expr("interval 1 minute")).alias("window_end"), "lines", "errors", "earlier_lines",
        "earlier_errors", F.expr("errors * earlier_lines > 2 * earlier_errors * lines").alias("alert"))


def live_class_report(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Scores per class and 5-second window with the labels announced in it.  Both
    feeds run into the same windows; a late score or label corrects its own."""
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "live_class_report")
    scores = jobs.read_feed(spark, tables_dir, "score_events", max_files_per_trigger) \
        .select("arrival_seq", "class_id", "event_time", "score").dropDuplicates(["arrival_seq"])
    labels = jobs.read_feed(spark, tables_dir, "class_labels", max_files_per_trigger)
    both = scores.select("class_id", "event_time", F.lit(1).cast("long").alias("score_rows"), "score", F.lit(None).cast("string").alias("label")) \
        .unionAll(labels.select("class_id", "event_time", F.lit(0).cast("long"), F.lit(None).cast("double"), "label"))
    keys = ["class_id", "window_start", "window_end"]
    report = KeyedTarget(spark, f"{work}/report", keys)
    add = jobs.merge_totals(report, lambda rows: rows.groupBy(*keys).agg(
        F.sum("score_rows").alias("score_rows"), F.sum("scored").alias("scored"), F.sum("score_sum").alias("score_sum"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("labels")))).alias("labels")))

    def process(batch: DataFrame, batch_id: int) -> None:
        add(batch.groupBy("class_id", *_window("event_time", "5 seconds")).agg(
            F.sum("score_rows").alias("score_rows"), F.count("score").alias("scored"), F.sum("score").alias("score_sum"),
            F.collect_set("label").alias("labels")), batch_id)

    jobs.run_to_end(both.writeStream.foreachBatch(process), f"{work}/checkpoint")
    return report.read_or_empty("class_id string, window_start timestamp, window_end timestamp, score_rows long, scored long, "
                                "score_sum double, labels array<string>") \
        .where("score_rows > 0").select(*keys, "score_rows", "score_sum", F.expr("score_sum / nullif(scored, 0)").alias("avg_score"), "labels")


#: A group of amounts, and the latest amounts of a user that tell its last full and its open group.
GROUP = 3
LATEST = 2 * GROUP - 1


def _profiles(rows: DataFrame) -> DataFrame:
    """Per user the number and sum of amounts and the latest few, newest first."""
    totals = rows.groupBy("user_id").agg(F.sum("amounts").alias("amounts"), F.sum("total_cents").alias("total_cents"))
    newest = Window.partitionBy("user_id").orderBy(F.desc("amount.arrival_seq"), F.desc("amount.event_id"))
    latest = rows.select("user_id", F.explode("latest").alias("amount")).withColumn("place", F.row_number().over(newest)) \
        .where(F.col("place") <= LATEST).groupBy("user_id").agg(F.sort_array(F.collect_list("amount"), asc=False).alias("latest"))
    return totals.join(latest, "user_id")


def user_spend_profiles(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per user: total spend, the mean of the last full group of three
    amounts in order of arrival, and what is in the group still open.

    Where groups of three end follows from the number of amounts, so a user's
    latest five amounts are all that has to be kept in order."""
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "user_spend_profiles")
    feed = jobs.read_feed(spark, tables_dir, "user_events", max_files_per_trigger)
    amounts = feed.where("amount_cents is not null").select("event_id", "arrival_seq", "user_id", "amount_cents").dropDuplicates(["event_id"])
    parts = amounts.select("user_id", F.lit(1).cast("long").alias("amounts"), F.col("amount_cents").alias("total_cents"),
                           F.array(F.struct("arrival_seq", "event_id", "amount_cents")).alias("latest"))
    profiles = KeyedTarget(spark, f"{work}/profiles", ["user_id"])
    jobs.run_to_end(parts.writeStream.foreachBatch(jobs.merge_totals(profiles, _profiles)), f"{work}/checkpoint")
    open_amounts = (F.col("amounts") % GROUP).cast("int")

    def cents(first: Column, n: Column | int) -> Column:
        return F.aggregate(F.slice("latest", first, n), F.lit(0).cast("long"), lambda s, x: s + x.amount_cents)

    stored = profiles.read_or_empty("user_id long, amounts long, total_cents long, "
                                    "latest array<struct<arrival_seq: long, event_id: long, amount_cents: long>>")
    return stored.select("user_id", "amounts", "total_cents", open_amounts.alias("open_amounts"), cents(F.lit(1), open_amounts).alias("open_cents"),
                         F.when(F.col("amounts") >= GROUP, cents(open_amounts + 1, F.lit(GROUP))).alias("group_cents")) \
        .select("user_id", "amounts", "total_cents", F.expr(f"group_cents div {GROUP}").alias("last_avg_cents"), "open_amounts", "open_cents")


def allowed_message_pairs(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The messages whose number was allowed when they were sent; every second
    one of a number is joined to the one before.

    A message that waits for its partner stays in the target, whatever becomes of
    the allowlist meanwhile.  The allowlist is loaded again only when it has a new
    version.  Only the numbers of a batch are paired again."""
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "allowed_message_pairs")
    columns = "msg_id long, msisdn string, sent_at timestamp, text string, version_time timestamp, out string"
    pairs = KeyedTarget(spark, f"{work}/pairs", ["msisdn"])

    def merge(stored: DataFrame | None, kept: DataFrame) -> DataFrame:
        others = None
        if stored is not None:
            numbers = kept.select("msisdn").distinct()
            others = stored.join(numbers, "msisdn", "left_anti")
            kept = kept.unionByName(stored.drop("out").join(numbers, "msisdn", "left_semi"))
        paired = ordered.pair_messages(kept, ["msisdn"], "text", ["sent_at", "msg_id"])
        paired = paired.select("msg_id", "msisdn", "sent_at", "text", "version_time", "out")
        return paired if others is None else paired.unionByName(others)

    def process(batch: DataFrame, batch_id: int) -> None:
        history.load_newer(table(spark, tables_dir, "allowlist_versions"), "version_time", f"{work}/allowlist")
        snapshots = spark.read.schema(SCHEMAS["allowlist_versions"]).parquet(f"{work}/allowlist")
        pairs.update(batch_id, dimensions.allowed_messages(batch, snapshots, version_time="version_time"), merge)

    feed = jobs.read_feed(spark, tables_dir, "sms_messages", max_files_per_trigger)
    jobs.run_to_end(feed.writeStream.foreachBatch(process), f"{work}/checkpoint")
    return pairs.read_or_empty(columns).select("msg_id", "msisdn", "version_time", "out")
