"""Jobs over changing dimensions: the SMS allowlist, currency rates and the
per-channel purchase rules, joined with the fact streams they govern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import dimensions, joins, ordered
from rivulet.operators.relational import latest_per_key
from rivulet.operators import scan as S
from rivulet.operators.scan import DEFAULT_ROWS_PER_BUCKET
from rivulet.plans.common import table, user_events

# Tie-break of channel rule versions sharing one update time: greatest
# max_purchase_path_length, then history_purchase_times; nulls lowest.
CONFIG_VERSION_ORDER = ["updated_at", "max_purchase_path_length", "history_purchase_times"]


def allowlist_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allowlist after its last version change: the newest snapshot only."""
    versions = table(spark, tables_dir, "allowlist_versions")
    return dimensions.latest_snapshot(versions, "version_time").select("msisdn").distinct()


def allowed_messages(messages: DataFrame, versions: DataFrame,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, version_time: str | None = None) -> DataFrame:
    """Messages whose number is in the allowlist snapshot in force when they
    were sent (each snapshot replaces the previous one).  ``version_time``
    names a column to add with the time of that snapshot.

    The snapshot in force is found with an as-of scan over the snapshot
    times; membership is then a semi-join on (snapshot time, number), which
    adaptive execution splits when one number sends a large share.
    """
    snapshot_times = versions.select("version_time").distinct()
    msgs = messages.where(F.col("msisdn").isNotNull())
    stamped = joins.as_of_join(msgs, snapshot_times, None, "sent_at", "version_time",
                               ["msg_id"], [], F.col("version_time"), "_in_force",
                               rows_per_bucket)
    members = versions.select(F.col("version_time").alias("_in_force"), "msisdn").distinct()
    kept = joins.semi_join(stamped.where(F.col("_in_force").isNotNull()), members,
                           ["_in_force", "msisdn"])
    return kept.select(*messages.columns, *([F.col("_in_force").alias(version_time)] if version_time else []))


def allowlist_message_filter(spark: SparkSession, tables_dir: str,
                             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Text messages allowed by the snapshot in force when they were sent."""
    return allowed_messages(table(spark, tables_dir, "sms_messages"),
                            table(spark, tables_dir, "allowlist_versions"), rows_per_bucket)


def pair_messages(spark: SparkSession, tables_dir: str,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per number, odd messages pass; even ones are joined to the previous."""
    sms = table(spark, tables_dir, "sms_messages").where(F.col("msisdn").isNotNull())
    out = ordered.pair_messages(sms, ["msisdn"], "text", ["sent_at", "msg_id"], rows_per_bucket)
    return out.select("msg_id", "msisdn", "out")


def rates_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per currency, the rate rows at the latest time not after the middle of
    the history (truncated to the second); ties all kept."""
    rates = table(spark, tables_dir, "rate_history")
    bounds = rates.select(F.min("rowtime").alias("lo"), F.max("rowtime").alias("hi"))
    at = bounds.select(F.date_trunc("second", F.timestamp_micros(
        F.unix_micros("lo") + F.floor((F.unix_micros("hi") - F.unix_micros("lo")) / 2)
        .cast("long"))).alias("at")).scalar()
    return snapshot_as_of(rates, "currency", "rowtime", at).select("currency", "rowtime", "rate")


def snapshot_as_of(history, key: str, ts: str, at) -> DataFrame:
    """Per key, every row at the key's greatest time not after ``at``.

    The per-key latest time is a partial aggregate (one row per key), joined
    back on (key, time); keys with no row by ``at`` are absent.
    """
    before = history.where(F.col(ts) <= at)
    latest = before.groupBy(key).agg(F.max(ts).alias(ts))
    return before.join(latest, [key, ts], "left_semi")


def purchase_value_by_currency(spark: SparkSession, tables_dir: str,
                               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each hour's purchases valued in every currency, each purchase at the rate
    in force at its moment.

    A rate holds for a stretch of time, and so does an hour.  What was bought in
    a stretch is the difference of two running totals, read at its ends.  So the
    purchases are scanned once, together with the moments at which any rate or
    hour begins, and none is paired with a currency.
    """
    bought = user_events(spark, tables_dir).where("event_type = 'purchase' and amount_cents is not null").select(
        F.unix_micros("event_time").alias("at"), F.lit(1).alias("kind"), "event_id", "amount_cents")
    hour = 3_600_000_000
    ends = bought.agg(F.min(F.expr(f"at - pmod(at, {hour})")).alias("low"), F.max(F.expr(f"at - pmod(at, {hour}) + {hour}")).alias("high"))
    rates = dimensions.validity_ranges(table(spark, tables_dir, "rate_history"), ["currency"], "rowtime", ["rate"], rows_per_bucket)
    # Stretches with one rate within one hour, between the first and last purchases.
    low, high = ends.select("low").scalar(), ends.select("high").scalar()
    held = rates.select("currency", "rate", F.greatest(F.unix_micros("valid_from"), low).alias("start"),
                        F.least(F.coalesce(F.unix_micros("valid_to"), high), high).alias("stop")).where("start < stop")
    stretches = held.withColumn("hour", F.explode(F.expr(
        f"sequence(start - pmod(start, {hour}), stop - 1 - pmod(stop - 1, {hour}), {hour})"))).select(
        "currency", "rate", "hour", F.greatest("start", "hour").alias("start"), F.least("stop", F.col("hour") + hour).alias("stop"))
    moments = stretches.select(F.col("start").alias("at")).union(stretches.select("stop")).distinct().select(
        "at", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("event_id"), F.lit(0).cast("long").alias("amount_cents"))
    totals = S.ordered_scan(bought.unionAll(moments), [S.running_sum("n", F.col("kind").cast("long")), S.running_sum("cents", "amount_cents")],
                            ["at", "kind", "event_id"], (), rows_per_bucket).where("kind = 0")
    first = totals.select(F.col("at").alias("start"), F.col("n").alias("n0"), F.col("cents").alias("cents0"))
    last = totals.select(F.col("at").alias("stop"), F.col("n").alias("n1"), F.col("cents").alias("cents1"))
    start = F.timestamp_micros("hour")
    return stretches.join(first, "start").join(last, "stop").where("n1 > n0").groupBy("currency", "hour").agg(
        F.sum(F.expr("n1 - n0")).alias("purchases"), F.sum(F.expr("(cents1 - cents0) * rate")).alias("value")).select(
        "currency", start.alias("window_start"), (start + F.expr("interval 1 hour")).alias("window_end"), "purchases", "value")


def _configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "purchase_config")


def current_config(configs: DataFrame) -> DataFrame:
    """Each channel's newest rule version."""
    return latest_per_key(configs, ["channel"], CONFIG_VERSION_ORDER)


def channel_config_broadcast_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events joined to their channel's current rule; the rule table (one row
    per channel) is copied to every task after its size is checked."""
    ev = user_events(spark, tables_dir).select("event_id", "channel")
    cfg = current_config(_configs(spark, tables_dir)).select(
        "channel", "max_purchase_path_length", "history_purchase_times")
    joined = ev.join(joins.broadcast_if_small(cfg), "channel", "inner")
    return joined.select("event_id", "channel", "max_purchase_path_length", "history_purchase_times")


def config_versions_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel seen in events with the list of its rule versions.

    The nested-loop broadcast of the original becomes an equi-join on the
    channel against the version lists (one row per channel), which adaptive
    execution broadcasts when small; an unmatched channel gets [].
    """
    channels = user_events(spark, tables_dir).where(F.col("channel").isNotNull()) \
        .select("channel").distinct()
    versions = _configs(spark, tables_dir).groupBy("channel").agg(
        F.array_sort(F.collect_list(F.struct("updated_at", "max_purchase_path_length")))
        .alias("versions"))
    joined = channels.join(versions, "channel", "left")
    empty = F.array().cast("array<struct<updated_at:timestamp,max_purchase_path_length:int>>")
    return joined.select("channel", F.coalesce("versions", empty).alias("versions"))


def configured_channel_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose channel is in the set of configured channels."""
    ev = user_events(spark, tables_dir).select("event_id", "channel")
    channels = _configs(spark, tables_dir).select("channel").distinct()
    kept = joins.semi_join(ev, joins.broadcast_if_small(channels), ["channel"])
    return kept.select("event_id", "channel")


# Order of a channel's rule versions when looking for changes (ascending,
# nulls first), and the columns that make up a version's content.
CONFIG_CHANGE_ORDER = ["updated_at", "max_purchase_path_length", "history_purchase_times",
                       "register_date"]
CONFIG_CONTENT = ["register_date", "history_purchase_times", "max_purchase_path_length"]
CONFIG_CHANGE_COLUMNS = ["channel", "updated_at", *CONFIG_CONTENT]


def config_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule versions published only when their content changed."""
    cfg = _configs(spark, tables_dir)
    order = [F.col(c).asc_nulls_first() for c in CONFIG_CHANGE_ORDER]
    changed = dimensions.changed_versions(cfg, "channel", order, CONFIG_CONTENT)
    return changed.select(*CONFIG_CHANGE_COLUMNS)


def purchase_paths(events: DataFrame, configs: DataFrame,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each purchase scored by its path length since the previous purchase
    and its earlier purchase count, against the channel rule in force."""
    bought = F.col("event_type").eqNullSafe("purchase")
    ev = events.where(F.col("channel").isNotNull()).select("event_id", "user_id", "channel", "event_time", "arrival_seq", bought.alias("bought"))
    keys, order = ["user_id", "channel"], ["arrival_seq", "event_id"]
    placed = S.ordered_scan(ev, [S.running_count("place"), S.running_sum("earlier_purchases", F.col("bought").cast("long"), inclusive=False)],
                            order, keys, rows_per_bucket)
    # The path is what lies between a purchase and the one before it.
    purchases = S.ordered_scan(placed.where("bought"), [S.last_value("before", "place", inclusive=False)], order, keys, rows_per_bucket)
    path_length = F.col("place") - F.coalesce("before", F.lit(0)) - 1
    return score_purchases(
        purchases.select("event_id", "user_id", "channel", "event_time", path_length.alias("path_length"),
                         F.col("earlier_purchases").cast("int").alias("earlier_purchases")),
        configs, rows_per_bucket)


def score_purchases(purchases: DataFrame, configs: DataFrame,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Purchases (event_id, user_id, channel, event_time, path_length,
    earlier_purchases) against their channel's rule version in force at the
    event: thresholds and the two flags, null where no threshold applies."""
    rules = joins.as_of_join(
        purchases, configs, "channel", "event_time", "updated_at", ["event_id"],
        CONFIG_VERSION_ORDER[1:], F.struct("max_purchase_path_length", "history_purchase_times"),
        "_rule", rows_per_bucket)
    max_path = F.col("_rule.max_purchase_path_length")
    min_history = F.col("_rule.history_purchase_times")
    return rules.select(
        "event_id", "user_id", "channel", "event_time",
        F.col("path_length").cast("int").alias("path_length"),
        F.col("earlier_purchases").cast("int").alias("earlier_purchases"),
        max_path.alias("max_path"), min_history.alias("min_history"),
        (F.col("path_length") > max_path).alias("long_path"),
        (F.col("earlier_purchases") >= min_history).alias("repeat_buyer"))


PURCHASE_ALERT_SCHEMA = ("event_id long, user_id long, channel string, event_time timestamp, "
                         "path_length int, earlier_purchases int, max_path int, min_history int, "
                         "long_path boolean, repeat_buyer boolean")


def channel_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel rule versions (one row per channel and update time)."""
    return _configs(spark, tables_dir)


def purchase_path_alerts(spark: SparkSession, tables_dir: str,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per user and channel, each purchase against the rule in force."""
    return purchase_paths(user_events(spark, tables_dir), _configs(spark, tables_dir),
                          rows_per_bucket)
