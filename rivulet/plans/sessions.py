"""What users do from visit to visit: sessions, the way to a purchase, where
purchases come from, who returns, and which customers matter most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import scan as S
from rivulet.operators.scan import DEFAULT_ROWS_PER_BUCKET
from rivulet.operators.sessions import SESSION, STARTS, with_sessions
from rivulet.operators.joins import broadcast_if_small
from rivulet.plans.common import ACCOUNT_VERSION_ORDER, table, user_events
from rivulet.session import ensure_checkpoint_dir

ORDER = ["event_time", "event_id"]
#: Seconds without an event after which a user's next event starts a new session.
PAUSE = 9


def _at(condition: Column) -> Column:
    """The place in order of events that meet a condition."""
    return F.when(condition, F.struct(*ORDER))


def user_sessions(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each user's sessions, with their purchases and whether a cart was left:
    something was put in it after the last purchase."""
    events = user_events(spark, tables_dir).select("user_id", *ORDER, "event_type", "amount_cents")
    bought, carted = F.col("event_type") == "purchase", F.col("event_type") == "cart_add"
    sessions = with_sessions(events, ["user_id"], "event_time", ORDER, PAUSE, rows_per_bucket).groupBy("user_id", SESSION).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.count_if(bought).alias("purchases"),
        F.sum(F.when(bought, F.col("amount_cents"))).alias("purchase_cents"),
        F.max(_at(bought)).alias("last_purchase"), F.max(_at(carted)).alias("last_cart"))
    abandoned = F.col("last_cart").isNotNull() & (F.col("last_purchase").isNull() | (F.col("last_cart") > F.col("last_purchase")))
    return sessions.select("user_id", "session_start", "session_end", "events", "purchases", "purchase_cents",
                           F.coalesce(abandoned, F.lit(False)).alias("abandoned_cart"))


def session_funnel(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """How many sessions get from a view to a filled cart to a purchase, in this
    order, by the channel and hour in which they began."""
    events = user_events(spark, tables_dir).select("user_id", *ORDER, "event_type", "channel")
    # A view came before in the same session if the user's last view is not older than its start.
    staged = with_sessions(events, ["user_id"], "event_time", ORDER, PAUSE, rows_per_bucket, also=[
        S.running_count("_place"), S.last_value("_began", F.when(F.col(STARTS), F.struct(*ORDER, "channel"))),
        S.last_value("_view", _at(F.col("event_type") == "view"))])
    carted = (F.col("event_type") == "cart_add") & (F.col("_view") >= F.struct(*[f"_began.{c}" for c in ORDER]))
    # Places are plain numbers, so that sessions are hashed together and need not be sorted once more.
    sessions = staged.groupBy("user_id", SESSION, F.col("_began.channel").alias("channel"),
                              F.date_trunc("hour", "_began.event_time").alias("hour")).agg(
        F.max((F.col("event_type") == "view").cast("int")).alias("viewed"),
        F.min(F.when(carted, F.col("_place"))).alias("cart"),
        F.max(F.when(F.col("event_type") == "purchase", F.col("_place"))).alias("purchase"))
    return sessions.groupBy("channel", "hour").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("viewed").cast("long").alias("viewed"),
        F.count("cart").alias("carted"), F.count_if(F.col("purchase") > F.col("cart")).alias("bought"))


def purchase_attribution(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each purchase with the referral that its user followed last: the latest
    event, up to the purchase itself, whose details name a source (``ref=``)."""
    field = F.try_element_at(F.filter(F.split("detail", "&"), lambda f: f.startswith("ref=")), F.lit(1))
    events = user_events(spark, tables_dir).withColumn("field", field).select(
        "user_id", *ORDER, "event_type", "amount_cents", F.expr("substring(field, 5)").alias("source"))
    referral = F.when(F.col("source") != "", F.struct("source", "event_id", "event_time"))
    followed = S.ordered_scan(events, [S.last_value("referral", referral)], ORDER, ["user_id"], rows_per_bucket)
    return followed.where(F.col("event_type") == "purchase").select(
        "event_id", "user_id", "event_time", "amount_cents", "referral.source",
        F.col("referral.event_id").alias("ref_event_id"), F.col("referral.event_time").alias("ref_time"))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users who first appeared in each hour, how many were active in that
    hour and in each later one."""
    hours = user_events(spark, tables_dir).select("user_id", F.date_trunc("hour", "event_time").alias("hour")).distinct()
    first = hours.groupBy("user_id").agg(F.min("hour").alias("cohort"))
    active = hours.join(first, "user_id").groupBy(
        "cohort", F.expr("int((unix_seconds(hour) - unix_seconds(cohort)) div 3600)").alias("hours_later")) \
        .agg(F.count(F.lit(1)).alias("active_users"))
    users = active.where("hours_later = 0").select("cohort", F.col("active_users").alias("cohort_users"))
    return active.join(users, "cohort").select("cohort", "hours_later", "cohort_users", "active_users")


def _points(rows: DataFrame, value: str, score: str, rows_per_bucket: int) -> DataFrame:
    """A score from 1 to 5 for each distinct ``value``, by how many of the rows
    have a smaller one.  Only the distinct values are put in order."""
    values = rows.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    below = S.ordered_scan(values, [S.running_sum("below", "n", inclusive=False)], [value], (), rows_per_bucket)
    return below.select(value, F.expr(f"int(1 + (5 * below) div {max(1, rows.count())})").alias(score))


def customer_scores(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every current account that has bought something, scored from 1 to 5 on how
    recently, how often and for how much, compared with all others."""
    from rivulet.operators.relational import latest_per_key

    versions = table(spark, tables_dir, "accounts").withColumn("live", ~F.col("is_deleted"))
    current = latest_per_key(versions, ["account_id"], [*ACCOUNT_VERSION_ORDER, "live"], ["live"]).where("live")
    customers = user_events(spark, tables_dir).where("event_type = 'purchase'").groupBy("user_id").agg(
        F.max("event_time").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("total_cents")) \
        .join(current.select(F.col("account_id").alias("user_id")), "user_id", "left_semi")
    ensure_checkpoint_dir(spark)
    customers = scored = customers.checkpoint()
    for value, score in (("last_purchase", "recency"), ("purchases", "frequency"), ("total_cents", "monetary")):
        scored = scored.join(broadcast_if_small(_points(customers, value, score, rows_per_bucket)), value)
    return scored.select("user_id", "last_purchase", "purchases", "total_cents", "recency", "frequency", "monetary")
