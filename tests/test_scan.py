"""The bucketed ordered scan against a plain Python model: random keys,
ties on the leading order column, nulls, and buckets of a few rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.operators import scan as S
from rivulet.plans import sessions
from rivulet.sources.tables import SCHEMAS
from table_rows import bag

ROWS = st.lists(
    st.tuples(st.sampled_from([1, 2, 3]), st.integers(0, 12),
              st.one_of(st.none(), st.integers(-50, 50))),
    min_size=0, max_size=40)


def model(rows):
    """Per key, in (seq, id) order: inclusive sum (nulls add 0), exclusive
    max, last non-null so far, and the next row's seq."""
    out = {}
    by_key = {}
    for rid, (key, seq, value) in enumerate(rows):
        by_key.setdefault(key, []).append((seq, rid, value))
    for key, items in by_key.items():
        items.sort()
        total, best, last = 0, None, None
        for i, (seq, rid, value) in enumerate(items):
            total += value or 0
            prev_max = best
            if value is not None:
                best = value if best is None else max(best, value)
                last = value
            nxt = items[i + 1][0] if i + 1 < len(items) else None
            out[rid] = (total, prev_max, last, nxt)
    return out


@settings(max_examples=25, deadline=None)
@given(ROWS, st.integers(1, 6))
def test_bucketed_scan_matches_model(spark, rows, per_bucket):
    df = spark.createDataFrame([(rid, k, s, v) for rid, (k, s, v) in enumerate(rows)],
                               "rid long, k long, seq long, v long")
    scans = [S.running_sum("total", "v"), S.running_max("prev_max", "v", inclusive=False),
             S.last_value("last", "v"), S.next_value("nxt", F.col("seq"))]
    got = S.ordered_scan(df, scans, ["seq", "rid"], ["k"], rows_per_bucket=per_bucket)
    result = {r["rid"]: (r["total"], r["prev_max"], r["last"], r["nxt"]) for r in got.collect()}
    assert result == model(rows)


@settings(max_examples=15, deadline=None)
@given(ROWS, st.integers(1, 6))
def test_scan_from_the_last_row_to_the_first(spark, rows, per_bucket):
    df = spark.createDataFrame([(rid, k, s, v) for rid, (k, s, v) in enumerate(rows)], "rid long, k long, seq long, v long")
    scans = [S.running_sum("total", "v"), S.running_max("prev_max", "v", inclusive=False),
             S.last_value("last", "v"), S.next_value("nxt", -F.col("seq"))]
    got = S.ordered_scan(df, scans, ["seq", "rid"], ["k"], rows_per_bucket=per_bucket, descending=True)
    turned = model([(k, -s, v) for k, s, v in reversed(rows)])
    assert {len(rows) - 1 - r["rid"]: (r["total"], r["prev_max"], r["last"], r["nxt"]) for r in got.collect()} == turned


def test_unkeyed_scan_over_many_buckets(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("seq"), (F.col("id") % 7).alias("v"))
    out = S.ordered_scan(df, [S.running_sum("total", "v")], ["seq"], (), rows_per_bucket=300)
    got = {r["seq"]: r["total"] for r in out.collect()}
    running, expected = 0, {}
    for i in range(5000):
        running += i % 7
        expected[i] = running
    assert got == expected


def test_ties_on_leading_order_stay_in_one_bucket(spark):
    rows = [(i, 5 if i < 30 else i, 1) for i in range(60)]
    df = spark.createDataFrame(rows, "rid long, seq long, v long")
    splits = S.bucket_splits(df, "seq", rows_per_bucket=10)
    staged = S.with_buckets(df, "seq", splits)
    buckets = {r["_scan_bucket"] for r in staged.where("seq = 5").collect()}
    assert len(buckets) == 1


def test_more_buckets_than_quantile_probes(spark):
    df = spark.range(5000)
    assert len(S.bucket_splits(df, "id", rows_per_bucket=2)) > S.QUANTILE_PROBES
    out = S.ordered_scan(df, [S.running_count("n")], ["id"], rows_per_bucket=2)
    assert out.where("n <> id + 1").isEmpty() and out.count() == 5000


def test_the_steps_of_sessions_share_their_buckets(spark, small_dir, monkeypatch):
    expected, sized, splits = sessions.session_funnel(spark, small_dir).collect(), [], S.bucket_splits
    monkeypatch.setattr(S, "bucket_splits", lambda *args: sized.append(args) or splits(*args))
    found = sessions.session_funnel(spark, small_dir, rows_per_bucket=300).collect()
    assert len(sized) == 1 and splits(*sized[0])
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_many_users_need_no_buckets_unless_one_is_busy(spark, small_dir):
    users = spark.read.parquet(f"{small_dir}/user_events.parquet").groupBy("user_id").agg(F.countDistinct("event_id").alias("n"))
    most, total = users.agg(F.max("n"), F.sum("n")).first()
    assert most < total

    def joins(rows_per_bucket):
        return "Join" in sessions.session_funnel(spark, small_dir, rows_per_bucket)._jdf.queryExecution().optimizedPlan().toString()

    assert not joins(most) and joins(most - 1)


def test_funnel_of_events_without_user_channel_or_type(spark, tmp_path):
    # Made up: a user's events are (second, user, channel, type), some of them delivered twice.
    rows = [(0, None, None, "view"), (1, None, "app", "cart_add"), (2, None, None, "purchase"), (11.5, None, None, "purchase"),
            (0, 1, "app", None), (1, 1, None, "cart_add"), (1, 1, "web", "view"), (2, 1, "app", "purchase"),
            (0, 2, "app", "view"), (9, 2, "app", "cart_add"), (9, 2, "app", "purchase"), (3600, 2, "web", None)]
    start = dt.datetime(2026, 3, 2)
    events = [(n, n, start + dt.timedelta(seconds=s), user, channel, kind, None, None, None) for n, (s, user, channel, kind) in enumerate(rows)]
    spark.createDataFrame(events + events[::3], SCHEMAS["user_events"]).write.parquet(f"{tmp_path}/user_events.parquet")
    for rows_per_bucket in (100, 2):
        found = sessions.session_funnel(spark, str(tmp_path), rows_per_bucket).collect()
        assert bag(found) == bag([(None, start, 2, 1, 1, 1), ("app", start, 2, 2, 1, 1), ("web", start + dt.timedelta(hours=1), 1, None, 0, 0)])
