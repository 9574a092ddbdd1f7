"""Streaming jobs stopped half way and resumed from their checkpoint give
the same final table as the batch form: nothing lost, nothing twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_rows import bag
from rivulet.plans import changelog, dimensions, events, scores, streams
from rivulet.streaming import history


def _write_half(spark, source_dir, name, feed_dir, order, first: bool, extra=None):
    df = spark.read.parquet(f"{source_dir}/{name}.parquet")
    cut = df.approxQuantile(order, [0.5], 0.0)[0]
    part = df.where(F.col(order) <= cut) if first else df.where(F.col(order) > cut)
    if extra is not None:
        part = part.unionByName(extra)
    part.repartition(2).write.mode("append").parquet(f"{feed_dir}/{name}.parquet")
    return df.where(F.col(order) <= cut)


def test_ingest_resumes_without_loss_or_repeats(spark, odd_dir, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    first = _write_half(spark, odd_dir, "user_events", feed, "arrival_seq", True)
    streams.ingest_user_events(spark, feed, work)
    # The second half also replays some events already ingested before the stop.
    replays = first.limit(25)
    _write_half(spark, odd_dir, "user_events", feed, "arrival_seq", False, extra=replays)
    table = streams.ingest_user_events(spark, feed, work)
    expected = events.dedupe_user_events(spark, odd_dir).withColumn("event_date", F.to_date("event_time"))
    assert table.count() == expected.count()
    assert bag(table.select(*expected.columns).collect()) == bag(expected.collect())
    assert os.path.isdir(os.path.join(work, "table")) and any(
        d.startswith("event_date=") for d in os.listdir(os.path.join(work, "table")))


def test_changelog_sink_resumes_to_final_totals(spark, odd_dir, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    _write_half(spark, odd_dir, "changelog_lines", feed, "seq", True)
    streams.changelog_totals_upsert_sink(spark, feed, work)
    _write_half(spark, odd_dir, "changelog_lines", feed, "seq", False)
    final = streams.changelog_totals_upsert_sink(spark, feed, work)
    assert bag(final.collect()) == bag(changelog.changelog_score_totals(spark, odd_dir).collect())


def test_segment_state_survives_restart(spark, odd_dir, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    _write_half(spark, odd_dir, "user_events", feed, "arrival_seq", True)
    streams.purchase_segments_stream(spark, feed, work)
    _write_half(spark, odd_dir, "user_events", feed, "arrival_seq", False)
    out = streams.purchase_segments_stream(spark, feed, work)
    assert bag(out.collect()) == bag(events.purchase_segments(spark, odd_dir).collect())


def test_segments_go_on_from_rows_kept_with_more_columns(spark, small_dir, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    _write_half(spark, small_dir, "user_events", feed, "arrival_seq", True)
    streams._followed(spark, feed, "user_events", ["user_id"], "event_id", work, lambda ev: events.segments_at_purchases(ev, ["user_id"]))
    _write_half(spark, small_dir, "user_events", feed, "arrival_seq", False)
    out = streams.purchase_segments_stream(spark, feed, work)
    assert bag(out.collect()) == bag(events.purchase_segments(spark, small_dir).collect())


def test_global_segment_state_survives_restart(spark, odd_dir, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    _write_half(spark, odd_dir, "user_events", feed, "arrival_seq", True)
    streams.global_marker_segments_stream(spark, feed, work)
    _write_half(spark, odd_dir, "user_events", feed, "arrival_seq", False)
    out = streams.global_marker_segments_stream(spark, feed, work)
    assert bag(out.collect()) == bag(events.global_marker_segments(spark, odd_dir).collect())


def test_segments_over_many_micro_batches(spark, small_dir, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    df = spark.read.parquet(f"{small_dir}/user_events.parquet")
    cuts = df.approxQuantile("arrival_seq", [0.25, 0.5, 0.75], 0.0)
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col("arrival_seq") > lo)
        if hi is not None:
            part = part.where(F.col("arrival_seq") <= hi)
        part.coalesce(1).write.mode("append").parquet(f"{feed}/user_events.parquet")
    out = streams.purchase_segments_stream(spark, feed, work, max_files_per_trigger=1)
    assert bag(out.collect()) == bag(events.purchase_segments(spark, small_dir).collect())


@pytest.mark.parametrize("stream, batch, name, order", [
    (streams.purchase_segments_stream, events.purchase_segments, "user_events", "arrival_seq"),
    (streams.global_marker_segments_stream, events.global_marker_segments, "user_events", "arrival_seq"),
    (streams.inactivity_alerts_stream, events.inactivity_alerts, "user_events", "arrival_seq"),
    (streams.purchase_path_alerts_stream, dimensions.purchase_path_alerts, "user_events", "arrival_seq"),
    (streams.changelog_retractions_stream, changelog.changelog_retractions, "changelog_lines", "seq"),
    (streams.lateness_window_firings_stream, scores.lateness_window_firings, "score_events", "arrival_seq")])
def test_later_half_first_gives_the_same_rows(spark, small_dir, tmp_path, stream, batch, name, order):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    spark.read.parquet(f"{small_dir}/purchase_config.parquet").write.parquet(f"{feed}/purchase_config.parquet")
    _write_half(spark, small_dir, name, feed, order, False)
    stream(spark, feed, work)
    _write_half(spark, small_dir, name, feed, order, True)
    out, expected = stream(spark, feed, work), batch(spark, small_dir)
    assert bag(out.collect()) == bag(expected.select(*out.columns).collect())


def test_a_small_batch_computes_a_small_part_and_lost_rows_are_an_error(spark, tmp_path):
    schema = "user_id long, event_id long"
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    seen = []

    def counted(rows):
        seen.append(rows.count())
        return rows.groupBy("user_id").count()

    def run(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(schema).parquet(feed)
        out = history.follow(stream, ["user_id"], "event_id", work, f"{work}/checkpoint", counted)
        return sorted(map(tuple, out.collect()))

    assert run([(u, u) for u in range(200)]) == [(u, 1) for u in range(200)]
    # One user gets a new event and a copy of an old one.
    assert run([(7, 1000), (7, 7)]) == [(u, 2 if u == 7 else 1) for u in range(200)]
    assert seen == [200, 2]
    for kind in ("rows", "results"):
        newest = max(os.listdir(f"{work}/{kind}/data"))
        assert len([d for d in os.listdir(f"{work}/{kind}/data/{newest}") if d.startswith("target_bucket=")]) == 1
    os.rename(f"{work}/rows/manifest", f"{work}/lost")
    with pytest.raises(Exception, match="missing"):
        run([(8, 2000)])


def test_streams_without_a_key_write_from_many_tasks(spark, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    spark.range(400).repartition(4).write.parquet(feed)
    out = history.follow(spark.readStream.schema("id long").parquet(feed), [], "id", work, f"{work}/checkpoint",
                         lambda rows: rows.groupBy().count())
    assert out.first()[0] == 400
    files = [f for f in os.listdir(f"{work}/history/version=000000000000") if f.endswith(".parquet")]
    assert len(files) > 1


def test_purchase_path_alerts_resume_without_loss_or_repeats(spark, odd_dir, tmp_path):
    from rivulet.plans import dimensions

    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    _write_half(spark, odd_dir, "user_events", feed, "arrival_seq", True)
    for name in ("purchase_config",):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{feed}/{name}.parquet")
    streams.purchase_path_alerts_stream(spark, feed, work)
    _write_half(spark, odd_dir, "user_events", feed, "arrival_seq", False)
    out = streams.purchase_path_alerts_stream(spark, feed, work)
    expected = dimensions.purchase_path_alerts(spark, odd_dir)
    assert out.columns == expected.columns
    assert bag(out.collect()) == bag(expected.collect())


def test_account_snapshot_reloads_keep_newest_version(spark, odd_dir, tmp_path):
    from rivulet.plans import accounts

    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    # The newer half of the versions arrives first, so older versions reach
    # later reloads and must not overwrite newer ones.
    df = spark.read.parquet(f"{odd_dir}/accounts.parquet")
    micros = F.unix_micros("updated_at")
    cut = df.select(F.percentile_approx(micros, 0.5).alias("c")).first()["c"]
    df.where(micros > cut).write.mode("append").parquet(f"{feed}/accounts.parquet")
    streams.account_snapshot_upsert_stream(spark, feed, work)
    df.where(micros <= cut).write.mode("append").parquet(f"{feed}/accounts.parquet")
    out = streams.account_snapshot_upsert_stream(spark, feed, work)
    assert bag(out.collect()) == bag(accounts.account_snapshot_upsert(spark, odd_dir).collect())


def test_publish_dedup_keeps_smallest_id_across_restarts(spark, odd_dir, tmp_path):
    from rivulet.plans import topics

    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    df = spark.read.parquet(f"{odd_dir}/topic_messages.parquet")
    cut = df.approxQuantile("message_id", [0.5], 0.0)[0]
    # The later half arrives first, so some replays with smaller ids come after.
    df.where(F.col("message_id") > cut).write.mode("append").parquet(f"{feed}/topic_messages.parquet")
    streams.publish_dedup_stream(spark, feed, work)
    df.where(F.col("message_id") <= cut).write.mode("append").parquet(f"{feed}/topic_messages.parquet")
    out = streams.publish_dedup_stream(spark, feed, work)
    assert bag(out.collect()) == bag(topics.publish_dedup(spark, odd_dir).collect())


def test_retraction_stream_resumes_in_line_order(spark, odd_dir, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    _write_half(spark, odd_dir, "changelog_lines", feed, "seq", True)
    streams.changelog_retractions_stream(spark, feed, work)
    _write_half(spark, odd_dir, "changelog_lines", feed, "seq", False)
    out = streams.changelog_retractions_stream(spark, feed, work)
    assert bag(out.collect()) == bag(changelog.changelog_retractions(spark, odd_dir).collect())
    assert spark.read.parquet(f"{work}/aside").count() > 0


def test_ingest_with_bounded_dedupe_state(spark, odd_dir, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    _write_half(spark, odd_dir, "user_events", feed, "arrival_seq", True)
    streams.ingest_user_events(spark, feed, work, dedupe_within="2 hours")
    _write_half(spark, odd_dir, "user_events", feed, "arrival_seq", False)
    table = streams.ingest_user_events(spark, feed, work, dedupe_within="2 hours")
    expected = events.dedupe_user_events(spark, odd_dir).withColumn("event_date", F.to_date("event_time"))
    assert bag(table.select(*expected.columns).collect()) == bag(expected.collect())


def _config_reloads(spark, odd_dir, earlier_first: bool):
    """The rule table cut at its median update time into two reloads, each
    written as its own file; versions without an update time go with the
    earlier half."""
    df = spark.read.parquet(f"{odd_dir}/purchase_config.parquet")
    cut = df.agg(F.percentile_approx("updated_at", 0.5)).first()[0]
    earlier = df.where(F.col("updated_at").isNull() | (F.col("updated_at") <= F.lit(cut)))
    later = df.where(F.col("updated_at") > F.lit(cut))
    halves = [earlier, later] if earlier_first else [later, earlier]
    return [h.coalesce(1) for h in halves]


def _brute_force_config_changes(reloads):
    """Reloads replayed one after another in plain Python: the reference
    answer for the stream, as (published, late) bags."""
    from rivulet.plans.dimensions import CONFIG_CHANGE_ORDER, CONFIG_CONTENT

    def key(r):
        return tuple((r[c] is not None, r[c]) for c in CONFIG_CHANGE_ORDER)

    carried, published, late = {}, [], []
    for rows in reloads:
        for channel in sorted({r["channel"] for r in rows}, key=lambda c: (c is not None, c)):
            mine = sorted((r for r in rows if r["channel"] == channel), key=key)
            last = carried.get(channel)
            for r in mine:
                if last is not None and key(r) < key(last):
                    late.append(r)
                    continue
                if last is None or any(r[c] != last[c] for c in CONFIG_CONTENT):
                    published.append(r)
                last = r
            carried[channel] = last
    cols = ["channel", "updated_at", *CONFIG_CONTENT]
    return (bag([tuple(r[c] for c in cols) for r in published]),
            bag([tuple(r[c] for c in cols) for r in late]))


def test_config_change_stream_matches_batch_over_reloads(spark, odd_dir, tmp_path):
    from rivulet.plans import dimensions

    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    first, second = _config_reloads(spark, odd_dir, earlier_first=True)
    first.write.mode("append").parquet(f"{feed}/purchase_config.parquet")
    streams.config_change_events_stream(spark, feed, work, max_files_per_trigger=1)
    second.write.mode("append").parquet(f"{feed}/purchase_config.parquet")
    out = streams.config_change_events_stream(spark, feed, work, max_files_per_trigger=1)
    expected = dimensions.config_change_events(spark, odd_dir)
    assert bag(out.collect()) == bag(expected.select(*out.columns).collect())
    assert spark.read.parquet(f"{work}/late").count() == 0


def test_config_change_stream_sets_aside_versions_older_than_carried(spark, odd_dir, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    halves = _config_reloads(spark, odd_dir, earlier_first=False)
    for half in halves:
        half.write.mode("append").parquet(f"{feed}/purchase_config.parquet")
    out = streams.config_change_events_stream(spark, feed, work, max_files_per_trigger=1)
    published, late = _brute_force_config_changes([h.collect() for h in halves])
    cols = ["channel", "updated_at", "register_date", "history_purchase_times",
            "max_purchase_path_length"]
    assert bag(out.select(*cols).collect()) == published
    assert bag(spark.read.parquet(f"{work}/late").select(*cols).collect()) == late
    assert sum(late.values()) > 0


def test_a_new_allowlist_version_is_loaded_once_and_changes_later_messages_only(spark, tmp_path):
    import datetime as dt

    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")

    def at(second):
        return dt.datetime(2026, 3, 1, 0, 0, second)

    def add(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{feed}/{name}.parquet")

    def run():
        out = streams.allowlist_message_filter_stream(spark, feed, work)
        return sorted(r["msg_id"] for r in out.collect()), len([d for d in os.listdir(f"{work}/allowlist") if "loaded=" in d])

    # Made-up numbers and messages.
    versions, messages = "version_time timestamp, msisdn string", "msg_id long, msisdn string, sent_at timestamp, text string"
    add("allowlist_versions", [(at(10), "a"), (at(10), "b")], versions)
    add("sms_messages", [(1, "a", at(5), "early"), (2, "a", at(10), "x"), (3, "c", at(30), "x"), (4, None, at(11), "x")], messages)
    assert run() == ([2], 1)
    add("sms_messages", [(5, "b", at(12), "x")], messages)
    assert run() == ([2, 5], 1)
    add("allowlist_versions", [(at(20), "c")], versions)
    add("sms_messages", [(6, "c", at(31), "x"), (7, "a", at(32), "x"), (8, "a", at(19), "x")], messages)
    assert run() == ([2, 5, 6, 8], 2)
