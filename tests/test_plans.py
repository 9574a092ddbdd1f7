"""Physical plans: filters and column pruning reach the Parquet scan, no
plan pairs all rows (cartesian or nested-loop joins), ordered scans split
their windows by bucket, and the hot paths stay in JVM expressions."""

from __future__ import annotations

import contextlib
import io

import pytest

from table_rows import bag
from rivulet.plans import accounts, changelog, dimensions, events, logs, scores, topics


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_filter_and_projection_reach_the_scan(spark, small_dir):
    text = plan(events.filter_purchases(spark, small_dir))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in text
    assert "ReadSchema: struct<event_id:bigint,event_time:timestamp,user_id:bigint,event_type:string," \
           "amount_cents:bigint>" in text


@pytest.mark.parametrize("query", [
    accounts.event_account_left_join, accounts.account_activity_full_join,
    accounts.account_enrichment, dimensions.allowlist_message_filter,
    dimensions.purchase_path_alerts, scores.score_label_window_join,
    scores.lateness_window_firings, events.purchase_segments, logs.sliding_word_count,
])
def test_no_all_pairs_joins(spark, small_dir, query):
    text = plan(query(spark, small_dir))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_split_scan_windows_are_partitioned_by_bucket(spark, small_dir):
    text = plan(events.running_amount_total(spark, small_dir, rows_per_bucket=100))
    assert "_scan_bucket" in text
    window_lines = [line for line in text.splitlines() if "Window [" in line]
    assert window_lines and all("_scan_bucket" in line or "specifiedwindowframe" in line
                                for line in window_lines)


def test_no_python_in_relational_hot_paths(spark, small_dir):
    for query in (events.running_amount_per_user, accounts.event_account_inner_join,
                  logs.word_count, scores.lateness_row_tags):
        text = plan(query(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_words_are_counted_in_more_parts_as_lines_grow(spark, small_dir):
    whole, dealt = (logs.sliding_word_count(spark, small_dir, part_bytes=n) for n in (1 << 30, 1000))
    size = spark.read.parquet(f"{small_dir}/log_lines.parquet").selectExpr("sum(octet_length(line))").first()[0]
    assert f", {size // 1000 + 1}), REPARTITION_BY_NUM" in plan(dealt)
    assert bag(whole.collect()) == bag(dealt.collect())


def test_payloads_are_decoded_once(spark, small_dir):
    text = plan(topics.encode_profile_payloads(spark, small_dir))
    assert text.count("ArrowEvalPython [decode") == 1
    assert text.count("ArrowEvalPython [") == 2


def test_channel_rules_are_broadcast_after_a_size_check(spark, small_dir):
    text = plan(dimensions.channel_config_broadcast_join(spark, small_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_window_firings_send_expired_rows_to_the_late_output(spark, odd_dir, tmp_path):
    late = str(tmp_path / "late")
    firings = scores.lateness_window_firings(spark, odd_dir, late_output=late)
    assert firings.count() > 0
    written = spark.read.parquet(late)
    expected = scores.late_row_capture(spark, odd_dir)
    assert written.count() > 0
    assert bag(written.collect()) == bag(expected.collect())


def test_counters_come_with_the_word_count(spark, odd_dir, tmp_path):
    counts_path = str(tmp_path / "counts")
    row = logs.observe_counts(spark, odd_dir, counts_output=counts_path).first()
    counts = spark.read.parquet(counts_path)
    assert counts.count() > 0
    assert counts.agg({"count": "sum"}).first()[0] == row["words"]


def test_each_route_has_its_own_output(spark, odd_dir, tmp_path):
    import os

    path = str(tmp_path / "routes")
    out = logs.log_level_routing(spark, odd_dir, output=path)
    folders = {d for d in os.listdir(path) if d.startswith("route=")}
    assert {f"route={r}" for r in ("main", "info", "warn", "error")} <= folders
    assert out.count() == spark.read.parquet(f"{odd_dir}/log_lines.parquet").count()


def test_bad_lines_are_set_aside(spark, odd_dir, tmp_path):
    rejects, quarantine = str(tmp_path / "rejects"), str(tmp_path / "quarantine")
    logs.parse_log_lines(spark, odd_dir, rejects_output=rejects)
    assert bag(spark.read.parquet(rejects).collect()) == bag(
        logs.parse_log_lines_rejects(spark, odd_dir).collect())
    changelog.changelog_score_totals(spark, odd_dir, quarantine_output=quarantine)
    written = spark.read.parquet(quarantine)
    assert written.count() > 0
    assert bag(written.collect()) == bag(changelog.changelog_quarantine(spark, odd_dir).collect())


def test_unparsed_scores_are_set_aside_and_fail_a_strict_run(spark, odd_dir, tmp_path):
    rejects = str(tmp_path / "rejects")
    out = changelog.cast_exprs(spark, odd_dir, rejects_output=rejects)
    written = spark.read.parquet(rejects)
    assert written.count() == out.where("score IS NULL").count() > 0
    with pytest.raises(Exception):
        changelog.cast_strict(spark, odd_dir).collect()


def test_column_forms_equal_their_sql_forms(spark, odd_dir):
    from rivulet.plans import topics

    assert bag(topics.name_udf_chain_columns(spark, odd_dir).collect()) == bag(
        topics.name_udf_chain(spark, odd_dir).collect())
    counts = topics.tumbling_name_counts(topics.name_records(spark, odd_dir))
    sql = topics.tumbling_name_counts_sql(spark, odd_dir)
    assert bag(counts.select(*sql.columns).collect()) == bag(sql.collect())


def test_database_write_run_twice_adds_no_row_twice(spark, odd_dir, tmp_path):
    from rivulet.plans.common import accounts_now

    url = f"jdbc:derby:{tmp_path}/db;create=true"
    first = accounts.write_current_accounts(spark, odd_dir, url, run_id="a")
    again = accounts.write_current_accounts(spark, odd_dir, url, run_id="a")
    current = accounts_now(spark, odd_dir).select("account_id", "name", "age", "money")
    assert first.count() == again.count() == current.count()
    assert bag(again.collect()) == bag(current.collect())
    later = accounts.write_current_accounts(spark, odd_dir, url, run_id="b")
    assert later.count() == 2 * current.count()
