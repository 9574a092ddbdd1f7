"""Live tables: parts of a feed in any order, with stops between them, give the
same rows as the whole feed at once.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from rivulet.plans import live
from rivulet.sources.tables import SCHEMAS
from table_rows import  rows_of


def at(second: float) -> dt.datetime:
    return dt.datetime(2026, 3, 2) + dt.timedelta(seconds=second)


def add(spark, feed, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{feed}/{name}.parquet")


def event(number, second, user, kind="view", cents=None, channel="app", skus=None):
    return (number, number, at(second), user, channel, kind, cents, skus, None)


def test_a_job_counts_only_what_comes_after_its_first_start(spark, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")

    def run():
        return [(r.channel, r.window_start, r.events, r.users, r.purchases, r.amount_cents)
                for r in live.live_channel_activity(spark, feed, work).orderBy("channel", "window_start").collect()]

    add(spark, feed, "user_events", [event(1, 0, 1), event(2, 90, 1)])
    assert run() == []
    add(spark, feed, "user_events", [event(3, 1, 1, "purchase", 5), event(4, 2, 2), event(5, 59.9, 1, channel=None)])
    first = [(None, at(0), 1, 1, 0, None), ("app", at(0), 2, 2, 1, 5)]
    assert run() == first
    # A copy of an event, a late one of a known user, and a new window.
    add(spark, feed, "user_events", [event(3, 1, 1, "purchase", 5), event(6, 3, 2, "purchase"), event(7, 60, 1)])
    assert run() == [first[0], ("app", at(0), 3, 2, 2, 5), ("app", at(60), 1, 1, 0, None)]


def test_late_scores_and_labels_correct_their_window(spark, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")

    def run():
        return rows_of(live.live_class_report(spark, feed, work).drop("window_end"))

    add(spark, feed, "score_events", [(1, at(0), "s", "c1", "math", 4.0), (2, at(7), "s", "c1", "math", None)])
    add(spark, feed, "class_labels", [("c1", "b", at(1)), ("c2", "x", at(1)), ("c1", None, at(2))])
    late = ("c1", at(5), 1, None, None, [])
    assert run() == [("c1", at(0), 1, 4.0, 4.0, ["b"]), late]
    add(spark, feed, "score_events", [(1, at(0), "s", "c1", "math", 4.0), (3, at(4.9), "t", "c1", "math", 1.0)])
    add(spark, feed, "class_labels", [("c1", "a", at(3)), ("c1", "b", at(4))])
    assert run() == [("c1", at(0), 2, 5.0, 2.5, ["a", "b"]), late]
