"""Keyed targets: small batches write little, and old versions go."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from rivulet.plans import live, streams
from rivulet.sources.tables import ACCOUNTS
from rivulet.streaming import jobs
from rivulet.streaming.target import BUCKET, KeyedTarget
from table_rows import rows_of


def counted(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def folders(path):
    return sorted(d for d in os.listdir(path) if not d.startswith(("_", ".")))


def test_a_batch_of_one_key_writes_one_bucket_and_two_versions_stay(spark, tmp_path):
    root = str(tmp_path / "t")
    add = jobs.merge_totals(KeyedTarget(spark, root, ["k"]), counted)
    add(spark.range(300).selectExpr("id k", "1L n"), 0)
    for batch in range(1, 5):
        add(spark.createDataFrame([(7, 10), (7, 1)], "k long, n long"), batch)
        newest = folders(f"{root}/data")[-1]
        assert len([d for d in folders(f"{root}/data/{newest}") if d.startswith(BUCKET)]) == 1
    # A batch that runs again changes nothing.
    add(spark.createDataFrame([(7, 10), (7, 1)], "k long, n long"), 4)
    assert rows_of(KeyedTarget(spark, root, ["k"]).read()) == sorted(((k, 45 if k == 7 else 1) for k in range(300)), key=repr)
    assert folders(f"{root}/manifest") == ["version=3", "version=4"]
    assert len(folders(f"{root}/data")) == 3


def test_buckets_grow_and_may_become_empty(spark, tmp_path):
    target = KeyedTarget(spark, str(tmp_path / "t"), ["k"], rows_per_bucket=5)
    put = jobs.merge_updates(target, lambda rows: rows.where("n > 0"))
    put(spark.range(1000).selectExpr("id k", "1L n"), 0)
    put(spark.createDataFrame([(3, 5), (None, 2)], "k long, n long"), 1)
    assert target._manifest()[1][0]["buckets"] > 32
    assert target.read().count() == 1001 and target.read().where("k = 3 and n = 5 or k is null and n = 2").count() == 2
    put(spark.range(1000).selectExpr("id k", "0L n"), 2)
    assert rows_of(target.read()) == [(None, 2)]
    put(spark.createDataFrame([], "k long, n long"), 3)
    assert rows_of(target.read()) == [(None, 2)]
    put(spark.createDataFrame([(None, 0)], "k long, n long"), 4)
    assert rows_of(target.read()) == []


def test_accounts_reload_on_the_first_poll_or_by_the_flag(spark, tmp_path):
    feed, work, flag = (str(tmp_path / x) for x in ("feed", "work", "flag"))
    asked, seen = streams.reload_flag(spark, flag), []

    def add(account, money, second):
        row = (account, "n", 30, money, None, dt.datetime(2026, 3, 1, 0, 0, second), False)
        spark.createDataFrame([row], ACCOUNTS).coalesce(1).write.mode("append").parquet(f"{feed}/accounts.parquet")

    def held():
        return sorted((r["account_id"], r["money"]) for r in KeyedTarget(spark, f"{work}/target", ["account_id"]).read().collect())

    def wanted():
        seen.append(held())
        if len(seen) == 2:
            spark.createDataFrame([(0,), (1,)], "up_status int").write.json(flag)
        return asked()

    for i, version in enumerate([(1, 10, 0), (1, 20, 1), (2, 5, 2), (3, 1, 3)]):
        add(*version)
        if i == 2:
            streams.account_snapshot_upsert_stream(spark, feed, work, 1, wanted)
    # The first poll loads, the second finds no flag, the third finds one.
    assert seen == [[(1, 10)], [(1, 10)]] and held() == [(1, 20), (2, 5)]
    # So does the first poll after a stop.
    streams.account_snapshot_upsert_stream(spark, feed, work, 1)
    assert held() == [(1, 20), (2, 5), (3, 1)]


def test_a_stream_with_state_writes_each_bucket_once(spark, small_dir, tmp_path):
    live.live_class_report(spark, small_dir, str(tmp_path))
    files = [os.path.dirname(f) for f in glob.glob(f"{tmp_path}/report/data/*/{BUCKET}=*/*.parquet")]
    assert len(files) == len(set(files)) > 1
