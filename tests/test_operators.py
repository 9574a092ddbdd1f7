"""Operators on small hand-made inputs, with the expected rows written out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_rows import rows_of
from rivulet.functions.text import space_tokens, split_on_third, suffix_concat, whitespace_tokens
from rivulet.operators import changelog, iterate, joins, lateness, ordered, relational, windows


def test_inner_and_left_join_with_fill(spark):
    people = spark.createDataFrame([(1, "zhangsan", 1), (2, "lisi", 1), (3, "wangwu", 2),
                                    (4, "zhaoliu", 4)], "id int, name string, city_id int")
    cities = spark.createDataFrame([(1, "SH"), (2, "BJ"), (3, "CQ"), (5, None)],
                                   "city_id int, city string")
    inner = people.join(cities, "city_id").select("id", "name", "city")
    assert rows_of(inner) == [(1, "zhangsan", "SH"), (2, "lisi", "SH"), (3, "wangwu", "BJ")]
    left = joins.join_with_fill(people, cities, ["city_id"], "left", {"city": F.lit("NO_CITY")})
    assert (4, "zhaoliu", "NO_CITY") in rows_of(left.select("id", "name", "city"))


def test_broadcast_only_within_row_and_byte_bounds(spark):
    side = spark.createDataFrame([(1, "a" * 40), (2, None), (3, "bc")], "k int, v string")
    # Values as text: "1" "a"*40 "2" "3" "bc" = 45 bytes (null counts 0), plus
    # one per value (6) = 51.
    assert joins.broadcast_if_small(side, byte_limit=51) is not side
    assert joins.broadcast_if_small(side, byte_limit=50) is side
    assert joins.broadcast_if_small(side, row_limit=2) is side
    joined = spark.range(10).withColumnRenamed("id", "k").join(joins.broadcast_if_small(side), "k")
    assert sorted(r["k"] for r in joined.collect()) == [1, 2, 3]


def test_full_join_marks_missing_side(spark):
    cities = spark.createDataFrame([(1, "beijing"), (2, "nanjing"), (3, "chongqing"), (9, "xian")],
                                   "id int, city string")
    residents = spark.createDataFrame(
        [(1, "liming"), (2, "zhangsan"), (2, "wangwu"), (3, "zhaoliu"), (4, "jia"), (1, "yi"),
         (2, "bing"), (5, "ding")], "id int, name string")
    full = joins.join_with_fill(cities, residents, ["id"], "full",
                                {"city": F.lit("null"), "name": F.lit("null")})
    got = rows_of(full.select("id", "city", "name"))
    assert (4, "null", "jia") in got and (5, "null", "ding") in got and (9, "xian", "null") in got
    assert len(got) == 9


def test_semi_join_keys_from_ragged_text(spark):
    values = spark.createDataFrame([(v,) for v in range(1, 8)], "v long")
    lines = spark.createDataFrame([("2,3,4",), ("1",), ("",)], "value string")
    keys = joins.keys_from_text(lines, "v")
    assert [r[0] for r in rows_of(joins.semi_join(values, keys, ["v"]))] == [1, 2, 3, 4]


def test_tokenizers_keep_inner_and_drop_trailing_empty_tokens(spark):
    # Made-up lines covering each splitting rule.
    lines = spark.createDataFrame([("a  b ",), ("   ",), ("",), ("x\ty",), ("\tlead",)], "line string")
    ws = [r[0] for r in lines.select(whitespace_tokens(F.col("line"))).collect()]
    assert ws == [["a", "", "b"], [], [""], ["x", "y"], ["", "lead"]]
    sp = [r[0] for r in lines.select(space_tokens(F.col("line"))).collect()]
    assert sp == [["a", "", "b"], [], [""], ["x\ty"], ["\tlead"]]


def test_suffix_and_third_character_split(spark):
    names = spark.createDataFrame([("jack",), ("tom",), ("jerry",), ("ab",), ("",)], "s string")
    first, second = split_on_third(F.col("s"))
    got = [tuple(r) for r in names.select(first, second).collect()]
    assert got == [("ja", "k"), ("to", ""), ("je", ""), ("ab", ""), ("", "")]
    chained = names.select(split_on_third(suffix_concat(F.col("s"), F.col("s")))[0],
                           split_on_third(suffix_concat(F.col("s"), F.col("s")))[1])
    assert [tuple(r) for r in chained.collect()][:2] == [("ja", "k_xx_ja"), ("to", "_xx_to")]


def test_count_batch_average_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([-7, 0, 0, 1, 2, 3, 9])],
                               "k long, seq long, v long")
    out = ordered.count_batch_average(df, ["k"], "v", ["seq"], 3)
    assert rows_of(out) == [(1, 1, -2), (1, 2, 2)]


def test_marker_segments(spark):
    types = ["view", "search", "purchase", "purchase", "view", "purchase", "share"]
    df = spark.createDataFrame([(i, 7, t) for i, t in enumerate(types)], "id long, k long, t string")
    out = ordered.marker_segments(df, ["k"], F.col("t") == "purchase", "t", ["id"], "id")
    assert rows_of(out.select("id", "segment_size", "path")) == [(2, 2, "view search "), (5, 1, "view ")]


def test_marker_segments_read_their_rows_once(spark):
    # Made up: a null key, a row without text, a marker right after another, and an open end.
    rows = [(None, 1, "view"), (None, 2, "purchase"), (1, 3, None), (1, 4, "view"), (1, 5, "purchase"), (1, 6, "purchase"),
            (1, 7, "search"), (2, 8, "view"), (2, 9, "view"), (1, 10, "purchase"), (1, 11, "view")]
    df = spark.createDataFrame(rows, "k long, id long, t string")
    for rows_per_bucket in (100, 2):
        out = ordered.marker_segments(df, ["k"], F.col("t") == "purchase", "t", ["id"], "id", rows_per_bucket)
        assert rows_of(out) == [(1, 10, 1, "search "), (1, 5, 2, "view ")]
    plain = ordered.marker_segments(df, ["k"], F.col("t") == "purchase", "t", ["id"], "id")
    plan = plain._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == 1 and "Join" not in plan.toString()


def test_inactivity_alerts_use_event_time_gaps(spark):
    df = spark.createDataFrame([(1, 1, 0), (2, 1, 5), (3, 1, 20), (4, 2, 3)],
                               "id long, k long, t long").withColumn("ts", F.timestamp_seconds("t"))
    out = ordered.inactivity_alerts(df, ["k"], "ts", ["ts", "id"], 9)
    got = rows_of(out.select("k", F.unix_seconds("alert_time"), "event_count"))
    assert got == [(1, 14, 2), (1, 29, 3), (2, 12, 1)]


def test_pair_messages(spark):
    df = spark.createDataFrame([(i, "n", t) for i, t in enumerate(["a", "b", "c", "", "e"])],
                               "id long, k string, text string")
    out = ordered.pair_messages(df, ["k"], "text", ["id"])
    assert [r["out"] for r in sorted(out.collect(), key=lambda r: r["id"])] == ["a", "a_b", "c", "c_", "e"]


def test_zip_with_index_and_unique_id(spark):
    df = spark.createDataFrame([(c,) for c in "abcdef"], "s string")
    idx = ordered.zip_with_index(df, ["s"], "idx", rows_per_bucket=2)
    assert sorted((r["s"], r["idx"]) for r in idx.collect()) == list(zip("abcdef", range(6)))
    uid = ordered.zip_with_unique_id(df)
    assert len({r["uid"] for r in uid.collect()}) == 6


def test_top_n_per_group(spark):
    persons = spark.createDataFrame(
        [(1, "male", 19), (2, "male", 20), (3, "female", 19), (4, "male", 19), (5, "female", 20),
         (6, "male", 21), (7, "male", 22)], "id int, gender string, age int")
    top = relational.top_n_per_group(persons, ["gender"], [F.col("age").desc(), F.col("id")], 2)
    assert sorted(r["id"] for r in top.collect()) == [3, 5, 6, 7]


def test_distinct_and_union(spark):
    a = spark.createDataFrame([(1, "zhangyi", 10), (2, "zhanger", 11), (2, "zhangsan", 11)],
                              "id long, name string, age int")
    b = spark.createDataFrame([(3, "zhangsi", 13), (4, "zhangwu", 14)], "id long, name string, age int")
    assert relational.distinct_by(a, ["id"]).count() == 2
    assert relational.union_all(a, b).count() == 5


def test_filter_by_param_and_split_select(spark):
    v = spark.createDataFrame([(x,) for x in [-1, 1, 2, 3, -2]], "v int")
    assert [r[0] for r in rows_of(relational.filter_by_param(v, "v", 1))] == [2, 3]
    n = spark.createDataFrame([(x,) for x in range(10)], "v int")
    even = relational.split_select(n, {"even": F.col("v") % 2 == 0, "odd": F.col("v") % 2 == 1}, "even")
    assert sorted(r["v"] for r in even.collect()) == [0, 2, 4, 6, 8]


def test_iterate_fixed_rounds_and_do_while(spark):
    v = spark.createDataFrame([(x,) for x in range(1, 11)], "v long")
    out = iterate.iterate(v, lambda df: df.withColumn("v", F.col("v") + 1), 10, checkpoint_every=4)
    assert [r[0] for r in rows_of(out)] == list(range(11, 21))
    start = spark.createDataFrame([(x,) for x in [0, 1, 3, -2]], "v long")
    looped = iterate.iterate_until(start, lambda df: df.withColumn("v", F.col("v") - 1),
                                   lambda df: F.col("v") > 0, checkpoint_every=2)
    counted = iterate.countdown(start, "v", 1, 0, "v_final", "rounds")
    assert rows_of(looped.select("v", "rounds")) == rows_of(counted.select("v_final", "rounds"))


def test_window_join_and_cogroup(spark):
    left = spark.createDataFrame([("a", 1, 1.0), ("a", 6, 2.0), ("b", 2, 4.0)], "k string, t long, x double") \
        .withColumn("ts", F.timestamp_seconds("t"))
    right = spark.createDataFrame([("a", 3, "L1"), ("a", 4, "L2"), ("b", 7, "L3")], "k string, t2 long, y string") \
        .withColumn("ts2", F.timestamp_seconds("t2"))
    pairs = windows.window_join(left, right, ["k"], "ts", "ts2", "5 seconds")
    assert sorted((r["x"], r["y"]) for r in pairs.collect()) == [(1.0, "L1"), (1.0, "L2")]
    tagged = spark.createDataFrame([("a", 1, "m", 2.0), ("a", 2, "m", 4.0), ("a", 3, "l", None),
                                    ("b", 9, "l", 5.0)], "k string, t long, side string, v double") \
        .withColumn("ts", F.timestamp_seconds("t"))
    cg = windows.window_cogroup(tagged, ["k"], "ts", "5 seconds", F.col("side"), F.col("v"), ["m", "l"])
    assert rows_of(cg.select("k", "m_avg", "l_avg")) == [("a", 3.0, None), ("b", None, 5.0)]


def test_lateness_trace(spark):
    """One key, 10 s windows, 3 s delay, 5 s lateness; arrival order as given."""
    times = [1, 2, 12, 4, 14, 6, 25, 8, 30]
    df = spark.createDataFrame([(i, "k", t, 1.0) for i, t in enumerate(times)],
                               "seq long, k string, t long, v double") \
        .withColumn("ts", F.timestamp_seconds("t"))
    tagged = lateness.lateness_tags(df, "ts", ["seq"], "10 seconds", 3, 5)
    tags = [r["tag"] for r in tagged.orderBy("seq").collect()]
    # Row 3 (t=4) meets watermark 12-3=9 < 9.999, so it is still on time;
    # row 5 (t=6) meets 11 and is accepted late; row 7 (t=8) meets 22 and expires.
    assert tags == ["on_time", "on_time", "on_time", "on_time", "on_time",
                    "late_accepted", "on_time", "expired", "on_time"]
    firings = lateness.window_firings(tagged, ["k"], ["seq"], "v")
    got = rows_of(firings.select(F.unix_seconds("window_start"), "firing", "row_count"))
    assert got == [(0, 1, 3), (0, 2, 4), (10, 1, 2), (20, 1, 1), (30, 1, 1)]
    assert [r["seq"] for r in lateness.late_rows(tagged).collect()] == [7]


def test_changelog_retractions_replay_to_totals(spark):
    # Made-up changelog lines, including malformed ones.
    lines = ["INSERT|a|5", "INSERT|a|3", "DELETE|a|5", "INSERT|b|0", "DELETE|b|0", "insert|c|1",
             "INSERT|c", "INSERT|c|x", "DELETE|d|2", "INSERT|d|2", "INSERT|d|7", "INSERT|a|0|extra"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "seq long, line string")
    parsed = changelog.parse_changelog(df)
    totals = changelog.live_groups(changelog.signed_totals(parsed, ["name"]))
    assert rows_of(totals) == [("a", 3, 2), ("d", 7, 1)]
    changes = rows_of(changelog.retractions(parsed, "name", ["seq"]).select("seq", "name", "is_add", "total"))
    state = {}
    for seq, name, is_add, total in sorted(changes, key=lambda r: (r[0], r[2])):
        if is_add:
            state[name] = total
        else:
            state.pop(name, None)
    assert state == {"a": 3, "d": 7}
    assert [r["seq"] for r in parsed.where(~F.col("_valid")).collect()] == [5, 6, 7]


@pytest.mark.parametrize("end", ["\r", "\u0085", "\u2028"])
def test_line_ends_inside_a_field_are_text(spark, end):
    from rivulet.functions.text import space_tokens
    from rivulet.operators.changelog import parse_int_strict
    from rivulet.plans.logs import parse_lines

    row = spark.createDataFrame([(f"a {end}", f"12{end}", f"INFO,{end}")], "a string, b string, line string")
    assert row.select(space_tokens(F.col("a"))).first()[0] == ["a", end]
    assert row.select(parse_int_strict(F.col("b"))).first()[0] is None
    assert parse_lines(row).select("_good", "level", "message").first() == (True, "INFO", end)


def test_suffix_concat_in_sql_tells_null_from_missing(spark):
    from rivulet.functions.text import register_sql_functions

    register_sql_functions(spark)
    assert spark.sql("SELECT suffix_concat('a'), suffix_concat('a', 'b'), suffix_concat('a', NULL)").first() \
        == ("a_xx", "a_xx_b_yy", None)


def test_map_partitions_calls_the_function_once_per_partition(spark):
    from rivulet.operators.relational import map_partitions

    def count(index, batches):
        import pandas as pd
        yield pd.DataFrame({"part": [index], "rows": [sum(map(len, batches))]})

    out = map_partitions(spark.range(0, 60_000, 1, 2), count, "part int, rows long")
    assert sorted(map(tuple, out.collect())) == [(0, 30_000), (1, 30_000)]


def test_whole_groups_go_to_a_function_that_gives_any_number_of_rows(spark):
    rows = [(i % 2000 or None, i) for i in range(6000)]
    out = relational.group_reduce(spark.createDataFrame(rows, "k int, v int"), ["k"],
                                  lambda group: [(len(group), r.v) for r in group if r.v % 3 == 0], "n long, v int")
    assert out.dtypes == [("k", "int"), ("n", "bigint"), ("v", "int")]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(((i % 2000 or None, 3, i) for i in range(0, 6000, 3)), key=repr)
