"""Jobs over raw log lines: word counts, tokens, parsing, routing by level,
string functions, arrival-time windows and unions of line feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import whitespace_tokens
from rivulet.operators import relational, windows
from rivulet.plans.common import table

# Log levels that get their own output; everything else stays on 'main'.
ROUTED_LEVELS = ["info", "warn", "error"]
ROUTE_MARK = "_mysplit"
#: Text whose words one task counts at a time.
COUNTED_BYTES = 4 << 20


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "log_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each whitespace-separated token over all lines."""
    tokens = _logs(spark, tables_dir).select(F.explode(whitespace_tokens(F.col("line"))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of each line with its 0-based position."""
    return _logs(spark, tables_dir).select(
        "seq", F.posexplode(whitespace_tokens(F.col("line"))).alias("pos", "token"))


def observe_counts(spark: SparkSession, tables_dir: str,
                   counts_output: str | None = None) -> DataFrame:
    """Lines and words counted beside the word count.

    The word count is written to ``counts_output`` (a fresh folder below
    the work root when not given).  The counters are sums over written and
    stored rows, so tasks that run again never count twice.
    """
    from rivulet.session import new_work_dir

    path = counts_output or new_work_dir(spark, "word_counts")
    lines = _logs(spark, tables_dir)
    lines.select(F.explode(whitespace_tokens(F.col("line"))).alias("word")).groupBy("word").count() \
         .write.mode("errorifexists").parquet(path)
    words = spark.read.schema("word string, count long").parquet(path)
    total = words.agg(F.sum("count")).first()[0] or 0
    return lines.agg(F.count(F.lit(1)).alias("lines"), F.lit(int(total)).cast("long").alias("words"))


def parse_lines(logs: DataFrame) -> DataFrame:
    """Split 'level,message,...' lines; trailing empty fields are dropped.

    Adds ``_good`` (at least two fields remain), ``level`` and ``message``.
    """
    fields = F.split(F.regexp_replace("line", ",+\\z", ""), ",", -1)
    good = (F.size(fields) >= 2) & (F.col("line") != "")
    return logs.select("*", good.alias("_good"),
                       F.when(good, fields[0]).alias("level"),
                       F.when(good, fields[1]).alias("message"))


def parse_log_lines(spark: SparkSession, tables_dir: str,
                    rejects_output: str | None = None) -> DataFrame:
    """Typed level and message of each good line.  Bad lines are set aside
    with their seq in ``rejects_output`` (a fresh folder below the work root
    when not given)."""
    from rivulet.session import new_work_dir

    parsed = parse_lines(_logs(spark, tables_dir))
    parsed.where(~F.col("_good")).select("seq", "line").write.mode("errorifexists") \
          .parquet(rejects_output or new_work_dir(spark, "log_rejects"))
    return parsed.where("_good").select("seq", "level", "message")


def parse_log_lines_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set-aside lines with too few fields, with their seq."""
    return parse_lines(_logs(spark, tables_dir)).where(~F.col("_good")).select("seq", "line")


def routed(logs: DataFrame) -> DataFrame:
    """Route each line by its level: info, warn and error lines (any case)
    are rewritten as '<level>_mysplit<text>'; others go to 'main' unchanged."""
    has_comma = F.instr("line", ",") > 0
    level = F.split_part("line", F.lit(","), F.lit(1))
    text = F.split_part("line", F.lit(","), F.lit(2))
    lower = F.lower(level)
    is_routed = has_comma & lower.isin(*ROUTED_LEVELS)
    return logs.select(
        "seq",
        F.when(is_routed, lower).otherwise(F.lit("main")).alias("route"),
        F.when(is_routed, F.concat(level, F.lit(ROUTE_MARK), text)).otherwise(F.col("line")).alias("out"),
    )


def log_level_routing(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every line with its route and output text.  Each route is written to
    its own folder below ``output`` (a fresh folder below the work root when
    not given) in one pass; the result is read back from those folders."""
    from rivulet.session import new_work_dir

    path = output or new_work_dir(spark, "log_routes")
    write_routes(routed(_logs(spark, tables_dir)), path)
    return spark.read.schema("seq long, out string, route string").parquet(path) \
                .select("seq", "route", "out")


def write_routes(df: DataFrame, path: str) -> None:
    """Write each route to its own folder (``route=<name>``) in one pass."""
    df.write.mode("errorifexists").partitionBy("route").parquet(path)


def string_exprs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field access, lower-casing, equality and concatenation on lines."""
    first = F.split_part("line", F.lit(","), F.lit(1))
    lower = F.lower(first)
    return _logs(spark, tables_dir).select(
        "seq", first.alias("first_field"), lower.alias("level_lower"),
        (lower == "error").alias("is_error"),
        F.concat(lower, F.lit("#"), F.col("seq").cast("string")).alias("tagged"))


def sliding_word_count(spark: SparkSession, tables_dir: str, part_bytes: int = COUNTED_BYTES) -> DataFrame:
    """Word counts in 5-second windows sliding every second on arrival time.

    Lines are dealt out in parts of about ``part_bytes``, so the words that one
    task holds while it counts do not grow with the table.
    """
    lines = _logs(spark, tables_dir)
    size = lines.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    tokens = lines.repartition(size // part_bytes + 1, "seq").select(
        "received_at", F.explode(whitespace_tokens(F.col("line"))).alias("word"))
    return windows.sliding_counts(tokens, ["word"], "received_at", 5) \
                  .select("window_start", "window_end", "word", "count")


def arrival_time_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with the bounds of its 10-second arrival-time window."""
    return windows.window_rows(_logs(spark, tables_dir), "received_at", "10 seconds",
                               ["seq", "line"])


def union_all_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw line feeds as one bag, tagged with their source."""
    logs = _logs(spark, tables_dir).select(F.lit("log").alias("source"), "seq", "received_at", "line")
    changes = table(spark, tables_dir, "changelog_lines").select(
        F.lit("changelog").alias("source"), "seq", "received_at", "line")
    return relational.union_all(logs, changes)
