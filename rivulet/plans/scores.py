"""Jobs over the student score stream: event-time windows, window joins,
watermarks and allowed lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import lateness, windows
from rivulet.operators.scan import DEFAULT_ROWS_PER_BUCKET
from rivulet.plans.common import score_events, table

ARRIVAL = ["arrival_seq"]
# Watermark delay, allowed lateness and window of the lateness jobs.
WATERMARK_DELAY_SECONDS = 3
ALLOWED_LATENESS_SECONDS = 5
LATENESS_WINDOW = "10 seconds"


def class_score_avg_1s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per class in 1-second tumbling windows."""
    return windows.window_aggregate(score_events(spark, tables_dir), ["class_id"], "event_time",
                                    "1 second", [F.avg("score").alias("avg_score")])


def class_score_sum_5s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total score per class in 5-second tumbling windows."""
    return windows.window_aggregate(score_events(spark, tables_dir), ["class_id"], "event_time",
                                    "5 seconds", [F.sum("score").alias("score_sum")])


def class_score_window_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per class and 1-second window, the window written as
    '<start epoch ms>_<end epoch ms>'."""
    agg = windows.window_aggregate(score_events(spark, tables_dir), ["class_id"], "event_time",
                                   "1 second", [F.avg("score").alias("avg_score")])
    label = F.concat(F.unix_millis("window_start").cast("string"), F.lit("_"),
                     F.unix_millis("window_end").cast("string"))
    return agg.select("class_id", "avg_score", label.alias("window_label"))


def class_score_max_avg_6s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class and 6-second window, the larger of the mean score and 0."""
    agg = windows.window_aggregate(score_events(spark, tables_dir), ["class_id"], "event_time",
                                   "6 seconds", [F.avg("score").alias("_avg")])
    result = F.when(F.col("_avg").isNotNull(), F.greatest(F.col("_avg"), F.lit(0.0)))
    return agg.select("class_id", "window_start", "window_end", result.alias("result"))


def class_score_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: sum, min and max score and the students holding them
    (ties to the earliest arrival)."""
    sc = score_events(spark, tables_dir).where(F.col("score").isNotNull())
    # min_by/max_by over (score, arrival) pairs pick the earliest arrival on ties.
    return sc.groupBy("class_id").agg(
        F.sum("score").alias("score_sum"),
        F.min("score").alias("score_min"),
        F.max("score").alias("score_max"),
        F.min_by("student", F.struct("score", "arrival_seq")).alias("min_student"),
        F.max_by("student", F.struct(F.col("score"), (-F.col("arrival_seq")).alias("a")))
         .alias("max_student"),
    )


def score_label_window_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score paired with every label announcement of its class in the
    same 5-second window."""
    sc = score_events(spark, tables_dir).select("class_id", "event_time", "arrival_seq",
                                                "student", "score")
    lab = table(spark, tables_dir, "class_labels").select(
        "class_id", "label", F.col("event_time").alias("label_time"))
    pairs = windows.window_join(sc, lab, ["class_id"], "event_time", "label_time", "5 seconds")
    return pairs.select("class_id", "window_start", "arrival_seq", "student", "score", "label",
                        "label_time")


def subject_window_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class and 5-second window: mean math score and mean language score."""
    sc = score_events(spark, tables_dir)
    out = windows.window_cogroup(sc, ["class_id"], "event_time", "5 seconds",
                                 F.col("subject"), F.col("score"), ["math", "language"])
    return out.select("class_id", "window_start", "window_end",
                      F.col("math_avg").alias("left_avg"), F.col("language_avg").alias("right_avg"))


def bounded_watermark(spark: SparkSession, tables_dir: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """After each row: greatest event time so far minus 3 s (all classes)."""
    sc = score_events(spark, tables_dir).select("arrival_seq", "event_time")
    out = lateness.bounded_watermark(sc, "event_time", ARRIVAL, WATERMARK_DELAY_SECONDS,
                                     rows_per_bucket=rows_per_bucket)
    return out.select("arrival_seq", "watermark")


def punctuated_watermark(spark: SparkSession, tables_dir: str,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """A watermark only on rows that reach or tie the greatest time so far."""
    sc = score_events(spark, tables_dir).select("arrival_seq", "event_time")
    out = lateness.punctuated_watermark(sc, "event_time", ARRIVAL, WATERMARK_DELAY_SECONDS,
                                        rows_per_bucket=rows_per_bucket)
    return out.select("arrival_seq", "watermark")


def _tagged(spark: SparkSession, tables_dir: str, rows_per_bucket: int) -> DataFrame:
    return tagged_scores(score_events(spark, tables_dir), rows_per_bucket)


def tagged_scores(sc: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    sc = sc.select("arrival_seq", "class_id", "event_time", "score")
    return lateness.lateness_tags(sc, "event_time", ARRIVAL, LATENESS_WINDOW,
                                  WATERMARK_DELAY_SECONDS, ALLOWED_LATENESS_SECONDS,
                                  rows_per_bucket)


def lateness_row_tags(spark: SparkSession, tables_dir: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every row with its window, the watermark it met, and its lateness tag."""
    return _tagged(spark, tables_dir, rows_per_bucket).select(
        "arrival_seq", "class_id", "event_time", "window_start", "window_end", "watermark", "tag")


def late_row_capture(spark: SparkSession, tables_dir: str,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The separate output of rows whose window had already expired."""
    return lateness.late_rows(_tagged(spark, tables_dir, rows_per_bucket)).select(
        "arrival_seq", "class_id", "event_time", "score", "window_start", "watermark")


def lateness_window_firings(spark: SparkSession, tables_dir: str,
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                            late_output: str | None = None) -> DataFrame:
    """Every firing of each class window: on-time firing, then one refiring
    per accepted late row, with running row count and score sum.

    Rows whose window had already expired are written to ``late_output``
    (a fresh folder below the work root when not given).  The rows are
    tagged once: the tagged table is checkpointed to shared storage, and
    both the late output and the firings read it.
    """
    from rivulet.session import ensure_checkpoint_dir, new_work_dir

    ensure_checkpoint_dir(spark)
    tagged = _tagged(spark, tables_dir, rows_per_bucket).checkpoint()
    late = lateness.late_rows(tagged).select(
        "arrival_seq", "class_id", "event_time", "score", "window_start", "watermark")
    late.write.mode("errorifexists").parquet(late_output or new_work_dir(spark, "late_scores"))
    return lateness.window_firings(tagged, ["class_id"], ARRIVAL, "score")
