"""Jobs over the raw changelog feed: signed totals, retraction streams and
strict integer parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import changelog
from rivulet.operators.scan import DEFAULT_ROWS_PER_BUCKET
from rivulet.plans.common import table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.parse_changelog(table(spark, tables_dir, "changelog_lines"))


def changelog_score_totals(spark: SparkSession, tables_dir: str,
                           quarantine_output: str | None = None) -> DataFrame:
    """Net score sum and row count per name, for names still present.
    Invalid lines are quarantined with their seq and text in
    ``quarantine_output`` (a fresh folder below the work root when not
    given)."""
    from rivulet.session import new_work_dir

    parsed = _parsed(spark, tables_dir)
    parsed.where(~F.col("_valid")).select("seq", "line").write.mode("errorifexists") \
          .parquet(quarantine_output or new_work_dir(spark, "changelog_quarantine"))
    totals = changelog.signed_totals(parsed, ["name"])
    return changelog.live_groups(totals).select("name", "total_score", "row_count")


def changelog_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid changelog lines with their seq, set aside for inspection."""
    return _parsed(spark, tables_dir).where(~F.col("_valid")).select("seq", "line")


def _replayed(spark: SparkSession, tables_dir: str, rows_per_bucket: int) -> DataFrame:
    return changelog.replayed(_parsed(spark, tables_dir), ["name", "score"], ["seq"], rows_per_bucket)


def changelog_live_rows(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                        aside_output: str | None = None) -> DataFrame:
    """The rows that the changelog leaves in the table it describes, and how
    many copies of each.  Lines that change nothing go to ``aside_output`` (a
    fresh folder below the work root when not given) with their seq and text:
    deletes of absent rows to ``orphans``, invalid lines to ``invalid``."""
    from rivulet.session import new_work_dir

    aside = aside_output or new_work_dir(spark, "changelog_aside")
    changelog_quarantine(spark, tables_dir).write.parquet(f"{aside}/invalid")
    changelog_orphan_deletes(spark, tables_dir, rows_per_bucket).write.parquet(f"{aside}/orphans")
    # What an orphan took away in the sum of signs is given back.
    orphans = changelog.parse_changelog(spark.read.parquet(f"{aside}/orphans"))
    signs = _parsed(spark, tables_dir).where("_valid").select("name", "score", "sign") \
        .unionAll(orphans.select("name", "score", -F.col("sign")))
    return signs.groupBy("name", "score").agg(F.sum("sign").alias("copies")).where("copies > 0")


def changelog_orphan_deletes(spark: SparkSession, tables_dir: str,
                             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Deletes of rows that were not there at that moment, with seq and text."""
    return _replayed(spark, tables_dir, rows_per_bucket).where("orphan").select("seq", "line")


def changelog_retractions(spark: SparkSession, tables_dir: str,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each change to a name's score sum as (false, old) then (true, new)."""
    return retractions_of(table(spark, tables_dir, "changelog_lines"), rows_per_bucket)


def retractions_of(lines: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    out = changelog.retractions(changelog.parse_changelog(lines), "name", ["seq"], "score", rows_per_bucket)
    return out.select("seq", "name", "is_add", "total")


def _score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = F.split(F.col("line"), "\\|", -1)
    lines = table(spark, tables_dir, "changelog_lines").where(F.size(fields) >= 3)
    text = F.get(fields, 2)
    score = changelog.parse_int_strict(text)
    return lines.select("seq", text.alias("score_text"), score.alias("score"),
                        score.cast("string").alias("back"))


def cast_exprs(spark: SparkSession, tables_dir: str, rejects_output: str | None = None) -> DataFrame:
    """Score text of each changelog line parsed strictly to int and rendered
    back to text; values that do not parse are null, and their lines are
    set aside in ``rejects_output`` (a fresh folder below the work root when
    not given).  ``cast_strict`` is the run that fails on them instead."""
    from rivulet.session import new_work_dir

    parsed = _score_texts(spark, tables_dir)
    parsed.where(F.col("score").isNull()).select("seq", "score_text").write \
          .mode("errorifexists").parquet(rejects_output or new_work_dir(spark, "cast_rejects"))
    return parsed


def cast_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose score text does not parse; a strict run
    (``cast_strict``) fails on the first of them instead."""
    return _score_texts(spark, tables_dir).where(F.col("score").isNull())


def cast_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same parse with ANSI casts: any bad value fails the job."""
    fields = F.split(F.col("line"), "\\|", -1)
    lines = table(spark, tables_dir, "changelog_lines").where(F.size(fields) >= 3)
    return lines.select("seq", F.get(fields, 2).cast("int").alias("score"))
