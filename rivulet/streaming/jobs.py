"""Structured Streaming jobs.

Every job reads its feed as a file stream with a fixed schema, keeps its
progress in a checkpoint folder, and writes through a sink that tolerates a
micro-batch being run again after a failure:

- file sinks record committed files in their own log, so a retried batch
  never shows up twice to readers;
- ``foreachBatch`` sinks write one folder per batch id with overwrite, so a
  retried batch replaces its own earlier attempt;
- merged targets (``target.py``) commit one version per batch id, and leave a
  version that is there alone.

``run_to_end`` drives a query with the ``availableNow`` trigger: it processes
everything present at start in bounded micro-batches and stops, which is how
a scheduled job catches up; the same query runs continuously with a
processing-time trigger instead.
"""

from __future__ import annotations

import os
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.operators import changelog
from rivulet.operators.relational import latest_per_key
from rivulet.sources.tables import SCHEMAS, table_path
from rivulet.streaming.target import KeyedTarget


def read_feed(spark: SparkSession, tables_dir: str, name: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files replayed as a stream, from the earliest file on.

    A table stored as a folder of files is streamed as that folder; a table
    stored as one file is streamed from its folder with a file-name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_to_end(writer: DataStreamWriter, checkpoint: str, timeout_seconds: float | None = None) -> None:
    """Start the query with its checkpoint, process all available input and
    stop; a time limit is only set if the caller gives one."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        if timeout_seconds is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_seconds):
            raise TimeoutError("streaming query did not finish")
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


# ----------------------------------------------------------------------------
# Exactly-once ingest of the event topic.

def ingest_events(events: DataFrame, target: str, checkpoint: str,
                  dedupe_within: str | None = None) -> None:
    """Write each event once into a table partitioned by UTC event date.

    Replayed deliveries are removed by streaming de-duplication on the event
    id (state kept in the checkpoint, so duplicates arriving in different
    batches or after a restart are still caught).  By default every event id
    stays in that state; with ``dedupe_within`` (an event-time delay such as
    ``"2 hours"``) ids are kept only until the event-time watermark passes
    them, which bounds the state, and Spark drops rows that arrive later
    than the watermark.  The file sink commits each batch's files atomically
    in its log, so a retried batch is not written twice.
    """
    if dedupe_within:
        deduped = events.withWatermark("event_time", dedupe_within) \
                        .dropDuplicatesWithinWatermark(["event_id"])
    else:
        deduped = events.dropDuplicates(["event_id"])
    dated = deduped.withColumn("event_date", F.to_date("event_time"))
    writer = dated.writeStream.format("parquet").option("path", target) \
                  .partitionBy("event_date").outputMode("append")
    run_to_end(writer, checkpoint)


# ----------------------------------------------------------------------------
# Merging per-batch updates into a keyed target table: only the buckets that
# hold keys of the batch are read and written.

def merge_updates(target: KeyedTarget, keep: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function that puts a batch of updated rows in the
    place of the stored rows with their keys.  Rows that ``keep`` drops are
    deletions."""
    def merge(stored: DataFrame | None, updates: DataFrame) -> DataFrame:
        kept = keep(updates)
        if stored is None:
            return kept
        changed = updates.select(*[F.col(k).alias(f"_new_{k}") for k in target.keys])
        same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in target.keys]
        unchanged = stored.join(changed, same, "left_anti")
        return unchanged.unionByName(kept.select(*stored.columns))

    return lambda updates, batch_id: target.update(batch_id, updates, merge)


def merge_latest(target: KeyedTarget, order: Sequence[str]):
    """A ``foreachBatch`` function that upserts a batch of versions, keeping
    per key the version with the greatest ``order`` among the stored one and
    the batch's (a late version never overwrites a newer one).  Keys are
    never removed."""
    def merge(stored: DataFrame | None, versions: DataFrame) -> DataFrame:
        both = versions if stored is None else versions.select(*stored.columns).unionByName(stored)
        return latest_per_key(both, target.keys, order)

    return lambda versions, batch_id: target.update(batch_id, versions, merge)


def merge_totals(target: KeyedTarget, combine: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function that adds a batch of partial results to
    the stored ones.  ``combine`` makes one row for each key of rows like its
    own results, whatever their order and grouping."""
    def merge(stored: DataFrame | None, parts: DataFrame) -> DataFrame:
        return combine(parts if stored is None else stored.unionByName(parts.select(*stored.columns)))

    return lambda parts, batch_id: target.update(batch_id, parts, merge)


def changelog_totals_sink(lines: DataFrame, target: KeyedTarget, quarantine: str,
                          checkpoint: str) -> None:
    """Keep ``target`` equal to the live per-name score totals.

    The running (sum, count) per name lives in the streaming aggregation
    state; each batch emits only the names it changed (update mode), which
    are merged into the target; names whose count drops to zero or below are
    deleted.  Invalid lines go to ``quarantine`` through a second query with
    its own checkpoint.
    """
    parsed = changelog.parse_changelog(lines)
    totals = (parsed.where("_valid").groupBy("name")
                    .agg(F.sum(F.col("sign") * F.col("score").cast("long")).alias("total_score"),
                         F.sum(F.col("sign").cast("long")).alias("row_count")))
    merge = merge_updates(target, lambda df: df.where(F.col("row_count") > 0))
    run_to_end(totals.writeStream.outputMode("update").foreachBatch(merge), f"{checkpoint}/totals")
    rejects = parsed.where(~F.col("_valid")).select("seq", "line")
    run_to_end(rejects.writeStream.format("parquet").option("path", quarantine)
               .outputMode("append"), f"{checkpoint}/quarantine")


def continuous_word_counts(lines: DataFrame, tokens: Callable, target: KeyedTarget,
                           checkpoint: str) -> None:
    """Unwindowed word counts kept current in ``target`` as lines arrive.

    Each batch emits the words whose count changed (update mode) and merges
    them into the target table.
    """
    words = lines.select(F.explode(tokens(F.col("line"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    merge = merge_updates(target, lambda df: df)
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def per_batch_outputs(outputs: Callable[[DataFrame], dict[str, DataFrame]], root: str):
    """A ``foreachBatch`` function writing several outputs of one batch, each
    to ``<root>/<output>/batch=<id>`` with overwrite (idempotent on retry)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, df in outputs(batch).items():
                df.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id:012d}")
        finally:
            batch.unpersist()

    return write


def decode_topics_stream(messages: DataFrame, decode: Callable[[DataFrame], DataFrame],
                         valid_columns: Sequence[str], root: str, checkpoint: str) -> None:
    """Decode topic messages as they arrive; decodable rows go to
    ``<root>/decoded``, undecodable ones to ``<root>/quarantine``."""
    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        decoded = decode(batch)
        return {"decoded": decoded.where("_valid").select(*valid_columns),
                "quarantine": decoded.where(~F.col("_valid")).select("message_id", "topic", "payload")}

    run_to_end(messages.writeStream.foreachBatch(per_batch_outputs(outputs, root)), checkpoint)
