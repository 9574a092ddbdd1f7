"""Results that follow a stream, whatever order its rows arrive in.

``follow`` keeps every row that has arrived and computes the result again, with
the batch operator itself, for the keys that a batch brings rows for.  Rows may
therefore arrive late, out of order or twice: copies are recognised by their
id, and no row is passed over.

Rows and results by key are kept in targets whose buckets follow the size of the
data (see ``target.py``), so a small batch reads and writes a small part of
them.  A result without a key depends on all rows: they are kept as they arrive,
written by as many tasks as bring them, and the result is computed from all of
them at the end of a run.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rivulet.streaming.jobs import run_to_end
from rivulet.streaming.target import KeyedTarget


def _folder(root: str, kind: str, number: int) -> str:
    return f"{root}/{kind}/version={number:012d}"


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema("version long").parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def load_newer(source: DataFrame, version: str, path: str) -> bool:
    """Add the rows of ``source`` whose ``version`` time is later than all those
    below ``path``; false if there are none.  Each load has a folder named by
    its newest version, which a load that runs again writes anew."""
    spark, micros = source.sparkSession, F.unix_micros(F.max(version))
    newest = source.agg(micros).first()[0]
    known = spark.read.schema(source.schema).parquet(path).agg(micros).first()[0] if path_exists(spark, path) else None
    if known is not None and (newest is None or newest <= known):
        return False
    rows = source if known is None else source.where(F.unix_micros(version) > known)
    rows.write.mode("overwrite").parquet(f"{path}/loaded={newest or 0}")
    return True


def _of_keys(rows: DataFrame, wanted: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """``rows`` with (left_semi) or without (left_anti) one of the ``wanted`` keys."""
    renamed = wanted.select(*[F.col(k).alias(f"_wanted_{k}") for k in keys])
    return rows.join(renamed, [F.col(k).eqNullSafe(F.col(f"_wanted_{k}")) for k in keys], how)


def follow(feed: DataFrame, keys: Sequence[str], row_id: str, root: str, checkpoint: str,
           compute: Callable[[DataFrame], DataFrame], aside: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The result of ``compute`` over all rows that ``feed`` has brought so far.

    ``compute`` takes rows (one for each ``row_id``) and returns rows that carry
    ``keys``; what it returns for a key depends on that key's rows alone.
    ``aside`` picks rows of each batch for a separate output.  A history that
    lacks an earlier batch is an error: going on would lose its rows.
    """
    spark = feed.sparkSession
    arrived, results = KeyedTarget(spark, f"{root}/rows", keys), KeyedTarget(spark, f"{root}/results", keys)

    def add(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
        return (rows if stored is None else stored.select(*rows.columns).unionByName(rows)).dropDuplicates([row_id])

    def keep(batch: DataFrame, batch_id: int) -> None:
        if keys:
            wanted = batch.select(*keys).distinct().persist()
            try:
                arrived.update(batch_id, batch, add)
                made = compute(_of_keys(arrived.near(wanted), wanted, keys, "left_semi"))
                results.update(batch_id, wanted, lambda stored, _: made if stored is None else
                               _of_keys(stored, wanted, keys, "left_anti").unionByName(made))
            finally:
                wanted.unpersist()
        else:
            if batch_id > 0 and not path_exists(spark, _folder(root, "history", batch_id - 1)):
                raise FileNotFoundError(f"the rows of batch {batch_id - 1} are missing below {root}/history")
            batch.write.mode("overwrite").parquet(_folder(root, "history", batch_id))
        if aside is not None:
            aside(batch).write.mode("overwrite").parquet(_folder(root, "aside", batch_id))

    run_to_end(feed.writeStream.foreachBatch(keep), checkpoint)
    if not keys:
        rows = spark.read.schema(feed.schema).parquet(f"{root}/history") if path_exists(spark, f"{root}/history") \
            else spark.createDataFrame([], feed.schema)
        return compute(rows.dropDuplicates([row_id]))
    return results.read() if results.version() >= 0 else compute(spark.createDataFrame([], feed.schema))
