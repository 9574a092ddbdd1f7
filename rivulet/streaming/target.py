"""Tables that many small batches change in part.

The rows of a target are dealt into buckets by a hash of their keys.  A batch
reads and writes only the buckets that its keys fall into; a manifest names the
folder that holds each bucket now.  It is written last, as one file, so readers
see either all of a batch or nothing of it, and a batch that runs again after a
failure finds its version there and leaves it alone.  A target therefore
belongs to the one stream whose batch numbers it carries.

The newest version and the one before it stay, for readers that have just begun.
Folders that this run wrote and that neither of them needs are removed; what an
earlier run left behind stays.
"""

from __future__ import annotations

import json
import uuid
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BUCKET = "target_bucket"
MANIFEST = "bucket int, folder string, rows long, buckets int, schema string"
#: The number of buckets at first, and the mean size at which it is raised.
LEAST_BUCKETS = 32
ROWS_PER_BUCKET = 500_000


def _remove(spark: SparkSession, path: str) -> None:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


class KeyedTarget:
    """A table below ``root`` whose rows belong to ``keys`` (columns that they carry)."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark, self.root, self.keys, self.rows_per_bucket = spark, root, list(keys), rows_per_bucket
        self.written: dict[str, set[int]] = {}
        self.manifests: list[int] = []

    def _manifest(self) -> tuple[int, list]:
        """The newest version and its rows; (-1, []) if there is none.  Each
        manifest starts with a row for bucket -1, which holds what is general."""
        try:
            stored = self.spark.read.schema(f"{MANIFEST}, version long").parquet(f"{self.root}/manifest")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return -1, []
            raise
        newest = stored.agg(F.max("version")).first()[0]
        return (-1, []) if newest is None else (newest, stored.where(F.col("version") == newest).orderBy("bucket").collect())

    def _rows(self, manifest: list, buckets: set[int] | None = None) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(manifest[0]["schema"]))
        paths = [f"{self.root}/data/{m['folder']}/{BUCKET}={m['bucket']}" for m in manifest[1:]
                 if buckets is None or m["bucket"] in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def version(self) -> int:
        """The number of the newest version, -1 if there is none."""
        return self._manifest()[0]

    def read(self) -> DataFrame:
        """The rows of the newest version."""
        version, manifest = self._manifest()
        if version < 0:
            raise FileNotFoundError(f"there is no target below {self.root}")
        return self._rows(manifest)

    def read_or_empty(self, schema: str) -> DataFrame:
        """The rows of the newest version; none if no batch has come yet."""
        return self.read() if self.version() >= 0 else self.spark.createDataFrame([], schema)

    def _place(self, buckets: int) -> F.Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def near(self, rows: DataFrame) -> DataFrame:
        """All stored rows that share a bucket with a key of ``rows``."""
        _, manifest = self._manifest()
        place = self._place(manifest[0]["buckets"])
        return self._rows(manifest, {r[0] for r in rows.select(place).distinct().collect()})

    def _together(self, rows: DataFrame) -> DataFrame:
        """``rows`` dealt by bucket, so that not every task writes a file for each one.

        Rebalancing, which splits large buckets, needs adaptive execution.  A stream
        that keeps state has a session without it; a union runs in the session of
        its first part."""
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true":
            rows = self.spark.createDataFrame([], rows.schema).union(rows)
        return rows.hint("rebalance", BUCKET)

    def update(self, version: int, changes: DataFrame,
               merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Make ``version`` from the one before it.

        ``merge`` takes the stored rows of all keys that share a bucket with a
        key of ``changes`` (None in the first version) and the changes, and
        returns what these buckets hold from now on.
        """
        last, manifest = self._manifest()
        if last >= version:
            return
        if last < 0 < version:
            raise FileNotFoundError(f"the rows of batches before {version} are missing below {self.root}")
        changes = changes.persist()
        try:
            held = {m["bucket"]: m for m in manifest[1:]}
            buckets = manifest[0]["buckets"] if manifest else LEAST_BUCKETS
            rows = sum(m["rows"] for m in held.values())
            grown = buckets
            while rows > grown * self.rows_per_bucket:
                grown *= 4
            place = self._place(grown)
            touched = {r[0] for r in changes.select(place).distinct().collect()}
            if grown != buckets:
                touched = None
            stored = self._rows(manifest, touched) if manifest else None
            made, folder = merge(stored, changes), f"{version:012d}-{uuid.uuid4().hex[:8]}"
            path = f"{self.root}/data/{folder}"
            self._together(made.withColumn(BUCKET, place)).write.partitionBy(BUCKET).parquet(path)
            sizes = self.spark.read.schema(f"{BUCKET} int").parquet(path).groupBy(BUCKET).count().collect()
        finally:
            changes.unpersist()
        now = {} if touched is None else {b: tuple(m)[:3] for b, m in held.items() if b not in touched}
        now |= {r[BUCKET]: (r[BUCKET], folder, r["count"]) for r in sizes}
        entries = [(-1, "", 0, grown, made.schema.json()), *((*m, grown, None) for m in now.values())]
        self.spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("append") \
            .parquet(f"{self.root}/manifest/version={version}")
        self.written[folder] = {r[BUCKET] for r in sizes}
        self._clean({(m[1], b) for b, m in now.items()} | {(m["folder"], b) for b, m in held.items()}, version)

    def _clean(self, needed: set[tuple[str, int]], version: int) -> None:
        for folder, buckets in list(self.written.items()):
            gone = {b for b in buckets if (folder, b) not in needed}
            if gone == buckets:
                _remove(self.spark, f"{self.root}/data/{folder}")
                del self.written[folder]
            else:
                for b in gone:
                    _remove(self.spark, f"{self.root}/data/{folder}/{BUCKET}={b}")
                self.written[folder] = buckets - gone
        self.manifests.append(version)
        while len(self.manifests) > 2:
            _remove(self.spark, f"{self.root}/manifest/version={self.manifests.pop(0)}")
