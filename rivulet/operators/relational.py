"""Row-level and set operators: projection, filters, routing, de-duplication,
latest versions, top-N, unions, per-partition work and grouped functions.

Everything here is a DataFrame-to-DataFrame function built from Catalyst
expressions, so filters and column pruning reach the Parquet scan and
aggregates run with map-side partial aggregation.
"""

from __future__ import annotations

from typing import Callable, Iterable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F


def project(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    """One row to one row: pick, rename, compute and add literal columns."""
    return df.select(*[(F.col(e) if isinstance(e, str) else e).alias(name)
                       for name, e in exprs.items()])


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    return df.where(predicate)


def filter_by_param(df: DataFrame, column: str, limit: int | float = 1) -> DataFrame:
    """Keep rows whose ``column`` exceeds ``limit``; nulls never pass."""
    return df.where(F.col(column) > F.lit(limit))


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole row per key.

    Runs as a hash aggregate with map-side combine, so repeated copies of a
    key collapse before the shuffle, however many copies one key has.  When
    rows sharing a key are exact copies the survivor is fixed.
    """
    return df.dropDuplicates(list(keys))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` per key (nulls rank lowest).

    ``max`` over a struct whose leading fields are the order columns is a
    mergeable aggregate: partial maxima are combined map-side, so a key with
    many versions never gathers them in one place.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c) for c in columns])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return latest.select(*keys, *[F.col("_latest").getField(c).alias(c) for c in columns])


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """First ``n`` rows of each group in ``order`` (which must break ties).

    Catalyst plans ``row_number() <= n`` with a per-partition group limit
    before the shuffle, so each task forwards at most ``n`` rows per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def flatten(df: DataFrame, column: str, keep: Sequence[str], pos_name: str = "pos",
            value_name: str = "value") -> DataFrame:
    """One row per list element with its 0-based position; null or empty
    lists give no row."""
    return df.select(*keep, F.posexplode(column).alias(pos_name, value_name))


def split_select(df: DataFrame, rules: Mapping[str, Column], wanted: str,
                 tags_name: str = "tags") -> DataFrame:
    """Give each row the list of tags whose rule holds, then keep rows
    carrying ``wanted``."""
    tags = F.filter(F.array(*[F.when(rule, F.lit(tag)) for tag, rule in rules.items()]),
                    lambda t: t.isNotNull())
    return (df.withColumn(tags_name, tags)
              .where(F.array_contains(F.col(tags_name), wanted)))


def key_by(df: DataFrame, key: Column, key_name: str = "key") -> DataFrame:
    """Attach a computed key (any expression, nested fields included)."""
    return df.withColumn(key_name, key)


def count_per_partition(df: DataFrame) -> DataFrame:
    """Rows in each partition of ``df``, with 0 for empty partitions.

    ``spark_partition_id()`` is evaluated in the input stage, and the count is
    a partial aggregate, so only one row per partition is shuffled.
    """
    partitions = df.rdd.getNumPartitions()
    counts = (df.select(F.spark_partition_id().alias("partition_id"))
                .groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows")))
    every = df.sparkSession.range(partitions).select(F.col("id").cast("int").alias("partition_id"))
    return (every.join(counts, "partition_id", "left")
                 .select("partition_id", F.coalesce("rows", F.lit(0)).alias("rows")))


def map_partitions(df: DataFrame, fn: Callable[[int, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   schema: str) -> DataFrame:
    """Run ``fn(partition_index, batches)`` once over each partition.  The
    function takes the whole partition batch by batch, so it needs no room
    for all of it."""
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        yield from fn(TaskContext.get().partitionId(), iter(batches))

    return df.mapInPandas(run, schema)


def group_reduce(df: DataFrame, keys: Sequence[str],
                 fn: Callable[[list[Row]], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply a user function to each whole group; any number of rows out.

    ``fn`` takes the group's rows (without the keys, in no fixed order) and gives
    tuples as in ``schema``, which follow the keys in the result.  Spark gathers
    the groups and many go to Python together, so small groups cost little.
    A group is materialised in one Python worker, so this is for groups whose
    size the caller can bound; prefer built-in aggregates otherwise.
    """
    rows = F.collect_list(F.struct(*[c for c in df.columns if c not in keys]))
    made = F.udf(lambda group: list(fn(group)), f"array<struct<{schema}>>")
    return df.groupBy(*keys).agg(rows.alias("_rows")).select(*keys, F.inline(made("_rows")))


def sort_within_partitions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Local sort of every partition, no global order and no shuffle."""
    return df.sortWithinPartitions(*order)


def route(df: DataFrame, route_expr: Column, route_name: str = "route") -> DataFrame:
    """Tag rows with their output route; write with ``partitionBy(route)``
    so each route lands in its own folder from one pass over the input."""
    return df.withColumn(route_name, route_expr)
