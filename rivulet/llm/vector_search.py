"""Nearest neighbours by inner product, over partitions learnt from a neighbour graph.

A sample of the vectors is linked to its nearest neighbours, and this graph is cut
into partitions of equal size that keep most links inside.  A small classifier
learns which partitions the neighbours of a vector lie in.  It then files every
vector under one partition, and sends each query to the most probable ones, whose
vectors are all compared exactly.  How many partitions a query needs is measured on
vectors that the classifier has not seen.

Inner products favour long vectors.  So each vector gets one more component, which
brings all of them to the same length and is 0 for queries: neighbours by inner
product are then neighbours by angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
#: Vectors that the partitions are learnt from, and as many to measure them with.
SAMPLE = 8192
#: Vectors for each partition, and partitions at most.  Larger partitions are split into blocks.
PARTITION, PARTITIONS, BLOCK = 1024, 128, 16_384
#: The share of neighbours to find, on vectors that were not learnt from.
RECALL = 0.94


def _nearest(queries: np.ndarray, items: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` items of largest inner product, in no order."""
    out = np.empty((len(queries), k), np.int64)
    for at in range(0, len(queries), 1024):
        out[at:at + 1024] = np.argpartition(-(queries[at:at + 1024] @ items.T), k - 1, axis=1)[:, :k]
    return out


def _shares(parts: np.ndarray, n: int) -> np.ndarray:
    """How often each row of ``parts`` names each of ``n`` partitions."""
    rows = np.repeat(np.arange(len(parts)), parts.shape[1])
    return np.bincount(rows * n + parts.ravel(), minlength=len(parts) * n).reshape(-1, n).astype(np.float32)


def balanced_partitions(vectors: np.ndarray, neighbours: np.ndarray, n: int, passes: int = 12) -> np.ndarray:
    """A partition for each node of the neighbour graph: ``n`` of nearly equal size.

    Starts by halving the nodes along their widest directions.  In each pass nodes
    move to the partition that holds most of their neighbours, those with most to
    gain first, as long as there is room.
    """
    part, room = np.zeros(len(vectors), np.int64), -(-len(vectors) // n)
    cells = [(np.arange(len(vectors)), 0, n)]
    while cells:
        nodes, first, count = cells.pop()
        if count == 1:
            part[nodes] = first
            continue
        held = vectors[nodes] - vectors[nodes].mean(axis=0)
        order = nodes[(held @ np.linalg.eigh(held.T @ held)[1][:, -1]).argsort(kind="stable")]
        cut = len(nodes) * (count // 2) // count
        cells += [(order[:cut], first, count // 2), (order[cut:], first + count // 2, count - count // 2)]
    for _ in range(passes):
        links = _shares(part[neighbours], n)
        back = np.zeros_like(links)
        np.add.at(back, neighbours.ravel(), np.eye(n, dtype=np.float32)[np.repeat(part, neighbours.shape[1])])
        links += back
        links[np.arange(len(part)), part] += 0.5
        gain = links.max(axis=1) - links[np.arange(len(part)), part]
        size, wanted = np.bincount(part, minlength=n), links.argmax(axis=1)
        moved = 0
        for node in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())].tolist():
            if size[wanted[node]] < room * 1.05:
                size[part[node]] -= 1
                size[wanted[node]] += 1
                part[node] = wanted[node]
                moved += 1
        if not moved:
            break
    return part


def _classifier(features: np.ndarray, shares: np.ndarray, steps: int = 200) -> np.ndarray:
    """Weights (features, partitions) of a softmax regression that predicts ``shares``."""
    weights = np.zeros((features.shape[1], shares.shape[1]), np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        odds = features @ weights
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        slope = features.T @ (odds / odds.sum(axis=1, keepdims=True) - shares) / len(features) + 1e-6 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        weights -= 0.3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


@dataclass
class Router:
    """Files vectors under partitions and finds those that a query needs."""

    longest: float
    weights: np.ndarray
    probes: int

    def filed(self, vectors: np.ndarray) -> np.ndarray:
        return (_as_items(vectors, self.longest) @ self.weights).argmax(axis=1)

    def routed(self, queries: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
        """Whether a query (row) needs a partition (column): the ``probes`` most
        probable ones, and more while they hold only ``k`` vectors or fewer."""
        order = np.argsort(-(_as_queries(queries) @ self.weights), axis=1, kind="stable")
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        needed = np.zeros(order.shape, bool)
        np.put_along_axis(needed, order, (np.arange(order.shape[1]) < self.probes) | (before <= k), 1)
        return needed & (sizes > 0)


def _as_items(vectors: np.ndarray, longest: float) -> np.ndarray:
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1)))
    return np.column_stack([scaled, rest]).astype(np.float32)


def _as_queries(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    scaled /= np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
    return np.column_stack([scaled, np.zeros(len(vectors))]).astype(np.float32)


def fitted_router(sample: np.ndarray, longest: float, partitions: int, k: int = NEIGHBOURS, recall: float = RECALL) -> Router:
    """Learn from one half of ``sample``; measure on the other how many partitions
    hold the share ``recall`` of the ``k`` nearest neighbours."""
    known, unseen = sample[::2], sample[1::2]
    if partitions == 1 or len(unseen) <= k:
        return Router(longest, np.zeros((sample.shape[1] + 1, 1), np.float32), 1)
    items, queries = _as_items(known, longest), _as_queries(known)
    part = balanced_partitions(items, _nearest(items, items, min(11, len(items))), partitions)
    shares = [_shares(part[_nearest(x, items, k)], partitions) for x in (items, queries)]
    shares[0][np.arange(len(part)), part] += k
    weights = _classifier(np.concatenate([items, queries]), np.concatenate([s / s.sum(axis=1, keepdims=True) for s in shares]))
    router = Router(longest, weights, partitions)
    asked = unseen[:1024]
    near = _nearest(_as_queries(asked), _as_items(unseen, longest), k)
    order = np.argsort(-(_as_queries(asked) @ weights), axis=1, kind="stable")
    rank = np.argsort(order, axis=1)[np.arange(len(asked))[:, None], router.filed(unseen)[near]]
    found = np.cumsum(np.bincount(rank.ravel(), minlength=partitions)) / rank.size
    router.probes = int(np.searchsorted(found, recall)) + 1
    return router


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _least_score(score: np.ndarray, k: int, slack: np.ndarray) -> np.ndarray:
    """What the ``k`` best of each row reach; without a bound where there are fewer."""
    if score.shape[1] < k:
        return np.full(len(score), -np.inf)
    return -np.partition(-score, k - 1, axis=1)[:, k - 1] - slack


def _best(ids: np.ndarray, items: np.ndarray, asked: np.ndarray, queries: np.ndarray, least: np.ndarray,
          k: int) -> tuple[np.ndarray, ...]:
    """(query, item, score) of each query's ``k`` nearest items but itself, of a
    score of ``least`` or more; ties go to smaller ids."""
    score = queries @ items.T
    score[(asked[:, None] == ids) | (score < least[:, None])] = -np.inf
    close = score > -np.inf
    if len(ids) > k:
        # Equal vectors may differ in the last bits here, so near ties stay in.
        last = -np.partition(-score, k - 1, axis=1)[:, k - 1:k]
        close &= score >= np.where(last > -np.inf, last - 1e-12 * np.abs(last), last)
    query, item = np.nonzero(close)
    exact = (queries[query] * items[item]).sum(axis=1)
    order = np.lexsort((ids[item], -exact, query))
    query, item, exact = query[order], item[order], exact[order]
    first = np.searchsorted(query, query)
    top = np.arange(len(query)) - first < k
    return asked[query[top]], ids[item[top]], exact[top]


def nearest_vectors(vectors: DataFrame, is_query: F.Column, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """For each query among ``vectors`` (vec_id, embedding) the ``k`` nearest others found.

    Returns (query_id, rank, vec_id, score), rank 1 having the largest inner
    product; ties go to the smaller id.  Vectors that are null, zero, hold null or
    non-finite components or have another length than most take no part.  If there
    are few vectors, one partition holds them all and the result is exact.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asked")).where(
        "vector is not null and exists(vector, v -> v <> 0) and forall(vector, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))")
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(
        F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v, F.sqrt)).alias("longest")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == sizes["size"])
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(2 * SAMPLE).select("vec_id", "vector").toArrow()
    known_ids, known = sample["vec_id"].to_numpy(), _matrix(sample["vector"].combine_chunks())
    longest = sizes["longest"]
    router = fitted_router(known, longest, min(PARTITIONS, max(1, sizes["n"] // PARTITION)), k, recall)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.append_column("part", pa.array(router.filed(_matrix(batch.column(1)))))

    items = usable.select("vec_id", "vector").mapInArrow(filed, "vec_id long, vector array<double>, part long")
    sizes = np.zeros(router.weights.shape[1], np.int64)
    for r in items.groupBy("part").count().collect():  # one row a partition
        sizes[r["part"]] = r["count"]
    known_parts = router.filed(known)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                queries = _matrix(batch.column(1))
                needed = router.routed(queries, sizes, k)
                # Vectors of the sample in these partitions tell which scores are of no use.
                score = queries @ known.T
                score[~needed[:, known_parts] | (batch.column(0).to_numpy()[:, None] == known_ids)] = -np.inf
                least = _least_score(score, k, 1e-9 * longest * np.sqrt((queries * queries).sum(axis=1)))
                query, part = np.nonzero(needed)
                yield batch.append_column("least", pa.array(least)).take(pa.array(query)).append_column("part", pa.array(part))

    queries = usable.where("asked").select("vec_id", "vector").mapInArrow(
        routed, "vec_id long, vector array<double>, least double, part long")
    blocks = F.element_at(F.array(*[F.lit(-(-int(n) // BLOCK)).cast("long") for n in sizes]), F.col("part").cast("int") + 1)
    items = items.withColumn("least", F.lit(0.0)).withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks)).withColumn("asks", F.lit(False))
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).withColumn("asks", F.lit(True))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come block by block, its items before its queries.
        block, ids, rows = None, [], []
        for batch in batches:
            key = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (2, 3, 4)])
            cuts = np.flatnonzero((np.diff(key, axis=0) != 0).any(axis=1)) + 1
            for first, end in zip([0, *cuts], [*cuts, len(batch)]):
                if first == end:
                    continue
                part = batch.slice(first, end - first)
                if block != tuple(key[first, :2]):
                    block, ids, rows = tuple(key[first, :2]), [], []
                if not key[first, 2]:
                    ids.append(part.column(0).to_numpy())
                    rows.append(_matrix(part.column(1)))
                elif ids:
                    ids, rows = [np.concatenate(ids)], [np.concatenate(rows)]
                    for at in range(0, len(part), 256):
                        some = part.slice(at, 256)
                        found = _best(ids[0], rows[0], some.column(0).to_numpy(), _matrix(some.column(1)),
                                      some.column(5).to_numpy(), k)
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    columns = ["vec_id", "vector", "part", "block", "asks", "least"]
    found = items.select(*columns).unionAll(queries.select(*columns)).repartition("part", "block").sortWithinPartitions("part", "block", "asks") \
        .mapInArrow(compared, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth, by id, among all."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)
