"""Short codes for vectors, by codebooks that Lloyd's rounds refine.

A vector is scaled to integers and cut into equal parts.  Each part position has
a codebook of entries, and a part's code is its nearest entry.  To assign parts,
a task builds trees over the parts that it holds and over the entries and goes
down both together: bounds on the distance between the boxes of two nodes rule
out entries for whole nodes of parts.  Where one entry is left, the node is
assigned at once, with its count and its sum; only parts that reach a leaf with
several entries left are compared one by one.  All arithmetic is on integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import broadcast_if_small
from rivulet.session import ensure_checkpoint_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Vectors whose parts share trees, and parts in a leaf.
BLOCK = 4096
LEAF = 32
#: Scaled components are held to this size, so that sums of squares fit in 64 bits.
MOST = 1 << 25


def _boxes(points: np.ndarray, leaf: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """A balanced tree over each row of ``points`` (rows, n, width), n being
    ``leaf`` times a power of two.  Returns the order of the points in the leaves
    and, level by level from the root, the least and greatest corners of nodes."""
    rows, n, width = points.shape
    order, corners, nodes = np.tile(np.arange(n), (rows, 1)), [], 1
    while True:
        held = np.take_along_axis(points, order[:, :, None], 1).reshape(rows, nodes, n // nodes, width)
        low, high = held.min(axis=2), held.max(axis=2)
        corners.append((low, high))
        if n // nodes == leaf:
            return order, corners
        # Halve each node along its longest side.
        side = (high - low).argmax(axis=2)[:, :, None, None]
        by = np.take_along_axis(held, side, 3)[..., 0].argpartition(n // nodes // 2, axis=2)
        order = np.take_along_axis(order.reshape(rows, nodes, -1), by, 2).reshape(rows, n)
        nodes *= 2


def _filled(points: np.ndarray, leaf: int) -> np.ndarray:
    """``points`` with the last one repeated, so that a balanced tree holds them."""
    n = points.shape[1]
    size = leaf
    while size < n:
        size *= 2
    return np.concatenate([points, np.repeat(points[:, -1:], size - n, axis=1)], axis=1)


def _squares(away: np.ndarray) -> np.ndarray:
    """The sum of squares along the last axis, which is short."""
    return np.einsum("...i,...i->...", away, away)


class Codebooks:
    """Entries for each part position, an array (positions, entries, width), with a tree over them."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order, self.corners = _boxes(_filled(entries, 1), 1)
        # Copies of the last entry that fill the tree stand for that entry.
        self.order = np.minimum(self.order, entries.shape[1] - 1)

    def _left(self, corners: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position, leaf of parts, entry) that distance bounds leave, leaf by leaf."""
        position = np.arange(len(self.entries))
        node, other = np.zeros_like(position), np.zeros_like(position)
        for level in range(max(len(corners), len(self.corners))):
            if level:
                for deeper, which in ((corners, 0), (self.corners, 1)):
                    if level < len(deeper):
                        position, node, other = (np.repeat(x, 2) for x in (position, node, other))
                        (node, other)[which][:] *= 2
                        (node, other)[which][1::2] += 1
            low, high = (c[position, node] for c in corners[min(level, len(corners) - 1)])
            least, most = (c[position, other] for c in self.corners[min(level, len(self.corners) - 1)])
            nearest = _squares(np.maximum(np.maximum(least - high, low - most), 0))
            farthest = _squares(np.maximum(high - least, most - low))
            key = position * (node.max() + 1) + node
            bound = np.full(key.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(bound, key, farthest)
            keep = nearest <= bound[key]
            if level >= len(self.corners) - 1:
                # Single entries: one that is farther than the likeliest even from
                # the corner that suits it best is farther from all of the box.
                likeliest = np.zeros(len(bound), np.int64)
                sure = np.flatnonzero(farthest == bound[key])
                likeliest[key[sure]] = sure
                rival = least[likeliest[key]]
                corner = np.where(least > rival, high, low)
                keep &= _squares(least - corner) <= _squares(rival - corner)
            position, node, other, key = position[keep], node[keep], other[keep], key[keep]
        order = np.argsort(key, kind="stable")
        position, node, other = position[order], node[order], other[order]
        return position, node, self.order[position, other]

    def assigned(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry (the first of several) of each of ``parts``, an array
        (positions, n, width); and for each entry the count and sum of its parts."""
        positions, n, width = parts.shape
        count = np.zeros(self.entries.shape[:2], np.int64)
        total = np.zeros(self.entries.shape, np.int64)
        filled = _filled(parts, LEAF)
        order, corners = _boxes(filled, LEAF)
        real = (order < n).reshape(positions, -1, LEAF)
        leaves = np.take_along_axis(filled, order[:, :, None], 1).reshape(positions, -1, LEAF, width)
        sums = (leaves * real[..., None]).sum(axis=2)
        position, leaf, entry = self._left(corners)
        first = np.flatnonzero(np.diff(position, prepend=-1) | np.diff(leaf, prepend=-1))
        left = np.diff(np.append(first, len(leaf)))
        codes = np.zeros((positions, real.shape[1], LEAF), np.int64)
        # One entry left: the whole leaf is assigned, by its sums.
        p, k, e = (x[first[left == 1]] for x in (position, leaf, entry))
        codes[p, k] = e[:, None]
        np.add.at(count, (p, e), real[p, k].sum(axis=1))
        np.add.at(total, (p, e), sums[p, k])
        # Several: their parts are compared one by one.
        unsure = np.repeat(left > 1, left)
        if unsure.any():
            p, k, e = position[unsure], leaf[unsure], entry[unsure]
            first = np.flatnonzero(np.diff(p, prepend=-1) | np.diff(k, prepend=-1))
            ranked = np.zeros((len(p), LEAF), np.int64)
            for i in range(width):
                away = leaves[..., i][p, k] - self.entries[p, e, i][:, None]
                ranked += away * away
            ranked = ranked * self.entries.shape[1] + e[:, None]
            best = np.minimum.reduceat(ranked, first, axis=0) % self.entries.shape[1]
            p, k = p[first], k[first]
            codes[p, k] = best
            there = real[p, k]
            at = (np.broadcast_to(p[:, None], best.shape)[there], best[there])
            np.add.at(count, at, 1)
            np.add.at(total, at, leaves[p, k][there])
        out = np.empty((positions, order.shape[1]), np.int64)
        np.put_along_axis(out, order, codes.reshape(positions, -1), 1)
        return out[:, :n], count, total


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """(positions, vectors, width) from a column of lists of equal length."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(len(column), parts, -1).transpose(1, 0, 2)


def scaled_vectors(vectors: DataFrame, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) of all usable vectors, as integers floor(scale * x).

    Vectors that are null or hold null or non-finite components are left out, and
    so are those of another length than most; a length that ``parts`` does not
    divide is filled up with zeros.  Integers beyond MOST become MOST.
    """
    usable = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("x")).where(
        "x is not null and size(x) > 0 and forall(x, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))")
    size = usable.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if size is None:
        return usable.select("vec_id", "label", F.col("x").cast("array<bigint>").alias("vector"))
    whole = F.transform("x", lambda v: F.greatest(F.lit(-MOST), F.least(F.lit(MOST), F.floor(v * scale))))
    return usable.where(F.size("x") == size["n"]).select("vec_id", "label", F.concat(
        whole, F.array_repeat(F.lit(0).cast("long"), -size["n"] % parts)).alias("vector"))


def fitted_codebooks(scaled: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks that start as the parts of the vectors with the least ids and
    move to the rounded-down means of the parts assigned to them; an entry
    without parts stays.  None if there are no vectors."""
    first = [r["vector"] for r in scaled.orderBy("vec_id", "vector").limit(entries).collect()]
    if not first:
        return None
    books = Codebooks(np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.entries.shape[:2], np.int64), np.zeros(books.entries.shape, np.int64)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                _, n, s = books.assigned(_parts(batch.column(0).slice(at, BLOCK), parts))
                count, total = count + n, total + s
        position, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(position), pa.array(entry), pa.array(count[position, entry]), pa.array(list(total[position, entry]), pa.list_(pa.int64()))],
            ["position", "entry", "n", "total"])

    for _ in range(rounds):
        width = books.entries.shape[2]
        means = scaled.select("vector").mapInArrow(sums, "position long, entry long, n long, total array<long>") \
            .groupBy("position", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"x{i}") for i in range(width)])
        moved = books.entries.copy()
        for r in means.collect():  # one row for each entry
            moved[r["position"], r["entry"]] = [r[f"x{i}"] // r["n"] for i in range(width)]
        books = Codebooks(moved)
    return books


def with_codes(scaled: DataFrame, books: Codebooks) -> DataFrame:
    """(vec_id, label, code, error): two hex digits for each part, and the squared
    distance between the vector and the entries that stand for it."""
    parts = len(books.entries)
    digits = np.array([f"{i:02x}" for i in range(books.entries.shape[1])], "S2")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                block = batch.slice(at, BLOCK)
                held = _parts(block.column(2), parts)
                codes = books.assigned(held)[0]
                away = held - np.take_along_axis(books.entries, codes[:, :, None], 1)
                text = np.ascontiguousarray(digits[codes].T).view(f"S{2 * parts}").ravel().astype(str)
                yield pa.RecordBatch.from_arrays([block.column(0), block.column(1), pa.array(text), pa.array((away * away).sum(axis=(0, 2)))],
                                                 ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in scaled.schema.fields}
    return scaled.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable vector's code and error, the error of all vectors of its label,
    and a digest of the codebooks."""
    ensure_checkpoint_dir(spark)
    scaled = scaled_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    books = fitted_codebooks(scaled)
    if books is None:
        return scaled.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                             F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    coded = with_codes(scaled, books).checkpoint()
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
