"""Vector codes, against a comparison of every part with every entry."""

import hashlib
import math
from collections import Counter

import numpy as np

from rivulet.llm.vector_codes import Codebooks, compressed_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts=16, size=64, rounds=2):
    """What the query must return, with Python's integers alone."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[k * width:(k + 1) * width] for k in range(parts)] for _, v, _ in kept]
    books = [[cut[j][k] for j in range(min(size, len(kept)))] for k in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for k in range(parts):
            members = [[] for _ in books[k]]
            for v in cut:
                members[nearest(v[k], books[k])[1]].append(v[k])
            books[k] = [[sum(c) // len(m) for c in zip(*m)] if m else entry for m, entry in zip(members, books[k])]
    out, totals = [], Counter()
    for (i, _, label), v in zip(kept, cut):
        found = [nearest(v[k], books[k]) for k in range(parts)]
        error = sum(d for d, _ in found)
        totals[label] += error
        out.append((i, "".join(f"{e:02x}" for _, e in found), error, label))
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, code, error, totals[label], digest) for i, code, error, label in out)


def test_codes_equal_a_plain_comparison(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.2, (700, 32)).astype(np.float32)
    vectors[100:300] = vectors[100]  # copies
    vectors[300:400] = np.round(vectors[300:400] * 4) / 4  # ties
    rows = [(int(i) * 3, v.tolist(), None if i % 7 == 0 else int(i % 5)) for i, v in enumerate(vectors)]
    odd = [(1, None, 1), (2, [None] * 32, 1), (4, [float("nan")] * 32, 2), (5, [float("inf")] + [0.0] * 31, None), (7, [-0.0] * 32, 9)]
    for n, (name, given) in enumerate({"all": rows + odd, "few": rows[:5] + odd}.items()):
        spark.createDataFrame([(*r, "x") for r in given], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert sorted(map(tuple, compressed_vectors(spark, f"{tmp_path}/{name}").collect())) == plain(given)


def test_no_usable_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 1, "x")], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    out = compressed_vectors(spark, str(tmp_path))
    assert out.count() == 0 and out.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]


def test_bounds_rule_out_most_entries():
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 100, (2, 64, 4)).astype(np.int64)
    parts = np.repeat(centres, 20, axis=1) + rng.integers(-1, 2, (2, 1280, 4))
    codes, count, total = Codebooks(centres).assigned(parts)
    away = ((parts[:, :, None] - centres[:, None]) ** 2).sum(axis=3)
    assert (codes == away.argmin(axis=2)).all() and count.sum() == 2560 and (total.sum(axis=1) == parts.sum(axis=1)).all()
