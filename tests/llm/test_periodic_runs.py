"""Runs of repeated words, against a search over all periods."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
from corpus import documents

from rivulet.llm.periodic_runs import find_runs, run_summary, with_runs
from rivulet.llm.words import mixed


def plain_runs(w, least_periods):
    """(start, length, period) of all runs, one period after the other."""
    found = {}
    for p in range(1, len(w) // least_periods + 1):
        i = 0
        while i + p < len(w):
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            if j - i + p >= least_periods * p:
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def looping(rng, n, kinds):
    """Random words that may start to loop somewhere."""
    w = [rng.randrange(kinds) for _ in range(n)]
    if n > 3 and rng.random() < 0.6:
        a = rng.randrange(n - 1)
        p = rng.randrange(1, n - a)
        w = [w[i] if i < a else w[a + (i - a) % p] for i in range(n)]
    return w


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(3)
    for _ in range(600):
        texts = [looping(rng, rng.randrange(70), rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(1, 5))]
        bounds = np.concatenate([[0], np.cumsum([len(w) for w in texts])])
        codes = mixed(np.array([x + 1 for w in texts for x in w], np.uint64))
        for least in (2, 3, 4):
            got = [tuple(r) for r in find_runs(codes, bounds, least).tolist()]
            assert got == [(i, *run) for i, w in enumerate(texts) for run in plain_runs(w, least)]


def told(text):
    """What the summary of a text must be, by plain means."""
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [r for r in plain_runs(w, 4) if r[1] >= 6]
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)

    def sha(x):
        return hashlib.sha256(x.encode()).hexdigest()

    return (len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)), sha(" ".join(x for i, x in enumerate(w) if i not in dropped)))


def test_summaries_of_odd_and_looping_texts(spark):
    rng = random.Random(8)
    texts = [(100 + i, "　 \t".join(f"ü{x}" if x % 2 else str(x) for x in looping(rng, rng.randrange(200), 9))) for i in range(60)]
    docs = documents(spark, [*texts, (200, "no " * 20_000), (201, "a b a b a b a b"), (202, " x x x x x "), (203, "x x x x x x")])
    expected = Counter((r.doc_id, *told(r.text)) for r in docs.collect() if r.doc_id not in (40, 200))
    rows = [tuple(r) for r in run_summary(docs).collect()]
    assert Counter(r for r in rows if r[0] not in (40, 200)) == expected
    assert [r[1:6] for r in rows if r[0] == 200] == [(1, 0, 20_000, 1, 20_000_000)]
    assert run_summary(docs.limit(0)).count() == 0


def test_other_columns_stay(spark):
    docs = documents(spark).withColumnRenamed("score", "period")
    out = with_runs(docs)
    assert out.columns == [*docs.columns, "runs", "collapsed"] and out.count() == docs.count()
