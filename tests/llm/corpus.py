"""Small texts made up for the tests, odd rows among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, bucket int"


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice(["ba", "Ko", "rimé", "tall", "über", "son", "x9", "water", "the", "of"]) + str(rng.randrange(40))
            for _ in range(n)]


def documents(spark, extra=()):
    """Ids 1 to 12 are ordinary; then copies, near copies and odd rows follow."""
    texts = [(i, " ".join(words(i, 60 + 7 * i))) for i in range(1, 13)]
    base = words(99, 100)
    texts += [(20, " ".join(base)), (21, " ".join(base)), (22, " ".join(base[:-2] + ["new", "end"])), (20, " ".join(base)),
              (30, None), (31, ""), (32, " \n\t "), (33, "one two"), (33, "One, two!"), (None, "no id at all here now"),
              (40, " ".join(words(5, 30_000))), (41, "é" * 5000), *extra]
    rows = [(i, t, "en", None if i == 3 else "src0", 0, 0.5, 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
