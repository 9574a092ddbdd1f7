"""Secret scans: known forms, and strings that look random.

Besides assignments, access keys and hexadecimal runs, every long run of
letters, digits and encoding signs goes through tests against chance.  The
encoding is inferred from its characters.  The chi-squared statistic of
uniformity over that alphabet and the number of runs of equal character kinds
each give the probability that ordinary words look as random; strings whose
neighbouring characters correlate are set aside.  Over all documents, the
combined probabilities are cut so that a bounded share of the discoveries is
false (Benjamini-Hochberg), separately for strings of similar length, since
short strings are many and tell little.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.text_stats import with_text_columns
from rivulet.llm.words import Texts
from rivulet.session import new_work_dir

FALSE_SHARE = 0.001
MIN_RANDOM = 20
KINDS = ["assign", "access", "hex", "random"]

_ASSIGN = re.compile(
    rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE)
_ASSIGN_HINTS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")

_byte = np.arange(256)
_HEX = ((_byte >= 48) & (_byte <= 57)) | ((_byte >= 97) & (_byte <= 102))
_CODED = np.isin(_byte, np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", np.uint8))
_ALPHABETS = [re.compile(rb"[0-9a-f]+|[0-9A-F]+"), re.compile(rb"[A-Z2-7]+"), re.compile(rb"[A-Za-z0-9+/_-]+")]
_SIZES = [16, 32, 64]
#: Sums of squared and cubed letter frequencies of ordinary words, and how often the kind of character changes there.
_SQUARES, _CUBES, _CHANGES = 0.065, 0.0062, 0.08
_KIND = np.zeros(256, np.int8)
_KIND[48:58], _KIND[65:91], _KIND[97:123] = 1, 2, 3

SPANS = "array<struct<start:long,end:long,kind:int,level:int,chance:int>>"


def log_tail(least: int, trials: int, chance: float) -> float:
    """Natural logarithm of the probability of ``least`` or more successes.

    It is the regularised incomplete beta function, by Lentz's continued
    fraction on the side where that converges fast.
    """
    if least <= 0:
        return 0.0
    if least > trials:
        return -math.inf
    a, b, x = least, trials - least + 1, chance
    front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    upper = x < (a + 1) / (a + b + 2)
    if not upper:
        a, b, x = b, a, 1 - x
    c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1))
    value, m, change = d, 0, 0.0
    while abs(change - 1) > 1e-13:
        m += 1
        change = 1.0
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 / (1 + term * d), 1 + term / c
            change = c * d
            value *= change
    part = front + math.log(value / a)
    return part if upper else math.log1p(-min(math.exp(part), 1 - 1e-16))


def ordinary_chance(text: bytes) -> float:
    """Probability that ordinary words look as random as ``text``; 1 where its
    neighbouring characters correlate."""
    n = len(text)
    size = next(s for s, form in zip(_SIZES, _ALPHABETS) if form.fullmatch(text))
    codes = np.frombuffer(text, np.uint8)
    x = codes.astype(float) - codes.mean()
    spread = (x * x).sum()
    if spread == 0 or abs((x[1:] * x[:-1]).sum() / spread) * math.sqrt(n) > 3.5:
        return 1.0
    uneven = size / n * (np.bincount(codes).astype(float) ** 2).sum() - n
    mean = size * (1 + (n - 1) * _SQUARES) - n
    deviation = size * math.sqrt(4 * n * (_CUBES - _SQUARES ** 2) + 2 * _SQUARES ** 2)
    by_uniformity = 0.5 * math.erfc((mean - uneven) / deviation / math.sqrt(2))
    changes = int((_KIND[codes][1:] != _KIND[codes][:-1]).sum())
    both = -math.log(max(by_uniformity, 1e-300)) - log_tail(changes, n - 1, _CHANGES)
    return min(1.0, math.exp(-both) * (1 + both))


def _runs(texts: Texts, kind: np.ndarray, least: int) -> list[tuple[int, int]]:
    runs = texts.runs(kind)
    long = runs.ends - runs.starts >= least
    return list(zip(runs.starts[long].tolist(), runs.ends[long].tolist()))


def _find(texts: Texts) -> list[pa.Array]:
    data = texts.data.tobytes()
    found = [(a, b, 2, 0, 0) for a, b in _runs(texts, _HEX, 16)]
    for a, b in _runs(texts, _CODED, MIN_RANDOM):
        # Tenths of a power of ten, rounded towards certainty that the string is ordinary.
        chance = ordinary_chance(data[a:b])
        found.append((a, b, 3, min(int(math.log2(b - a)), 12), int(-10 * math.log10(max(chance, 1e-30)))))
    folded = data.lower()
    assigns, accesses = any(hint in folded for hint in _ASSIGN_HINTS), b"AKIA" in data
    bounds = texts.bounds.tolist()
    for a, b in zip(bounds, bounds[1:]) if assigns or accesses else ():
        if assigns and any(folded.find(hint, a, b) >= 0 for hint in _ASSIGN_HINTS):
            found += [(m.start(), m.end(), 0, 0, 0) for m in _ASSIGN.finditer(data, a, b)
                      if m.end(2) - m.start(2) >= 12]
        if accesses:
            found += [(m.start(), m.end(), 1, 0, 0) for m in _ACCESS.finditer(data, a, b) if m.end() - m.start() >= 18]
    found.sort(key=lambda s: (s[0], s[2]))
    rows = np.array(found, np.int64).reshape(-1, 5)
    owners = np.searchsorted(texts.bounds, rows[:, 0], "right") - 1
    chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int64)])
    first = chars[texts.bounds[owners]]
    spans = pa.StructArray.from_arrays(
        [pa.array(chars[rows[:, 0]] - first), pa.array(chars[rows[:, 1]] - first),
         *(pa.array(rows[:, i].astype(np.int32)) for i in (2, 3, 4))], ["start", "end", "kind", "level", "chance"])
    return [pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(len(texts) + 1)).astype(np.int32)), spans)]


def _cuts(found: DataFrame, false_share: float) -> dict[int, int]:
    """By level of length, the least ``chance`` figure that counts as a discovery."""
    counts = found.select(F.explode("spans").alias("s")).where("s.kind = 3") \
        .groupBy("s.level", "s.chance").count().collect()
    cuts = {}
    for level in {row["level"] for row in counts}:
        own = sorted(((r["chance"], r["count"]) for r in counts if r["level"] == level), reverse=True)
        tests, so_far, cut = sum(n for _, n in own), 0, None
        for chance, n in own:
            so_far += n
            if 10 ** (-chance / 10) <= false_share * so_far / tests:
                cut = chance
        if cut is not None and cut > 0:
            cuts[level] = cut
    return cuts


def with_secret_spans(documents: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``documents`` with ``secret_spans``, an array of (start, end, kind) in
    code points, by start and kind; kinds are numbers in KINDS.

    A null or empty text has none.  The rows are written once in between,
    because what counts as random depends on all documents.
    """
    path = new_work_dir(documents.sparkSession, "secret-candidates")
    with_text_columns(documents.drop("secret_spans"), _find, f"spans {SPANS}").write.parquet(path)
    found = documents.sparkSession.read.parquet(path)
    cuts = _cuts(found, false_share)

    def is_secret(s):
        kept = s["kind"] < 3
        for level, cut in sorted(cuts.items()):
            kept |= (s["level"] == level) & (s["chance"] >= cut)
        return kept

    return found.withColumn("secret_spans", F.transform(
        F.filter("spans", is_secret), lambda s: F.struct(s["start"], s["end"], s["kind"]))).drop("spans")


def redacted(documents: DataFrame, mask: str = "<secret>") -> DataFrame:
    """``documents`` with each secret in ``text`` replaced by ``mask``, without ``secret_spans``."""
    step = "struct<at:long,text:string>"
    pieces = F.aggregate(
        "secret_spans", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")).cast(step),
        lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(F.struct(
            s["end"].alias("at"),
            F.when(s["start"] < done["at"], done["text"]).otherwise(F.concat(
                done["text"], F.expr("text").substr((done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")),
                F.lit(mask))).alias("text")).cast(step)),
        lambda done: F.concat(done["text"], F.expr("text").substr((done["at"] + 1).cast("int"), F.length("text"))))
    return documents.withColumn("text", F.when(F.size("secret_spans") > 0, pieces).otherwise(F.col("text"))) \
        .drop("secret_spans")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, with counts of the known forms."""
    found = with_secret_spans(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))

    def joined(spans):
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(k):
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == k)).cast("long")

    return found.select("doc_id", of(0).alias("n_assign"), of(1).alias("n_access"), of(2).alias("n_hex"),
                        F.sha2(joined(F.filter("secret_spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        joined("secret_spans").alias("spans"))
