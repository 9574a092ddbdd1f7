"""Quality rules with line labelling by a linear-chain conditional random field.

Every line of a document is marked content or boilerplate by Viterbi decoding
of a two-label chain over line statistics; the share of words in content lines
decides whether the document stays, unless plain rules reject it before.

The chain learns from labels that change within documents: lines that many
documents share are boilerplate, other lines of good documents are content,
and other lines of bad documents are what their statistics resemble.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.text_stats import SPAN_FEATURES, SYMBOL, owned, repeated, repeated_window_words, span_features, \
    with_text_columns
from rivulet.llm.words import NOT_NEWLINE, NOT_SPACE, Texts, blocks, lists

#: Labelled documents that the chain is fitted on, at most, by the hash of their id.
TRAINING_DOCUMENTS = 4000
#: Chains are fitted in pieces of so many lines, so that one long text doesn't widen all.
PIECE_LINES = 64
#: Pieces of one document that the chain is fitted on, at most; they are spread over the whole text.
PIECES = 8
#: A line is boilerplate if different texts have it that make up this share of all documents,
#: and are more than copies of a few.
SHARED_PART, SHARED_BY = 1 / 10_000, 10
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5


@dataclass
class LineModel:
    """Weights of a two-label chain; label 1 is content."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.centre) / self.scale
        return np.column_stack([np.zeros(len(x)), x @ self.weights[1:] + self.weights[0]])

    def labels(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The likeliest labels of all lines; document i has ``bounds[i]`` to ``bounds[i + 1]``."""
        scores, counts = self.emissions(features), np.diff(bounds)
        by_length = np.argsort(-counts, kind="stable")
        starts, counts = bounds[:-1][by_length], counts[by_length]
        best, back = scores.copy(), np.zeros(scores.shape, np.int8)
        longest = int(counts[0]) if len(counts) else 0
        for t in range(1, longest):
            at = starts[:np.searchsorted(-counts, -t, "left")] + t
            paths = best[at - 1][:, :, None] + self.moves
            back[at] = paths.argmax(axis=1)
            best[at] += paths.max(axis=1)
        out = np.zeros(len(scores), np.int8)
        for t in range(longest - 1, -1, -1):
            live = np.searchsorted(-counts, -t, "left")
            at, last = starts[:live] + t, counts[:live] == t + 1
            following = np.minimum(at + 1, len(out) - 1)
            out[at] = np.where(last, best[at].argmax(axis=1), back[following, out[following]])
        return out


def fit_lines(features: list[np.ndarray], labels: Sequence[np.ndarray | int], steps: int = 200, rate: float = 0.1,
              decay: float = 1e-3) -> LineModel:
    """Maximise the chain's conditional likelihood by gradient steps;
    ``labels[i]`` has a label for each line of document i, or one for all."""
    every = np.concatenate(features)
    centre, scale = every.mean(axis=0), every.std(axis=0) + 1e-3
    counts, width = np.array([len(x) for x in features]), max(len(x) for x in features)
    x = np.zeros((len(features), width, every.shape[1] + 1))
    marks = np.zeros((len(features), width), np.int64)
    for i, rows in enumerate(features):
        x[i, :len(rows), 0], x[i, :len(rows), 1:] = 1, (rows - centre) / scale
        marks[i, :len(rows)] = labels[i]
    live = np.arange(width) < counts[:, None]
    weights, moves = np.zeros(x.shape[2]), np.zeros((2, 2))
    speed = [np.zeros_like(weights), np.zeros_like(moves)]
    truth = np.bincount((2 * marks[:, :-1] + marks[:, 1:])[live[:, 1:]], minlength=4).reshape(2, 2)
    for _ in range(steps):
        emit = np.stack([np.zeros(live.shape), x @ weights], axis=2)
        ahead, behind = emit.copy(), np.zeros_like(emit)
        for t in range(1, width):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1)
            ahead[:, t] += np.where(live[:, t, None], step, 0)
        for t in range(width - 2, -1, -1):
            step = np.logaddexp.reduce(moves + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(live[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[np.arange(len(x)), counts - 1], axis=1)[:, None, None]
        content = np.where(live, np.exp((ahead + behind - total)[:, :, 1]), 0)
        pairs = ahead[:, :-1, :, None] + moves + (emit + behind)[:, 1:, None, :] - total[..., None]
        pairs = np.where(live[:, 1:, None, None], np.exp(np.minimum(pairs, 0)), 0).sum(axis=(0, 1))
        slopes = [np.einsum("ij,ijk->k", marks - content, x) / counts.sum() - decay * weights,
                  (truth - pairs) / counts.sum() - decay * moves]
        for value, pace, slope in zip((weights, moves), speed, slopes):
            pace *= 0.9
            pace += slope
            value += rate * pace
    return LineModel(centre, scale, weights, moves)


def _line_features(texts: Texts):
    words = texts.runs(NOT_SPACE)
    lines = texts.runs(NOT_NEWLINE)
    n = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
    codes = lines.codes(folded=False)
    twice = repeated(codes, lines.owners())
    return words, lines, n, codes, np.column_stack([span_features(texts, words, lines.starts, lines.ends), twice])


def _shared(documents: DataFrame, codes: np.ndarray) -> np.ndarray:
    """Those of the sorted line ``codes`` that SHARED_PART of the documents have, in SHARED_BY different texts or more."""
    least = max(SHARED_BY, SHARED_PART * documents.count())
    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            lines = texts.runs(NOT_NEWLINE)
            own = lines.codes(folded=False)
            known = np.flatnonzero(codes[np.minimum(np.searchsorted(codes, own), len(codes) - 1)] == own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[known].view(np.int64)), batch.column("copy").take(pa.array(lines.owners()[known]))], ["line", "copy"])

    found = documents.select(F.col("text").cast("string"), F.xxhash64("text").alias("copy")) \
        .mapInArrow(met, "line long, copy long").groupBy("line").agg(F.count_distinct("copy").alias("n")) \
        .where(F.col("n") >= least).select("line").toPandas()
    return found["line"].to_numpy(np.int64).view(np.uint64)


def line_labels(features: list[np.ndarray], good: np.ndarray, shared: list[np.ndarray]) -> list[np.ndarray]:
    """Labels of the lines of documents that are ``good`` or not, given which lines are ``shared``."""
    labels = [np.where(s, 0, g) for g, s in zip(good, shared)]
    every, marks = np.concatenate(features), np.concatenate(labels)
    if marks.min() < marks.max():
        alone = fit_lines(list(every[:, None]), marks)
        for i in np.flatnonzero(good == 0):
            likely = alone.emissions(features[i])[:, 1] > 0
            labels[i] = np.where(shared[i], 0, likely).astype(np.int64)
    return labels


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineModel | None:
    """Fit the chain on PIECES pieces of ``limit`` labelled documents at most.

    Where rows share an id, the one whose text has the least hash is learnt
    from.  None where a class of documents is missing.
    """
    def features(texts: Texts) -> list[pa.Array]:
        _, lines, _, codes, x = _line_features(texts)
        place = np.arange(len(x)) - np.repeat(lines.bounds[:-1], np.diff(lines.bounds))
        piece, pieces = place // PIECE_LINES, np.repeat(-(-np.diff(lines.bounds) // PIECE_LINES), np.diff(lines.bounds))
        # Of more pieces, those are taken where the count of PIECES goes up by one.
        taken = (pieces <= PIECES) | (piece * PIECES // np.maximum(pieces, 1) != (piece + 1) * PIECES // np.maximum(pieces, 1))
        bounds = np.concatenate([[0], np.cumsum(taken)])[lines.bounds]
        return [lists(x[taken].ravel(), bounds * x.shape[1]), lists(codes[taken].view(np.int64), bounds)]

    marked = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(limit)
    chosen = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(marked), "doc_id") \
        .groupBy("doc_id", "quality").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    rows = with_text_columns(chosen, features, "features array<double>, codes array<long>") \
        .select("doc_id", "quality", "features", "codes").toPandas().sort_values(["doc_id", "quality"])
    rows = rows[rows["features"].map(len) > 0]
    if rows["quality"].nunique() < 2:
        return None
    codes = [np.asarray(c, np.int64).view(np.uint64) for c in rows["codes"]]
    shared = _shared(documents, np.unique(np.concatenate(codes)))
    values = [np.asarray(v).reshape(-1, len(SPAN_FEATURES) + 1) for v in rows["features"]]
    marks = line_labels(values, rows["quality"].to_numpy(np.int64), [np.isin(c, shared) for c in codes])
    cuts = [(k, i) for k, x in enumerate(values) for i in range(0, len(x), PIECE_LINES)]
    return fit_lines([values[k][i:i + PIECE_LINES] for k, i in cuts], [marks[k][i:i + PIECE_LINES] for k, i in cuts])


def with_line_rules(documents: DataFrame, model: LineModel | None) -> DataFrame:
    """``documents`` with counts of their words, symbols and repetitions,
    ``content_share`` (of words, by the chain's labels), ``base_failed`` and ``kept``.

    A null or empty text has no words and fails.  Without a model every line
    counts as content.
    """
    def rules(texts: Texts) -> list[pa.Array]:
        words, lines, line_words, line_codes, x = _line_features(texts)
        n = np.diff(words.bounds)
        chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int64)])
        spans = np.concatenate([[0], np.cumsum(chars[words.ends] - chars[words.starts])])[words.bounds]
        wordy = np.flatnonzero(line_words > 0)
        owners = lines.owners()
        _, first = np.unique(owned(line_codes[wordy], owners[wordy]), return_index=True)
        same = np.bincount(owners[wordy], minlength=len(texts)) - np.bincount(owners[wordy][first], minlength=len(texts))
        inside = repeated_window_words(words, words.codes(folded=False))
        twice = np.diff(np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])[words.bounds])
        content = model.labels(x, lines.bounds) if model else np.ones(len(x), np.int8)
        share = np.bincount(owners, content * line_words, len(texts)) / np.maximum(n, 1)
        failed = (n < MIN_WORDS) | (100 * twice > MAX_REPEATED_PERCENT * n)
        return [pa.array(v) for v in (
            n.astype(np.int64), np.diff(spans).astype(np.int64), texts.sums(SYMBOL[texts.data]), same.astype(np.int64),
            twice.astype(np.int64), share, failed, ~failed & (share >= MIN_CONTENT_SHARE))]

    return with_text_columns(documents, rules, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                             "n_repeat_words long, content_share double, base_failed boolean, kept boolean")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and the verdict of the line labels for each document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return with_line_rules(documents.select("doc_id", "text"), model).drop("text")
