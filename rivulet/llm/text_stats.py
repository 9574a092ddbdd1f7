"""Statistics of documents and of their lines, from byte classes and words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.words import NOT_SPACE, STEP_BYTES, Runs, Texts, blocks, mixed, windows

_byte = np.arange(256)
_CHAR = (_byte & 0xC0) != 0x80
_UPPER = (_byte >= 65) & (_byte <= 90)
_LOWER = (_byte >= 97) & (_byte <= 122)
_LETTER = _UPPER | _LOWER | (_byte >= 0xC0)
_DIGIT = (_byte >= 48) & (_byte <= 57)
_SENTENCE = np.isin(_byte, np.frombuffer(b".,;:?'\"()-", np.uint8))
_MARK = (_byte > 32) & (_byte < 127) & ~_LETTER & ~_DIGIT & ~_SENTENCE
SYMBOL = np.isin(_byte, np.frombuffer(b"#*$%&|<>", np.uint8))

SPAN_FEATURES = ["words", "word_length", "upper", "digits", "marks", "sentence_marks", "bare_marks", "short_words"]


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log-odds of a share, drawn to even odds where there is little to go by."""
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))


def span_features(texts: Texts, words: Runs, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of SPAN_FEATURES for each byte span; spans don't cut words."""
    def count(kind):
        sums = np.concatenate([[0], np.cumsum(kind[texts.data], dtype=np.int64)])
        return sums[ends] - sums[starts]

    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    n = last - first

    def words_with(flags):
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[last] - sums[first]

    letters, chars = count(_LETTER | _LOWER), count(_CHAR & NOT_SPACE)
    lengths = words.ends - words.starts
    bare = (lengths <= 2) & _MARK[texts.data[words.starts]] if len(lengths) else np.zeros(0, bool)
    return np.column_stack([
        np.log1p(n), np.log1p(chars / np.maximum(n, 1)), _share(count(_UPPER), letters),
        _share(count(_DIGIT), chars), _share(count(_MARK), chars), _share(count(_SENTENCE), chars),
        _share(words_with(bare), n), _share(words_with(lengths <= 3), n)])


def owned(codes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """One code for each pair of a code and its owner."""
    return mixed(codes + mixed(owners.astype(np.uint64) + np.uint64(1)))


def repeated(codes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether another entry of the same owner has the same code."""
    keys = owned(codes, owners)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(codes), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def repeated_window_words(words: Runs, codes: np.ndarray, width: int = 3) -> np.ndarray:
    """Whether a word lies in a window of ``width`` words that its text has twice or more."""
    owners = words.owners()
    inside = np.zeros(len(codes), bool)
    if len(codes) >= width:
        whole = np.flatnonzero(owners[width - 1:] == owners[:len(owners) - width + 1])
        found = whole[repeated(windows(codes, width)[whole], owners[whole])]
        for i in range(width):
            inside[found + i] = True
    return inside


def document_features(texts: Texts) -> np.ndarray:
    """SPAN_FEATURES of whole texts, then log-odds of repeated words and lines per word."""
    words = texts.runs(NOT_SPACE)
    n = np.diff(words.bounds)
    twice = repeated_window_words(words, words.codes(folded=True))
    sums = np.concatenate([[0], np.cumsum(twice, dtype=np.int64)])[words.bounds]
    return np.column_stack([span_features(texts, words, texts.bounds[:-1], texts.bounds[1:]),
                            _share(np.diff(sums), n), np.log1p(texts.sums(texts.data == 10)) - np.log1p(n)])


def with_text_columns(rows: DataFrame, made: Callable[[Texts], list[pa.Array]], added: str) -> DataFrame:
    """``rows`` with the columns ``added`` (DDL) that ``made`` gives for blocks
    of whole texts.  Columns of these names that are there already are replaced."""
    new = T.StructType.fromDDL(added)
    rows = rows.drop(*new.names).withColumn("text", F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, limit=STEP_BYTES):
            yield pa.RecordBatch.from_arrays([*batch.columns, *made(texts)], [*batch.schema.names, *new.names])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, *new.fields]))
