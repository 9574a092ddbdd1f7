"""Token counts by byte-pair merging, without making any token.

The pairs of neighbouring symbols of a word wait in a heap by rank; the lowest
is merged in a linked list until no known pair is left.  A word has as many
tokens as it had symbols, less the merges.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.text_stats import with_text_columns
from rivulet.llm.words import Texts

MAX_TOKENS = 2048
#: Words whose counts a task's process remembers before it starts anew.
REMEMBERED = 1_000_000

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def merges_needed(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many merges the ranked pairs allow in one word."""
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    parts: list[str | None] = list(symbols)
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
            if (rank := ranks.get(pair)) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, (left, right) = heapq.heappop(heap)
        j = after[i]
        if parts[i] != left or j == len(parts) or parts[j] != right:
            continue  # one of the two has been merged since
        merges += 1
        parts[i], parts[j] = left + right, None
        after[i] = k = after[j]
        if k < len(parts):
            before[k] = i
            if (rank := ranks.get((parts[i], parts[k]))) is not None:
                heapq.heappush(heap, (rank, i, (parts[i], parts[k])))
        if (h := before[i]) >= 0 and (rank := ranks.get((parts[h], parts[i]))) is not None:
            heapq.heappush(heap, (rank, h, (parts[h], parts[i])))
    return merges


class TokenCounter(dict):
    """Counts the tokens of texts; as a dictionary, it remembers the counts of
    strings without spaces."""

    def __init__(self, ranks: dict[tuple[str, str], int], word_end: str, specials: list[str]):
        super().__init__()
        self.ranks, self.word_end, self.specials = ranks, word_end, specials
        self.words: dict[str, int] = {}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.symbols = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.special = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")") if specials else None

    def __reduce__(self):
        return TokenCounter, (self.ranks, self.word_end, self.specials)

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        """A vocabulary file of lower-case byte-pair words, as the tokenizers library writes it."""
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in vocabulary["model"]["merges"])
        return cls({pair: i for i, pair in enumerate(pairs)}, vocabulary["model"]["end_of_word_suffix"] or "",
                   [t["content"] for t in vocabulary["added_tokens"]])

    def word(self, word: str) -> int:
        count = self.words.get(word)
        if count is None:
            symbols = [self.symbols[b] for b in word.encode()]
            symbols[-1] += self.word_end
            count = self.words[word] = len(symbols) - merges_needed(symbols, self.ranks)
        return count

    def __missing__(self, text: str) -> int:
        total = 0
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            if i % 2:
                total += 1
                continue
            part = unicodedata.normalize("NFC", part)
            # Letter by letter: the vocabulary knows no special form of a letter at a word's end.
            part = part.lower() if "Σ" not in part else "".join(c.lower() for c in part)
            total += sum(map(self.word, _PIECES.findall(part)))
        self[text] = total
        return total

    def count(self, text: str) -> int:
        """White space is dropped, so the parts between spaces count on their own."""
        total = sum(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if len(self) > REMEMBERED:
            self.clear()
        if len(self.words) > REMEMBERED:
            self.words.clear()
        return total


def with_token_count(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole
    text, as the vocabulary file ``tokenizer`` gives them.  Null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(TokenCounter.from_file(tokenizer))

    def counts(texts: Texts) -> list[pa.Array]:
        counter, data, bounds = shared.value, texts.data.tobytes(), texts.bounds.tolist()
        return [pa.array([b - a for a, b in zip(bounds, bounds[1:])], pa.int64()),
                pa.array([counter.count(data[a:b].decode("utf-8", "replace")) for a, b in zip(bounds, bounds[1:])],
                         pa.int64())]

    return with_text_columns(documents, counts, "n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a training sequence."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return with_token_count(documents, tokenizer).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
