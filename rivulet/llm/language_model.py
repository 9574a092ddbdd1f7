"""A hierarchical Pitman-Yor language model over a corpus.

A word's context is the word before it.  Each context is a restaurant whose
customers are the words seen there; a new table sends a customer to the
restaurant that all contexts share, whose own new tables fall back to the
uniform distribution.  Gibbs sweeps take all customers of a word out of a
restaurant and seat them again, one after another; predictions use the mean
number of tables over the last sweeps.

Pairs of neighbours are dealt out by the second word, so that all tables which
serve it lie together.  Few words are common (COMMON at most); what is summed
for them goes to all tasks after each sweep, and their pairs are spread by both
words.  The tables in a rarer word's restaurant are summed once, at the end.

The contexts in a text are its tokens, in another order.  So what a context
alone contributes to a text's probability is looked up where it is a word, and
each token is looked up in one place.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.words import NOT_SPACE, STEP_BYTES, blocks, lists, mixed
from rivulet.session import new_work_dir

#: At most so many words are common.
COMMON = 60_000
#: A pair is frequent if it makes up at least one in so many training tokens.
FREQUENT = 5000
DISCOUNT, STRENGTH = 0.7, 10.0
SWEEPS, SAMPLES = 4, 2
PART_BYTES = 16 << 20
#: Words held to be counted together; a pair has two.
COUNTED = 2_000_000
#: Tokens looked up together.
STEP = 200_000
_END = np.uint64(0x5BD1E9955BD1E995)
_RARE = np.uint64(1 << 56)
_BYTE = np.uint64(8)
#: What is summed after a sweep travels in so many pieces.
PIECES = 16
_ODD = np.uint64(0x9E3779B97F4A7C15)

PAIRS = "part int, before binary, word binary, counts binary"
TEXTS = "doc_ids array<long>, held_out array<boolean>, tokens array<int>, known array<int>, base array<double>, " \
        "score array<double>"
ASKED = f"part int, block long, before binary, word binary, places binary, {TEXTS}"
ANSWERED = f"block long, places array<int>, more_known array<int>, more_base array<double>, more_score array<double>, {TEXTS}"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _tokens(texts) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of all tokens, and the bounds of the texts."""
    words = texts.runs(NOT_SPACE)
    bounds = words.bounds + np.arange(len(words.bounds))
    codes = np.full(bounds[-1], _END)
    inner = np.ones(len(codes), bool)
    inner[bounds[1:] - 1] = False
    codes[inner] = words.codes(folded=True)
    return codes, bounds


class _Common:
    """Finds common words by the first bits of their fingerprints."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.first = np.searchsorted(words, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44)).astype(np.int32)
        self.most = int(np.diff(self.first, append=len(words)).max())

    def places(self, codes: np.ndarray) -> np.ndarray:
        """The place of each code among the words, or of any other word if it is none of them."""
        last = len(self.words) - 1
        at = np.minimum(self.first[codes >> np.uint64(44)], last)
        for _ in range(self.most - 1):
            at += self.words[at] < codes
            np.minimum(at, last, out=at)
        return at


def _pairs(texts, common: _Common) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token, the word before it and the word itself; and the bounds of the texts.
    A common word is its place among them, another 56 bits of its fingerprint.  An end comes before each text."""
    codes, bounds = _tokens(texts)
    codes = np.concatenate([[_END], codes])
    at = common.places(codes)
    words = np.where(common.words[at] == codes, at.astype(np.uint64), (codes >> _BYTE) | _RARE)
    return words[:-1], words[1:], bounds


def _code(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(before * _ODD + word)


def _dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts that ``keys``, sorted by part at least, belong to, and where each begins and ends.
    Only parts with keys are named, however many there are."""
    part = _part(keys, parts).astype(np.int32)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    return part[starts], np.append(starts, len(keys))


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _by_part(before: np.ndarray, word: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the pairs by part, the parts that have any, and where each begins and ends."""
    keys = np.where(word >= _RARE, word, np.where(before >= _RARE, before, _code(before, word))) << _BYTE
    # Equal words lie together, which packs well; 20 bits of each do for that.
    near = _part(keys, parts)
    for w in (word, before):
        near <<= np.uint64(20)
        near |= np.where(w >= _RARE, (w >> np.uint64(36)) & np.uint64(0xFFFFF) | np.uint64(0x80000), w)
    order = np.argsort(near)
    del near
    return order, *_dealt(keys[order], parts)


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``values`` cut at ``bounds``, each piece compressed byte by byte of its numbers."""
    cut = [values[a:b] for a, b in zip(bounds, bounds[1:])]
    return pa.array([len(v).to_bytes(4, "little") + pa.compress(
        v.view(np.uint8).reshape(-1, v.itemsize).T.tobytes(), "zstd", asbytes=True) for v in cut], pa.binary())


def _unpacked(column: pa.ChunkedArray | pa.Array, kind: type) -> list[np.ndarray]:
    size, out = np.dtype(kind).itemsize, []
    for piece in column.to_pylist():
        n = int.from_bytes(piece[:4], "little")
        planes = np.frombuffer(pa.decompress(piece[4:], n * size, "zstd", asbytes=True), np.uint8).reshape(size, n)
        out.append(np.ascontiguousarray(planes.T).view(kind).reshape(n))
    return out


def _learnt(batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    return np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool), np.diff(bounds))


def _often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that are not rare among some millions of tokens, to choose the common ones from."""
    held: list[np.ndarray] = []

    def counted():
        codes = np.concatenate(held)
        held.clear()
        codes, counts = np.unique(codes, return_counts=True)
        often = counts * COMMON * 10 >= counts.sum()
        return pa.RecordBatch.from_arrays([pa.array(codes[often].view(np.int64)), pa.array(counts[often])], ["word", "n"])

    for batch, texts in blocks(batches, limit=STEP_BYTES):
        codes, bounds = _tokens(texts)
        held.append(codes[_learnt(batch, bounds)])
        if sum(map(len, held)) >= COUNTED:
            yield counted()
    if held:
        yield counted()


def _summed(before: np.ndarray, word: np.ndarray, counts: np.ndarray | None, parts: int) -> pa.RecordBatch:
    """Each pair once, with its count, by part."""
    codes = _code(before, word)
    order = np.argsort(codes)
    codes = codes[order]
    heads = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[:len(codes)])
    del codes
    if counts is None:
        counts = np.diff(np.append(heads, len(order)))
    elif len(heads):
        counts = np.add.reduceat(counts[order], heads)
    order = order[heads]
    before, word = before[order], word[order]
    del heads
    order, present, bounds = _by_part(before, word, parts)
    return pa.RecordBatch.from_arrays([pa.array(present)] + [_packed(v[order], bounds) for v in (before, word, counts)],
                                      ["part", "before", "word", "counts"])


def _count(parts: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        found = _Common(common)

        def counted():
            before, word = map(np.concatenate, zip(*held))
            held.clear()
            return _summed(before, word, None, parts)

        for batch, texts in blocks(batches, limit=STEP_BYTES):
            before, word, bounds = _pairs(texts, found)
            learnt = _learnt(batch, bounds)
            held.append((before[learnt], word[learnt]))
            if sum(2 * len(w) for _, w in held) >= COUNTED:
                yield counted()
        if held:
            yield counted()
    return run


def _merge(parts: int):
    def run(table: pa.Table) -> pa.Table:
        before, word = (np.concatenate(_unpacked(table[c], np.uint64)) for c in ("before", "word"))
        return pa.Table.from_batches([_summed(before, word, np.concatenate(_unpacked(table["counts"], np.int64)), parts)])
    return run


def seated(customers: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables after seating ``customers`` of each kind; ``pull`` is the weight of a
    new table.  Once many sit, a few at a time choose together."""
    tables = np.minimum(customers, 1)
    live = np.flatnonzero(customers > 1)
    sitting = np.ones(len(live), np.int64)
    while len(live):
        coming = np.minimum(np.maximum(sitting // 8, 1), customers[live] - sitting)
        weight = pull[live]
        tables[live] += rng.binomial(coming, weight / (weight + np.maximum(sitting - DISCOUNT * tables[live], 1e-9)))
        sitting += coming
        more = sitting < customers[live]
        live, sitting = live[more], sitting[more]
    return tables


@dataclass
class _Sums:
    """After a sweep: for each common word the tables in its restaurant, those that serve it in all
    restaurants, and its tables in the shared one; and the latter two of all words."""

    opened: np.ndarray
    guests: np.ndarray
    top: np.ndarray
    all_guests: float
    all_top: float


@dataclass
class _Counts:
    """How often each common word was seen, all tokens and all different words."""

    seen: np.ndarray
    tokens: float
    kinds: float

    def share(self, seen: np.ndarray) -> np.ndarray:
        return np.log10((seen + 0.1) / (self.tokens + 0.1 * (self.kinds + 1)))


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and the place of each value among them."""
    # Only rarer words need sorting, and equal neighbours only once.
    rare = values >= _RARE
    low, high = values[~rare].astype(np.int64), values[rare]
    there = np.bincount(low) > 0
    heads = np.flatnonzero(np.diff(high, prepend=~high[:1]))
    different, at = np.unique(high[heads], return_inverse=True)
    places = np.empty(len(values), np.int32)
    places[~rare] = (np.cumsum(there) - 1)[low]
    places[rare] = np.repeat(at + np.count_nonzero(there), np.diff(heads, append=len(high)))
    return np.concatenate([np.flatnonzero(there).astype(np.uint64), different]), places


class _Part:
    """The pairs of one part, and their tables after each sweep."""

    def __init__(self, part: int, before: np.ndarray, word: np.ndarray, counts: np.ndarray):
        self.part, self.counts, self.before, self.word = part, counts, before, word
        self.contexts, self.context = _numbered(before)
        self.words, self.at = _numbered(word)
        # Common words come first, as their numbers are small.
        self.common = int(np.searchsorted(self.words, _RARE)), int(np.searchsorted(self.contexts, _RARE))
        self.seen = np.bincount(self.at, counts, len(self.words))
        # A pair that was met once has one table always.
        self.live = np.flatnonzero(counts > 1)

    def sums(self, tables: np.ndarray, after: _Sums | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The tables that serve each word, and those in each restaurant; of common words everywhere."""
        guests = np.bincount(self.at, tables, len(self.words))
        opened = np.bincount(self.context, tables, len(self.contexts))
        if after is not None:
            words, contexts = self.common
            guests[:words] = after.guests[self.words[:words].astype(np.int64)]
            opened[:contexts] = after.opened[self.contexts[:contexts].astype(np.int64)]
        return guests, opened

    def sweeps(self, past: list[_Sums], kinds: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tables of each pair, and of each word in the shared restaurant: first one each, then
        after every sweep.  The same ``past`` always gives the same tables."""
        rng = np.random.Generator(np.random.PCG64(self.part))
        tables, top = np.minimum(self.counts, 1), np.ones(len(self.words), np.int64)
        yield tables, top
        for after in past:
            guests, opened = self.sums(tables, after)
            top[:self.common[0]] = after.top[self.words[:self.common[0]].astype(np.int64)]
            fallback = (STRENGTH + DISCOUNT * after.all_top) / (kinds + 1)
            # Of the pair's own tables, only the first is there when others may open.
            at = self.at[self.live]
            others = np.maximum(guests[at] - tables[self.live] + 1 - DISCOUNT * top[at], 0)
            tables = tables.copy()
            tables[self.live] = seated(self.counts[self.live], (STRENGTH + DISCOUNT * opened[self.context[self.live]])
                                       * (others + fallback) / (STRENGTH + after.all_guests), rng)
            top = seated(self.sums(tables)[0].astype(np.int64), np.full(len(self.words), fallback), rng)
            yield tables, top

    def mean(self, past: list[_Sums], kinds: float) -> tuple[np.ndarray, np.ndarray]:
        """Mean tables after the last sweeps."""
        last = deque(self.sweeps(past[:-1], kinds), SAMPLES)
        return sum(t for t, _ in last) / SAMPLES, sum(t for _, t in last) / SAMPLES


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[_Part]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            yield _Part(row["part"][0].as_py(), *(_unpacked(row[c], k)[0] for c, k in (
                ("before", np.uint64), ("word", np.uint64), ("counts", np.int64))))


def _add_up(past: list[_Sums], kinds: float, size: int):
    """Sums over a task's parts after the next sweep: for each common word, the tables in its restaurant, those
    that serve it and how often it was seen; then the same of all rarer words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(3 * size + 4)

        def add(part: _Part) -> None:
            (tables, top), = deque(part.sweeps(past, kinds), 1)
            guests, opened = part.sums(tables)
            words, contexts = part.common
            at = part.words[:words].astype(np.int64)
            sums[part.contexts[:contexts].astype(np.int64)] += opened[:contexts]
            sums[size + at] += guests[:words]
            sums[2 * size + at] += part.seen[:words]
            sums[3 * size:] += guests[words:].sum(), top[words:].sum(), part.seen[words:].sum(), len(top) - words

        # No part is kept while the next one is read.
        deque(map(add, _parts(batches)), 0)
        bounds = np.linspace(0, len(sums), PIECES + 1).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(PIECES, dtype=np.int32)), lists(sums, bounds)], ["piece", "sums"])
    return run


def _added(table: pa.Table) -> pa.Table:
    sums = table["sums"].combine_chunks().flatten().to_numpy().reshape(len(table), -1).sum(0)
    return pa.table({"piece": table["piece"][:1], "sums": lists(sums, np.array([0, len(sums)]))})


def _sample(tables: DataFrame, size: int) -> tuple[list[_Sums], _Counts]:
    """Sweep over all restaurants."""
    past: list[_Sums] = []
    counts = _Counts(np.zeros(size), 0, 0)
    rng = np.random.Generator(np.random.PCG64(size))
    for sweep in range(SWEEPS + 1):
        sums = tables.mapInArrow(_add_up(past, counts.kinds, size), "piece int, sums array<double>") \
            .groupBy("piece").applyInArrow(_added, "piece int, sums array<double>").orderBy("piece").toArrow()
        cells = sums["sums"].combine_chunks().flatten().to_numpy() if len(sums) else np.zeros(3 * size + 4)
        opened, guests, seen, (rare_guests, rare_top, rare_seen, rare) = np.split(cells, [size, 2 * size, 3 * size])
        top = np.minimum(guests, 1)
        if past:
            pull = (STRENGTH + DISCOUNT * past[-1].all_top) / (counts.kinds + 1)
            top = seated(guests.astype(np.int64), np.full(size, pull), rng)
        else:
            counts = _Counts(seen, seen.sum() + rare_seen, (seen > 0).sum() + rare)
        past.append(_Sums(opened, guests, top, guests.sum() + rare_guests, top.sum() + rare_top))
    return past, counts


class _Model:
    """What the sums over common words tell: probabilities in the shared restaurant, and what contexts contribute."""

    def __init__(self, past: list[_Sums], counts: _Counts):
        self.past, self.counts = past, counts
        self.opened, self.guests, self.top, self.all_guests, self.all_top = (
            sum(getattr(s, k) for s in past[-SAMPLES:]) / SAMPLES for k in _Sums.__dataclass_fields__)
        self.shared = self.chance(self.guests, self.top)
        self.alone = self.context(self.opened, counts.seen)

    def chance(self, guests: np.ndarray, top: np.ndarray) -> np.ndarray:
        """The probability of words in the shared restaurant."""
        fallback = (STRENGTH + DISCOUNT * self.all_top) / (self.counts.kinds + 1)
        return (guests - DISCOUNT * top + fallback) / (STRENGTH + self.all_guests)

    def context(self, opened: np.ndarray, customers: np.ndarray) -> np.ndarray:
        """log10 of the probability that a restaurant asks the shared one."""
        return np.log10((STRENGTH + DISCOUNT * opened) / (STRENGTH + customers))

    def pairs(self, part: _Part, opened: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per pair, log10 of its probability less what its context alone contributes; per word, its
        probability in the shared restaurant; per pair, its tables.  ``opened``: tables in each restaurant."""
        tables, top = part.mean(self.past, self.counts.kinds)
        guests, own = part.sums(tables, self)
        top[:part.common[0]] = self.top[part.words[:part.common[0]].astype(np.int64)]
        shared = self.chance(guests, top)
        opened = own if opened is None else opened
        seats = (part.counts - DISCOUNT * tables) / (STRENGTH + DISCOUNT * opened[part.context])
        return np.log10(seats + shared[part.at]), shared, tables


def _frequent(model: _Model):
    """Frequent pairs; both their words are common."""
    def chosen(part: _Part) -> pa.RecordBatch | None:
        often = (part.counts * FREQUENT >= model.counts.tokens) & (part.before < _RARE) & (part.word < _RARE)
        if often.any():
            return pa.RecordBatch.from_arrays([pa.array(_code(part.before[often], part.word[often]).view(np.int64)),
                                               pa.array(model.pairs(part)[0][often])], ["pair", "score"])

    return lambda batches: filter(None, map(chosen, _parts(batches)))


def _rare_tables(model: _Model):
    """Tables in the restaurants of rarer words, as far as they lie in a part, for all such words that it has."""
    def summed(part: _Part) -> pa.RecordBatch:
        tables, _ = part.mean(model.past, model.counts.kinds)
        words, contexts = part.common
        opened = part.sums(tables)[1][contexts:]
        lone = np.setdiff1d(part.words[words:], part.contexts[contexts:], assume_unique=True)
        names = np.concatenate([part.contexts[contexts:], lone])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(names), part.part, np.int32)), pa.array(names.view(np.int64)),
             pa.array(np.concatenate([opened, np.zeros(len(lone))]).astype(np.float32))], ["part", "word", "opened"])

    return lambda batches: map(summed, _parts(batches))


def _ask(parts: int, common: np.ndarray, model: _Model, pairs: np.ndarray, scores: np.ndarray):
    """Score what common words and frequent pairs tell of each block of texts, and deal out the other tokens.

    What is known of the block's texts goes with one of the parts that it asks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        places = _Common(common)
        for batch, texts in blocks(batches):
            before, word, bounds = _pairs(texts, places)
            n = len(texts)
            place = np.repeat(np.arange(n, dtype=np.int32), np.diff(bounds))
            told = word < _RARE
            at = word[told].astype(np.int64)
            known, base, score = (np.bincount(place[told], w, n) for w in (
                np.ones(len(at)), model.counts.share(model.counts.seen[at]), model.alone[at]))
            code = _code(before, word)
            found = np.searchsorted(pairs, code)
            often = np.append(pairs, 0)[found] == code
            often &= found < len(pairs)
            score += np.bincount(place[often], scores[found[often]], n)
            often = ~often
            before, word, place = before[often], word[often], place[often]
            del told, at, code, found, often
            order, present, cut = _by_part(before, word, parts)
            if not len(present):
                present, cut = np.array([block % parts], np.int32), np.zeros(2, np.int64)
            once = pa.array(np.where(np.arange(len(cut)) > block % len(present), n, 0).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(present), pa.array(np.full(len(present), block)),
                 *(_packed(v[order], cut) for v in (before, word, place)),
                 *(pa.ListArray.from_arrays(once, v) for v in (
                     batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(bounds).astype(np.int32)),
                     pa.array(known.astype(np.int32)), pa.array(base), pa.array(score)))],
                [c.split()[0] for c in ASKED.split(", ")])
            block += 1
    return run


def _answer(model: _Model):
    """Sums for each text of the blocks that ask a part."""
    def run(rows: pa.Table, rare: pa.Table) -> pa.Table:
        stored = rows.filter(pa.compute.is_valid(rows["counts"]))
        asked = rows.filter(pa.compute.is_null(rows["counts"]))
        none = np.zeros(0, np.uint64)
        part = next(_parts(stored.to_batches()), None) or _Part(0, none, none, none.astype(np.int64))
        names = rare["word"].to_numpy().view(np.uint64)
        order = np.argsort(names)
        names, tables = names[order], rare["opened"].to_numpy()[order]
        opened = np.zeros(len(part.contexts))
        contexts = part.common[1]
        opened[:contexts] = model.opened[part.contexts[:contexts].astype(np.int64)]
        opened[contexts:] = tables[np.searchsorted(names, part.contexts[contexts:])]
        scores, shared, _ = model.pairs(part, opened)
        codes = _code(part.before, part.word)
        order = np.argsort(codes)
        codes, scores = np.append(codes[order], 0), np.append(scores[order], 0)
        # For each rarer word, and last for one that was never seen: its share and all that it contributes alone.
        first = part.common[0]
        words = np.append(part.words[first:], 0)
        seen = np.append(part.seen[first:], 0)
        own = np.append(tables[np.searchsorted(names, words[:-1])], 0)
        share, alone = model.counts.share(seen), model.context(own, seen)
        lone = np.log10(np.append(shared[first:], model.chance(np.zeros(1), np.zeros(1))))
        common = np.log10(model.shared)

        def look_up(before, word):
            is_rare = word >= _RARE
            at = np.searchsorted(words[:-1], word)
            at = np.where(words[at] == word, at, len(words) - 1)
            pair = _code(before, word)
            found = np.searchsorted(codes[:-1], pair)
            met = (codes[found] == pair) & (found < len(codes) - 1)
            score = np.where(is_rare, lone[at], common[np.where(is_rare, 0, word).astype(np.int64)])
            return is_rare & (at < len(words) - 1), np.where(is_rare, share[at], 0), \
                np.where(met, scores[found], score) + np.where(is_rare, alone[at], 0)

        made, first = [], 0
        sizes = np.array([int.from_bytes(x[:4], "little") for x in asked["word"].to_pylist()], np.int64)
        while first < len(sizes):
            end = first + max(int(np.searchsorted(np.cumsum(sizes[first:]), STEP, "right")), 1)
            step = asked.slice(first, end - first)
            before, word, place = (np.concatenate(_unpacked(step[c], k)) for c, k in (
                ("before", np.uint64), ("word", np.uint64), ("places", np.int32)))
            places, at = np.unique((np.repeat(np.arange(end - first), sizes[first:end]) << 32) | place, return_inverse=True)
            cut = np.searchsorted(places, np.arange(end - first + 1) << 32)
            known, base, score = (np.bincount(at, w, len(places)) for w in look_up(before, word))
            made.append([lists(v, cut) for v in ((places & 0xFFFFFFFF).astype(np.int32), known.astype(np.int32), base, score)])
            first = end
        texts = [c.split()[0] for c in TEXTS.split(", ")]
        kinds = [pa.list_(pa.int32())] * 2 + [pa.list_(pa.float64())] * 2
        return pa.table([asked["block"], *(pa.chunked_array([m[i] for m in made], kinds[i]) for i in range(4)),
                         *(asked[c] for c in texts)], names=[c.split()[0] for c in ANSWERED.split(", ")])
    return run


def _gathered(block: pa.Table) -> pa.Table:
    """The sums of one block's texts."""
    main = int(np.flatnonzero(np.diff(block["tokens"].combine_chunks().offsets.to_numpy()))[0])
    row = {c: block[c][main].values for c in ("doc_ids", "held_out", "tokens", "known", "base", "score")}
    n = len(row["tokens"])
    places = block["places"].combine_chunks().flatten().to_numpy()
    known, base, score = (row[c].to_numpy() + np.bincount(places, block[f"more_{c}"].combine_chunks().flatten().to_numpy(), n)
                          for c in ("known", "base", "score"))
    return pa.table({"doc_id": row["doc_ids"], "held_out": row["held_out"], "n_tokens": row["tokens"].cast(pa.int64()),
                     "n_known": known.astype(np.int64), "base_score": base, "score": score})


def language_scores(documents: DataFrame, held_out: F.Column) -> DataFrame:
    """Learn from all ``documents`` (doc_id, text) but those ``held_out``, and score all.

    Tokens are the words between ASCII white space, A-Z taken as a-z, and an
    end; a null or empty text is only an end.  Returns doc_id, held_out,
    n_tokens, n_known (tokens seen in training), base_score (log10 by smoothed
    word shares alone), score (log10 by the model) and train_tokens.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                            F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / PART_BYTES) + 1
    often = rows.mapInArrow(_often, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")) \
        .orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    # The end is always among them, so there is one even if nothing is learnt.
    common = np.union1d(often["word"].to_numpy().view(np.uint64), [_END])
    path = new_work_dir(spark, "language-model")
    rows.mapInArrow(_count(parts, common), PAIRS).groupBy("part").applyInArrow(_merge(parts), PAIRS).write.parquet(path)
    tables = spark.read.schema(PAIRS).parquet(path)
    model = _Model(*_sample(tables, len(common)))
    frequent = tables.mapInArrow(_frequent(model), "pair long, score double").toArrow()
    pairs, scores = frequent["pair"].to_numpy().view(np.uint64), frequent["score"].to_numpy()
    order = np.argsort(pairs)
    rare = tables.mapInArrow(_rare_tables(model), "part int, word long, opened float") \
        .withColumn("opened", F.sum("opened").over(Window.partitionBy("word")))
    asked = rows.mapInArrow(_ask(parts, common, model, pairs[order], scores[order]), ASKED)
    return asked.unionByName(tables, allowMissingColumns=True).groupBy("part").cogroup(rare.groupBy("part")) \
        .applyInArrow(_answer(model), ANSWERED).groupBy("block").applyInArrow(_gathered, SCORES) \
        .withColumn("train_tokens", F.lit(int(model.counts.tokens)).cast("long"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to a model of nine tenths of them."""
    return language_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
