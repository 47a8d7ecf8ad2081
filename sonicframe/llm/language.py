"""Text scores from a trigram model with interpolated modified Kneser-Ney smoothing.

Words are numbered by frequency, and runs of three words are counted in Spark as numbers, which
compress well. The counts are stored in sorted arrays, which the scoring workers map into memory.
A word's probability combines its discounted count after the two words before it
with the number of different words that come before it and its predecessor, that with the number of
different words it follows, and that with an equal share for each known word and one for all unknown
ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonicframe.llm.arrays import Numbers, coded, counts_only, decoded, mapped, order_of, part_of, unpacked, width_of, write_arrays
from sonicframe.llm.labelled import fold
from sonicframe.llm.words import NON_SPACE, hashed_words, mix, slices
from sonicframe.session import scratch_path, ship_package

_END = np.uint64(0x51ED270B76A1D5F3)  # stands for the end of a text, and before its first word
_START = np.uint64(0xC2B2AE3D27D4EB4F)  # stands for the two words before the first one
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TOP = np.uint64(0xFFFFF << 44)
_PART_CHARS = 8 << 20  # text whose runs of words go to one part
_WORD_PARTS = 8  # parts of runs for each part of words
_HELD = 600_000  # different runs or words a task keeps before it passes them on
_SCORED_BYTES = 6 << 20  # text that looks into the parts at a time
_BUCKET = 4  # runs that share an entry of a part's index, on average
_MANY = 16  # different words after two others from which on their sums are stored
_UNKNOWN = np.uint64((1 << 32) - 1)  # number of a word that was not seen in training
_ROWS = "part bigint, data binary"
_AROUND = 6  # counts of a word: see Model
_SUMMARY = "name bigint, total bigint, once bigint, twice bigint, thrice bigint, four_times bigint"


def sequence(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and where each text starts."""
    words, rows = hashed_words(column, NON_SPACE)
    return np.insert(words, rows[1:], _END), rows + np.arange(len(rows))


def joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A key for what comes before a word and the word, from all bits of both hashes."""
    return mix(before * _FACTOR + word)


def triple_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A key for a word and the two before it. It leads with bits of those two."""
    return (before & _TOP) | (joined(before, word) & ~_TOP)


def contexts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a sequence a key of the two words before it, and the one before it."""
    last = np.concatenate([[_END], words])[:-1]
    before = np.concatenate([[_START], joined(last, words)])[:-1]
    return np.where(last == _END, _START, before), last


def _distinct(keys: np.ndarray, n: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """Add up the rows of ``n`` with equal keys; ``others`` are alike for equal keys."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return [keys[first], np.add.reduceat(n[order], first, axis=0) if len(first) else n, *[o[order[first]] for o in others]]


def _kinds(n: np.ndarray) -> np.ndarray:
    """Columns that add up to the sum of counts and how many are 1, 2 and more."""
    return np.stack([n, n == 1, n == 2, n > 2], 1).astype(np.int64)


def numbers_before(numbers: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a sequence the second last and the last one before it. Both are the end
    before the first word of a text."""
    last = np.concatenate([[np.uint64(end)], numbers])[:-1]
    second = np.concatenate([[np.uint64(end)], last])[:-1]
    return np.where(last == end, last, second), last


def pair_keys(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """A well spread key for two numbers of ``bits`` bits each. It has twice as many bits, and no
    two pairs share one."""
    key, all_bits = (a << np.uint64(bits)) | b, np.uint64((1 << 2 * bits) - 1)
    for _ in range(2):
        key = (key * _FACTOR) & all_bits
        key ^= key >> np.uint64(bits)
    return key


def _send(part: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, sorted by the first two columns."""
    order = order_of(part, columns[0], columns[1])
    part, columns = part[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(part) else np.zeros(1, np.int64)
    rows = [coded(*[c[low:high] for c in columns]) for low, high in zip(cuts[:-1], cuts[1:])]
    return pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]], pa.int64()), pa.array(rows, pa.binary())], ["part", "data"])


def _added_up(texts: DataFrame, count, send) -> DataFrame:
    """Pass on what ``count`` finds in the words of all texts (key, n and other columns), added up within
    each task as far as memory allows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, fresh, waiting = None, [], 0
        for batch in batches:
            for piece in slices(batch, "text"):
                fresh.append(count(sequence(piece.column("text"))[0]))
                waiting += len(fresh[-1][0])
                if waiting > _HELD:
                    held = _distinct(*[np.concatenate(c) for c in zip(*([held] if held else []), *fresh)])
                    fresh, waiting = [], 0
                    if len(held[0]) > _HELD:
                        yield send(*held)
                        held = None
        if held or fresh:
            yield send(*_distinct(*[np.concatenate(c) for c in zip(*([held] if held else []), *fresh)]))
    return texts.mapInArrow(run, _ROWS)


@dataclass(frozen=True)
class Vocabulary:
    """The words of the training texts in ``parts`` files. A word's number is its rank by frequency in its
    file, times the number of files, plus the file's. Numbers have ``bits`` bits."""

    folder: str
    parts: int
    size: int = 0
    total: int = 0
    bits: int = 0
    end: int = int(_UNKNOWN)

    def lookup(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, given in ascending order, and how often it was seen."""
        numbers, n = np.full(len(wanted), _UNKNOWN), np.zeros(len(wanted), np.int64)
        cuts = np.searchsorted(part_of(wanted, self.parts), np.arange(self.parts + 1))
        for part in np.flatnonzero(np.diff(cuts)):
            keys, ranks, counts = mapped(f"{self.folder}/{part}.bin", 3)
            keys = keys.view(np.uint64)
            some = np.arange(cuts[part], cuts[part + 1])
            at = np.searchsorted(keys, wanted[some])
            inside = at < len(keys)
            some, at = some[inside], at[inside]
            hit = keys[at] == wanted[some]
            some, at = some[hit], at[hit]
            if len(some):
                numbers[some] = ranks.view(np.uint32)[at].astype(np.uint64) * np.uint64(self.parts) + np.uint64(part)
                n[some] = unpacked(counts, 1).counts(0, at)
        return numbers, n


class Runs:
    """One file of runs of three words, sorted by the key of the first two and the number of the third.
    Runs in one bucket share the leading bits of that key, which are not stored."""

    def __init__(self, path: str, parts: int, bits: int) -> None:
        index, rows, counts, self.many, sums = mapped(path, 5)
        self.index, self.bits = index.view(np.uint32).astype(np.int64), bits
        self.rest, width = _layout(len(self.index) - 1, parts, bits)
        self.rows, self.n = Numbers(rows, width), unpacked(counts, 1)
        self.many, self.sums = self.many.view(np.uint64), sums.view(np.int64).reshape(-1, 4)

    def after(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the runs that begin with the pairs of words that have these keys."""
        bucket = ((keys >> np.uint64(self.rest)) & np.uint64(len(self.index) - 2)).astype(np.int64)
        first = (keys & np.uint64((1 << self.rest) - 1)) << np.uint64(self.bits)
        low = self.rows.first_from(first, self.index[bucket], self.index[bucket + 1])
        return low, self.rows.first_from(first + np.uint64(1 << self.bits), low, self.index[bucket + 1])

    def counts(self, keys: np.ndarray, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """How often each word follows a pair whose runs are from ``low`` to ``high``."""
        out = np.zeros(len(words), np.int64)
        some = np.flatnonzero((words != _UNKNOWN) & (low < high))
        wanted = ((keys[some] & np.uint64((1 << self.rest) - 1)) << np.uint64(self.bits)) | words[some]
        at = self.rows.first_from(wanted, low[some], high[some])
        inside = at < high[some]
        some, at, wanted = some[inside], at[inside], wanted[inside]
        out[some] = np.where(self.rows.at(at) == wanted, self.n.counts(0, at), 0)
        return out

    def sums_after(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The sum and the kinds of the counts from ``low`` to ``high``."""
        out, length = np.zeros((len(low), 4), np.int64), high - low
        few, many = np.flatnonzero((length > 0) & (length <= _MANY)), np.flatnonzero(length > _MANY)
        if len(few):
            starts = np.cumsum(length[few]) - length[few]
            at = np.repeat(low[few] - starts, length[few]) + np.arange(length[few].sum())
            out[few] = np.add.reduceat(_kinds(self.n.counts(0, at)), starts)
        out[many] = self.sums[np.searchsorted(self.many, low[many].astype(np.uint64))]
        return out


def _layout(buckets: int, parts: int, bits: int) -> tuple[int, int]:
    """Bits of a pair's key that are stored in a part with so many buckets, and the bytes of a run."""
    rest = 2 * bits - (parts.bit_length() - 1) - (buckets.bit_length() - 1)
    return rest, width_of((1 << (rest + bits)) - 1)


def write_runs(path: str, parts: int, bits: int, keys: np.ndarray, words: np.ndarray, n: np.ndarray) -> None:
    """Write runs that are distinct and sorted by key and word."""
    own = parts.bit_length() - 1
    split = min(max((len(n) // _BUCKET).bit_length(), 3 * bits - own - 62), 2 * bits - own)
    rest, width = _layout(1 << split, parts, bits)
    bucket = (keys >> np.uint64(rest)) & np.uint64((1 << split) - 1)
    index = np.searchsorted(bucket, np.arange((1 << split) + 1, dtype=np.uint64)).astype(np.uint32)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    many = np.diff(first, append=len(keys)) > _MANY
    sums = np.add.reduceat(_kinds(n), first)[many] if len(first) else np.zeros((0, 4), np.int64)
    rows = Numbers.stored(((keys & np.uint64((1 << rest) - 1)) << np.uint64(bits)) | words, width)
    write_arrays(path, index, rows, counts_only(n[:, None]), first[many].astype(np.uint64), sums)


def discounts(once: int, twice: int, thrice: int, four_times: int) -> np.ndarray:
    """What modified Kneser-Ney takes off a count of 0, 1, 2, and 3 or more."""
    y = once / max(once + 2 * twice, 1)
    raw = [0.0, 1 - 2 * y * twice / max(once, 1), 2 - 3 * y * thrice / max(twice, 1), 3 - 4 * y * four_times / max(thrice, 1)]
    return np.array([0.0, *(min(max(d, 0.1), k) for k, d in zip((0.9, 1.8, 2.7), raw[1:]))])


@dataclass(frozen=True)
class Model:
    """``runs`` counts each run of three words. ``pairs`` has for each two words
    how many different ones come before them; at the start of a text, how many texts start so.
    ``around`` has for each word how many different words it follows, the sum and the
    kinds of the counts in ``pairs`` that it begins, and that of the word and the end of a text. The
    summaries have for the counts of runs, of pairs and of words that a word follows their sum and how
    often they are 1, 2, 3 and 4."""

    folder: str
    parts: int
    words: Vocabulary
    summaries: tuple[tuple[int, ...], ...] = ()

    def runs(self, part: int) -> Runs:
        return Runs(f"{self.folder}/runs/{part}.bin", self.parts, self.words.bits)

    def around(self, numbers: np.ndarray) -> np.ndarray:
        """The counts of each word, 0 for unknown ones."""
        out, parts = np.zeros((len(numbers), _AROUND), np.int64), np.uint64(self.words.parts)
        part = np.where(numbers == _UNKNOWN, parts, numbers % parts).astype(np.int64)
        for k in np.unique(part[part < self.words.parts]):
            some = np.flatnonzero(part == k)
            stored = unpacked(mapped(f"{self.folder}/around/{k}.bin", 1)[0], _AROUND)
            at = (numbers[some] // parts).astype(np.int64)
            for c in range(_AROUND):
                out[some, c] = stored.counts(c, at)
        return out

    def counts(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word of a sequence the count of its run, the sum and the kinds of the counts after
        the two words before it, and the count of those two in ``pairs``."""
        second, last = numbers_before(numbers, self.words.end)
        run, after, pairs = np.zeros(len(numbers), np.int64), np.zeros((len(numbers), 4), np.int64), np.zeros(len(numbers), np.int64)
        known = np.flatnonzero((second != _UNKNOWN) & (last != _UNKNOWN))
        keys = pair_keys(second[known], last[known], self.words.bits)
        order = np.argsort(keys)
        known, keys = known[order], keys[order]
        cuts = np.searchsorted(part_of(keys, self.parts, 2 * self.words.bits), np.arange(self.parts + 1))
        for part in np.flatnonzero(np.diff(cuts)):
            some, own, stored = known[cuts[part]:cuts[part + 1]], keys[cuts[part]:cuts[part + 1]], self.runs(part)
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            times = np.diff(first, append=len(own))
            low, high = stored.after(own[first])
            after[some] = np.repeat(stored.sums_after(low, high), times, axis=0)
            low, high = np.repeat(low, times), np.repeat(high, times)
            run[some] = stored.counts(own, numbers[some], low, high)
            seen = low < high
            pairs[some[seen]] = unpacked(mapped(f"{self.folder}/pairs/{part}.bin", 1)[0], 1).counts(0, low[seen])
        return run, after, pairs

    def log_probabilities(self, numbers: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Log10 probability of each word of a sequence after the two before it."""
        def interpolated(n: np.ndarray, kinds: np.ndarray, cut: np.ndarray, lower: np.ndarray) -> np.ndarray:
            whole = np.maximum(kinds[:, 0], 1)
            return np.where(kinds[:, 0] > 0, (n - cut[np.minimum(n, 3)]) / whole + kinds[:, 1:] @ cut[1:] / whole * lower, lower)

        of_runs, of_pairs, of_words = self.summaries
        run, after, pairs = self.counts(numbers)
        follows, last = around[:, 0], np.concatenate([self.around(np.array([self.words.end], np.uint64)), around])[:-1]
        different, once, twice = of_words[:3]
        cut = discounts(*of_words[1:])
        spare = cut[1:] @ [once, twice, self.words.size - once - twice] / different if different else 1.0
        chance = (follows - cut[np.minimum(follows, 3)]) / max(different, 1) + spare / (self.words.size + 1)
        # A word and the one before it are the two words before the next one, except at the end of a text.
        pair = np.where(numbers == self.words.end, last[:, 5], np.concatenate([pairs[1:], [0]]))
        chance = interpolated(pair, last[:, 1:5], discounts(*of_pairs[1:]), chance)
        return np.log10(interpolated(run, after, discounts(*of_runs[1:]), chance))


def _by_part(rows: DataFrame, parts: int):
    """Group by part; an empty row for each part gives every part a file."""
    return rows.unionByName(rows.sparkSession.range(parts).select(F.col("id").alias("part")), allowMissingColumns=True).groupBy("part")


def number_words(texts: DataFrame, folder: str, parts: int) -> Vocabulary:
    """Count all words and number them."""
    def store(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        words, n = decoded(table.column("data"), 2)
        words, n = _distinct(words, n.astype(np.int64))
        ranks = np.empty(len(n), np.uint64)
        ranks[np.argsort(-n, kind="stable")] = np.arange(len(n), dtype=np.uint64)
        write_arrays(f"{folder}/{part}.bin", words, ranks.astype(np.uint32), counts_only(n[:, None]))
        return pa.table({"size": [len(n)], "total": [int(n.sum())]})

    found = _added_up(texts, lambda words: (words, np.ones(len(words), np.int64)), lambda words, n: _send(part_of(words, parts), words, n))
    sizes = _by_part(found, parts).applyInArrow(store, "size bigint, total bigint").agg(F.sum("size"), F.sum("total"), F.max("size")).first()
    words = Vocabulary(folder, parts, sizes[0], sizes[1], (sizes[2] * parts).bit_length())
    return replace(words, end=int(words.lookup(np.array([_END]))[0][0]))


def train(documents: DataFrame) -> Model:
    """Count all whole texts of ``documents``."""
    spark = documents.sparkSession
    ship_package(spark)
    chars = documents.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = 1 << max(0, int(chars // _PART_CHARS)).bit_length()
    folder = scratch_path(spark, "language-model")
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    words = number_words(texts, f"{folder}/words", max(1, parts // _WORD_PARTS))
    bits = max(words.bits, parts.bit_length())
    words = replace(words, bits=bits)
    model = Model(folder, parts, words)

    def key_part(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return part_of(pair_keys(a, b, bits), parts, 2 * bits)

    def runs_of(hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        different, place = np.unique(hashes, return_inverse=True)
        numbers = words.lookup(different)[0][place]
        return triple_keys(contexts(hashes)[0], hashes), np.ones(len(hashes), np.int64), *numbers_before(numbers, words.end), numbers

    def store_runs(table: pa.Table) -> pa.Table:
        second, last, word, n = decoded(table.column("data"), 4)
        keys = pair_keys(second, last, bits)
        order = order_of(keys, word)
        keys, second, last, word, n = (c[order] for c in (keys, second, last, word, n.astype(np.int64)))
        first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (word[1:] != word[:-1])])) if len(keys) else np.zeros(0, np.int64)
        keys, second, last, word, n = *(c[first] for c in (keys, second, last, word)), np.add.reduceat(n, first) if len(first) else n
        write_runs(f"{folder}/runs/{table.column('part')[0].as_py()}.bin", parts, bits, keys, word, n)
        # Only the start of a text comes before its first word, so that one's texts are counted.
        different = np.where((second == words.end) & (last == words.end), n, 1)
        _, different, last, word = _distinct((last << np.uint64(bits)) | word, different, last, word)
        return pa.Table.from_batches([_send(key_part(last, word), last, word, different)])

    def store_pairs(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        last, word, n = decoded(table.column("data"), 3)
        _, n, last, word = _distinct((last << np.uint64(bits)) | word, n.astype(np.int64), last, word)
        ends, stored = word == words.end, model.runs(part)
        out = np.zeros((stored.n.small.shape[1], 1), np.int64)
        out[stored.after(pair_keys(last[~ends], word[~ends], bits))[0], 0] = n[~ends]
        write_arrays(f"{folder}/pairs/{part}.bin", counts_only(out))
        none = np.zeros((len(n), 1), np.int64)
        as_word, as_last = np.concatenate([none + 1, np.repeat(none, 5, 1)], 1), np.concatenate([none, _kinds(n), np.where(ends, n, 0)[:, None]], 1)
        number, counts = _distinct(np.concatenate([word, last]), np.concatenate([as_word, as_last]))
        return pa.Table.from_batches([_send((number % np.uint64(words.parts)).astype(np.int64), number, *counts.T)])

    def store_around(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        number, *counts = decoded(table.column("data"), 1 + _AROUND)
        # Every word follows another one, so none is missing.
        _, counts = _distinct(number, np.stack(counts, 1).astype(np.int64))
        write_arrays(f"{folder}/around/{part}.bin", counts_only(counts))
        return pa.table({"part": [part]})

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column("id").to_pylist():
                every = lambda stored, c: stored.counts(c, np.arange(stored.small.shape[1]))
                found = [(0, every(model.runs(part).n, 0)), (1, every(unpacked(mapped(f"{folder}/pairs/{part}.bin", 1)[0], 1), 0))]
                if part < words.parts:
                    around = unpacked(mapped(f"{folder}/around/{part}.bin", 1)[0], _AROUND)
                    found += [(1, every(around, 5)), (2, every(around, 0))]
                rows = [(name, n.sum(), *((n == k).sum() for k in (1, 2, 3, 4))) for name, n in found]
                yield pa.RecordBatch.from_arrays([pa.array([int(v) for v in c]) for c in zip(*rows)], _SUMMARY.replace(" bigint", "").split(", "))

    runs = _added_up(texts, runs_of, lambda _, n, second, last, word: _send(key_part(second, last), second, last, word, n))
    pairs = _by_part(runs, parts).applyInArrow(store_runs, _ROWS)
    around = _by_part(pairs, parts).applyInArrow(store_pairs, _ROWS)
    _by_part(around, words.parts).applyInArrow(store_around, "part bigint").agg(F.count("part")).first()
    found = spark.range(0, parts, 1, min(parts, 200)).mapInArrow(summarize, _SUMMARY)
    rows = found.groupBy("name").agg(*[F.sum(c) for c in ("total", "once", "twice", "thrice", "four_times")]).orderBy("name").collect()
    return replace(model, summaries=tuple(tuple(row[1:]) for row in rows))


def score_texts(documents: DataFrame, learn_from: Column = None) -> DataFrame:
    """Score every whole text of ``documents`` (doc_id, text) with a model of those rows for which
    ``learn_from`` holds (by default six sevenths, chosen by a checksum of doc_id).

    Returns for each row doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability under add-one word frequencies), score
    (the model's log10 probability of the text) and perplexity. A null text is an empty one and has
    only its end. Repeated rows each get a row and count each. An empty table gives no rows."""
    learn_from = fold(7) != 2 if learn_from is None else learn_from
    model = train(documents.filter(learn_from))
    total, vocabulary = model.words.total, model.words.size

    @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>")
    def score(text: pa.Array) -> pa.Array:
        columns = [[], [], [], []]
        for part in slices(pa.record_batch([text], ["text"]), "text", _SCORED_BYTES):
            words, rows = sequence(part.column(0))
            different, place = np.unique(words, return_inverse=True)
            numbers, count = model.words.lookup(different)
            chance = model.log_probabilities(numbers[place], model.around(numbers)[place])
            count = count[place]
            base = np.log10((count + 1) / (total + vocabulary + 1))
            for out, v in zip(columns, (np.ones(len(words), np.int64), (count > 0).astype(np.int64), base, chance)):
                out.append(np.add.reduceat(v, rows[:-1]))
        join = lambda c, kind: pa.array(np.concatenate(c) if c else np.zeros(0), kind)
        return pa.StructArray.from_arrays([join(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))], ["n_tokens", "n_known", "base_score", "score"])

    found = documents.select("doc_id", (~learn_from).alias("held_out"), score("text").alias("s"))
    return found.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(total).cast("long").alias("train_tokens"), "s.base_score", "s.score",
                        F.pow(F.lit(10.0), -F.col("s.score") / F.col("s.n_tokens")).alias("perplexity"))
