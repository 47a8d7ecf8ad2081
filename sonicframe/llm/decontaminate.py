"""Benchmark decontamination with a positional inverted index.

The index is cut by documents: a shard covers a few megabytes of text and stores, for every word in
it, the sorted positions at which the word occurs. To find a phrase, a shard starts from the
positions of the phrase's rarest word and keeps those at which each other word has a position at
its own distance. With some slack in that distance the same search gives proximity matches.
Nothing is shuffled: each shard answers all phrases for its own documents, in the task that built it.
A task holds one shard at a time, so its memory does not grow with the documents it reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.llm.shared import written
from sonicframe.llm.words import ALPHANUMERIC, hashed_words, slices
from sonicframe.session import ship_package

SLACK = 2  # words by which a word of a proximity match may be off its place
_GAP = 2 * SLACK + 2  # unused positions between documents
_PHRASES = 200_000  # phrases that one pass over the index looks for
_STARTS = 2_000_000  # possible starts that are checked at a time
_HITS = "row bigint, doc_id bigint, n_words bigint, hit array<bigint>, items array<bigint>, near_items array<bigint>"


@dataclass
class Shard:
    """Positional index of a few documents: the number of words of each, the distinct words in
    ascending order, how often each occurs, and where, word by word."""

    sizes: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    positions: np.ndarray


def build_shard(texts: pa.Array) -> Shard:
    words, rows = hashed_words(texts, ALPHANUMERIC)
    owner = np.repeat(np.arange(len(texts)), np.diff(rows))
    order = np.argsort(words, kind="stable")
    terms, counts = np.unique(words[order], return_counts=True)
    return Shard(np.diff(rows), terms, counts, (np.arange(len(words)) + owner * _GAP)[order])


@dataclass
class Phrases:
    """Distinct phrases: word hashes (padded to the longest), lengths, and the items that hold each."""

    words: np.ndarray
    lengths: np.ndarray
    item_starts: np.ndarray
    items: np.ndarray


def phrases(items: pa.Table, length: int) -> Phrases:
    """All runs of ``length`` words of each item; a shorter item, unless empty, is one phrase."""
    words, rows = hashed_words(items.column("text").combine_chunks(), ALPHANUMERIC)
    sizes = np.diff(rows)
    per_item = np.where(sizes >= length, sizes - length + 1, (sizes > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(sizes)), per_item)
    at = rows[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
    lengths = np.minimum(sizes[owner], length)
    inside = np.arange(length) < lengths[:, None]
    grid = np.where(inside, words[np.minimum(at[:, None] + np.arange(length), max(len(words) - 1, 0))] if len(words) else 0, np.uint64(0))
    table = np.column_stack([grid, lengths.astype(np.uint64)])
    unique, which = np.unique(table, axis=0, return_inverse=True)
    order = np.argsort(which.ravel(), kind="stable")
    starts = np.searchsorted(which.ravel()[order], np.arange(len(unique) + 1))
    return Phrases(unique[:, :-1], unique[:, -1].astype(np.int64), starts, items.column("item_id").to_numpy()[owner][order])


def find(p: Phrases, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Phrase number, start position and exactness of every match in a shard."""
    if not len(terms) or not len(p.words):
        return
    span = np.int64(positions.max()) + 4 * _GAP + p.words.shape[1]
    firsts = np.concatenate([[0], np.cumsum(counts)])
    postings = np.repeat(np.arange(len(terms)), counts) * span + positions  # ascending over all terms
    term = np.minimum(np.searchsorted(terms, p.words), len(terms) - 1)
    used = np.arange(p.words.shape[1]) < p.lengths[:, None]
    frequency = np.where(used, np.where(terms[term] == p.words, counts[term], 0), np.iinfo(np.int64).max)
    possible = np.flatnonzero(frequency.min(1) > 0)
    rarity = np.argsort(frequency[possible], axis=1, kind="stable")
    rarest = rarity[:, 0]
    starts = np.concatenate([[0], np.cumsum(frequency[possible, rarest])])
    low = 0
    while low < len(possible):
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + _STARTS, "right")) - 1)
        phrase = np.repeat(np.arange(low, high), np.diff(starts[low:high + 1]))
        nth = np.arange(len(phrase)) + starts[low] - starts[phrase]
        at = positions[firsts[term[possible[phrase], rarest[phrase]]] + nth].astype(np.int64) - rarest[phrase]
        exact = np.ones(len(at), bool)
        for k in range(1, p.words.shape[1]):
            word = rarity[phrase, k]
            goal = term[possible[phrase], word] * span + at + word
            found = np.searchsorted(postings, goal - SLACK)
            near = postings[np.minimum(found, len(postings) - 1)]
            done = k >= p.lengths[possible[phrase]]
            keep = done | ((near >= goal - SLACK) & (near <= goal + SLACK))
            goal, phrase, at, done = goal[keep], phrase[keep], at[keep], done[keep]
            exact = exact[keep] & (done | (postings[np.minimum(np.searchsorted(postings, goal), len(postings) - 1)] == goal))
        yield possible[phrase], at, exact
        low = high


def _items_by_doc(p: Phrases, phrase: np.ndarray, doc: np.ndarray, docs: int) -> pa.Array:
    """For each document the distinct items that hold one of its phrases."""
    pairs = np.unique(np.stack([doc, phrase], 1), axis=0) if len(doc) else np.zeros((0, 2), np.int64)
    repeats = p.item_starts[pairs[:, 1] + 1] - p.item_starts[pairs[:, 1]]
    within = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    items = p.items[np.repeat(p.item_starts[pairs[:, 1]], repeats) + within]
    found = np.unique(np.stack([np.repeat(pairs[:, 0], repeats), items], 1), axis=0)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(found[:, 0], np.arange(docs + 1)).astype(np.int32)), pa.array(found[:, 1]))


def search(documents: DataFrame, p: Phrases) -> DataFrame:
    """Matches of ``p`` in all whole texts of ``documents`` (row, doc_id, text): number of words, positions of those inside
    exact matches, and the items with exact and with proximity matches (which include the exact ones)."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shard = build_shard(part.column("text"))
                sizes = shard.sizes
                begins = np.cumsum(sizes) - sizes + np.arange(len(sizes)) * _GAP
                marks = np.zeros(int(sizes.sum()) + _GAP * (len(sizes) + 1) + p.words.shape[1] + 1, np.int64)
                exact, near = [np.zeros((0, 2), np.int64)], [np.zeros((0, 2), np.int64)]
                for phrase, at, whole in find(p, shard.terms, shard.counts, shard.positions):
                    # A proximity match may start just before its document.
                    pairs = np.stack([np.searchsorted(begins - SLACK - 1, at, "right") - 1, phrase], 1)
                    near.append(np.unique(pairs, axis=0))
                    exact.append(np.unique(pairs[whole], axis=0))
                    np.add.at(marks, at[whole], 1)
                    np.add.at(marks, at[whole] + p.lengths[phrase[whole]], -1)
                hit = np.flatnonzero(np.cumsum(marks) > 0)
                exact, near = np.concatenate(exact), np.concatenate(near)
                yield pa.RecordBatch.from_arrays([
                    part.column("row"), part.column("doc_id").cast(pa.int64()), pa.array(sizes),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(hit, np.append(begins, len(marks))).astype(np.int32)), pa.array(hit)),
                    _items_by_doc(p, exact[:, 1], exact[:, 0], len(sizes)), _items_by_doc(p, near[:, 1], near[:, 0], len(sizes)),
                ], ["row", "doc_id", "n_words", "hit", "items", "near_items"])
    return documents.select("row", "doc_id", "text").mapInArrow(look, _HITS)


def contamination(documents: DataFrame, benchmark: DataFrame, length: int = 13, parts: int = 20) -> DataFrame:
    """Look for the phrases of ``benchmark`` (item_id, text) in all whole texts of ``documents``.

    Returns one row per document row: doc_id, n_words, n_hit (words inside a run of ``length``
    words that some item has too), n_items and items_sha256 (the items found: sorted as strings,
    joined by commas), contaminated (at least one word in ``parts`` is hit) and near_items (items
    with a phrase whose words all lie within two words of their places).

    Null and empty texts have no words and are clean. Repeated rows each get a row. Items without
    text or item_id are never found, and repeated items count once. Without items every document
    is clean; without documents there are no rows.

    One pass over the texts looks for at most 200,000 phrases; a larger benchmark takes more passes.
    """
    ship_package(documents.sparkSession)
    items = benchmark.filter("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = int(items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // (2 * _PHRASES) + 1
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    if blocks > 1:
        # The matches of all passes are put together by row number, so all have to read the same numbers.
        texts = written(texts, "texts")
    found = []
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found.append(search(texts, phrases(chosen.toArrow(), length)))
    hits = found[0]
    if blocks > 1:
        merge = lambda name: F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
        hits = reduce(DataFrame.union, found).groupBy("row", "doc_id", "n_words").agg(*map(merge, ("hit", "items", "near_items")))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return hits.select("doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                       ((F.size("hit") > 0) & (F.size("hit") * parts >= F.col("n_words"))).alias("contaminated"), "near_items")


def keep_uncontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are not contaminated, with all their columns. Rows that share
    a doc_id go together; rows without doc_id are searched like others, but stay."""
    bad = contamination(documents, benchmark).filter("contaminated").select("doc_id").distinct()
    return documents.join(bad, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
