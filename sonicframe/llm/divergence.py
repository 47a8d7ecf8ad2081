"""Audit of how far the vocabulary of each source departs from other sources of its language.

The count vector of a source over all kept terms of its language is a segment tree: a leaf is a
count, and a node is the pair of its halves. Equal nodes are one node (hash consing), so the long
stretches in which sources do not differ, above all those of zeros, exist once. Two trees are
compared by walking both at the same time; a pair of nodes that is reached again only adds to the
number of its visits, so each pair of nodes is expanded, and each pair of counts priced, once.

Spark counts the terms and deals them out to blocks of bounded size. The trees of one block cover
its terms for all sources of a language, and the prices of the blocks add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonicframe.llm.shared import written
from sonicframe.llm.words import hashed_words, slices, text_buffer, word_spans

LEAST_DOCUMENTS = 3  # documents of a language that must hold a term for it to be kept
TOP_TERMS = 200
_BLOCK = 65_536  # counts above 0 in a block, on average
_PAIRS = 16_384  # pairs of sources that are walked at a time
_CODES = np.arange(256)
#: Letters and every non-ASCII character; all other ASCII characters separate terms.
LETTERS = (_CODES >= 128) | ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122))

_COUNTS = "lang string, source string, term string, n bigint, docs bigint"
_PRICES = "lang string, source string, part string, item string, value bigint"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of each (lang, source) in a slice of the texts: occurrences and documents. A group
    also gets one row without a term, so that it is known even if it has none."""
    names = [c.split()[0] for c in _COUNTS.split(", ")]
    for batch in batches:
        for rows in slices(batch, "text"):
            owners = list(zip(rows.column("lang").to_pylist(), rows.column("source").to_pylist()))
            pairs = sorted(set(owners))
            index = {pair: i for i, pair in enumerate(pairs)}
            group = np.array([index[pair] for pair in owners])
            lang, source = pa.array([p[0] for p in pairs], pa.string()), pa.array([p[1] for p in pairs], pa.string())
            none = pa.array([0] * len(pairs), pa.int64())
            yield pa.RecordBatch.from_arrays([lang, source, pa.nulls(len(pairs), pa.string()), none, none], names)
            data, bounds = text_buffer(rows.column("text"))
            starts, ends = word_spans(data, bounds, LETTERS)
            if not len(starts):
                continue
            hashes, first = hashed_words(rows.column("text"), LETTERS)
            owner = np.repeat(np.arange(rows.num_rows), np.diff(first))
            _, at, word = np.unique(hashes, return_index=True, return_inverse=True)
            cells, n = np.unique(owner * len(at) + word, return_counts=True)  # one for each document and term
            key, cell = np.unique(group[cells // len(at)] * len(at) + cells % len(at), return_inverse=True)
            texts = [data[a:b].tobytes() for a, b in zip(starts[at], ends[at])]
            terms = pc.ascii_lower(pa.array(texts, pa.binary()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([
                lang.take(pa.array(key // len(at))), source.take(pa.array(key // len(at))), terms.take(pa.array(key % len(at))),
                pa.array(np.bincount(cell, n).astype(np.int64)), pa.array(np.bincount(cell).astype(np.int64))], names)


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / total) in whole numbers, by long division in three steps so
    that nothing overflows for totals below 9 * 10^15."""
    rest, out = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // total
        rest = rest % total
    return out + 1


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What a term adds to the divergence of a source that gives it the share ``p`` from one that
    gives it ``q``."""
    return (p - q) * (p - q) // q


class Trees:
    """Hash-consed segment trees of several count vectors, given by their counts above 0.

    Node 0 of every level has only counts of 0. ``halves[k]`` holds the two halves of each node
    that spans 2^(k+1) terms, ``leaves`` the count of each leaf, ``roots`` the tree of each vector.
    """

    def __init__(self, vector: np.ndarray, term: np.ndarray, count: np.ndarray, vectors: int, terms: int):
        self.leaves, node = np.unique(np.concatenate([[0], count]), return_inverse=True)
        node, self.halves = node[1:], []
        for _ in range(max(terms - 1, 0).bit_length()):
            place, at = np.unique(vector * (terms + 1) + term // 2, return_inverse=True)
            both = np.zeros((len(place), 2), np.int64)
            both[at, term % 2] = node
            width = both.max(initial=0) + 1
            pair, node = np.unique(np.concatenate([[0], both[:, 0] * width + both[:, 1]]), return_inverse=True)
            self.halves.append(np.stack([pair // width, pair % width], 1))
            node, vector, term = node[1:], place // (terms + 1), place % (terms + 1)
        self.span = 1 << len(self.halves)
        self.roots = np.zeros(vectors, np.int64)
        self.roots[vector] = node

    def leaf_pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
        """Walk the trees of vectors ``left[i]`` and ``right[i]`` together. Returns ``i``, both
        counts and the number of terms for each different pair of counts."""
        pair, a, b, times = np.arange(len(left)), self.roots[left], self.roots[right], np.ones(len(left), np.int64)
        done = []
        for level in range(len(self.halves) - 1, -1, -1):
            zero = (a == 0) & (b == 0)
            done.append((pair[zero], a[zero], b[zero], times[zero] << (level + 1)))
            halves = self.halves[level]
            pair, times = np.tile(pair[~zero], 2), np.tile(times[~zero], 2)
            a, b = halves[a[~zero]].T.ravel(), halves[b[~zero]].T.ravel()
            pair, a, b, times = _visits(pair, a, b, times)
        done.append((pair, a, b, times))
        pair, a, b, times = _visits(*(np.concatenate(x) for x in zip(*done)))
        return pair, self.leaves[a], self.leaves[b], times


def _visits(pair: np.ndarray, a: np.ndarray, b: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Bring equal node pairs together and add up how often they are reached."""
    order = np.lexsort((b, a, pair))
    pair, a, b, times = pair[order], a[order], b[order], times[order]
    new = np.ones(len(pair), bool)
    new[1:] = (pair[1:] != pair[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    first = np.flatnonzero(new)
    return pair[first], a[first], b[first], np.add.reduceat(times, first) if len(first) else times


def _compare(table: pa.Table) -> pa.Table:
    """Prices of one block. Rows without a term name a source with its total; a null source is the
    language itself. The others are counts above 0."""
    heads = table.filter(pc.is_null(table["term"])).sort_by("source")  # nulls come last
    cells = table.filter(pc.is_valid(table["term"]))
    sources, totals = heads["source"].combine_chunks(), heads["total"].to_numpy()
    vector = pc.fill_null(pc.index_in(cells["source"], sources), len(sources) - 1).to_numpy().astype(np.int64)
    count, whole = cells["n"].to_numpy(), len(sources) - 1
    words = cells["term"].combine_chunks().dictionary_encode() if len(cells) else pa.array([], pa.string()).dictionary_encode()
    found = words.dictionary
    by_name = np.empty(len(found), np.int64)
    by_name[pc.sort_indices(found).to_numpy()] = np.arange(len(found))
    term = by_name[words.indices.to_numpy()] if len(cells) else np.zeros(0, np.int64)
    everywhere = np.zeros(len(found), np.int64)
    everywhere[term[vector == whole]] = count[vector == whole]
    # Terms that are about as frequent become neighbours, which makes more nodes equal.
    rank = np.empty(len(found), np.int64)
    rank[np.argsort(-everywhere, kind="stable")] = np.arange(len(found))
    trees = Trees(vector, rank[term], count, len(sources), len(found))

    lang = heads["lang"][0].as_py()
    out = []
    left, right = np.triu_indices(whole, 1)
    for i in range(0, len(left), _PAIRS):
        a, b = left[i:i + _PAIRS], right[i:i + _PAIRS]
        pair, x, y, times = trees.leaf_pairs(a, b)
        p, q = shares(x, totals[a[pair]]), shares(y, totals[b[pair]])
        padding = trees.span - len(found)
        none = np.zeros(len(a), np.int64)
        p0, q0 = shares(none, totals[a]), shares(none, totals[b])
        for one, other, f, f0 in ((a, b, price(p, q), price(p0, q0)), (b, a, price(q, p), price(q0, p0))):
            value = -padding * f0
            np.add.at(value, pair, times * f)
            out.append((sources.take(pa.array(one)), "pair", sources.take(pa.array(other)), value))

    own = np.flatnonzero(vector < whole)
    cell = np.stack([vector[own], count[own], everywhere[term[own]]], 1)
    kinds, kind = np.unique(cell, axis=0, return_inverse=True) if len(cell) else (cell, np.zeros(0, np.int64))
    p, q = shares(kinds[:, 1], totals[kinds[:, 0]]), shares(kinds[:, 2], np.full(len(kinds), totals[whole]))
    value = np.where(p > q, price(p, q), -1)[kind.ravel()]
    own, value = own[value >= 0], value[value >= 0]
    order = np.lexsort((term[own], -value, vector[own]))
    own, value = own[order], value[order]
    group = vector[own]
    top = np.arange(len(own)) - np.searchsorted(group, group) < TOP_TERMS
    named = found.take(pc.sort_indices(found)) if len(found) else found
    out.append((sources.take(pa.array(group[top])), "term", named.take(pa.array(term[own[top]])), value[top]))

    names = [c.split()[0] for c in _PRICES.split(", ")]
    return pa.concat_tables([pa.table([
        pa.array([lang] * len(value), pa.string()), source, pa.array([part] * len(value), pa.string()), item, pa.array(value, pa.int64())], names)
        for source, part, item, value in out])


def source_divergence(documents: DataFrame) -> DataFrame:
    """Compare the vocabulary of each source of ``documents`` (text, lang, source) with that of
    every other source of the same language, and find the terms that it uses more than its language.

    A term is a run of letters or non-ASCII characters, A-Z lower-cased. Each language keeps the V
    terms that at least ``LEAST_DOCUMENTS`` of its documents hold. A source, and the language as a
    whole, gives a kept term the share 1 + floor(10^9 (count + 1) / (N + V)), with N the sum of its
    counts. Shares p and q differ by floor((p - q)^2 / q).

    Returns lang, source, part, item, value and rank (from 1, by value descending, then item). Part
    ``pair`` has each other source with the sum of differences over all kept terms, part ``term`` the
    ``TOP_TERMS`` terms of the source with the largest difference above the language's share.

    Null texts, languages and sources count as empty. A source without terms is compared like any
    other; a language without kept terms gives pairs of value 0. Repeated rows all count, other
    columns are ignored, and an empty table gives no rows.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = written(texts.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")

    # One row for each kept term, with its counts by source and, under a null source, their sum.
    terms = written(
        counts.filter("term is not null").groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("cells"))
        .filter(F.col("docs") >= LEAST_DOCUMENTS)
        .select("lang", "term", F.concat("cells", F.array(F.struct(F.lit(None).cast("string").alias("source"), "n"))).alias("cells")), "kept-terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.ceil(F.sum(F.size("cells")) / _BLOCK).alias("blocks"))
    totals = terms.select("lang", F.inline("cells")).groupBy("lang", "source").agg(F.sum("n").alias("total"))

    groups = counts.filter("term is null").select("lang", "source")
    groups = groups.union(groups.select("lang", F.lit(None).cast("string")).distinct())
    heads = written(
        groups.alias("g").join(totals.alias("t"), F.expr("g.lang = t.lang and g.source <=> t.source"), "left").select("g.*", "total")
        .join(langs, "lang", "left")
        .select("lang", "source", F.coalesce("blocks", F.lit(1)).alias("blocks"),
                F.greatest(F.coalesce("total", F.lit(0)) + F.coalesce("kept", F.lit(0)), F.lit(1)).alias("total")), "sources")
    rows = (heads.select("lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), "total")
            .withColumn("n", F.lit(0).cast("bigint")))
    blocks = heads.filter("source is null").select("lang", "blocks")
    cells = (terms.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
             .select("lang", "block", "term", F.inline("cells")).withColumn("total", F.lit(None).cast("bigint")))
    found = written(rows.unionByName(cells).groupBy("lang", "block").applyInArrow(_compare, _PRICES), "divergence")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = found.filter("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = [part.withColumn("rank", F.row_number().over(by_value)) for part in (pairs, found.filter("part = 'term'"))]
    return ranked[0].union(ranked[1].filter(F.col("rank") <= TOP_TERMS))
