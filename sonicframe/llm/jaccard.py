"""Exact n-gram Jaccard join of documents with parity sketches.

A document is a set of word shingles. Its sketch has one 64-bit word for every few shingles; each
shingle flips one bit of one word, so the Hamming distance of two sketches is at most the number of
shingles that only one of the documents has. Similar documents differ in few shingles. With more
words than that, some words must be equal, and joining on equal words finds every similar pair.
Sketch lengths depend on the size of a set, hence sets are compared within bands of similar size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonicframe.llm.components import components
from sonicframe.llm.shared import written
from sonicframe.llm.words import NON_SPACE, hashed_words, mix, shingle_hashes, slices

_BITS = 48  # of a shingle's hash that are kept; the rest holds the row while sorting
_LOW = np.uint64((1 << _BITS) - 1)
_DRAWS = 8  # sketches of one set in one band at most
_SKETCHES = 1 << 16  # bands times draws, at most
_BLOCK_SETS = 2048  # sets of one bucket that meet in a block, on average
_COMPARED = 200_000  # pairs of sketches that are compared at a time
_SHORT = 16  # 64-bit words of the short sketch that sorts candidates out
_SET = "struct<n:bigint,node:bigint,sketch:array<bigint>,items:array<bigint>>"


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row, sorted, and the index at which each row's start."""
    hashes, owner = shingle_hashes(*hashed_words(column, NON_SPACE), size)
    packed = np.sort((owner.astype(np.uint64) << np.uint64(_BITS)) | (hashes >> np.uint64(64 - _BITS)))
    packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])] if len(packed) else packed
    rows = np.searchsorted(packed >> np.uint64(_BITS), np.arange(len(column) + 1, dtype=np.uint64))
    return packed & _LOW, rows


class Bands:
    """Size bands for one similarity. Band k holds sets of ``start(k)`` to ``start(k + 1) - 1``
    shingles; a set's partners lie in its own band or the next ones it can reach.

    The less alike sets may be, the more words a sketch needs and the fewer shingles are in each.
    Below 85% many words then hold too few to tell sets apart; narrower bands, whose sets differ less
    in size, and more spare words keep the number of join keys down."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        steps, self.spare = (1, 0.2) if percent >= 85 else (3, 0.8)
        self.starts = [1]
        while self.starts[-1] < 1 << 40:
            self.starts.append(max(self.starts[-1] + 1, int(self.starts[-1] * (100 / percent) ** (1 / steps))))
        self.array = np.array(self.starts)

    def words(self, band: int) -> tuple[int, int]:
        """Number of sketch words for pairs whose larger set is in ``band``, and how many of them
        are equal at least."""
        largest = self.starts[band + 1] - 1
        differ = (100 - self.percent) * 2 * largest // (100 + self.percent)
        spare = 1 + int(differ * self.spare)
        return (differ + spare, spare) if differ else (0, 0)

    def reached(self, n: int) -> range:
        """Bands in which a set of ``n`` shingles can be the smaller or the larger of a pair."""
        first = int(np.searchsorted(self.array, n, "right")) - 1
        last = int(np.searchsorted(self.array, n * 100 // self.percent, "right")) - 1
        return range(first, last + 1)


def sketch_words(items: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of one set: for each band it reaches, a hash of band, place and value of each
    sketch word. The exclusive or of its shingles' hashes is part of the key, so that words with few
    bits are not equal by chance. The lowest bits of a key name its sketch. Words with fewer than two
    bits stand for one common shingle or none; they are equal in many unrelated sets and are left out.
    If a set has so many of them that they could be the only equal ones, the same holds for its
    partner, and both add another sketch with other hashes. The last sketch leaves nothing out.

    With each key comes the number of further keys of its sketch that the set can do without: all but
    one of the equal words that are certain to remain."""
    out, spare = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    for band in bands.reached(len(items)):
        count, equal = bands.words(band)
        for draw in range(_DRAWS if count else 0):
            sketch = np.uint64(band * _DRAWS + draw)
            salt = mix(np.array([sketch], np.uint64) + np.uint64(1))
            spread = mix(items ^ salt)
            words, sums = np.zeros(count, np.uint64), np.zeros(count, np.uint64)
            place = ((spread >> np.uint64(32)) % np.uint64(count)).astype(np.int64)
            np.bitwise_xor.at(words, place, np.uint64(1) << (spread & np.uint64(63)))
            np.bitwise_xor.at(sums, place, spread)
            keys = mix(mix(words ^ salt) + np.arange(count, dtype=np.uint64)) ^ sums
            strong = np.bitwise_count(words) > 1
            if draw == _DRAWS - 1:
                strong[:] = True
            weak = count - np.count_nonzero(strong)
            out.append((keys[strong] & ~np.uint64(_SKETCHES - 1)) | sketch)
            spare.append(np.full(count - weak, max(equal - 1 - weak, 0), np.int32))
            if weak < equal:
                break
    return np.concatenate(out).view(np.int64), np.concatenate(spare)


def _lists(lengths: list[np.ndarray], values: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([np.zeros(1, np.int64), *lengths]).cumsum().astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *(v.view(np.int64) for v in values)])))


def set_nodes(items: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A hash of each set; equal sets are one node of the link graph."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(items + np.uint64(1 << 50)), dtype=np.uint64)])
    return mix(sums[rows[1:]] - sums[rows[:-1]]).view(np.int64)


def short_sketches(items: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A parity sketch of fixed length for each set, as rows of 64-bit words."""
    spread = mix(items ^ np.uint64(1 << 51))
    out = np.zeros((len(rows) - 1) * _SHORT, np.uint64)
    word = np.repeat(np.arange(len(rows) - 1) * _SHORT, np.diff(rows)) + ((spread >> np.uint64(32)) % np.uint64(_SHORT)).astype(np.int64)
    np.bitwise_xor.at(out, word, np.uint64(1) << (spread & np.uint64(63)))
    return out


def shingled(size: int, with_items: bool):
    """A column function: the number of distinct shingles of a text, the node of that set, and
    either its short sketch or its sorted shingle hashes."""
    @F.arrow_udf(_SET)
    def sets(text: pa.Array) -> pa.Array:
        counts, nodes, found, sketches = [], [np.zeros(0, np.int64)], [], []
        for part in slices(pa.record_batch([text], ["text"]), "text"):
            items, rows = shingle_sets(part.column(0), size)
            counts.append(np.diff(rows))
            nodes.append(set_nodes(items, rows))
            if with_items:
                found.append(items)
            else:
                sketches.append(short_sketches(items, rows))
        n = pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))
        none = pa.nulls(len(text), pa.list_(pa.int64()))
        lists = _lists(counts, found) if with_items else none
        short = none if with_items else _lists([np.full(len(text), _SHORT)], sketches)
        return pa.StructArray.from_arrays([n, pa.array(np.concatenate(nodes)), short, lists], ["n", "node", "sketch", "items"])
    return sets


def posted_words(size: int, percent: int):
    """For ``mapInArrow`` over texts: every join key of each set, with the set's node."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in batches:
            for part in slices(batch, "text"):
                items, rows = shingle_sets(part.column("text"), size)
                found = [sketch_words(items[a:b], bands) for a, b in zip(rows[:-1], rows[1:]) if b > a]
                nodes = set_nodes(items, rows)[np.diff(rows) > 0]
                if found:
                    keys, spare = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.repeat(nodes, [len(k) for k, _ in found])), pa.array(spare)], ["word", "node", "spare"])
    return post


def shared_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by word and node, those whose word several nodes have, once for each node."""
    names = ["word", "node", "spare"]
    last, linked = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)], False
    for batch in batches:
        word, node, spare = (np.concatenate([a, batch.column(name).to_numpy()]) for a, name in zip(last, names))
        if not len(word):
            continue
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (node[1:] != node[:-1])
        rows = [column[new] for column in (word, node, spare)]
        same = rows[0][1:] == rows[0][:-1]
        before = np.concatenate([[linked], same])
        kept = before[:-1] | same
        yield pa.RecordBatch.from_arrays([pa.array(column[:-1][kept]) for column in rows], names)
        last, linked = [column[-1:] for column in rows], bool(before[-1])
    if linked:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in last], names)


def _buckets(words: DataFrame) -> DataFrame:
    """The sets (``id``) that share a word with others, beside one of them (``low``) for each word.

    Similar sets share a known number of words, of which the one that the fewest sets have is enough
    to find them. So each set leaves out its most common words as far as it can do without them; the
    words of passages that many sets hold go that way. Of the sets that remain at a word, the one
    that shares most words with others is most likely the original of copies, and stands beside them."""
    members = written(words.repartition("word").sortWithinPartitions("word", "node")
                      .mapInArrow(shared_words, "word bigint, node bigint, spare int"), "words")
    sizes = members.groupBy("word").agg(F.count("*").alias("size"))
    sketch = Window.partitionBy("node", F.col("word").bitwiseAND(_SKETCHES - 1))
    sized = members.join(sizes, "word").withColumns({
        "place": F.row_number().over(sketch.orderBy(F.desc("size"), "word")), "shared": F.sum("size").over(sketch)})
    kept = written(sized.filter("place > spare").select("word", F.col("node").alias("id"), "shared"), "kept-words")
    originals = kept.groupBy("word").agg(F.max_by("id", F.struct("shared", "id")).alias("low"), F.count("*").alias("sets")).filter("sets > 1")
    return written(kept.join(originals, "word").filter("id <> low").select("word", "low", "id", "sets"), "buckets")


def close_pairs(percent: int):
    """For ``mapInArrow`` over rows sorted by word, i, j and ``right``: the pairs of a left and a right
    set of one block whose short sketches allow that similarity and that are not linked yet."""
    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        node, own, n, right = (rows.column(name).to_numpy() for name in ("id", "own", "n", "right"))
        sketch = rows.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, _SHORT)
        ends = np.append(_block_starts(rows)[1:], len(node))
        left = np.flatnonzero(~right)
        end = ends[np.searchsorted(ends, left, "right")]
        first = np.searchsorted(np.cumsum(right), np.cumsum(right)[left] + 1)  # the first right set after each left one
        pairs = np.concatenate([[0], np.cumsum(end - np.minimum(first, end))])
        done = 0
        while done < len(left):
            stop = max(done + 1, int(np.searchsorted(pairs, pairs[done] + _COMPARED, "right")) - 1)
            times = np.diff(pairs[done:stop + 1])
            a = np.repeat(left[done:stop], times)
            b = np.arange(len(a)) - np.repeat(pairs[done:stop] - pairs[done], times) + np.repeat(first[done:stop], times)
            apart = own[a] != own[b]
            a, b = a[apart], b[apart]
            distance = np.bitwise_count(sketch[a] ^ sketch[b]).sum(1, dtype=np.int64)
            near = (100 + percent) * distance <= (100 - percent) * (n[a] + n[b])
            found = np.unique(np.sort(np.stack([node[a[near]], node[b[near]]], 1), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])
            done = stop

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.concat_tables([*([] if rest is None else [rest]), pa.Table.from_batches([batch])])
            if rows.num_rows:
                last = int(_block_starts(rows)[-1])
                yield from compare(rows.slice(0, last))
                rest = rows.slice(last)
        if rest is not None:
            yield from compare(rest)
    return run


def _block_starts(rows: pa.Table) -> np.ndarray:
    keys = np.stack([rows.column(name).to_numpy() for name in ("word", "i", "j")], 1)
    return np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), (keys[1:] != keys[:-1]).any(1)]))


def _stray_pairs(grouped: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Pairs in buckets (word, id, own, main, sets) of which one set is outside the main group. Large
    buckets are compared in blocks of bounded size, and only pairs with close sketches come out."""
    words = grouped.filter("own <> main").select("word").distinct()
    sketches = signed.select(F.col("node").alias("id"), "n", "sketch").dropDuplicates(["id"])
    rows = grouped.join(words, "word", "left_semi").join(sketches, "id").withColumn("blocks", F.ceil(F.col("sets") / _BLOCK_SETS))
    own = F.pmod(F.xxhash64("id"), "blocks")
    block = lambda right, i, j: F.struct(F.lit(right).alias("right"), i.alias("i"), j.alias("j"))
    every = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    places = F.concat(F.when(F.col("own") != F.col("main"), F.transform(every, lambda k: block(False, own, k))).otherwise(F.array().cast("array<struct<right:boolean,i:bigint,j:bigint>>")),
                      F.transform(every, lambda k: block(True, k, own)))
    dealt = rows.select("word", "id", "own", "n", "sketch", F.inline(places)).repartition("word", "i", "j").sortWithinPartitions("word", "i", "j", "right")
    return dealt.mapInArrow(close_pairs(percent), "a bigint, b bigint").distinct()


def _similar(pairs: DataFrame, signed: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of nodes (a, b) whose sets are that similar. Short sketches sort most others out,
    as their Hamming distance is at most the number of shingles that differ; then the sets of the
    remaining nodes are compared."""
    sketches = signed.select("node", "n", "sketch").dropDuplicates(["node"])
    side = lambda name: sketches.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    flips = F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    distance = F.aggregate(flips, F.lit(0), lambda total, n: total + n)
    near = written(pairs.join(side("a"), "a").join(side("b"), "b")
                        .filter((100 + percent) * distance <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select("a", "b"), "candidates")

    members = near.select(F.col("a").alias("node")).union(near.select("b")).distinct()
    chosen = signed.join(members, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.col("node").alias("wanted"))
    found = texts.join(chosen, "doc_id").select("wanted", shingled(size, True)("text").alias("s"))
    sets = written(found.filter("s.node = wanted").select(F.col("wanted").alias("id"), "s.items").dropDuplicates(["id"]), "sets")
    left, right = sets.select(F.col("id").alias("a"), F.col("items").alias("x")), sets.select(F.col("id").alias("b"), F.col("items").alias("y"))
    shared: Column = F.size(F.array_intersect("x", "y"))
    return written(near.join(left, "a").join(right, "b").withColumn("shared", shared)
                       .filter(100 * F.col("shared") >= percent * (F.size("x") + F.size("y") - F.col("shared"))).select("a", "b"), "links")


def near_copies(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group ``documents`` (doc_id, text) whose sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` or more, directly or over others.

    Returns for each row doc_id, n_shingles and component_id, the smallest doc_id of its group.
    Texts are compared whole; one with fewer words is a single shingle. Null, empty and blank texts
    have no shingles and stay alone, and so do rows without doc_id. Of rows that share a
    doc_id each is in the group of its own text. An empty table gives no rows.

    Equal sets count as one. In a bucket of equal sketch words, all sets are first compared with
    one of them; only what that leaves in different groups is compared with the whole bucket.
    No pair within a group of copies is ever listed.
    """
    known = documents.filter("doc_id is not null").select("doc_id", "text")
    signed = written(documents.select("doc_id", shingled(size, False)("text").alias("s")).select("doc_id", "s.n", "s.node", "s.sketch"), "signatures")
    sketched = signed.filter("n > 0 and doc_id is not null")
    buckets = _buckets(known.select("text").mapInArrow(posted_words(size, percent), "word bigint, node bigint, spare int"))

    first = buckets.select(F.col("id").alias("a"), F.col("low").alias("b")).distinct()
    links = _similar(first, sketched, known, size, percent)
    group = components(links)

    own = group.withColumnRenamed("component", "own")
    main = group.select(F.col("id").alias("low"), F.col("component").alias("main"))
    grouped = written(buckets.join(own, "id", "left").join(main, "low", "left")
                      .select("word", "id", "sets", F.coalesce("own", "id").alias("own"), F.coalesce("main", "low").alias("main")), "grouped")
    second = _stray_pairs(grouped, sketched, percent)
    final = components(links.union(_similar(second, sketched, known, size, percent))).select(F.col("id").alias("node"), F.col("component").alias("group"))

    grouped_rows = (sketched.join(final, "node", "left")
                          .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("group", "node").alias("group")))
    smallest = grouped_rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    alone = signed.filter("n = 0 or doc_id is null").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return grouped_rows.join(smallest, "group").select("doc_id", "n_shingles", "component_id").union(alone)


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` that stand for their group of near copies, with all their columns.
    Of rows that share the smallest doc_id all stay, as do rows without doc_id."""
    groups = near_copies(documents, size, percent).filter("component_id = doc_id").select("doc_id").distinct()
    return documents.join(groups, "doc_id", "left_semi").union(documents.filter("doc_id is null")).select(*[F.col(f"`{c}`") for c in documents.columns])
