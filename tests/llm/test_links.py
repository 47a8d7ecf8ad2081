"""Similarity joins, phrase search and archives against brute force, on whole small tables."""

import base64
import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pytest

from sonicframe.llm import shared
from sonicframe.llm import decontaminate
from sonicframe.llm.components import components
from sonicframe.llm.jaccard import keep_one_of_each, near_copies
from sonicframe.llm.pivots import enough_nearest, near_vectors
from sonicframe.llm.shared import table
from sonicframe.llm.warc import archive_pages, read_records, write_archives
from sonicframe.session import scratch_path

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def groups(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return find


def test_components_of_paths_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (200, 199), (199, 200)]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 199: 199, 200: 199}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingle_set(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_near_copies_equal_brute_force(spark, folder, size, percent):
    documents = table(spark, folder, "documents")
    sets = [(r.doc_id, shingle_set(r.text, size)) for r in documents.filter("doc_id is not null").collect()]
    holders, linked = defaultdict(list), []
    for k, (_, items) in enumerate(sets):
        shared = defaultdict(int)
        for item in items:
            for other in holders[item]:
                shared[other] += 1
            holders[item].append(k)
        linked += [(k, o) for o, n in shared.items() if 100 * n >= percent * (len(items) + len(sets[o][1]) - n)]
    find, smallest = groups(linked), {}
    for k, (doc, _) in enumerate(sets):
        smallest[find(k)] = min(doc, smallest.get(find(k), doc))
    expected = sorted((doc, len(items), smallest[find(k)]) for k, (doc, items) in enumerate(sets))
    assert sorted(tuple(r) for r in near_copies(documents, size, percent).filter("doc_id is not null").collect()) == expected


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(3, text, "a"), (1, text + " more", "b"), (2, "something else", "c"), (4, None, "d"), (None, text, "e")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, n string"))
    assert sorted(r.n for r in kept.collect()) == ["b", "c", "d", "e"]


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, 16))
    rows = [(k, [float(x) for x in centres[k % 40] + draw.normal(scale=0.25, size=16)]) for k in range(600)]
    rows += [(700, rows[0][1]), (701, [2 * x for x in rows[1][1]])]
    x = np.array([v for _, v in rows])
    x = x / np.linalg.norm(x, axis=1)[:, None]
    near = (x @ x.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    ids = [i for i, _ in rows]
    find = groups([(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))])
    odd = [(800, None), (801, []), (802, [0.0] * 16), (803, [float("nan")] * 16), (804, [1.0, 2.0])]
    got = near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        **{i: (int(near[k].sum()), find(i)) for k, i in enumerate(ids)}, **{i: (0, i) for i, _ in odd}}


def test_phrases_equal_brute_force(spark, folder, monkeypatch):
    documents, benchmark = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    phrases = defaultdict(set)
    for r in benchmark.filter("item_id is not null").collect():
        item = words(r.text)
        for k in range(max(1, len(item) - 12) if item else 0):
            phrases[tuple(item[k:k + 13])].add(r.item_id)
    expected = []
    for r in documents.collect():
        text, hit, items = words(r.text), set(), set()
        for n in {len(p) for p in phrases}:
            for k in range(len(text) - n + 1):
                if found := phrases.get(tuple(text[k:k + n])):
                    items |= found
                    hit |= set(range(k, k + n))
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        expected.append((str(r.doc_id), len(text), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(text)))
    for at_a_time in (200_000, 500):
        monkeypatch.setattr(decontaminate, "_PHRASES", at_a_time)
        got = decontaminate.contamination(documents, benchmark).collect()
        assert sorted((str(r.doc_id), *r[1:6]) for r in got) == sorted(expected)


def test_proximity_match(spark):
    item = "one two three four five six"
    documents = spark.createDataFrame([(1, "so " + item), (2, "one two x three four five six"), (3, "one three")], "doc_id long, text string")
    got = decontaminate.contamination(documents, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_items, r.near_items) for r in got} == {1: (1, [9]), 2: (0, [9]), 3: (0, [])}


def test_archives_equal_the_pages(spark, folder):
    pages = table(spark, folder, "pages")
    digest = lambda r: base64.b32encode(hashlib.sha1((r.html or "").encode()).digest()).decode()
    rows, last = pages.collect(), {}
    for r in rows:
        last[digest(r)] = max(last.get(digest(r), -1), -1 if r.page_id is None else r.page_id)
    expected = [(r.page_id, len((r.html or "").encode()), digest(r), *(("revisit", last[digest(r)]) if r.page_id not in (None, last[digest(r)]) else ("response", None))) for r in rows]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:5]) for r in archive_pages(pages).collect())


def test_single_record_is_read_by_its_identifier(spark):
    pages = spark.createDataFrame([(k, f"http://a.b/{k}\r\nX: y", f"<p>{k}</p>" * 9) for k in range(50)], "page_id long, url string, html string")
    index = write_archives(pages, scratch_path(spark, "archive"))
    row = read_records(index.filter("record_id = 'urn:page:7'")).first()
    assert (row.url, bytes(row.payload)) == ("http://a.b/7\r\nX: y", b"<p>7</p>" * 9)


@pytest.mark.parametrize("pivots", [404, 12_652])
def test_near_vectors_share_a_pivot_at_every_size(pivots):
    """Random directions at a cosine of 0.9, with the pivots of ten thousand and ten million rows."""
    random = np.random.default_rng(1)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    points, a, b = (unit(random.standard_normal((n, 64))) for n in (pivots, 2000, 2000))
    b = 0.9 * a + math.sqrt(0.19) * unit(b - (a * b).sum(1, keepdims=True) * a)
    near = [np.argpartition(-(x @ points.T), enough_nearest(pivots), axis=1)[:, :enough_nearest(pivots)] for x in (a, b)]
    found = (near[0][:, :, None] == near[1][:, None]).any((1, 2)).mean()
    assert found > 0.95


def test_large_buckets_are_compared_in_blocks(spark, data_root, monkeypatch):
    documents = table(spark, f"{data_root}/odd", "documents")
    want = sorted(map(str, near_copies(documents).collect()))
    monkeypatch.setattr("sonicframe.llm.jaccard._BLOCK_SETS", 2)
    assert sorted(map(str, near_copies(documents).collect())) == want


def test_phrase_search_stores_nothing(spark, monkeypatch):
    """A stored index comes back with all shards of a file at once, which no task can hold for large tables."""
    def refuse(*_):
        raise AssertionError("the search wrote a table")
    monkeypatch.setattr(decontaminate, "written", refuse)
    item = "one two three four"
    documents = spark.createDataFrame([(k, f"so {item} {k}") for k in range(40)], "doc_id long, text string")
    got = decontaminate.contamination(documents, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert {(r.n_words, r.n_hit, r.n_items) for r in got} == {(6, 4, 1)} and len(got) == 40


def test_stored_steps_are_compressed_well(spark):
    rows = shared.written(spark.range(10), "numbers")
    assert rows.count() == 10 and all(name.endswith(".zstd.parquet") for name in rows.inputFiles())
