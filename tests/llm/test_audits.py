"""Source divergence, periodic runs and license scans against plain Python versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sonicframe.llm import jobs
from sonicframe.llm.divergence import source_divergence
from sonicframe.llm.licenses import PHRASES, license_labels, license_scan, signatures
from sonicframe.llm.periods import find_runs, periodic_runs, run_digests
from sonicframe.llm.shared import table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = Counter(w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(terms.keys())
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        groups = {s: c for (own, s), c in counts.items() if own == lang}
        whole, shares = _shares(sum(groups.values(), Counter()), kept), {s: _shares(c, kept) for s, c in groups.items()}
        cost = lambda p, q: (p - q) ** 2 // q
        for s, p in shares.items():
            pairs = [(sum(cost(p[t], q[t]) for t in kept), o) for o, q in shares.items() if o != s]
            terms = [(cost(p[t], whole[t]), t) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, v, i) for i, (v, item) in enumerate(ranked, 1) if part == "pair" or i <= 200]
    return sorted(out)


def _shares(counts, kept):
    total = sum(counts[t] for t in kept) + len(kept)
    return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}


def test_divergence_equals_plain_version(spark, folder):
    rows = table(spark, folder, "documents").select("lang", "source", "text").collect()
    assert sorted(map(tuple, jobs.audit_sources(spark, folder).collect())) == plain_divergence(rows)


def test_divergence_of_odd_rows(spark):
    rows = [("en", "a", "Red red blue"), ("en", "a", "red BLUE"), ("en", None, "blue red été"), (None, "b", "x"), (None, None, None),
            ("fr", "only", ""), ("en", "empty", ""), ("en", "a", "red BLUE")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumns({"term": F.lit("clash"), "n": F.lit(1)})
    assert sorted(map(tuple, source_divergence(docs).collect())) == plain_divergence(rows)
    assert source_divergence(docs.limit(0)).collect() == []


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i - start + period >= max(6, 4 * period):
                found.setdefault((start, i - start + period), period)
            i += i == start
    return sorted((*place, period) for place, period in found.items())


def test_runs_equal_plain_version_on_random_words():
    draw = random.Random(7)
    for _ in range(1500):
        texts = [[draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(40))] for _ in range(3)]
        texts.append((texts[0][:draw.randrange(1, 9)] * 9)[:30] + texts[1])
        rows = np.cumsum([0, *map(len, texts)])
        want = [(s + rows[i], n, p) for i, text in enumerate(texts) for s, n, p in plain_runs(text)]
        assert list(zip(*find_runs(np.array(sum(texts, []), np.int64), rows))) == want


def test_runs_of_texts(spark):
    texts = ["so a b a b a b a b c", "no no no no no no\n no", "x " * 50 + "y", "word", "", None, "A a A a A a A a", " x y x y x y x\ty ", "so a b a b a b a b c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit("clash"))
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        drop = {k for s, n, p in runs for k in range(s + p, s + n)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in drop)
        assert [tuple(r) for r in got[i].runs] == runs and got[i].collapsed == collapsed
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        longest = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        assert tuple(digests[i]) == (i, len(runs), *longest, 1000 * longest[1] // longest[2] if runs else None,
                                     hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed.encode()).hexdigest())
    assert periodic_runs(docs.limit(0)).collect() == []


def plain_phrases(text):
    words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    hits = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
    return len(words), len(hits), hits[0][0] if hits else None, hits[-1][0] if hits else None, ",".join(sorted({label for _, label in hits}))


def test_license_phrases_equal_plain_version(spark, folder):
    texts = dict(table(spark, folder, "documents").select("doc_id", "text").collect())
    rows = jobs.scan_licenses(spark, folder).collect()
    assert len(rows) == len(texts)
    assert all((r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_phrases(texts[r.doc_id]) for r in rows)
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("text, found", [
    ("under the Apache License,\n * Version 2.0 (the", [("apache-2.0", "Apache License,\n * Version 2.0")]),
    ("// SPDX-License-Identifier: BSD-3-Clause", [("bsd-3-clause", "SPDX-License-Identifier: BSD-3-Clause")]),
    ("the GNU Lesser General Public License v2.1", [("lgpl-2.1", "GNU Lesser General Public License v2.1")]),
    ("CC BY-SA 4.0 or GPLv3", [("cc-by-sa", "CC BY-SA"), ("gpl-3.0", "GPLv3")]),
    ("mit Lizenz, mitlicense, permits", []), ("", []), (None, []),
])
def test_license_signatures(spark, text, found):
    docs = spark.createDataFrame([(1, text, "clash")], "doc_id long, text string, detections string")
    row = license_scan(docs).first()
    assert [(d.label, text[d.start:d.start + d.length]) for d in row.detections] == found


def test_license_scan_of_long_and_empty_tables(spark):
    text = "see é MIT --- license. " * 3000
    docs = spark.createDataFrame([(None, text), (None, text)], "doc_id long, text string")
    assert [tuple(r)[1:7] for r in license_labels(docs).collect()] == [(12000, 3000, 2, 11998, "mit", "mit")] * 2
    assert license_labels(docs.limit(0)).collect() == []
    assert len(signatures()) > 250
