"""Retrieval, classification metrics, signals, storage, splits and streaming on small built
inputs, each checked against a brute-force version, an exact round trip or a law."""

import io
import math
import os
import tempfile
import wave

import numpy as np
import pytest
from pyspark.sql import functions as F

from sonicframe.operators import signal as sg
from sonicframe.operators.classification import ap_auc, class_scores
from sonicframe.operators.similarity import top_k_matches, true_pair_ranks
from sonicframe.sources import media, store


def _vectors(rng, n, dim=8, ties=False):
    v = rng.normal(size=(n, dim))
    if ties:
        v[1] = v[0]
    return v


def test_top_k_matches_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    q = _vectors(rng, 23)
    c = _vectors(rng, 41, ties=True)
    qdf = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(q)], "qid long, qvec array<double>")
    cdf = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(c)], "cid long, cvec array<double>")
    got = top_k_matches(qdf, cdf, 5, block_rows=7).collect()
    qn = q / np.linalg.norm(q, axis=1, keepdims=True)
    cn = c / np.linalg.norm(c, axis=1, keepdims=True)
    s = qn @ cn.T
    for i in range(len(q)):
        expect = sorted(range(len(c)), key=lambda j: (-round(s[i, j], 12), j))[:5]
        mine = [r["cid"] for r in sorted((r for r in got if r["qid"] == i), key=lambda r: r["rank"])]
        assert mine == expect


def test_true_pair_ranks_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    q = _vectors(rng, 15)
    c = _vectors(rng, 30)
    truth = {i: [i, (i + 3) % 30] for i in range(15)}
    rows = [(i, [float(x) for x in q[i]], truth[i], [[float(x) for x in c[j]] for j in truth[i]]) for i in range(15)]
    qdf = spark.createDataFrame(rows, "qid long, qvec array<double>, true_ids array<long>, true_vecs array<array<double>>")
    cdf = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(c)], "cid long, cvec array<double>")
    got = {(r["qid"], r["tid"]): r["rank"] for r in true_pair_ranks(qdf, cdf, block_rows=4).collect()}
    qn = q / np.linalg.norm(q, axis=1, keepdims=True)
    cn = c / np.linalg.norm(c, axis=1, keepdims=True)
    s = qn @ cn.T
    for i, ids in truth.items():
        for t in ids:
            better = sum(1 for j in range(30) if s[i, j] > s[i, t] + 1e-12 or (abs(s[i, j] - s[i, t]) <= 1e-12 and j < t))
            assert got[(i, t)] == better + 1


def test_similarity_search_shuffles_no_copies(spark, monkeypatch):
    """Each query and each candidate is moved once, however many blocks of queries there are."""
    def refuse(*_):
        raise AssertionError("rows are copied for each block")
    monkeypatch.setattr("pyspark.sql.functions.sequence", refuse)
    vectors = [(i, [float(i % 7 + 1), float(i % 5), 1.0]) for i in range(60)]
    queries, candidates = (spark.createDataFrame(vectors, f"{x}id long, {x}vec array<float>") for x in "qc")
    got = top_k_matches(queries, candidates, 1, block_rows=5).collect()
    assert {r["qid"]: r["cid"] for r in got} == {i: i % 35 for i in range(60)}  # copies tie, the smallest id wins


def test_rank_among_many_equal_candidates(spark):
    queries = spark.createDataFrame([(1, [3.0, 4.0], [700], [[3.0, 4.0]])], "qid long, qvec array<float>, true_ids array<long>, true_vecs array<array<float>>")
    candidates = spark.createDataFrame([(i, [3.0, 4.0] if i % 2 == 0 else [4.0, 3.0]) for i in range(1000)], "cid long, cvec array<float>")
    assert [r["rank"] for r in true_pair_ranks(queries, candidates).collect()] == [351]


def brute_ap_auc(scores, labels):
    order = sorted(set(scores), reverse=True)
    p_total = sum(labels)
    n_total = len(labels) - p_total
    ap, tp, fp = 0.0, 0, 0
    for s in order:
        p = sum(1 for x, y in zip(scores, labels) if x == s and y == 1)
        n = sum(1 for x, y in zip(scores, labels) if x == s and y == 0)
        tp, fp = tp + p, fp + n
        ap += (p / p_total) * tp / (tp + fp)
    auc = sum((1.0 if a > b else 0.5 if a == b else 0.0)
              for a, la in zip(scores, labels) if la == 1 for b, lb in zip(scores, labels) if lb == 0)
    return ap, auc / (p_total * n_total)


def test_ap_and_auc_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = []
    for c in range(4):
        scores = np.round(rng.random(40), 1)
        labels = (rng.random(40) < 0.3).astype(int)
        rows += [(c, float(s), int(y)) for s, y in zip(scores, labels)]
    rows += [(9, 0.5, 1), (9, 0.2, 1)]  # no negatives: not scored
    df = spark.createDataFrame(rows, "class_id int, score double, label int")
    got = {r["class_id"]: r for r in ap_auc(df, ["class_id"]).collect()}
    assert 9 not in got
    for c in range(4):
        s = [r[1] for r in rows if r[0] == c]
        y = [r[2] for r in rows if r[0] == c]
        ap, auc = brute_ap_auc(s, y)
        assert got[c]["ap"] == pytest.approx(ap, abs=1e-12)
        assert got[c]["auc"] == pytest.approx(auc, abs=1e-12)


@pytest.mark.parametrize("most", [7, 1000])
def test_metrics_do_not_depend_on_blocks(spark, most):
    rng = np.random.default_rng(4)
    rows = [(k % 3, "a" if k % 2 else None, round(float(rng.normal()), 1), int(rng.random() < 0.3)) for k in range(600)]
    df = spark.createDataFrame(rows, "class_id int, unit string, score double, label int").repartition(3)
    got = {(r["class_id"], r["unit"]): (r["ap"], r["auc"]) for r in ap_auc(df, ["class_id", "unit"], max_per_block=most).collect()}
    want = {key: brute_ap_auc(*zip(*[r[2:] for r in rows if r[:2] == key])) for key in {r[:2] for r in rows}}
    assert got.keys() == want.keys() and all(got[key] == pytest.approx(want[key], abs=1e-12) for key in want)


def test_few_clips_are_scored_by_all_cores(spark):
    clips = spark.createDataFrame([(k, "t", [1.0, float(k)]) for k in range(40)], "clip_id long, task string, embedding array<float>").coalesce(1)
    classes = spark.createDataFrame([("t", 1, [1.0, 0.0]), ("t", 2, [0.0, 2.0]), ("u", 3, [1.0, 1.0])], "task string, class_id int, embedding array<double>")
    scores = class_scores(clips, classes)
    want = {(k, c): (1.0 if c == 1 else k) / np.hypot(1, k) for k in range(40) for c in (1, 2)}
    assert {(r["clip_id"], r["cand_class"]): r["cosine"] for r in scores.collect()} == pytest.approx(want)
    assert scores.select(F.spark_partition_id()).distinct().count() > 1


# ---------------------------------------------------------------------------------------------
# Signals
# ---------------------------------------------------------------------------------------------

def test_stft_matches_direct_dft():
    rng = np.random.default_rng(3)
    x = rng.normal(size=700)
    p = sg.stft_power(x, n_fft=64, hop=16, power=2.0)
    padded = np.pad(x, 32, mode="reflect")
    w = sg.periodic_hann(64)
    k = np.arange(33)[:, None]
    n = np.arange(64)[None, :]
    basis = np.exp(-2j * np.pi * k * n / 64)
    for t in (0, 5, len(x) // 16):
        frame = padded[16 * t:16 * t + 64] * w
        assert np.allclose(p[t], np.abs(basis @ frame) ** 2)
    assert p.shape[0] == 1 + len(x) // 16


def test_log_mel_peaks_at_the_tone_band(spark):
    sr = 16000
    t = np.arange(8000) / sr
    rows = [(1, sr, 1, [float(v) for v in 0.5 * np.sin(2 * np.pi * 1000 * t)]),
            (2, sr, 1, [0.0] * 400), (3, 8000, 1, [0.1] * 2000)]
    df = spark.createDataFrame(rows, "clip_id long, sample_rate int, channels int, samples array<float>")
    got = {r["clip_id"]: r for r in sg.spectra(df, "mel").collect()}
    frames = np.array(got[1]["frames"])
    assert got[1]["n_frames"] == 1 + 8000 // 160 and frames.shape == (51, 64)
    fb = sg.mel_filter_bank()
    centre = np.argmax(fb[:, int(round(1000 / (sr / 1024)))])
    assert abs(int(np.argmax(frames[25])) - centre) <= 1
    assert got[2]["frames"] is None and got[3]["frames"] is None


def test_resample_keeps_tone_and_length(spark):
    src, dst = 44100, 16000
    t = np.arange(4410) / src
    x = np.sin(2 * np.pi * 440 * t)
    y = sg.resample_signal(x, src, dst)
    assert len(y) == math.ceil(len(x) * dst / src)
    spec = np.abs(np.fft.rfft(y[200:-200] * np.hanning(len(y) - 400)))
    freq = np.argmax(spec) * dst / (len(y) - 400)
    assert abs(freq - 440) < 20
    # A tone above the new Nyquist frequency is removed.
    hi = sg.resample_signal(np.sin(2 * np.pi * 12000 * t), src, dst)
    assert np.abs(hi[200:-200]).max() < 0.05


def test_mono_fit_and_chunks(spark):
    rows = [(1, 2, [1.0, 3.0, 5.0, 7.0, 9.0]), (2, 1, [1.0, 2.0]), (3, 2, []), (4, 1, None)]
    df = spark.createDataFrame(rows, "clip_id long, channels int, samples array<float>")
    got = {r["clip_id"]: r for r in df.select("clip_id", sg.mono("samples", "channels").alias("m"),
                                               sg.mono("samples", "channels", "first").alias("f")).collect()}
    assert got[1]["m"] == [2.0, 6.0] and got[1]["f"] == [1.0, 5.0]
    assert got[2]["m"] == [1.0, 2.0] and got[3]["m"] == [] and got[4]["m"] is None
    fit = df.select("clip_id", sg.fit_length("samples", 4, "both", "center").alias("s"))
    fitted = {r["clip_id"]: r["s"] for r in fit.collect()}
    assert fitted[1] == [1.0, 3.0, 5.0, 7.0] and fitted[2] == [0.0, 1.0, 2.0, 0.0]
    assert fitted[3] == [0.0] * 4 and fitted[4] is None
    ch = sg.chunk_rows(df.filter(F.col("clip_id") == 1), 2, "pad").orderBy("chunk_index").collect()
    assert [r["samples"] for r in ch] == [[1.0, 3.0], [5.0, 7.0], [9.0, 0.0]]
    assert sg.chunk_rows(df, 2, "drop").filter(F.col("clip_id") == 2).count() == 1


def test_wav_round_trip():
    x = np.array([0.0, 0.5, -0.5, 0.999, -1.0], dtype=np.float32)
    data = media.encode_wav(x, 16000, 1)
    rate, ch, y = media.decode_wav(data)
    assert (rate, ch) == (16000, 1)
    assert np.allclose(y, np.trunc(x.astype(np.float64) * 32767) / 32768)
    with wave.open(io.BytesIO(data)) as w:
        assert w.getsampwidth() == 2


# ---------------------------------------------------------------------------------------------
# Storage and streaming
# ---------------------------------------------------------------------------------------------

def test_upsert_is_idempotent_and_latest_wins(spark):
    root = tempfile.mkdtemp(prefix="run-upsert-", dir="/tmp")
    first = spark.createDataFrame([(1, "a", 1.0, 10), (2, "a", 2.0, 10)], "k int, c string, v double, t int")
    store.upsert(spark, first, root, ["k", "c"], ["t"])
    upd = spark.createDataFrame([(1, "a", 5.0, 20), (2, "a", 9.0, 5), (3, "a", 3.0, 1)], "k int, c string, v double, t int")
    once = sorted(tuple(r) for r in store.upsert(spark, upd, root, ["k", "c"], ["t"]).collect())
    twice = sorted(tuple(r) for r in store.upsert(spark, upd, root, ["k", "c"], ["t"]).collect())
    assert once == twice == [(1, "a", 5.0, 20), (2, "a", 2.0, 10), (3, "a", 3.0, 1)]
    assert store.snapshot_numbers(spark, root) == [1, 2, 3]


def test_ledger_appends_grow_columns(spark):
    root = tempfile.mkdtemp(prefix="run-ledger-", dir="/tmp")
    store.append_rows(spark.createDataFrame([("r1", 0.5)], "run_id string, score double"), root)
    store.append_rows(spark.createDataFrame([("r2", 0.7, 3)], "run_id string, score double, n bigint"), root)
    rows = sorted(tuple(r) for r in store.read_ledger(spark, root).select("run_id", "score", "n").collect())
    assert rows == [("r1", 0.5, None), ("r2", 0.7, 3)]


def test_keyed_splits_obey_their_laws(spark, sf001):
    from sonicframe.plans import corpus
    hold = corpus.holdout_valid_split(spark, sf001)
    per_task = hold.groupBy("task").agg(F.count(F.lit(1)).alias("n"),
                                        F.sum((F.col("split") == "valid").cast("int")).alias("v")).collect()
    assert all(r["v"] == r["n"] // 10 for r in per_task)
    groups = corpus.group_split_speakers(spark, sf001)
    assert groups.groupBy("speaker").agg(F.count_distinct("split").alias("k")).filter("k > 1").count() == 0
    cover = corpus.covering_valid_split(spark, sf001)
    missing = (cover.select("task", "label").distinct()
               .join(cover.filter(F.col("split") == "valid").select("task", "label").distinct(),
                     ["task", "label"], "left_anti"))
    assert missing.count() == 0
    small = {r["clip_id"] for r in corpus.sample_clips(spark, sf001, n=50).collect()}
    large = {r["clip_id"] for r in corpus.sample_clips(spark, sf001, n=80).collect()}
    assert len(small) == 50 and small <= large


def test_media_listing_and_decoding(spark):
    root = tempfile.mkdtemp(prefix="run-media-", dir="/tmp")
    os.makedirs(f"{root}/a/b")
    os.makedirs(f"{root}/empty")
    with open(f"{root}/a/b/x.wav", "wb") as fh:
        fh.write(media.encode_wav(np.array([0.25, -0.25], dtype=np.float32), 8000, 2))
    with open(f"{root}/a/bad.wav", "wb") as fh:
        fh.write(b"made-up bytes that are not a wav file")
    with open(f"{root}/a/notes.txt", "w") as fh:
        fh.write("made up")
    listed = sorted(r["path"] for r in media.list_media(spark, root, ".wav").collect())
    assert listed == ["a/b/x.wav", "a/bad.wav"]
    decoded = {r["path"]: r for r in media.load_wav(spark, root).collect()}
    assert decoded["a/b/x.wav"]["channels"] == 2 and decoded["a/b/x.wav"]["error"] is None
    assert decoded["a/bad.wav"]["samples"] is None and decoded["a/bad.wav"]["error"]
    with pytest.raises(FileNotFoundError):
        media.list_media(spark, f"{root}/empty", ".wav")
