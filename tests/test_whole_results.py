"""Jobs keep and write every row they should, also for empty files and on reruns."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from sonicframe.operators import signal as sg
from sonicframe.plans import embeddings, ledgers, rating
from sonicframe.sources import media


def _folder():
    return tempfile.mkdtemp(prefix="run-whole-", dir="/tmp")


def test_empty_media_files_are_listed_and_reported(spark):
    root = _folder()
    os.makedirs(f"{root}/a b")
    with open(f"{root}/a b/x.wav", "wb") as fh:
        fh.write(media.encode_wav(np.array([0.5], dtype=np.float32), 8000, 1))
    for name in ("a b/none.wav", "none.npy"):
        open(f"{root}/{name}", "wb").close()
    assert {r["path"]: r["size"] for r in media.list_media(spark, root).collect()} == {"a b/x.wav": 46, "a b/none.wav": 0}
    errors = {r["path"]: r["error"] for r in media.load_wav(spark, root).collect()}
    assert set(errors) == {"a b/x.wav", "a b/none.wav"} and errors["a b/none.wav"] and errors["a b/x.wav"] is None
    assert [(r["stem"], r["error"] is None) for r in media.load_npy(spark, root).collect()] == [("none", False)]


def test_manifest_csv_round_trip(spark):
    rows = [("a.wav", 'rain, "heavy"\nand wind', 1.5), ("b.wav", None, None)]
    path = f"{_folder()}/csv"
    spark.createDataFrame(rows, "file string, text string, score double").write.option("header", True).option("escape", '"').csv(path)
    assert sorted(tuple(r) for r in media.read_manifest(spark, path, "file string, text string, score double").collect()) == rows


def test_pending_embeddings_of_a_task_without_clips(spark, sf001):
    assert embeddings.pending_embeddings(spark, sf001, task="no such task").count() == 0


def test_rejected_embeddings_are_kept_once(spark):
    root = _folder()
    bad = spark.createDataFrame([(1, "c", None, 5), (2, "c", [1.0], 5)], "clip_id long, config_id string, embedding array<float>, t int")
    updates = bad.withColumn("computed_at", F.timestamp_seconds("t")).drop("t")
    for _ in range(2):
        ledgers.refresh_cache(spark, updates, f"{root}/cache", f"{root}/rejects")
    rejects = ledgers.store.read_snapshot(spark, f"{root}/rejects")
    assert sorted((r["clip_id"], r["reason"]) for r in rejects.collect()) == [(1, "null_embedding"), (2, "wrong_length")]


def test_retrieval_ledger_gets_one_row_per_direction(spark, sf001):
    root = _folder()
    embeddings.cross_modal_retrieval(spark, sf001, ledger_dir=f"{root}/ledger")
    rows = spark.read.parquet(f"{root}/ledger").collect()
    assert sorted((r["a2t_r1"] is None, r["t2a_r1"] is None) for r in rows) == [(False, True), (True, False)]


def test_rating_report_is_written(spark, sf001):
    root = _folder()
    report = rating.rating_agreement_report(spark, sf001, out_dir=f"{root}/report").collect()
    assert [r["metric"] for r in report] == ["SRCC", "LCC", "KTAU", "MSE", "N"]
    assert spark.read.parquet(f"{root}/report").collect() == report


def test_slices_do_not_change_resampling(monkeypatch):
    x = np.random.default_rng(0).normal(size=5000)
    whole = sg.resample_signal(x, 44100, 16000)
    monkeypatch.setattr(sg, "RESAMPLE_SLICE", 100)
    assert np.array_equal(whole, sg.resample_signal(x, 44100, 16000))


def test_matched_pairs_are_shuffled_by_a_short_key(spark, capsys):
    root = _folder()
    # Made-up pairs: repeated ones, ones without a name or text, and two that join to the same characters.
    rated = [("/a", "bc", 1.0), ("ab", "c", 2.0), ("a", "bc", 1.0), ("a", "bc", 4.0), (None, "bc", 5.0), ("a", None, 6.0), ("d", "", float("nan")), ("", "", 7.0)]
    predicted = [("r", "a", "bc", 3.0), ("r", "//a", "bc", 3.0), ("r", "ab", "c", 3.0), ("r", None, "bc", 3.0), ("r", "a", None, 3.0), (None, "", "", 3.0), ("r", "d", "", 3.0), ("s", "a", "BC", 3.0)]
    spark.createDataFrame(rated, "wav_file_name string, text string, average_score double").write.parquet(f"{root}/rated_pairs.parquet")
    spark.createDataFrame(predicted, "run_id string, wav_file_name string, text string, pred_score double").write.parquet(f"{root}/pair_predictions.parquet")
    for short_keys in (True, False):
        cells = rating.prediction_cells(spark, root, short_keys=short_keys)
        assert {tuple(r) for r in cells.collect()} == {("r", 3.0, 1.0, 4), ("r", 3.0, 4.0, 2), ("r", 3.0, 2.0, 1), (None, 3.0, 7.0, 1)}
    rating.prediction_cells(spark, root).explain()
    shuffled = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert shuffled and not any("k_text" in line or "k_wav" in line for line in shuffled)


def test_caption_matches_drop_copies_of_captions_once(spark, capsys):
    root, axis = _folder(), np.eye(32, dtype=np.float32)
    # Made-up vectors: two captions that come twice, one without direction, and two equal clips.
    captions = [(1, 12, axis[0]), (2, 11, axis[0] + 2 * axis[1]), (3, 11, 0 * axis[0])]
    clips = [(12, axis[0]), (11, axis[0]), (13, axis[1])]
    spark.createDataFrame([(c, k, "cfg", v.tolist()) for c, k, v in captions + captions[:2]], "caption_id long, clip_id long, config_id string, embedding array<float>").write.parquet(f"{root}/caption_vectors.parquet")
    spark.createDataFrame([(k, "cfg", v.tolist()) for k, v in clips + clips[:1]], "clip_id long, config_id string, embedding array<float>").write.parquet(f"{root}/clip_vectors.parquet")
    found = embeddings.caption_top_matches(spark, root, k=2, config="cfg")
    assert sorted((r["caption_id"], r["rank"], r["clip_id"], r["own"]) for r in found.collect()) == [(1, 1, 11, False), (1, 2, 12, True), (2, 1, 13, False), (2, 2, 11, True)]
    found.explain()
    assert "caption_vectors" not in capsys.readouterr().out
