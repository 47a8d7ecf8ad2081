"""Embeddings of WAV folders. All recordings are made up."""

import os
import tempfile

import numpy as np
import pytest

from sonicframe.operators import signal as sg
from sonicframe.plans import ingest
from sonicframe.sources import media


def _tone(hertz, rate, seconds=0.2):
    return 0.5 * np.sin(2 * np.pi * hertz * np.arange(int(rate * seconds)) / rate)


@pytest.fixture(scope="module")
def embedded(spark):
    root = tempfile.mkdtemp(prefix="run-wav-", dir="/tmp")
    noise = np.random.default_rng(5).normal(0, 0.1, 30_000)
    files = {f"tone/{hertz}-{rate}.wav": media.encode_wav(_tone(hertz, rate), rate) for hertz in (200, 700, 3000) for rate in (8000, 16000, 44100)}
    files |= {"mono.wav": media.encode_wav(noise, 16000), "stereo.wav": media.encode_wav(np.repeat(noise, 2), 16000, 2),
              "short.wav": media.encode_wav(noise[:50], 16000), "silent.wav": media.encode_wav(np.zeros(2000), 8000),
              "none.wav": media.encode_wav([], 16000), "zero.wav": b"", "bad.wav": b"RIFF but damaged", "note.txt": b"text"}
    for name, content in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "wb") as out:
            out.write(content)
    out_dir = os.path.join(root, "out")
    rows = {r.path: r for r in ingest.embed_wav_folder(spark, root, out_dir).collect()}
    assert rows.keys() == {name for name in files if name.endswith(".wav")}
    return files, rows, out_dir


def test_a_tone_peaks_in_one_band_at_every_rate(embedded):
    for hertz in (200, 700, 3000):
        peaks = [int(np.argmax(embedded[1][f"tone/{hertz}-{rate}.wav"].embedding)) for rate in (8000, 16000, 44100)]
        assert max(peaks) - min(peaks) <= 1


def test_embeddings_equal_normalised_frames(embedded):
    files, rows, _ = embedded
    frames, filters = {}, sg.mel_filter_bank()
    for name, content in files.items():
        if name in rows and rows[name].error is None:
            rate, channels, samples = media.decode_wav(content)
            x = sg.resample_signal(samples.reshape(-1, channels).mean(1), rate, 16000)
            frames[name] = np.log(sg.stft_power(np.pad(x, (0, max(0, 1024 - len(x))))) @ filters.T + 2.0 ** -23)
    cells = np.concatenate([f.ravel() for f in frames.values()])
    for name, own in frames.items():
        normal = (own - cells.mean()) / cells.std()
        assert np.allclose(rows[name].embedding, normal.mean(0) + normal.max(0), atol=1e-4)
    assert np.allclose(rows["mono.wav"].embedding, rows["stereo.wav"].embedding, atol=1e-6)


def test_files_without_embedding_say_why(spark, embedded):
    _, rows, out_dir = embedded
    assert rows["none.wav"].seconds == 0 and rows["zero.wav"].seconds is None and rows["bad.wav"].seconds is None
    failed = {name for name, row in rows.items() if row.error is not None}
    assert failed == {"none.wav", "zero.wav", "bad.wav"} == {name for name, row in rows.items() if row.embedding is None}
    assert {r.path for r in spark.read.parquet(f"{out_dir}/quarantine").collect()} == failed
    assert rows["silent.wav"].seconds == 0.25 and rows["stereo.wav"].seconds == 1.875


def test_pooling_in_slices_changes_nothing():
    x, filters = np.random.default_rng(6).normal(size=9000), sg.mel_filter_bank()
    whole, sliced = sg.pooled_log_mel(x, filters), sg.pooled_log_mel(x, filters, at_once=7)
    assert whole[0] == sliced[0] == 1 + 9000 // 160 and all(np.allclose(a, b) for a, b in zip(whole[1:], sliced[1:]))
