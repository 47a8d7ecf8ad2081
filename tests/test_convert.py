"""Converting a folder of WAV files."""

import numpy as np

from sonicframe.plans.ingest import convert_corpus
from sonicframe.sources.media import decode_wav, encode_wav


def test_reruns_and_broken_files(spark, tmp_path):
    source, dest = tmp_path / "in", tmp_path / "out"
    (source / "a").mkdir(parents=True)
    tone = np.sin(np.arange(8000) * 0.1).astype(np.float32)
    (source / "a" / "tone.wav").write_bytes(encode_wav(tone, 8000, 1))
    (source / "broken.wav").write_bytes(b"not a sound")  # made up for the test
    first = {r.path: r for r in convert_corpus(spark, str(source), str(dest)).collect()}
    second = convert_corpus(spark, str(source), str(dest))
    assert {r.path: r for r in second.collect()} == first and len(first) == 2
    good, bad = first["a/tone.wav"], first["broken.wav"]
    assert good.error is None and (good.sample_rate, good.n_samples) == (16000, 16000)
    assert bad.error and bad.size is None and not (dest / "broken.wav").exists()
    rate, channels, samples = decode_wav((dest / "a" / "tone.wav").read_bytes())
    assert (rate, channels, len(samples)) == (16000, 1, 16000)
