"""Model input frames and coded lists against plain Python versions."""

import hashlib
import os
import tempfile

import numpy as np
import pytest

from sonicframe.plans import features, ingest
from sonicframe.plans.corpus import manifest


def test_model_inputs_equal_plain_version(spark, sf001):
    splits = {r.clip_id: r.split for r in manifest(spark, sf001).select("clip_id", "split").collect()}
    decibels = {r.clip_id: r.db_frames for r in features.to_decibels(spark, sf001).collect()}
    got = {r.clip_id: r for r in features.model_input_frames(spark, sf001).collect()}
    assert got.keys() == decibels.keys()
    for clip, frames in decibels.items():
        start = 0
        if len(frames) > 48 and splits.get(clip) in ("train", "valid"):
            u = (int(hashlib.md5(f"42:crop:{clip}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
            start = int(u * (len(frames) - 47))
        want = [[2 * (x + 79.6482) / (50.6842 + 79.6482) - 1 for x in frame] for frame in frames[start:start + 48]]
        want += [[0.0] * (len(frames[0]) if frames else 16)] * (48 - len(want))
        assert got[clip].start == start and list(map(len, got[clip].frames)) == list(map(len, want))
        assert np.allclose(np.concatenate(got[clip].frames), np.concatenate(want), atol=1e-4, equal_nan=True)


def _list(text):
    path = os.path.join(tempfile.mkdtemp(prefix="run-list-", dir="/tmp"), "list.txt")
    with open(path, "w") as out:
        out.write(text)
    return path


def test_labels_are_numbered_as_they_appear(spark):
    # Made-up speakers.
    lines = [(1 + i % 3, f"s{(7 * i * i + 3) % 41}", f"clip {i}.wav") for i in range(3000)]
    path = _list("\n".join(f"{code} {label}/{name}" + " " * (i % 10 == 0) for i, (code, label, name) in enumerate(lines)) + "\n\n")
    order = list(dict.fromkeys(label for _, label, _ in lines))
    want = sorted((f"wav/{label}/{name}", label, ("train", "valid", "test")[code - 1], order.index(label)) for code, label, name in lines)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for share in (size, "4096"):  # one task, then many
            spark.conf.set("spark.sql.files.maxPartitionBytes", share)
            assert sorted(map(tuple, ingest.coded_list_manifest(spark, path).collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_unknown_code_is_an_error(spark):
    with pytest.raises(Exception, match="unknown split code 7"):
        ingest.coded_list_manifest(spark, _list("1 a/b.wav\n7 a/c.wav\n"))
