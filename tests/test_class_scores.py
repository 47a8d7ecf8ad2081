"""Zero-shot confusion against plain NumPy, and probe rows for every class that can be scored."""

from collections import Counter

import numpy as np
import pytest

from sonicframe.functions.columns import rating_band
from sonicframe.plans import embeddings, models, probes
from sonicframe.plans.corpus import manifest, matched_classes
from sonicframe.operators.manifests import SINGLE_LABEL_TASKS
from sonicframe.sources.tables import read_table


def test_zero_shot_confusion_equals_plain_version(spark, sf001):
    vocab = read_table(spark, sf001, "class_vocab")
    task_of = {r.class_id: r.task for r in vocab.collect()}
    prompts = {}
    for r in read_table(spark, sf001, "prompt_vectors").filter(f"config_id = '{embeddings.DEFAULT_CONFIG}'").collect():
        v = np.array(r.embedding or [], float)
        if len(v) == 32 and np.isfinite(v).all() and v.any():
            prompts[r.class_id] = v / np.linalg.norm(v)
    clips = matched_classes(manifest(spark, sf001), vocab, SINGLE_LABEL_TASKS).select("clip_id", "task", "class_id")
    want = Counter()
    for r in clips.join(embeddings.usable_clip_vectors(spark, sf001), "clip_id").collect():
        own = sorted(c for c in prompts if task_of[c] == r.task)
        v = np.array(r.embedding, float)
        if own:
            want[r.task, r.class_id, own[int(np.argmax([round(prompts[c] @ v / np.linalg.norm(v), 12) for c in own]))]] += 1
    got = embeddings.zero_shot_confusion(spark, sf001).collect()
    assert {(r.task, r.class_id, r.pred_class): r.n for r in got} == want
    for r in got:
        assert r.share == pytest.approx(r.n / sum(n for (t, c, _), n in want.items() if (t, c) == (r.task, r.class_id)))
        assert r.pulled == sum(n for (t, c, p), n in want.items() if (t, p) == (r.task, r.pred_class) and c != p)


def test_every_scorable_class_has_a_row(spark, sf001):
    test = probes.multilabel_clips(spark, sf001, "as20k", embeddings.DEFAULT_CONFIG).filter("split = 'test'").select("labels").collect()
    positives = Counter(c for r in test for c in set(r.labels))
    got = {r.class_id: r for r in probes.multilabel_probe_eval(spark, sf001).collect()}
    assert {c: r.positives for c, r in got.items() if c is not None} == {c: n for c, n in positives.items() if n < len(test)}
    assert got[None].ap == pytest.approx(np.mean([r.ap for c, r in got.items() if c is not None]))


def test_clips_of_all_rates_reach_the_encoder_at_one(spark, sf0001):
    from sonicframe.operators.encoders import ProjectedLogMel, embed_audio
    from sonicframe.plans.features import resample_clips
    want = {r[0]: r[1] for r in embed_audio(resample_clips(spark, sf0001).select("clip_id", "samples"), ProjectedLogMel(), "mean").collect()}
    got = {r[0]: r[1] for r in models.embed_clips(spark, sf0001).collect()}
    assert got and all(got[c] == want[c] for c in got)


def test_bands_need_ascending_edges():
    with pytest.raises(ValueError):
        rating_band("x", (3, 1))
