"""Rating-model selection on validation SRCC and resumable trials."""

import os

from sonicframe.plans import models


def test_best_trial_is_chosen_and_rerun_resumes(spark, sf0001, tmp_path):
    model_dir = str(tmp_path / "rating-model")
    first = {r["reg"]: r for r in models.train_rating_model(spark, sf0001, model_dir=model_dir).collect()}
    assert set(first) == set(models.REG_GRID)
    chosen = [r for r in first.values() if r["chosen"]]
    assert len(chosen) == 1
    best = max(first.values(), key=lambda r: (r["valid_srcc"], -r["reg"]))
    assert chosen[0]["reg"] == best["reg"]
    assert os.path.isdir(os.path.join(model_dir, "best"))
    files_before = sorted(os.listdir(os.path.join(model_dir, "trials")))

    # A second run finds every setting in the saved trials and fits nothing new.
    again = {r["reg"]: r for r in models.train_rating_model(spark, sf0001, model_dir=model_dir).collect()}
    assert sorted(os.listdir(os.path.join(model_dir, "trials"))) == files_before
    assert again == first


def test_rerun_fits_only_missing_settings(spark, sf0001, tmp_path):
    model_dir = str(tmp_path / "rating-model")
    part = models.train_rating_model(spark, sf0001, model_dir=model_dir, grid=models.REG_GRID[:2]).collect()
    assert {r["reg"] for r in part} == set(models.REG_GRID[:2])
    full = {r["reg"]: r for r in models.train_rating_model(spark, sf0001, model_dir=model_dir).collect()}
    assert set(full) == set(models.REG_GRID)
    earlier = {r["reg"]: r for r in part}
    for reg in models.REG_GRID[:2]:
        assert full[reg]["valid_srcc"] == earlier[reg]["valid_srcc"]
    assert sum(r["chosen"] for r in full.values()) == 1
