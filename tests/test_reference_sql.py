"""Each job against its reference SQL in DuckDB over the same Parquet tables (sf0.01)."""

import pytest

from sonicframe.plans import corpus, embeddings, features, ledgers, rating
from tests.oracle import assert_same, duck

CASES = {
    "rating_agreement_report": (rating.rating_agreement_report, rating.RATING_AGREEMENT_REPORT_SQL),
    "rating_agreement_by_run": (rating.rating_agreement_by_run, rating.RATING_AGREEMENT_BY_RUN_SQL),
    "rating_agreement_by_split": (rating.rating_agreement_by_split, rating.RATING_AGREEMENT_BY_SPLIT_SQL),
    "rating_error_by_bucket": (rating.rating_error_by_bucket, rating.RATING_ERROR_BY_BUCKET_SQL),
    "rating_band_confusion": (rating.rating_band_confusion, rating.RATING_BAND_CONFUSION_SQL),
    "rating_average_ranks": (rating.rating_average_ranks, rating.RATING_AVERAGE_RANKS_SQL),
    "rating_training_rows": (rating.rating_training_rows, rating.RATING_TRAINING_ROWS_SQL),
    "clipped_mse_by_batch": (rating.clipped_mse_by_batch, rating.CLIPPED_MSE_BY_BATCH_SQL),
    "pairwise_margin_loss_by_batch": (rating.pairwise_margin_loss_by_batch, rating.PAIRWISE_MARGIN_LOSS_BY_BATCH_SQL),
    "combined_rating_loss": (rating.combined_rating_loss, rating.COMBINED_RATING_LOSS_SQL),
    "select_checkpoint_runs": (ledgers.select_checkpoint_runs, ledgers.SELECT_CHECKPOINT_RUNS_SQL),
    "config_run_ids": (ledgers.config_run_ids, ledgers.CONFIG_RUN_IDS_SQL),
    "summarize_ledger_scores": (ledgers.summarize_ledger_scores, ledgers.SUMMARIZE_LEDGER_SCORES_SQL),
    "leaderboard": (ledgers.leaderboard, ledgers.LEADERBOARD_SQL),
    "clean_train_history": (ledgers.clean_train_history, ledgers.CLEAN_TRAIN_HISTORY_SQL),
    "best_epochs": (ledgers.best_epochs, ledgers.BEST_EPOCHS_SQL),
    "build_task_manifest": (corpus.build_task_manifest, corpus.BUILD_TASK_MANIFEST_SQL),
    "label_vocabulary": (corpus.label_vocabulary, corpus.LABEL_VOCABULARY_SQL),
    "holdout_valid_split": (corpus.holdout_valid_split, corpus.HOLDOUT_VALID_SPLIT_SQL),
    "group_split_speakers": (corpus.group_split_speakers, corpus.GROUP_SPLIT_SPEAKERS_SQL),
    "sample_clips": (corpus.sample_clips, corpus.SAMPLE_CLIPS_SQL),
    "feature_norm_stats": (features.feature_norm_stats, features.FEATURE_NORM_STATS_SQL),
    "check_audio": (features.check_audio, features.CHECK_AUDIO_SQL),
    "view_consistency": (embeddings.view_consistency, embeddings.VIEW_CONSISTENCY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    fn, sql = CASES[name]
    got = fn(spark, sf001)
    assert_same(got, duck(sf001, sql), tol=1e-6)


@pytest.mark.parametrize("name", ["rating_agreement_by_run", "rating_agreement_by_split", "rating_error_by_bucket", "rating_band_confusion",
                                  "rating_average_ranks", "best_epochs",
                                  "holdout_valid_split", "check_audio"])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    import os
    base = os.path.join(data_root, "odd")
    fn, sql = CASES[name]
    assert_same(fn(spark, base), duck(base, sql), tol=1e-6)
