"""Retrieval metrics split by caption count add back up to the overall metrics."""

import pytest

from sonicframe.plans import embeddings


def test_caption_count_groups_recombine_to_overall(spark, sf0001, tmp_path):
    overall = {r["direction"]: r for r in
               embeddings.cross_modal_retrieval(spark, sf0001, ledger_dir=str(tmp_path / "ledger")).collect()}
    groups = embeddings.retrieval_by_caption_count(spark, sf0001).collect()
    assert {r["direction"] for r in groups} == set(overall)
    for direction, total in overall.items():
        rows = [r for r in groups if r["direction"] == direction]
        assert len({r["n_captions"] for r in rows}) == len(rows)
        assert all(r["n_captions"] >= 1 for r in rows)
        n = sum(r["n_queries"] for r in rows)
        assert n == total["n_queries"]
        for metric in ("r1", "r5", "r10", "r50", "meanr", "map10"):
            pooled = sum(r[metric] * r["n_queries"] for r in rows) / n
            assert pooled == pytest.approx(total[metric], abs=1e-9)


def test_text_to_audio_queries_per_group_match_caption_counts(spark, sf0001):
    """Each clip with c captions contributes c text queries to group c and one audio query."""
    groups = embeddings.retrieval_by_caption_count(spark, sf0001).collect()
    a2t = {r["n_captions"]: r["n_queries"] for r in groups if r["direction"] == "a2t"}
    t2a = {r["n_captions"]: r["n_queries"] for r in groups if r["direction"] == "t2a"}
    assert set(a2t) == set(t2a)
    for c, clips in a2t.items():
        assert t2a[c] == c * clips
