"""Jobs over result ledgers, training histories and the embedding cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe.functions.vectors import is_finite_vector
from sonicframe.operators import reports as rp
from sonicframe.session import scratch_path
from sonicframe.sources import store
from sonicframe.sources.tables import read_table

EMBEDDING_DIM = 32


def select_checkpoint_runs(spark: SparkSession, base_dir: str, pattern: str = "+ft") -> DataFrame:
    """Ledger rows whose checkpoint path contains ``pattern`` as literal text."""
    return rp.checkpoint_runs(read_table(spark, base_dir, "score_ledger"), pattern)


def config_run_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stable key per (representation, task, checkpoint) setting."""
    return rp.run_keys(read_table(spark, base_dir, "score_ledger"))


def summarize_ledger_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score per run over reruns, then mean and spread over runs."""
    return rp.summarize_scores(read_table(spark, base_dir, "score_ledger"))


def leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-by-metric leaderboard of linear-evaluation scores and retrieval recalls."""
    return rp.leaderboard(read_table(spark, base_dir, "score_ledger"),
                          read_table(spark, base_dir, "retrieval_ledger"))


def merge_history(spark: SparkSession, history: DataFrame, table_dir: str) -> DataFrame:
    """Upsert training-log rows into the history table; the latest log per key wins."""
    rows = rp.history_winners(history)
    return store.upsert(spark, rows, table_dir, ["run_id", "epoch", "split", "metric"], ["logged_at", "value"])


def clean_train_history(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merged training history after restarts, written as the next snapshot of ``table_dir``."""
    table_dir = table_dir or scratch_path(spark, "train-history")
    merged = merge_history(spark, read_table(spark, base_dir, "train_history"), table_dir)
    return merged.select("run_id", "epoch", "split", "metric", "value", "logged_at")


def best_epochs(spark: SparkSession, base_dir: str, patience: int = 10) -> DataFrame:
    """Best validation-SRCC epoch and early-stopping epoch of every training run."""
    merged = rp.history_winners(read_table(spark, base_dir, "train_history"))
    curve = merged.filter((F.col("split") == "valid") & (F.col("metric") == "srcc") & ~F.isnan("value"))
    return rp.early_stopping(curve.select("run_id", "epoch", "value"), patience)


def refresh_cache(spark: SparkSession, updates: DataFrame, cache_dir: str, reject_dir: str,
                  dim: int = EMBEDDING_DIM) -> DataFrame:
    """Upsert computed clip embeddings into the cache snapshot table by (clip_id, config_id).

    Updates with a null, wrong-length or non-finite embedding change nothing; they go to the
    snapshot table ``reject_dir`` with a reason, once each. A valid update replaces the cached row
    when its computed_at is later or the key is new; rerunning the same updates is a no-op.
    """
    cols = ["clip_id", "config_id", "embedding", "computed_at"]
    u = updates.select(*cols).dropDuplicates(["clip_id", "config_id", "computed_at"])
    e = F.col("embedding")
    reason = (F.when(e.isNull(), F.lit("null_embedding"))
              .when(F.size(e) != dim, F.lit("wrong_length"))
              .when(~is_finite_vector(e), F.lit("non_finite")))
    tagged = u.withColumn("reason", reason)
    rejected = tagged.filter(F.col("reason").isNotNull()).withColumn("rejected_at", F.current_timestamp())
    store.upsert(spark, rejected, reject_dir, ["clip_id", "config_id", "computed_at"], ["reason"])
    valid = tagged.filter(F.col("reason").isNull()).select(*cols)
    return store.upsert(spark, valid, cache_dir, ["clip_id", "config_id"], ["computed_at"])


def seed_cache(spark: SparkSession, rows: DataFrame, cache_dir: str) -> DataFrame:
    """Create the cache table's first snapshot from existing rows (one row per key)."""
    cols = ["clip_id", "config_id", "embedding", "computed_at"]
    return store.upsert(spark, rows.select(*cols), cache_dir, ["clip_id", "config_id"], ["computed_at"])


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) by naive definitions
# ---------------------------------------------------------------------------------------------

# Checkpoint runs: literal containment, 'folder/stem' names, flattened reports.
SELECT_CHECKPOINT_RUNS_SQL = """
SELECT run_id, representation, task, score,
  CASE WHEN len(string_split(weight_file, '/')) >= 2
       THEN string_split(weight_file, '/')[-2] || '/' ELSE '' END
    || regexp_replace(string_split(weight_file, '/')[-1], '\\.[^.]*$', '') AS weight,
  regexp_replace(report, '\\r\\n|\\r|\\n', ' ', 'g') AS report, logged_at
FROM score_ledger WHERE weight_file IS NOT NULL AND strpos(weight_file, '+ft') > 0
"""

# Run keys from SHA-256 of the settings text.
CONFIG_RUN_IDS_SQL = """
SELECT representation, task, coalesce(weight_file, '') AS weight_file,
  substr(sha256(representation || '|' || task || '|' || coalesce(weight_file, '')), 1, 8) AS hash8,
  representation || '_' || task || '_' || substr(sha256(representation || '|' || task || '|' || coalesce(weight_file, '')), 1, 8) AS run_key,
  count(*) AS runs
FROM score_ledger GROUP BY 1, 2, 3
"""

# Mean per run, then mean and population std of run means.
SUMMARIZE_LEDGER_SCORES_SQL = """
SELECT representation, task, count(*) AS runs, avg(m) AS mean, stddev_pop(m) AS std
FROM (SELECT representation, task, run_id, avg(score) AS m FROM score_ledger
      WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""

# Leaderboard rows: task percentages, their average, and retrieval recalls outside it.
LEADERBOARD_SQL = """
WITH t AS (SELECT representation AS model, task AS metric, round(avg(score) * 100.0, 2) AS value
           FROM score_ledger WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY 1, 2),
a AS (SELECT model, 'avg' AS metric, round(avg(value), 2) AS value FROM t GROUP BY model),
r AS (SELECT model, task, avg(a2t_r1) * 0.01 AS a2t_r1, avg(a2t_r5) * 0.01 AS a2t_r5, avg(a2t_r10) * 0.01 AS a2t_r10,
             avg(t2a_r1) * 0.01 AS t2a_r1, avg(t2a_r5) * 0.01 AS t2a_r5, avg(t2a_r10) * 0.01 AS t2a_r10
      FROM retrieval_ledger GROUP BY 1, 2),
u AS (UNPIVOT r ON a2t_r1, a2t_r5, a2t_r10, t2a_r1, t2a_r5, t2a_r10 INTO NAME m VALUE value)
SELECT * FROM t UNION ALL SELECT * FROM a
UNION ALL SELECT model, task || '_' || m AS metric, value FROM u WHERE value IS NOT NULL
"""

# Latest log per (run, epoch, split, metric); ties to the larger value, NaN largest.
CLEAN_TRAIN_HISTORY_SQL = """
SELECT run_id, epoch, split, metric, value, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch, split, metric
                               ORDER BY logged_at DESC, value DESC) AS rn FROM train_history)
WHERE rn = 1
"""

# Best and stopping epochs from strict improvements with a patience of 10.
BEST_EPOCHS_SQL = """
WITH h AS (""" + CLEAN_TRAIN_HISTORY_SQL + """),
c AS (SELECT run_id, epoch, value FROM h WHERE split = 'valid' AND metric = 'srcc' AND NOT isnan(value)),
i AS (SELECT run_id, epoch, value,
        value > coalesce(max(value) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1e308)
        OR max(value) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL AS imp
      FROM c),
l AS (SELECT *, max(CASE WHEN imp THEN epoch END) OVER (PARTITION BY run_id ORDER BY epoch
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_imp FROM i),
s AS (SELECT run_id, coalesce(min(CASE WHEN epoch - last_imp >= 10 THEN epoch END), max(epoch)) AS stop_epoch,
             count(DISTINCT epoch) AS n_epochs FROM l GROUP BY run_id)
SELECT s.run_id, arg_max(l.epoch, l.epoch)::INTEGER AS best_epoch, arg_max(l.value, l.epoch) AS best_srcc,
       s.stop_epoch::INTEGER AS stop_epoch, s.n_epochs
FROM s JOIN l ON l.run_id = s.run_id AND l.imp AND l.epoch <= s.stop_epoch
GROUP BY s.run_id, s.stop_epoch, s.n_epochs
"""
