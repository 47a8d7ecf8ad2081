"""Reproducible splits, samples and batch assignments driven by keyed uniform draws.

Every random choice is a keyed draw u('seed:purpose:key') (see ``keyed_uniform``), so results
depend only on the seed and the input rows, never on partitioning or row order. Quotas use
integer arithmetic (floor(N * num / den)) to avoid floating-point off-by-one cuts.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonicframe.functions.columns import draw_key, keyed_uniform
from sonicframe.operators.ranking import ordered_position
from sonicframe.operators.util import join_keys, one_row


def _quota(n_col, fraction) -> F.Column:
    fr = Fraction(str(fraction))
    return F.floor((F.col(n_col) * F.lit(fr.numerator)) / F.lit(fr.denominator)).cast("long")


def holdout_split(train: DataFrame, seed=42, fraction=0.1, key: str = "clip_id",
                  by: list[str] | None = None) -> DataFrame:
    """Move exactly floor(fraction * N) rows of each group to 'valid', the first by keyed draw."""
    by = list(by or ["task"])
    d = train.withColumn("_u", keyed_uniform(draw_key(seed, "holdout", F.col(key))))
    d = ordered_position(d, by, ["_u", key], "_u", "_pos")
    n = d.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).withColumn("_q", _quota("_n", fraction))
    d = join_keys(d, n, by)
    return d.withColumn("split", F.when(F.col("_pos") <= F.col("_q"), F.lit("valid")).otherwise(F.lit("train"))) \
        .drop("_u", "_pos", "_n", "_q")


def group_split(rows: DataFrame, group: str, seed=42, fractions=(0.70, 0.15)) -> DataFrame:
    """Split whole groups: the first floor(f1 G) groups by keyed draw are train, the next
    floor(f2 G) valid, the rest test. No group spans two splits."""
    groups = rows.select(group).distinct().withColumn(
        "_u", keyed_uniform(draw_key(seed, "split", F.col(group))))
    groups = ordered_position(groups, [], ["_u", group], "_u", "_pos")
    g = groups.agg(F.count(F.lit(1)).alias("_g"))
    f1, f2 = Fraction(str(fractions[0])), Fraction(str(fractions[1]))
    cut1 = (F.col("_g") * f1.numerator / f1.denominator).cast("long")
    cut2 = cut1 + (F.col("_g") * f2.numerator / f2.denominator).cast("long")
    cuts = one_row(g.select(cut1.alias("_c1"), cut2.alias("_c2")))
    assigned = groups.select(
        group, F.when(F.col("_pos") <= cuts["_c1"], F.lit("train"))
        .when(F.col("_pos") <= cuts["_c2"], F.lit("valid")).otherwise(F.lit("test")).alias("split"))
    return rows.join(assigned, group, "inner")


def covering_split(rows: DataFrame, label: str = "label", seed=42, fraction=0.1, key: str = "clip_id",
                   by: list[str] | None = None) -> DataFrame:
    """A validation split holding every class: each label first reserves its clip with the
    smallest draw, then the remaining clips by draw fill the quota floor(fraction N)."""
    by = list(by or ["task"])
    d = rows.withColumn("_u", keyed_uniform(draw_key(seed, "cover", F.col(key))))
    reserved = (d.groupBy(*by, label).agg(F.min(F.struct("_u", key)).alias("_m"))
                .select(*by, F.col(f"_m.{key}").alias("_reserved_key")))
    n_res = reserved.groupBy(*by).agg(F.count(F.lit(1)).alias("_l"))
    d = join_keys(d, reserved.select(*by, F.col("_reserved_key").alias(key), F.lit(True).alias("_res")),
                  by + [key], "left")
    rest = d.filter(F.col("_res").isNull())
    rest = ordered_position(rest, by, ["_u", key], "_u", "_pos")
    n = d.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).withColumn("_q", _quota("_n", fraction))
    stats = join_keys(n, n_res, by, "left")
    rest = join_keys(rest, stats, by).withColumn(
        "split", F.when(F.col("_pos") <= F.col("_q") - F.coalesce(F.col("_l"), F.lit(0)), F.lit("valid"))
        .otherwise(F.lit("train")))
    chosen = d.filter(F.col("_res")).withColumn("split", F.lit("valid"))
    cols = [c for c in rows.columns if c != "split"] + ["split"]
    return chosen.select(*cols).unionByName(rest.select(*cols))


def sample_n(cands: DataFrame, n: int, seed=42, key: str = "clip_id") -> DataFrame:
    """Exactly min(n, rows) rows without replacement: the smallest keyed draws, rank 1.."""
    d = cands.withColumn("_u", keyed_uniform(draw_key(seed, "sample", F.col(key))))
    d = d.filter(F.col("_u") <= _draw_threshold(d, n, "_u"))
    d = ordered_position(d, [], ["_u", key], "_u", "rank")
    return d.filter(F.col("rank") <= n).drop("_u")


def _draw_threshold(d: DataFrame, n: int, col: str) -> float:
    """A value with at least ``n`` rows at or below it (an exact upper bound), to prune rows
    before ranking; it never drops a row that belongs to the first ``n``."""
    total = d.count()
    if total <= n or total == 0:
        return float("inf")
    q = min(1.0, (n / total) * 1.1 + 0.001)
    approx = d.approxQuantile(col, [q], 0.0005)[0]
    if d.filter(F.col(col) <= approx).count() >= n:
        return approx
    return float("inf")


def weighted_sample(cands: DataFrame, weight: str, n: int, seed=42, key: str = "clip_id") -> DataFrame:
    """n rows without replacement with probability following ``weight``: the largest keys
    u^(1/weight) (Efraimidis-Spirakis), ties by smaller key, rank 1 the largest."""
    d = cands.filter(F.col(weight) > 0).withColumn(
        "_k", F.pow(keyed_uniform(draw_key(seed, "weighted", F.col(key))), F.lit(1.0) / F.col(weight)))
    d = d.withColumn("_neg", -F.col("_k"))
    d = d.filter(F.col("_neg") <= _draw_threshold(d, n, "_neg"))
    d = ordered_position(d, [], ["_neg", key], "_neg", "rank")
    return d.filter(F.col("rank") <= n).drop("_k", "_neg")


def balanced_batches(members: DataFrame, class_col: str, size: int, n_batches: int, seed=42,
                     key: str = "clip_id") -> DataFrame:
    """Class-balanced draws: rounds visit every class once in a keyed shuffled order; a class's
    r-th visit takes clip (r mod n_c) of its shuffle number (r div n_c), so a clip repeats only
    after all of its class's clips were used since the last reshuffle."""
    spark = members.sparkSession
    total = size * n_batches
    classes = members.groupBy(class_col).agg(F.count(F.lit(1)).alias("_nc"))
    n_classes = classes.count()
    if n_classes == 0:
        return spark.createDataFrame([], f"position bigint, batch_id int, {class_col} int, {key} bigint")
    n_rounds = -(-total // n_classes)
    # Each round's shuffled class order is sorted inside one row of the (bounded) class list,
    # so the order needs no window over all visits.
    packed = one_row(classes.agg(F.collect_list(F.struct(F.col(class_col).alias("c"), "_nc")).alias("_cls")))
    order = F.array_sort(F.transform("_cls", lambda c: F.struct(
        keyed_uniform(F.concat(F.lit(f"{seed}:round:"), F.col("_r").cast("string"), F.lit(":"),
                               c["c"].cast("string"))).alias("_ru"), c["c"].alias("c"), c["_nc"].alias("_nc"))))
    visits = (spark.range(n_rounds).select(F.col("id").alias("_r"), packed["_cls"].alias("_cls"))
              .select("_r", F.posexplode(order).alias("_slot", "_v"))
              .select("_r", "_slot", F.col("_v.c").alias(class_col), F.col("_v._nc").alias("_nc")))
    visits = (visits.withColumn("position", F.col("_r") * n_classes + F.col("_slot"))
              .filter(F.col("position") < total)
              .withColumn("_shuffle", (F.col("_r") / F.col("_nc")).cast("long"))
              .withColumn("_idx", F.col("_r") % F.col("_nc") + 1))
    needed = visits.select(class_col, "_shuffle").distinct()
    ranked = members.join(needed, class_col).withColumn(
        "_mu", keyed_uniform(F.concat(F.lit(f"{seed}:shuffle:"), F.col("_shuffle").cast("string"), F.lit(":"),
                                      F.col(key).cast("string"))))
    ranked = ordered_position(ranked, [class_col, "_shuffle"], ["_mu", key], "_mu", "_idx")
    out = visits.join(ranked.select(class_col, "_shuffle", "_idx", key), [class_col, "_shuffle", "_idx"])
    return out.select(F.col("position").cast("bigint"), (F.col("position") / size).cast("int").alias("batch_id"),
                      class_col, key)


def epoch_batches(rows: DataFrame, size: int = 12, epochs: int = 3, tail: str = "drop", seed=42,
                  key: str = "pair_id") -> DataFrame:
    """Shuffled batches per epoch (epochs numbered from 0).

    drop: the last partial batch of each epoch is left out; keep: it is kept; wrap: the epoch
    orders are concatenated and cut into full batches, each belonging to the epoch where it
    starts, and only the final partial batch is left out. position = batch_id * size + slot,
    with batch_id counted from 0 within the epoch.
    """
    n = rows.count()
    d = rows.select(key, F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    d = d.withColumn("_u", keyed_uniform(F.concat(F.lit(f"{seed}:epoch"), F.col("epoch").cast("string"),
                                                  F.lit(":"), F.col(key).cast("string"))))
    d = ordered_position(d, ["epoch"], ["_u", key], "_u", "_p")
    d = d.withColumn("_p", F.col("_p") - 1)
    if tail in ("drop", "keep"):
        d = d.withColumn("batch_id", (F.col("_p") / size).cast("int")).withColumn("position", F.col("_p").cast("int"))
        if tail == "drop":
            d = d.filter(F.col("batch_id") < F.lit(n // size))
        return d.select("epoch", "batch_id", "position", key)
    if tail != "wrap":
        raise ValueError(f"unknown tail mode: {tail}")
    g = F.col("epoch").cast("long") * n + F.col("_p")
    d = d.withColumn("_gb", (g / size).cast("long")).withColumn("_slot", (g % size).cast("int"))
    d = d.filter(F.col("_gb") < F.lit((n * epochs) // size))
    start = F.col("_gb") * size
    d = d.withColumn("_be", (start / F.lit(max(n, 1))).cast("int"))
    first_batch = (F.col("_be").cast("long") * n + size - 1) / size
    d = d.withColumn("batch_id", (F.col("_gb") - F.floor(first_batch).cast("long")).cast("int"))
    return d.select(F.col("_be").alias("epoch"), "batch_id",
                    (F.col("batch_id") * size + F.col("_slot")).cast("int").alias("position"), key)


def class_coverage(rows: DataFrame, labels_col: str = "labs") -> DataFrame:
    """Per (task, split): how many of the task's training classes the split contains."""
    exploded = rows.select("task", "split", F.explode(labels_col).alias("lab"))
    train = exploded.filter(F.col("split") == "train").select("task", "lab").distinct()
    n_train = train.groupBy("task").agg(F.count(F.lit(1)).alias("n_classes_train"))
    present = (exploded.select("task", "split", "lab").distinct()
               .join(train.withColumn("_t", F.lit(1)), ["task", "lab"], "inner")
               .groupBy("task", "split").agg(F.count(F.lit(1)).alias("n_present")))
    splits = rows.select("task", "split").distinct()
    out = splits.join(n_train, "task", "left").join(present, ["task", "split"], "left")
    nt = F.coalesce(F.col("n_classes_train"), F.lit(0)).cast("bigint")
    npres = F.coalesce(F.col("n_present"), F.lit(0)).cast("bigint")
    return out.select("task", "split", nt.alias("n_classes_train"), npres.alias("n_present"),
                      (nt - npres).alias("n_missing"), ((nt - npres) == 0).alias("covered"))
