"""Batch inference with user-supplied encoders, caption tokenisation and layer stacking.

An encoder is a picklable factory returning a function from a list of NumPy inputs to a list
of NumPy outputs. It is built once per Arrow batch stream (once per task), so model loading
is paid per task, not per row. The default encoders here need no weights and serve as
reproducible stand-ins.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonicframe.operators.ranking import ordered_position

EncoderFactory = Callable[[], Callable[[list], list]]


class ProjectedLogMel:
    """Frame encoder without weights: 64-band log-mel frames times a fixed random projection."""

    def __init__(self, dim: int = 32, seed: int = 0):
        self.dim = dim
        self.seed = seed

    def __call__(self):
        from sonicframe.operators.signal import N_MELS, mel_filter_bank, stft_power
        fb = mel_filter_bank()
        proj = np.random.default_rng(self.seed).standard_normal((N_MELS, self.dim)) / np.sqrt(N_MELS)

        def encode(signals):
            out = []
            for x in signals:
                if x is None or len(x) <= 512:
                    out.append(None)
                    continue
                mel = np.log(stft_power(x) @ fb.T + 2.0 ** -23)
                out.append(mel @ proj)
            return out
        return encode


class HashedWords:
    """Text encoder without weights: signed hashed bag of lower-cased words, L2-normalised."""

    def __init__(self, dim: int = 32):
        self.dim = dim

    def __call__(self):
        import re
        import zlib

        def encode(texts):
            out = []
            for t in texts:
                v = np.zeros(self.dim)
                for w in re.findall(r"\w+", (t or "").lower()):
                    h = zlib.crc32(w.encode("utf-8"))
                    v[h % self.dim] += 1.0 if (h >> 16) & 1 else -1.0
                n = np.linalg.norm(v)
                out.append(v / n if n > 0 else v)
            return out
        return encode


def _pool(frames: np.ndarray, pooling: str) -> np.ndarray:
    if pooling == "mean":
        return frames.mean(axis=0)
    if pooling == "max":
        return frames.max(axis=0)
    if pooling == "mean+max":
        return frames.mean(axis=0) + frames.max(axis=0)
    if pooling == "first_last":
        return (frames[0] + frames[-1]) / 2.0
    if pooling == "first":
        return frames[0]
    raise ValueError(f"unknown pooling: {pooling}")


def embed_audio(clips: DataFrame, encoder: EncoderFactory, pooling: str | None = "mean") -> DataFrame:
    """Clip embeddings (pooling given) or frame embeddings (pooling None) of mono clips.

    Input (clip_id, samples). Output (clip_id, n_frames, embedding array<double>) or
    (clip_id, n_frames, frames array<array<float>>). Clips the encoder rejects get nulls.
    """
    def run(batches):
        from sonicframe.operators.signal import _nested_float_lists
        enc = encoder()
        for b in batches:
            sm = b.column("samples")
            xs = [sm[i].values.to_numpy(zero_copy_only=False) if sm[i].is_valid else None for i in range(b.num_rows)]
            outs = enc(xs)
            n_frames = pa.array([None if o is None else int(o.shape[0]) for o in outs], pa.int32())
            if pooling is None:
                col = _nested_float_lists([None if o is None else np.asarray(o, np.float32) for o in outs])
            else:
                col = pa.array([None if o is None else _pool(np.asarray(o), pooling).tolist() for o in outs],
                               pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b.column("clip_id"), n_frames, col],
                                             names=["clip_id", "n_frames", "embedding" if pooling else "frames"])
    schema = ("clip_id long, n_frames int, " +
              ("frames array<array<float>>" if pooling is None else "embedding array<double>"))
    return clips.select("clip_id", "samples").mapInArrow(run, schema)


def embed_texts(rows: DataFrame, encoder: EncoderFactory, text: str = "caption") -> DataFrame:
    """One embedding per distinct text, joined back to every row holding it.

    Repeated captions are encoded once: the distinct texts are encoded in Arrow batches and the
    result is an equi-join on the text.
    """
    def run(batches):
        enc = encoder()
        for b in batches:
            texts = b.column("_text").to_pylist()
            vecs = enc(texts)
            yield pa.RecordBatch.from_arrays(
                [b.column("_text"), pa.array([np.asarray(v, dtype=np.float64).tolist() for v in vecs],
                                             pa.list_(pa.float64()))], names=["_text", "embedding"])
    distinct = rows.select(F.col(text).alias("_text")).filter(F.col("_text").isNotNull()).distinct()
    encoded = distinct.mapInArrow(run, "_text string, embedding array<double>")
    return rows.join(encoded, rows[text] == encoded["_text"], "left").drop("_text")


# ---------------------------------------------------------------------------------------------
# Tokenisation
# ---------------------------------------------------------------------------------------------

# Ids reserved by the word-level vocabulary.
PAD_ID, CLS_ID, SEP_ID, UNK_ID = 0, 1, 2, 3
FIRST_WORD_ID = 4


def word_vocabulary(texts: DataFrame, text: str = "caption", min_count: int = 1) -> DataFrame:
    """(token, token_id) over lower-cased words, ids from 4 in descending frequency, then
    code-point order; the numbering is a distributed ranking, not a driver-side loop."""
    words = texts.select(F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(\w+|[^\w\s])"), 1))
                         .alias("token"))
    counts = words.groupBy("token").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)
    ranked = ordered_position(counts.withColumn("_neg", -F.col("n")), [], ["_neg", "token"], "_neg", "_r")
    return ranked.select("token", (F.col("_r") + FIRST_WORD_ID - 1).cast("int").alias("token_id"))


def tokenize(rows: DataFrame, vocab: DataFrame, key: str, text: str = "caption", batch_size: int = 32,
             max_length: int | None = None) -> DataFrame:
    """Token ids and attention masks, [CLS] words [SEP], padded to the longest row of each batch.

    Batches are consecutive rows in ``key`` order. With ``max_length`` the sequence (specials
    included) is truncated first, keeping the final [SEP].
    """
    toks = rows.select(key, F.posexplode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(\w+|[^\w\s])"), 1))
                       .alias("pos", "token"))
    ids = toks.join(vocab, "token", "left").select(key, "pos", F.coalesce("token_id", F.lit(UNK_ID)).alias("tid"))
    seqs = ids.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "tid"))).alias("_s"))
    body = F.transform("_s", lambda s: s["tid"])
    if max_length is not None:
        body = F.slice(body, 1, max(max_length - 2, 0))
    seq = rows.select(key).join(seqs.select(key, body.alias("_b")), key, "left").select(
        key, F.concat(F.array(F.lit(CLS_ID)), F.coalesce("_b", F.array().cast("array<int>")),
                      F.array(F.lit(SEP_ID))).alias("_ids"))
    seq = ordered_position(seq, [], [key], key, "_p").withColumn(
        "batch_id", ((F.col("_p") - 1) / batch_size).cast("int"))
    seq = seq.withColumn("_len", F.max(F.size("_ids")).over(Window.partitionBy("batch_id")))
    pad = F.col("_len") - F.size("_ids")
    return seq.select(key, "batch_id",
                      F.concat("_ids", F.array_repeat(F.lit(PAD_ID), pad)).alias("input_ids"),
                      F.concat(F.array_repeat(F.lit(1), F.size("_ids")), F.array_repeat(F.lit(0), pad))
                      .alias("attention_mask"))


# ---------------------------------------------------------------------------------------------
# Layer stacking
# ---------------------------------------------------------------------------------------------

def align_rate(frames: str, factor: int):
    """Average each run of ``factor`` adjacent frames (a trailing partial run is averaged too)."""
    f = F.col(frames)
    n_out = F.ceil(F.size(f) / factor).cast("int")
    return F.when(F.size(f) == 0, F.array().cast("array<array<double>>")).otherwise(F.transform(F.sequence(F.lit(0), n_out - 1), lambda t: F.transform(
        F.sequence(F.lit(0), F.size(F.element_at(f, 1)) - 1),
        lambda j: F.aggregate(F.slice(f, t * factor + 1, factor), F.lit(0.0),
                              lambda acc, fr: acc + F.get(fr, j).cast("double"))
        / F.size(F.slice(f, t * factor + 1, factor)))))


def stack_layers(df: DataFrame, layers: list[str], width: int) -> DataFrame:
    """Concatenate per frame the given layer columns, each zero-padded to ``width`` values.

    Layers must already share a frame rate (see :func:`align_rate`); frames beyond the shortest
    layer are dropped.
    """
    n = F.least(*[F.size(c) for c in layers]) if len(layers) > 1 else F.size(layers[0])

    def padded(c, t):
        fr = F.transform(F.element_at(F.col(c), t + 1), lambda x: x.cast("double"))
        return F.concat(fr, F.array_repeat(F.lit(0.0), F.lit(width) - F.size(fr)))
    stacked = F.transform(F.sequence(F.lit(0), n - 1), lambda t: F.concat(*[padded(c, t) for c in layers]))
    return df.withColumn("stacked", F.when(n > 0, stacked).otherwise(F.array().cast("array<array<double>>")))


def split_layers(col: str, n_layers: int, width: int, layer: int):
    """Layer ``layer`` (0-based) of stacked frames of ``n_layers`` x ``width`` values each."""
    return F.transform(F.col(col), lambda fr: F.slice(fr, layer * width + 1, width))
