"""Waveform operators: channel reduction, length fitting, chunking, checks, resampling and the
short-time Fourier front end (log-mel and log linear spectra).

Sample-level reshaping (mono, pad, crop, chunk) stays in Column expressions. The FFT front end
and resampling run in ``mapInArrow`` with NumPy: a whole Arrow batch of clips is framed,
windowed and transformed at once, and the nested output lists are assembled from flat buffers
with offsets, never row by row in Python objects.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonicframe.functions.columns import EPS32

# Front-end parameters of the rating model: 16 kHz, FFT and window 1024, hop 160,
# 64 mel bands between 60 and 7800 Hz.
SAMPLE_RATE = 16000
N_FFT = 1024
HOP = 160
N_MELS = 64
F_MIN = 60.0
F_MAX = 7800.0

# Rows per Arrow batch for wide signal rows (a 10 s clip is 640 KB of floats).
SIGNAL_BATCH_ROWS = 64


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _empty_floats() -> Column:
    return F.array().cast("array<float>")


def mono(samples="samples", channels="channels", mode: str = "mean") -> Column:
    """Interleaved samples reduced to one channel; a trailing partial frame is dropped."""
    s, c = _c(samples), _c(channels)
    frames = (F.size(s) / c).cast("int")
    idx = F.sequence(F.lit(0), frames - 1)
    if mode == "mean":
        red = F.transform(idx, lambda t: (F.aggregate(F.slice(s, t * c + 1, c), F.lit(0.0),
                                                      lambda a, x: a + x.cast("double")) / c).cast("float"))
    elif mode == "first":
        red = F.transform(idx, lambda t: F.element_at(s, t * c + 1))
    else:
        raise ValueError(f"unknown mode: {mode}")
    return (F.when(s.isNull(), F.lit(None).cast("array<float>"))
            .when(c == 1, s)
            .when(frames <= 0, _empty_floats())
            .otherwise(red))


def fit_length(samples="samples", n: int = 1600, pad: str = "right", crop: str = "head") -> Column:
    """Zero-pad ('right' or 'both') or crop ('head' or 'center') to exactly ``n`` samples."""
    if pad not in ("right", "both") or crop not in ("head", "center"):
        raise ValueError("pad must be 'right' or 'both', crop 'head' or 'center'")
    s = _c(samples)
    gap = F.lit(n) - F.size(s)
    zero = F.lit(0.0).cast("float")
    if pad == "right":
        padded = F.concat(s, F.array_repeat(zero, gap))
    else:
        left = F.floor(gap / 2).cast("int")
        padded = F.concat(F.array_repeat(zero, left), s, F.array_repeat(zero, gap - left))
    start = F.lit(0) if crop == "head" else F.floor(-gap / 2).cast("int")
    cropped = F.slice(s, start + 1, n)
    return F.when(s.isNull(), F.lit(None).cast("array<float>")).when(gap > 0, padded) \
        .when(gap < 0, cropped).otherwise(s)


def chunk_rows(df: DataFrame, size: int = 480, tail: str = "pad", samples: str = "samples",
               key: str = "clip_id") -> DataFrame:
    """One row per chunk [i size, (i + 1) size) of each clip, with the last partial chunk
    zero-padded ('pad'), kept short ('keep') or dropped ('drop')."""
    if tail not in ("pad", "keep", "drop"):
        raise ValueError(f"unknown tail mode: {tail}")
    s = F.col(samples)
    length = F.size(s)
    n_chunks = (F.floor(length / size) if tail == "drop" else F.ceil(length / size)).cast("int")
    d = df.filter(s.isNotNull()).withColumn("_nc", n_chunks).filter(F.col("_nc") > 0)
    d = d.select(key, samples, F.explode(F.sequence(F.lit(0), F.col("_nc") - 1)).alias("chunk_index"))
    piece = F.slice(s, F.col("chunk_index") * size + 1, size)
    if tail == "pad":
        piece = F.concat(piece, F.array_repeat(F.lit(0.0).cast("float"), F.lit(size) - F.size(piece)))
    return d.select(key, F.col("chunk_index").cast("int"), piece.alias("samples"))


def audio_violations(rate: int = SAMPLE_RATE, channels: int = 1) -> Column:
    """Sorted codes of the format problems of a waveform row."""
    s = F.col("samples")
    checks = [
        F.when(F.col("sample_rate") != rate, F.lit("rate")),
        F.when(F.col("channels") != channels, F.lit("channels")),
        F.when(F.col("decode_error").isNotNull(), F.lit("decode")),
        F.when(s.isNull() | (F.size(s) == 0), F.lit("empty")),
        F.when(s.isNotNull() & (F.size(s) > 0) & F.forall(s, lambda x: x == 0), F.lit("silent")),
        F.when(s.isNotNull() & (F.col("channels") > 0) & (F.size(s) % F.col("channels") != 0), F.lit("length")),
    ]
    return F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))


# ---------------------------------------------------------------------------------------------
# Short-time Fourier front end
# ---------------------------------------------------------------------------------------------

def _hz_to_mel(f):
    """Slaney mel scale: linear below 1 kHz, logarithmic above."""
    f = np.asarray(f, dtype=np.float64)
    f_sp = 200.0 / 3
    min_log_hz = 1000.0
    min_log_mel = min_log_hz / f_sp
    logstep = math.log(6.4) / 27.0
    return np.where(f >= min_log_hz, min_log_mel + np.log(np.maximum(f, 1e-10) / min_log_hz) / logstep, f / f_sp)


def _mel_to_hz(m):
    m = np.asarray(m, dtype=np.float64)
    f_sp = 200.0 / 3
    min_log_hz = 1000.0
    min_log_mel = min_log_hz / f_sp
    logstep = math.log(6.4) / 27.0
    return np.where(m >= min_log_mel, min_log_hz * np.exp(logstep * (m - min_log_mel)), f_sp * m)


def mel_filter_bank(sr: int = SAMPLE_RATE, n_fft: int = N_FFT, n_mels: int = N_MELS,
                    fmin: float = F_MIN, fmax: float = F_MAX) -> np.ndarray:
    """Slaney-scale, area-normalised triangular filters, shape (n_mels, n_fft // 2 + 1)."""
    fft_freqs = np.linspace(0.0, sr / 2.0, n_fft // 2 + 1)
    mel_pts = np.linspace(_hz_to_mel(fmin), _hz_to_mel(fmax), n_mels + 2)
    hz = _mel_to_hz(mel_pts)
    lower = (fft_freqs[None, :] - hz[:-2, None]) / (hz[1:-1] - hz[:-2])[:, None]
    upper = (hz[2:, None] - fft_freqs[None, :]) / (hz[2:] - hz[1:-1])[:, None]
    weights = np.maximum(0.0, np.minimum(lower, upper))
    return weights * (2.0 / (hz[2:] - hz[:-2]))[:, None]


def periodic_hann(n: int) -> np.ndarray:
    return 0.5 - 0.5 * np.cos(2.0 * np.pi * np.arange(n) / n)


def stft_power(x: np.ndarray, n_fft: int = N_FFT, hop: int = HOP, power: float = 2.0) -> np.ndarray:
    """|STFT|^power of one clip, centred frames with reflect padding: (1 + L // hop, bins)."""
    pad = n_fft // 2
    padded = np.pad(np.asarray(x, dtype=np.float64), pad, mode="reflect")
    n_frames = 1 + len(x) // hop
    idx = np.arange(n_fft)[None, :] + hop * np.arange(n_frames)[:, None]
    spec = np.abs(np.fft.rfft(padded[idx] * periodic_hann(n_fft)[None, :], axis=1))
    return spec ** 2 if power == 2.0 else spec ** power


def pooled_log_mel(x: np.ndarray, filters: np.ndarray, n_fft: int = N_FFT, hop: int = HOP, at_once: int = 2048) -> tuple[int, np.ndarray, np.ndarray, float]:
    """The log-mel frames of one mono clip, reduced as they are computed: number of frames, mean and
    maximum of each band, and the sum of squared cells. Only ``at_once`` frames are held at a time."""
    padded = np.pad(np.asarray(x, dtype=np.float64), n_fft // 2, mode="reflect")
    windows = np.lib.stride_tricks.sliding_window_view(padded, n_fft)[::hop]
    total, top, squares = np.zeros(len(filters)), np.full(len(filters), -np.inf), 0.0
    for low in range(0, len(windows), at_once):
        power = np.abs(np.fft.rfft(windows[low:low + at_once] * periodic_hann(n_fft), axis=1)) ** 2
        frames = np.log(power @ filters.T + EPS32)
        total += frames.sum(0)
        top = np.maximum(top, frames.max(0))
        squares += float((frames * frames).sum())
    return len(windows), total / len(windows), top, squares


def _nested_float_lists(mats: list) -> pa.Array:
    """A list<list<float>> Arrow array from 2-D arrays (None gives a null row)."""
    outer_offsets = [0]
    inner_lengths = []
    values = []
    validity = []
    for m in mats:
        if m is None:
            outer_offsets.append(outer_offsets[-1])
            validity.append(False)
            continue
        validity.append(True)
        outer_offsets.append(outer_offsets[-1] + m.shape[0])
        inner_lengths.extend([m.shape[1]] * m.shape[0])
        values.append(m.astype(np.float32).ravel())
    flat = np.concatenate(values) if values else np.zeros(0, dtype=np.float32)
    inner_offsets = np.concatenate([[0], np.cumsum(np.asarray(inner_lengths, dtype=np.int64))]).astype(np.int32)
    inner = pa.ListArray.from_arrays(pa.array(inner_offsets, pa.int32()), pa.array(flat, pa.float32()))
    mask = pa.array([not v for v in validity], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(np.asarray(outer_offsets, dtype=np.int32), pa.int32()), inner,
                                    mask=mask)


def _spectra_batches(mel: bool, n_fft: int, hop: int, min_len: int, rate: int, fb, power: float):
    def run(batches):
        for b in batches:
            ids = b.column("clip_id").to_pylist()
            sr = b.column("sample_rate").to_pylist()
            ch = b.column("channels").to_pylist()
            sm = b.column("samples")
            mats, n_frames = [], []
            for i in range(b.num_rows):
                x = sm[i].values.to_numpy(zero_copy_only=False) if sm[i].is_valid else None
                if x is None or sr[i] != rate or ch[i] != 1 or len(x) < min_len:
                    mats.append(None)
                    n_frames.append(None)
                    continue
                p = stft_power(x, n_fft, hop, power)
                feat = np.log((p @ fb.T if mel else p) + EPS32)
                mats.append(feat)
                n_frames.append(feat.shape[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(n_frames, pa.int32()), _nested_float_lists(mats)],
                names=["clip_id", "n_frames", "frames"])
    return run


def spectra(df: DataFrame, kind: str = "mel", rate: int = SAMPLE_RATE, n_fft: int = N_FFT,
            hop: int = HOP, n_mels: int = N_MELS, fmin: float = F_MIN, fmax: float = F_MAX) -> DataFrame:
    """Log-mel (power 2) or log linear magnitude (power 1) frames of mono clips at ``rate``.

    Input columns clip_id, sample_rate, channels, samples. Clips that are not mono at ``rate``
    or are too short to reflect-pad (at most n_fft / 2 samples) get null frames. The filter
    bank is built once on the driver and captured by the task closure.
    """
    mel = kind == "mel"
    if kind not in ("mel", "linear"):
        raise ValueError(f"unknown kind: {kind}")
    fb = mel_filter_bank(rate, n_fft, n_mels, fmin, fmax) if mel else None
    fn = _spectra_batches(mel, n_fft, hop, n_fft // 2 + 1, rate, fb, 2.0 if mel else 1.0)
    return df.select("clip_id", "sample_rate", "channels", "samples").mapInArrow(
        fn, "clip_id long, n_frames int, frames array<array<float>>")


# ---------------------------------------------------------------------------------------------
# Resampling
# ---------------------------------------------------------------------------------------------

RESAMPLE_SLICE = 1 << 16  # output samples computed at a time; bounds the memory of long clips


def resample_kernel(src: int, dst: int, zeros: int = 16, rolloff: float = 0.99):
    """Polyphase windowed-sinc taps for a rational rate change src -> dst.

    Returns (up, down, taps, width): output sample n sits at input time n * down / up; its phase
    is (n * down) mod up and taps[phase] weights inputs floor(n * down / up) - width + 1 ...
    floor(n * down / up) + width. The low-pass cutoff is rolloff * min(src, dst) / 2 and the
    window is a Hann window over ``zeros`` zero crossings of the sinc.
    """
    r = Fraction(dst, src)
    up, down = r.numerator, r.denominator
    cutoff = rolloff * min(1.0, up / down)
    width = int(math.ceil(zeros / cutoff))
    offsets = np.arange(-width + 1, width + 1)[None, :]
    phases = (np.arange(up) * down % up)[:, None] / up
    t = offsets - phases
    window = np.where(np.abs(t) < width, 0.5 + 0.5 * np.cos(np.pi * t / width), 0.0)
    taps = cutoff * np.sinc(cutoff * t) * window
    return up, down, taps, width


def resample_signal(x: np.ndarray, src: int, dst: int, zeros: int = 16) -> np.ndarray:
    """Band-limited resampling of one clip; output length ceil(L * dst / src)."""
    if src == dst or len(x) == 0:
        return np.asarray(x, dtype=np.float64)
    up, down, taps, width = resample_kernel(src, dst, zeros)
    n_out = -(-len(x) * up // down)
    padded = np.concatenate([np.zeros(width), np.asarray(x, dtype=np.float64), np.zeros(width + 1)])
    out = np.empty(n_out)
    for low in range(0, n_out, RESAMPLE_SLICE):
        n = np.arange(low, min(low + RESAMPLE_SLICE, n_out))
        idx = (n * down // up)[:, None] + np.arange(-width + 1, width + 1)[None, :] + width
        out[n] = (padded[idx] * taps[n * down % up]).sum(axis=1)
    return out


def resample(df: DataFrame, rate: int = SAMPLE_RATE, key: str = "clip_id") -> DataFrame:
    """Mono clips (key, sample_rate, samples) brought to ``rate``; clips already at the rate
    pass through unchanged. Adds ``source_rate``."""
    key_type = df.schema[key].dataType.simpleString()

    def run(batches):
        for b in batches:
            srs = b.column("sample_rate").to_pylist()
            sm = b.column("samples")
            out = []
            for i in range(b.num_rows):
                if not sm[i].is_valid:
                    out.append(None)
                    continue
                x = sm[i].values.to_numpy(zero_copy_only=False)
                y = x if srs[i] == rate else resample_signal(x, srs[i], rate)
                out.append(np.asarray(y, dtype=np.float32))
            yield pa.RecordBatch.from_arrays(
                [b.column(key), pa.array([rate] * b.num_rows, pa.int32()), pa.array(srs, pa.int32()),
                 pa.array(out, pa.list_(pa.float32()))],
                names=[key, "sample_rate", "source_rate", "samples"])
    return df.select(key, "sample_rate", "samples").mapInArrow(
        run, f"{key} {key_type}, sample_rate int, source_rate int, samples array<float>")
