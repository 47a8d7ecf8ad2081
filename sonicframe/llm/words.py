"""Vectorised word splitting and hashing of whole text columns, for use inside Arrow tasks.

All words of an Arrow string column are found and hashed with a handful of NumPy passes over
the column's UTF-8 buffer. A word's hash is a polynomial in its bytes modulo 2^64, read off a
running sum, so its cost does not depend on the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20  # text handled at a time by one task; bounds the memory of the arrays below
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_POWERS: dict[str, np.ndarray] = {}

_UPPER = np.arange(ord("A"), ord("Z") + 1)
_BYTES = np.arange(256)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))
_BYTE_VALUES[_UPPER] = _BYTE_VALUES[_UPPER + 32]  # A-Z count as a-z

#: Letters, digits and every non-ASCII character; all other ASCII characters separate words.
ALPHANUMERIC = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 65) & (_BYTES <= 90))
#: Everything but ASCII white space.
NON_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, kept for the life of the worker."""
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the byte offset at which each row starts (and the
    last one ends). Null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch | pa.Table, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text each; a longer row
    forms a run of its own."""
    if not batch.num_rows:
        return
    _, bounds = text_buffer(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words start and end; a word never crosses a row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return starts, ends


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Case-insensitive 64-bit hashes of byte spans in ascending, non-overlapping order."""
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        stop = max(done + 1, int(np.searchsorted(ends, low + SLICE_BYTES, "right")))
        high = ends[stop - 1]
        up, down = _powers(max(int(high - low) + 1, 1 << 16))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * up[:high - low], out=sums[1:])
        a, b = starts[done:stop] - low, ends[done:stop] - low
        out[done:stop] = mix((sums[b] - sums[a]) * down[a])
        done = stop
    return out


def hashed_words(column: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column in order, and the index at which each row's words
    start (one more entry ends the last row)."""
    data, bounds = text_buffer(column)
    starts, ends = word_spans(data, bounds, letters)
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a row, in order, with the row index of each.
    A row with fewer words, but not none, gives one shingle of all its words."""
    counts = np.diff(rows)
    per_row = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(counts)), per_row)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(per_row) - per_row, per_row) + rows[:-1][owner]
    left = rows[1:][owner] - at
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        has = left > k
        word = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else out
        out = np.where(has, mix(out * np.uint64(_MULTIPLIER) + word + np.uint64(k + 1)), out)
    return out, owner
