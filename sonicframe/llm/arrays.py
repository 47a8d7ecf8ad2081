"""Compact arrays for counts: files that workers map into memory, and columns packed for a shuffle."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from sonicframe.session import file_system

_COPIES: dict[str, str] = {}
_LARGE = 255  # a count takes one byte; from this one on it is listed apart


@dataclass(frozen=True)
class Part:
    """``keys`` (none where places are known without), a byte for each of their counts, and the
    places and values of those counts that need more."""

    keys: np.ndarray
    small: np.ndarray
    large: tuple[tuple[np.ndarray, np.ndarray], ...]

    def counts(self, column: int, at: np.ndarray) -> np.ndarray:
        """One count of each of the keys at the places ``at``."""
        out = self.small[column][at].astype(np.int64)
        big = np.flatnonzero(out == _LARGE)
        places, values = self.large[column]
        out[big] = values[np.searchsorted(places, at[big].astype(np.uint64))]
        return out


def packed(keys: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
    """The arrays that make up a part: the lengths of the others, keys, large counts, small counts."""
    large = [np.flatnonzero(v >= _LARGE) for v in values.T]
    yield np.array([len(keys), *map(len, large)], np.uint64)
    yield keys
    for places, v in zip(large, values.T):
        yield places.astype(np.uint64)
        yield v[places].astype(np.uint64)
    yield np.minimum(values.T, _LARGE).astype(np.uint8)


def unpacked(data: np.ndarray, columns: int) -> Part:
    """Views of the arrays in the bytes of a part."""
    lengths = data[:8 * (columns + 1)].view(np.uint64).astype(int)
    ends = 8 * np.cumsum([columns + 1, lengths[0], *np.repeat(lengths[1:], 2)])
    words = [data[a:b].view(np.uint64) for a, b in zip(ends[:-1], ends[1:])]
    return Part(words[0], data[ends[-1]:].reshape(columns, -1), tuple(zip(words[1::2], words[2::2])))


def counts_only(values: np.ndarray) -> np.ndarray:
    """The bytes of a part without keys; ``values`` has one row for each place."""
    return np.concatenate([np.ascontiguousarray(a).reshape(-1).view(np.uint8) for a in packed(np.zeros(0, np.uint64), values)])


def width_of(largest: int) -> int:
    """Bytes that a number up to ``largest`` takes."""
    return max(1, (int(largest).bit_length() + 7) // 8)


def rows_of(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bytes of each number, one row each."""
    return np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width]


class Numbers:
    """Whole numbers of ``width`` bytes each, as ``stored`` gives them."""

    def __init__(self, data: np.ndarray, width: int) -> None:
        # Each number is read with the bytes after it, which are then cut off.
        self.words = np.ndarray((len(data) - 8) // width + 1 if len(data) >= 8 else 0, "<u8", data, strides=(width,))
        self.mask = np.uint64((1 << 8 * width) - 1)

    @staticmethod
    def stored(values: np.ndarray, width: int) -> np.ndarray:
        return np.concatenate([rows_of(values, width).reshape(-1), np.zeros(8 - width, np.uint8)])

    def at(self, places: np.ndarray) -> np.ndarray:
        return self.words[places] & self.mask

    def first_from(self, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each wanted number the first place in its ascending run from ``low`` to ``high`` with
        no smaller one."""
        low, high = low.copy(), high.copy()
        left = np.flatnonzero(low < high)
        while len(left):
            middle = (low[left] + high[left]) >> 1
            below = self.at(middle) < wanted[left]
            low[left[below]] = middle[below] + 1
            high[left[~below]] = middle[~below]
            left = left[low[left] < high[left]]
        return low


def _bits(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.uint64)


def order_of(*columns: np.ndarray) -> np.ndarray:
    """The places of rows in ascending order of columns of whole numbers, the first one first.

    The columns are joined to one number, as NumPy sorts by one far faster than by several. Those
    that do not fit together into 64 bits are ranked first."""
    key = columns[0].astype(np.uint64)
    for column in columns[1:]:
        column = column.astype(np.uint64)
        if _bits(key) + _bits(column) > 64:
            key = _ranks(key)
        if _bits(key) + _bits(column) > 64:
            column = _ranks(column)
        key = (key << np.uint64(_bits(column))) | column
    return np.argsort(key)


def coded(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, compressed byte by byte. The first one ascends."""
    columns = [np.diff(columns[0], prepend=columns[0].dtype.type(0)), *columns[1:]]
    widths = [width_of(c.max(initial=0)) for c in columns]
    planes = b"".join(rows_of(c, w).T.tobytes() for c, w in zip(columns, widths))
    return np.array([len(columns[0]), *widths], np.uint32).tobytes() + pa.compress(planes, "zstd", asbytes=True)


def decoded(column: pa.ChunkedArray, columns: int) -> list[np.ndarray]:
    """All rows of the coded columns in a binary column. Nulls have none."""
    out = [[np.zeros(0, np.uint64)] for _ in range(columns)]
    for data in column.drop_null().to_pylist():
        n, *widths = np.frombuffer(data, np.uint32, columns + 1).astype(int)
        planes = np.frombuffer(pa.decompress(data[4 * (columns + 1):], n * sum(widths), "zstd"), np.uint8).reshape(sum(widths), n)
        for k, (end, width) in enumerate(zip(np.cumsum(widths), widths)):
            values = np.zeros((n, 8), np.uint8)
            values[:, :width] = planes[end - width:end].T
            values = values.view("<u8")[:, 0]
            out[k].append(values if k else np.cumsum(values, dtype=np.uint64))
    return [np.concatenate(c) for c in out]


def part_of(keys: np.ndarray, parts: int, bits: int = 64) -> np.ndarray:
    """The part that the leading ones of a key's ``bits`` name. ``parts`` is a power of two."""
    own = parts.bit_length() - 1
    return (keys >> np.uint64(bits - own)).astype(np.int64) if own else np.zeros(len(keys), np.int64)


def write_arrays(path: str, *arrays: np.ndarray) -> None:
    """Write one file. One that is written again has the same content and takes its name in one step."""
    system, name = file_system(path)
    system.create_dir(os.path.dirname(name), recursive=True)
    draft = f"{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft, compression=None) as out:
        out.write(np.array([a.nbytes for a in arrays], np.uint64).tobytes())
        for a in arrays:
            out.write(a.tobytes())
            out.write(bytes(-a.nbytes % 8))
    system.move(draft, name)


def mapped(path: str, arrays: int) -> list[np.ndarray]:
    """The bytes of each array of a file, mapped into memory for as long as the result is in use, so that a
    worker never holds all files at once. A file in a remote store is first copied to the worker's own disk."""
    if path not in _COPIES:
        system, name = file_system(path)
        if not isinstance(system, fs.LocalFileSystem):
            local = os.path.join(tempfile.mkdtemp(prefix="arrays-"), "part.bin")
            with system.open_input_stream(name) as source, open(local, "wb") as out:
                shutil.copyfileobj(source, out)
            name = local
        _COPIES[path] = name
    data = np.memmap(_COPIES[path], np.uint8, "r").view(np.ndarray)
    lengths = data[:8 * arrays].view(np.uint64).astype(int)
    starts = 8 * arrays + np.concatenate([[0], np.cumsum((lengths + 7) // 8 * 8)])
    return [data[a:a + n] for a, n in zip(starts, lengths)]
