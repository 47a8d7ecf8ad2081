"""Periodic runs: passages that repeat the same words again and again.

The search keeps a dictionary of basic factors: for each power of two, a number for every stretch of
that many words, equal for equal stretches. The numbers of one length come from pairs of numbers of
half that length. A stretch that occurs again at most its own length later proposes the distance as
a period, and in a periodic run neighbouring stretches all propose the same one, so their places
form an arithmetic progression that spans the run.

A period belongs to the shortest power of two that is not below it. The next occurrence of such a
stretch lies one smallest period away, never less, so each run is proposed once, at its smallest
period and over its whole length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonicframe.llm.words import NON_SPACE, slices, text_buffer, word_spans

LEAST_WORDS = 6
LEAST_REPEATS = 4
_RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])


def word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word, equal for equal words."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    letters = data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def find_runs(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in texts given by the numbers of their words.
    ``rows`` has the index at which each text starts, and the end of the last one. A run has at
    least ``LEAST_WORDS`` words and ``LEAST_REPEATS`` periods, and no neighbouring word extends it.
    Runs are in order of start, then period."""
    found = [np.zeros((0, 3), np.int64)]
    end = np.repeat(rows[1:], np.diff(rows))
    length = np.repeat(np.diff(rows), np.diff(rows))
    at = np.flatnonzero(length >= LEAST_WORDS)
    key = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[at] * (words.max(initial=0) + 1) + words[at]
    size = 1
    while len(at):
        order = np.argsort(key, kind="stable")
        key, place = key[order], at[order]
        same = key[1:] == key[:-1]
        gap = np.diff(place)
        near = same & (gap <= size) & (2 * gap > size)
        found.append(_progressions(place[:-1][near], gap[near], size))

        # Only a stretch that occurs again can be part of a longer one that does.
        again = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        number = np.zeros(len(words) + size, np.int64)
        number[place[again]] = np.cumsum(np.concatenate([[True], ~same]))[again]
        at = np.sort(place[again])
        # The next size serves periods above this one, of which a text must hold enough.
        at = at[(at + 2 * size <= end[at]) & (length[at] >= LEAST_REPEATS * (size + 1)) & (number[at + size] > 0)]
        key = number[at] * (len(words) + 1) + number[at + size]
        size *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return tuple(runs.T)


def _progressions(place: np.ndarray, gap: np.ndarray, size: int) -> np.ndarray:
    """Join neighbouring places with the same gap, and keep those that span a run."""
    order = np.argsort(place)
    place, gap = place[order], gap[order]
    new = np.concatenate([[True], (np.diff(place) != 1) | (np.diff(gap) != 0)]) if len(place) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place)) - 1
    length = place[last] - place[first] + gap[first] + size if len(first) else first
    runs = np.stack([place[first], length, gap[first]], 1)
    return runs[length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * gap[first])]


def _kept_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    words = np.flatnonzero(kept)
    row = np.searchsorted(rows, words, "right")
    spaced = np.append(row[1:] == row[:-1], np.zeros(min(len(words), 1), bool))  # another word of the text follows
    letters = data.copy()
    letters[ends[words[spaced]]] = 32
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[words]] += 1
    edges[ends[words] + spaced] -= 1
    lengths = np.zeros(len(starts) + 1, np.int64)
    lengths[words + 1] = ends[words] + spaced - starts[words]
    offsets = np.cumsum(lengths)[rows]
    letters = letters[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
    return pa.Array.from_buffers(pa.large_string(), len(rows) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).cast(pa.string())


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, bounds = text_buffer(part.column("text"))
            starts, ends = word_spans(data, bounds, NON_SPACE)
            rows = np.searchsorted(starts, bounds)
            start, length, period = find_runs(word_numbers(data, starts, ends), rows)
            cover = np.zeros(len(starts) + 1, np.int64)
            np.add.at(cover, start + period, 1)
            np.add.at(cover, start + length, -1)
            places = start - rows[np.searchsorted(rows, start, "right") - 1]
            runs = pa.StructArray.from_arrays([pa.array(c) for c in (places, length, period)], ["start", "length", "period"])
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, rows), pa.int32()), runs)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), runs, _kept_text(data, starts, ends, rows, np.cumsum(cover[:-1]) == 0)], ["doc_id", "runs", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Find the periodic runs in every whole text of ``documents`` (doc_id, text).

    Words are separated by ASCII white space. A run is a stretch of words in which words ``period``
    apart are equal, for the smallest such period; it has at least ``LEAST_WORDS`` words and
    ``LEAST_REPEATS`` periods, and cannot be extended. Returns ``doc_id``, ``runs`` (start counted in
    words from 0, length, period; by start, then period) and ``collapsed``, the text without the
    words that any run has after its first period, joined by single spaces.

    A null or empty text has no runs and collapses to the empty text. Each row is handled by
    itself, so repeated rows and ids give repeated results; other columns are ignored, and an empty
    table gives no rows.
    """
    schema = T.StructType([documents.schema["doc_id"], T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())])
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_scan, schema)


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the longest one (at equal length the first, then
    that with the smallest period) and digests of all runs and of the collapsed text."""
    found = periodic_runs(documents).withColumn(
        "longest", F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter")))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"))
