"""SentencePiece encoding and decoding with a batched Viterbi search in NumPy.

A text is cut before each space that follows another character; no piece crosses such a cut, so the
best pieces of a text are those of its parts. Equal parts are encoded once per batch, and parts of
equal length advance together: at each byte, the hashes of all substrings that end there are looked
up among the sorted hashes of the pieces, and the best score and its piece are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe.llm.words import mix, slices, text_buffer
from sonicframe.session import ship_package

_SPACE = "▁"  # stands for a space inside pieces
_BASE = 0x9E3779B97F4A7C15 | 1
_UNUSED_SCORE = -1e8  # pieces below are never preferred, so they say nothing about rare characters
_CELLS = 4_000_000  # substrings that are looked up at a time
_SHIFT = 43  # leaves the leading bits of a hash that rule most substrings out
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(n: int) -> np.ndarray:
    out = np.full(n + 1, _BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: piece hashes in ascending order with id and score, which leading bits they have, the ids of the 256 byte
    pieces, the score of a byte piece, the longest piece in bytes, and every id's bytes."""

    keys: np.ndarray
    maybe: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    bytes: np.ndarray
    byte_score: float
    longest: int
    text: pa.Array


def _prefixes(grid: np.ndarray) -> np.ndarray:
    """Hash of the first 0, 1, ... bytes of each row."""
    out = np.zeros((grid.shape[0], grid.shape[1] + 1), np.uint64)
    for k in range(grid.shape[1]):
        out[:, k + 1] = out[:, k] * np.uint64(_BASE) + _BYTE[grid[:, k]]
    return out


def load_pieces(spark: SparkSession, model_file: str) -> Pieces:
    """Read a SentencePiece model with byte pieces, from any path that Spark can read."""
    import sentencepiece

    ship_package(spark)
    model = spark.read.format("binaryFile").load(model_file).select("content").first()[0]
    sp = sentencepiece.SentencePieceProcessor(model_proto=bytes(model))
    size = sp.vocab_size()
    single = {int(sp.id_to_piece(i)[3:5], 16): i for i in range(size) if sp.is_byte(i)}
    if len(single) != 256:
        raise ValueError("the model has no byte pieces, so not every text could be restored")
    normal = [i for i in range(size) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
    raw = {i: sp.id_to_piece(i).replace(_SPACE, " ").encode() for i in normal}
    keys = np.array([_prefixes(np.frombuffer(raw[i], np.uint8)[None])[0, -1] for i in normal], np.uint64)
    order = np.argsort(keys)
    scores = np.array([sp.get_score(i) for i in normal])
    text = [raw.get(i, b"") for i in range(size)]
    for value, i in single.items():
        text[i] = bytes([value])
    maybe = np.zeros(1 << (64 - _SHIFT), bool)
    maybe[keys >> np.uint64(_SHIFT)] = True
    return Pieces(keys[order], maybe, np.array(normal, np.int32)[order], scores[order], np.array([single[b] for b in range(256)], np.int32),
                  float(scores[scores > _UNUSED_SCORE].min()) - 10, max(map(len, raw.values())), pa.array(text, pa.binary()))


def best_pieces(grid: np.ndarray, p: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The best pieces of equally long byte strings (one per row): a flat array of ids, row after
    row, and the number of each row's pieces. Of equal scores the shorter last piece wins."""
    rows, length = grid.shape
    hashes, powers = _prefixes(grid), _powers(min(length, p.longest))
    score = np.zeros((rows, length + 1))
    piece, size = np.zeros((rows, length + 1), np.int32), np.ones((rows, length + 1), np.int32)
    line = np.arange(rows)
    for end in range(1, length + 1):
        sizes = np.arange(1, min(end, p.longest) + 1)
        key = hashes[:, end, None] - hashes[:, end - sizes] * powers[sizes]
        row, column = np.nonzero(p.maybe[key >> np.uint64(_SHIFT)])  # most substrings are no piece
        probe = key[row, column]
        found = np.minimum(np.searchsorted(p.keys, probe), len(p.keys) - 1)
        hit = p.keys[found] == probe
        row, column, found = row[hit], column[hit], found[hit]
        at, total = np.zeros(key.shape, np.int32), np.full(key.shape, -np.inf)
        at[row, column] = found
        total[row, column] = score[row, end - 1 - column] + p.scores[found]
        best = total.argmax(1)
        value, single = total[line, best], score[:, end - 1] + p.byte_score
        known = value >= single
        score[:, end] = np.where(known, value, single)
        piece[:, end] = np.where(known, p.ids[at[line, best]], p.bytes[grid[:, end - 1]])
        size[:, end] = np.where(known, best + 1, 1)
    chosen, at = np.zeros((rows, length), bool), np.full(rows, length)
    while (live := at > 0).any():
        chosen[line[live], at[live] - 1] = True
        at = np.where(live, at - size[line, at], 0)
    return piece[:, 1:][chosen], chosen.sum(1)


def encode_batch(column: pa.Array, p: Pieces) -> pa.Array:
    """Piece ids of each text; null for a null text."""
    data, bounds = text_buffer(column)
    space = data == 32
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    cut[bounds] = True
    starts = np.flatnonzero(cut[:-1])
    lengths = np.diff(np.append(starts, len(data)))
    order = np.argsort(lengths, kind="stable")
    groups = np.flatnonzero(np.diff(lengths[order], prepend=-1))
    counts = np.zeros(len(starts), np.int64)
    first = np.zeros(len(starts), np.int64)  # where a part's pieces start in ``flat``
    flat, done = [np.zeros(0, np.int32)], 0
    for a, b in zip(groups, np.append(groups[1:], len(order))):
        members, length = order[a:b], int(lengths[order[a]])
        step = max(1, _CELLS // length)
        for low in range(0, len(members), step):
            part = members[low:low + step]
            grid = data[starts[part][:, None] + np.arange(length)]
            _, one, which = np.unique(np.ascontiguousarray(grid).view(f"V{length}").ravel() if length > 8 else _packed(grid), return_index=True, return_inverse=True)
            inner = max(1, _CELLS // (length * 32))
            for x in range(0, len(one), inner):
                ids, sizes = best_pieces(grid[one[x:x + inner]], p)
                mine = (which >= x) & (which < x + inner)
                counts[part[mine]] = sizes[which[mine] - x]
                first[part[mine]] = (done + np.cumsum(sizes) - sizes)[which[mine] - x]
                flat.append(ids)
                done += len(ids)
    pool = np.concatenate(flat)
    ends = np.concatenate([[0], np.cumsum(counts)])
    ids = pool[np.repeat(first - ends[:-1], counts) + np.arange(ends[-1])]
    offsets = ends[np.searchsorted(starts, bounds)].astype(np.int32)
    missing = column.is_null() if column.null_count else None
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=missing)


def _packed(grid: np.ndarray) -> np.ndarray:
    out = np.zeros(len(grid), np.uint64)
    for k in range(grid.shape[1]):
        out = (out << np.uint64(8)) | grid[:, k]
    return out


def encode(p: Pieces):
    """A column function: the piece ids of a whole text."""
    @F.arrow_udf("array<int>")
    def run(text: pa.Array) -> pa.Array:
        parts = [encode_batch(part.column(0), p) for part in slices(pa.record_batch([text], ["text"]), "text")]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
    return run


def decode_batch(ids: pa.Array, p: Pieces) -> pa.Array:
    """The texts that lists of piece ids stand for."""
    joined = p.text.take(ids.flatten()).cast(pa.large_binary())
    _, offsets, data = joined.buffers()
    ends = np.frombuffer(offsets, np.int64)[:len(joined) + 1] if len(joined) else np.zeros(1, np.int64)
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = pa.py_buffer(ends[np.concatenate([[0], np.cumsum(lengths)])])
    text = pa.Array.from_buffers(pa.large_string(), len(ids), [None, cuts, data or pa.py_buffer(b"")])
    return pc.if_else(ids.is_valid(), text, None).cast(pa.string())


def decode(p: Pieces):
    """A column function: the text that piece ids stand for."""
    @F.arrow_udf("string")
    def run(ids: pa.Array) -> pa.Array:
        return decode_batch(ids, p)
    return run


def round_trip(p: Pieces):
    """A column function: the piece ids of a text, and whether decoding them restores it."""
    @F.arrow_udf("struct<ids:array<int>,restored:boolean>")
    def run(text: pa.Array) -> pa.Array:
        ids, same = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.bool_())]
        for part in slices(pa.record_batch([text], ["text"]), "text"):
            ids.append(encode_batch(part.column(0), p))
            back = decode_batch(ids[-1], p)
            same.append(pc.coalesce(pc.equal(back, part.column(0).cast(pa.string())), pc.and_(back.is_null(), part.column(0).is_null())))
        return pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(same)], ["ids", "restored"])
    return run


def tokenized(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """Encode every whole text of ``documents`` (doc_id, text) and decode it again.

    Returns for each row doc_id, ids, n_pieces, and restored: whether decoding gave exactly the
    text back. A null text has null ids and no pieces, and decodes to null; an empty one has an
    empty list. Repeated rows each get a row and an empty table gives none. Spaces are kept as they
    are, and none is put before the text."""
    encoded = documents.select("doc_id", round_trip(pieces)("text").alias("found")).select("doc_id", "found.*")
    return encoded.select("doc_id", "ids", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_pieces"), "restored")
