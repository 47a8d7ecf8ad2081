"""Toxic spans and document toxicity with a linear-chain conditional random field.

Each token is toxic or not. Documents carry one label each, so tokens are labelled first: in a
toxic document those whose word or word beginning is far commoner in toxic documents than in clean
ones, in a clean document none. The field scores a token's own evidence and whether its neighbour
is toxic too. Forward-backward marginals over whole texts give the spans, and their sum and
maximum give the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonicframe.llm.labelled import fit_logistic, fold, labelled_sample, sigmoid
from sonicframe.llm.shared import written
from sonicframe.llm.words import ALPHANUMERIC, mix, slices, span_hashes, text_buffer, word_spans

_BEGINNINGS = (4, 5, 6)  # bytes
_BLOCK = 512
_RESULT = "struct<score:double,spans:array<struct<start:int,length:int>>>"


@dataclass
class Tokens:
    """The tokens of a text column: byte spans, the index where each row's tokens start, and for
    every distinct word the hashes of its evidence (the word and its beginnings)."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    word: np.ndarray
    keys: np.ndarray


def tokens(column: pa.Array) -> Tokens:
    data, bounds = text_buffer(column)
    starts, ends = word_spans(data, bounds, ALPHANUMERIC)
    _, first, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    first_sorted = np.sort(first)
    back = np.searchsorted(first_sorted, first)
    s, e = starts[first_sorted], ends[first_sorted]
    keys = [mix(span_hashes(data, s, e))[back]]
    for k in _BEGINNINGS:  # a word no longer than the beginning has no such evidence
        keys.append(np.where(e - s > k, span_hashes(data, s, np.minimum(s + k, e)) + np.uint64(k), np.uint64(0))[back])
    return Tokens(starts, ends, np.searchsorted(starts, bounds), word, np.stack(keys, 1))


def row_keys(t: Tokens, row: int) -> np.ndarray:
    return np.unique(t.keys[np.unique(t.word[t.rows[row]:t.rows[row + 1]])])


def chain(evidence: np.ndarray, rows: np.ndarray, bond: float) -> np.ndarray:
    """Forward log-odds of the toxic state for every token of every row.

    Long rows are cut into blocks that advance together. A block starts early enough for its
    unknown first state to be forgotten to double precision: each step shrinks the difference
    between two starts at least by tanh(|bond| / 4)."""
    out = np.empty(len(evidence))
    if not len(evidence):
        return out
    shrink = math.tanh(abs(bond) / 4)
    early = math.ceil(-40 / math.log(shrink)) if shrink > 1e-17 else 1
    lengths = np.diff(rows)
    blocks = -(-lengths // _BLOCK)
    owner = np.repeat(np.arange(len(lengths)), blocks)
    begin = rows[:-1][owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * _BLOCK
    end = np.minimum(begin + _BLOCK, rows[1:][owner])
    at = np.maximum(begin - early, rows[:-1][owner])
    order = np.argsort(at - end, kind="stable")  # longest first, so that finished blocks are at the tail
    begin, end, at = begin[order], end[order], at[order].copy()
    odds = evidence[at]
    grow = math.expm1(bond)
    live = len(at)
    while True:
        write = at[:live] >= begin[:live]
        out[at[:live][write]] = odds[:live][write]
        at[:live] += 1
        live = int(np.count_nonzero(at[:live] < end[:live]))
        if not live:
            return out
        odds = evidence[at[:live]] + np.log1p(grow * sigmoid(odds[:live]))


@dataclass(frozen=True)
class Field:
    """``keys`` (sorted) and ``odds`` hold the evidence; the other numbers weigh it."""

    keys: np.ndarray
    odds: np.ndarray
    slope: float
    offset: float
    bond: float
    document: tuple[float, float, float]

    def evidence(self, t: Tokens) -> np.ndarray:
        """The strongest evidence for each token, 0 if there is none."""
        if not len(self.keys):
            return np.zeros(len(t.word))
        at = np.minimum(np.searchsorted(self.keys, t.keys), len(self.keys) - 1)
        return np.where(self.keys[at] == t.keys, self.odds[at], 0).max(1)[t.word]

    def marginals(self, t: Tokens) -> np.ndarray:
        """Probability of each token being toxic, given the whole text."""
        own = self.slope * self.evidence(t) + self.offset
        forward = chain(own, t.rows, self.bond)
        backward = chain(own[::-1], len(own) - t.rows[::-1], self.bond)[::-1]
        return sigmoid(forward + backward - own)

    def summary(self, marginals: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """For each row: 1, the logarithm of the expected toxic tokens, and the largest marginal."""
        sums = np.concatenate([[0.0], np.cumsum(marginals)])
        top = np.zeros(len(rows) - 1)
        some = np.diff(rows) > 0
        if some.any():
            top[some] = np.maximum.reduceat(marginals, rows[:-1][some])
        return np.stack([np.ones(len(top)), np.log1p(np.maximum(np.diff(sums[rows]), 0)), top], 1)


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each kind (``kind``: 2 for the second half, plus 1 if toxic) each word or
    beginning occurs."""
    for batch in batches:
        for part in slices(batch, "text"):
            t, kinds = tokens(part.column("text")), part.column("kind").to_numpy()
            for kind in np.unique(kinds):
                found = [row_keys(t, row) for row in np.flatnonzero(kinds == kind)]
                keys, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), kind)), pa.array(n)], ["key", "kind", "n"])


def _evidence(counts: np.ndarray, texts: np.ndarray, support: float, ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """Which words and beginnings are evidence, and their log-odds: those in at least the share
    ``support`` of toxic texts (and in five of them) and at least ``ratio`` times as often in toxic
    texts as in clean ones. ``counts`` has a row (clean, toxic) for each, ``texts`` the same for all."""
    good, bad = counts.T
    odds = np.log((bad + 0.5) / (texts[1] + 1)) - np.log((good + 0.5) / (texts[0] + 1))
    return (bad >= max(5, support * texts[1])) & (odds >= math.log(ratio)), odds


def fit_field(sample: DataFrame, support: float = 0.01, ratio: float = 8.0) -> Field:
    """Fit a field to ``sample`` (doc_id, text, label). The evidence is counted on one half of the
    texts and the field's weights are fitted on the other, so that words seen in one text only are
    not trusted. Without both toxic and clean texts every document scores the share of toxic ones.

    The texts stay on the executors. What reaches the driver is the evidence, which only words of at
    least the share ``support`` of the toxic texts can become, the counts of its combinations, and
    three numbers for each text."""
    sample = sample.select("text", "label", (F.xxhash64("doc_id").bitwiseAND(1) * 2 + (F.col("label") > 0).cast("bigint")).alias("kind"))
    texts = np.zeros(4)
    for kind, n in sample.groupBy("kind").count().collect():
        texts[kind] = n
    toxic = texts[1] + texts[3]
    prior = float(np.log((toxic + 0.5) / (texts.sum() - toxic + 0.5))) if texts.any() else -1.0
    if not 0 < toxic < texts.sum():
        return Field(np.zeros(0, np.uint64), np.zeros(0), 0.0, -10.0, 0.0, (prior, 0.0, 0.0))

    kinds = [F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(f"n{kind}") for kind in range(4)]
    counted = sample.mapInArrow(_count_keys, "key bigint, kind bigint, n bigint").groupBy("key").agg(*kinds)
    often = (F.col("n1") >= max(5, support * texts[1])) | (F.col("n1") + F.col("n3") >= max(5, support * toxic))
    common = counted.filter((F.col("key") != 0) & often).toPandas()
    keys = common["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, counts = keys[order], common[["n0", "n1", "n2", "n3"]].to_numpy()[order]
    strong, odds = _evidence(counts[:, :2], texts[:2], support, ratio)
    start = Field(keys[strong], odds[strong], 1.0, 0.0, 0.0, (prior, 0.0, 0.0))
    others = sample.filter("kind >= 2")

    # Given its neighbours' labels a token's label is a logistic regression, so the chain's weights
    # are fitted by pseudo-likelihood. Alike tokens enter as one weighted row.
    def combinations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                t = tokens(part.column("text"))
                evidence = start.evidence(t)
                owner = np.repeat(np.arange(part.num_rows), np.diff(t.rows))
                label = ((evidence > 0) & (part.column("label").to_numpy() > 0)[owner]).astype(float)
                near = np.zeros(len(label))
                together = owner[1:] == owner[:-1]
                near[1:] += label[:-1] * together
                near[:-1] += label[1:] * together
                rows, n = np.unique(np.stack([evidence, near, label], 1), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in (*rows.T, n)], ["evidence", "near", "toxic", "n"])

    told = others.mapInArrow(combinations, "evidence double, near double, toxic double, n bigint").groupBy("evidence", "near", "toxic").agg(F.sum("n").alias("n"))
    evidence, near, label, n = told.toPandas().sort_values(["evidence", "near", "toxic"]).to_numpy(float).T
    slope, offset, bond = map(float, fit_logistic(np.stack([evidence, np.ones(len(n)), near], 1), label, 1.0, weight=n))
    strong, odds = _evidence(counts[:, :2] + counts[:, 2:], texts[:2] + texts[2:], support, ratio)
    fitted = Field(start.keys, start.odds, slope, offset, bond, start.document)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                t = tokens(part.column("text"))
                columns = fitted.summary(fitted.marginals(t), t.rows).T
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), part.column("label")], ["one", "sum", "top", "label"])

    found = others.mapInArrow(summaries, "one double, sum double, top double, label double").toPandas().sort_values(["sum", "top", "label"]).to_numpy(float)
    document = tuple(map(float, fit_logistic(found[:, :3], found[:, 3], 1e-1)))
    return Field(keys[strong], odds[strong], slope, offset, bond, document)


def learn_toxicity(documents: DataFrame, labels: DataFrame, learn_from: Column, rows: int = 20_000) -> Field:
    """Learn from the whole texts of at most ``rows`` labelled documents."""
    sample = labelled_sample(documents, labels, "toxic", learn_from, rows)
    return fit_field(written(sample.withColumn("text", F.coalesce("text", F.lit(""))), "toxicity-sample"))


def toxicity(field: Field):
    """A column function: a text's score and its toxic spans, as character offsets and lengths."""
    @F.arrow_udf(_RESULT)
    def score(text: pa.Array) -> pa.Array:
        out = [pa.array([], _arrow_result())]
        for part in slices(pa.record_batch([text], ["text"]), "text"):
            column = part.column(0)
            t = tokens(column)
            marginals = field.marginals(t)
            scores = sigmoid(field.summary(marginals, t.rows) @ np.array(field.document))
            out.append(pa.StructArray.from_arrays([pa.array(scores), _spans(column, t, marginals)], fields=list(_arrow_result())))
        return pa.concat_arrays(out)
    return score


def _arrow_result() -> pa.StructType:
    span = pa.struct([("start", pa.int32()), ("length", pa.int32())])
    return pa.struct([("score", pa.float64()), ("spans", pa.list_(span))])


def _spans(column: pa.Array, t: Tokens, marginals: np.ndarray) -> pa.Array:
    data, bounds = text_buffer(column)
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters before each byte
    toxic = np.flatnonzero(marginals >= 0.5)
    row = np.searchsorted(t.rows, toxic, "right") - 1
    start = letters[t.starts[toxic]]
    spans = pa.StructArray.from_arrays([pa.array((start - letters[bounds[row]]).astype(np.int32)),
                                        pa.array((letters[t.ends[toxic]] - start).astype(np.int32))], ["start", "length"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(column) + 1)).astype(np.int32)), spans)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text), learning from labels outside the held-out
    fifth. Returns doc_id, held_out, score in 0..1, predicted (1 from 0.5) and the toxic spans.

    A null text is scored as an empty one, repeated rows each get a row, and an empty table gives
    none."""
    field = learn_toxicity(documents, labels, fold(5) != 0)
    scored = documents.select("doc_id", toxicity(field)("text").alias("found"))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("found.score").alias("score"),
                         (F.col("found.score") >= 0.5).cast("int").alias("predicted"), F.col("found.spans").alias("spans"))


def keep_clean(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that score below 0.5, with all their columns."""
    field = learn_toxicity(documents, labels, F.lit(True))
    scored = documents.withColumn("__found", toxicity(field)("text"))
    return scored.filter(F.col("__found.score") < 0.5).select(*[F.col(f"`{c}`") for c in documents.columns])
