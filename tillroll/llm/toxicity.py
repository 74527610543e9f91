"""Toxicity scores by logistic regression with FTRL-proximal.

Features are a text's words, pairs of neighbouring words and pairs with one word
between, each hashed to one of `FEATURES` numbers and counted once a text. Every
feature has its own learning rate, and the L1 term leaves most weights at zero, so
the model is a short list that fits any task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import constants, mix, slices, split_words

FEATURES = 1 << 20
SAMPLE = 20_000
PASSES = 5
RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 5.0, 1.0


@dataclass(frozen=True)
class Model:
    """The non-zero weights of a fitted model; `bias` is the score of a text without known features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, with repeats, and the text that each belongs to. A-Z count as a-z; marks around words don't count."""
    words = split_words(texts)
    starts, ends = words.starts.copy(), words.ends.copy()
    mark = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?[]_`{|}~"))
    for _ in range(4):
        starts += (ends - starts > 1) & mark[words.data[starts]] if len(starts) else 0
        ends -= (ends - starts > 1) & mark[words.data[ends - 1]] if len(ends) else 0
    h, row = words.span_hashes(starts, ends), words.row_of()
    a, b, c = constants(3, 21)
    found, of = [h], [row]
    for gap, by in ((1, a), (2, b)):
        same = row[:-gap] == row[gap:]
        found.append(mix(h[:-gap][same] * by + h[gap:][same] * c))
        of.append(row[gap:][same])
    return (np.concatenate(found) % np.uint64(FEATURES)).astype(np.int64), np.concatenate(of)


def fit(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> Model:
    """Fit by FTRL-proximal, one example at a time; an example is its distinct feature numbers and its label."""
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    order = np.random.default_rng(7)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1 * (at < FEATURES), 0)
        return -shrunk / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2 * (at < FEATURES))

    for _ in range(passes):
        for i in order.permutation(len(examples)):
            features, label = examples[i]
            at = np.append(features, FEATURES)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / RATE
            z[at] += error - rate * w
            n[at] += error * error
    w = weights(np.arange(FEATURES + 1))
    at = np.flatnonzero(w[:-1])
    return Model(at, w[at].astype(np.float32), float(w[-1]))


_LAST_HASH = (1 << 63) - 1


def highest_drawn(sample: int, rows: int) -> int:
    """The highest hash, of 63 bits, that draws about `sample` of so many rows."""
    return _LAST_HASH if rows <= sample else (sample << 63) // rows


def learn_toxicity(labelled: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit a model on about `sample` labelled documents, all of them if there are fewer.

    They are drawn by a hash of their id, so that a rerun fits the same model. One
    task fits it, in memory bounded by the sample. Rows with a null label are left
    out. Without any example the model says 0.5.
    """
    rows = labelled.where(F.col(label_col).isNotNull())
    drawn = (rows.where(F.xxhash64(F.col(id_col), F.lit(3)).bitwiseAND(F.lit(_LAST_HASH)) <= highest_drawn(sample, rows.select(label_col).count()))
             .select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, of = text_features(batch.column("text"))
            distinct = np.unique(of * FEATURES + found)
            ends = np.searchsorted(distinct, np.arange(batch.num_rows + 1) * FEATURES).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array((distinct % FEATURES).astype(np.int32))), batch.column("label")], ["features", "label"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            lists = batch.column("features")
            at, values = lists.offsets.to_numpy(), lists.values.to_numpy().copy()
            examples += [(values[i:j], y) for i, j, y in zip(at[:-1], at[1:], batch.column("label").to_pylist(), strict=True)]
        # Tasks end in any order; the fit must not depend on it.
        model = fit(sorted(examples, key=lambda e: (e[1], len(e[0]), e[0].tobytes())))
        yield pa.RecordBatch.from_arrays([pa.array([*model.features.tolist(), -1]), pa.array([*model.weights.tolist(), model.bias])], ["feature", "weight"])

    found = (drawn.mapInArrow(features, "features array<int>, label int").repartition(1)
             .mapInArrow(learn, "feature long, weight double").collect())
    model = {r["feature"]: r["weight"] for r in found}
    bias = model.pop(-1, 0.0)
    return Model(np.array(sorted(model), np.int64), np.array([model[k] for k in sorted(model)], np.float32), bias)


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add `score`, the probability that a text is toxic, to `docs`, replacing a column of this name.

    Null and empty texts have no features and get the model's base rate.
    """
    weights = docs.sparkSession.sparkContext.broadcast((model.features, model.weights))
    kept, bias = docs.drop("score"), model.bias
    schema = kept.withColumn("score", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(FEATURES, np.float32)
        table[weights.value[0]] = weights.value[1]
        for batch in slices(batches, text_col):
            found, of = text_features(batch.column(text_col))
            known = table[found] != 0
            distinct = np.unique(of[known] * FEATURES + found[known])
            total = np.bincount(distinct // FEATURES, table[distinct % FEATURES], minlength=batch.num_rows) + bias
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], schema.names)

    return kept.mapInArrow(score, schema)
