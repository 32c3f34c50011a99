"""A text quality classifier: naive Bayes features with a support vector machine.

Features tell whether an n-gram occurs in a text, and whether it is frequent there. The
n-grams are three characters long, with letters and digits reduced to their kind, so that
shouting, stray symbols, tables or broken mark-up show in any language; others tell of the
same word several times in a row. Each feature is scaled by the log ratio of its shares in
the two classes, and a linear model with hinge loss is fitted by dual coordinate descent.

Fitting uses at most ``max_rows`` labelled documents, so it fits in one task. Scoring reads
every text where it lies, without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.hashing import IS_SPACE, flat, slices, words

MAX_ROWS = 20_000
_KINDS = np.zeros(256, np.int32)
_KINDS[33:48], _KINDS[58:65] = np.arange(1, 16), np.arange(16, 23)
_KINDS[91:97], _KINDS[123:127] = np.arange(23, 29), np.arange(29, 33)
_KINDS[48:58], _KINDS[65:91], _KINDS[97:123], _KINDS[128:] = 33, 34, 35, 35
_KINDS[IS_SPACE] = 36
_BASE = 37
GRAMS = _BASE**3
REPEATS = 6
FEATURES = 2 * GRAMS + REPEATS


def features(texts: pa.Array) -> list[np.ndarray]:
    """The sorted feature numbers present in each text."""
    data, offsets = flat(texts)
    kinds = _KINDS[data]
    grams = (kinds[:-2] * _BASE + kinds[1:-1]) * _BASE + kinds[2:] if len(kinds) > 2 else kinds[:0]
    w, out = words(texts), []
    again = np.append(False, w.hashes[1:] == w.hashes[:-1]) if len(w.hashes) else np.zeros(0, bool)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        counts = np.bincount(grams[a:max(a, b - 2)], minlength=GRAMS)
        present = np.flatnonzero(counts)
        often = present[counts[present] * 50 >= b - a]
        run = again[w.first[i]:w.first[i + 1]].copy()
        run[:1] = False
        longest, left = 0, run
        while left.any() and longest < REPEATS:
            longest += 1
            left = left[1:] & run[:len(run) - longest]
        out.append(np.concatenate([present, GRAMS + often, 2 * GRAMS + np.arange(longest)]))
    return out


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, penalty: float = 1.0,
                epochs: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Weights of all features with the bias last, and the features' log ratios. One class
    alone gives zeros."""
    if len(set(labels.tolist())) < 2:
        return np.zeros(FEATURES + 1, np.float32), np.zeros(FEATURES, np.float32)
    y = np.where(labels == 1, 1.0, -1.0)
    share = [np.bincount(np.concatenate([r for r, own in zip(rows, y == sign) if own]), minlength=FEATURES) + 1.0
             for sign in (1, -1)]
    ratio = np.log(share[0] / (np.sum(y > 0) + 2)) - np.log(share[1] / (np.sum(y < 0) + 2))
    values = [ratio[r] for r in rows]
    scale = [1 / max(1e-9, np.sqrt(v @ v)) for v in values]
    values = [np.append(v * s, 1.0) for v, s in zip(values, scale)]
    index = [np.append(r, FEATURES) for r in rows]
    # the smaller class weighs as much as the larger
    upper = np.where(y > 0, penalty * len(y) / (2 * np.sum(y > 0)), penalty * len(y) / (2 * np.sum(y < 0)))
    weights, alpha = np.zeros(FEATURES + 1), np.zeros(len(y))
    random = np.random.Generator(np.random.PCG64(1))
    for _ in range(epochs):
        for i in random.permutation(len(y)):
            v, at = values[i], index[i]
            slope = y[i] * (weights[at] @ v) - 1
            after = min(max(alpha[i] - slope / (v @ v), 0.0), upper[i])
            if after != alpha[i]:
                weights[at] += (after - alpha[i]) * y[i] * v
                alpha[i] = after
    return np.append(weights[:-1] * ratio, weights[-1]).astype(np.float32), ratio.astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    At most ``max_rows`` labels are used, chosen by a hash of their id; other labels and
    null texts are ignored.
    """
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "quality").limit(max_rows))

    def read(batches):
        for batch in batches:
            for a, b in slices(batch.column("text")):
                rows = [r.astype(np.int32).tobytes() for r in features(batch.column("text")[a:b])]
                yield pa.record_batch([batch.column("doc_id")[a:b], batch.column("quality")[a:b],
                                       pa.array(rows, pa.binary())], names=["doc_id", "quality", "present"])

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
        rows = [np.frombuffer(r, np.int32) for r in table.column("present").to_pylist()]
        model = fit_weights(rows, np.asarray(table.column("quality")))
        return pa.table({"weights": pa.array([model[0].tobytes()], pa.binary()),
                         "ratio": pa.array([model[1].tobytes()], pa.binary())})

    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # the sample has at most max_rows ids
    model = (text.where("text is not null").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "quality")
             .mapInArrow(read, "doc_id long, quality int, present binary")
             .groupBy().applyInArrow(train, "weights binary, ratio binary").first())
    if model is None:
        return np.zeros(FEATURES + 1, np.float32), np.zeros(FEATURES, np.float32)
    return np.frombuffer(model.weights, np.float32), np.frombuffer(model.ratio, np.float32)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """doc_id and score of every row of ``docs``: 0 to 1, higher for better text. A null
    text counts as empty."""
    weights, ratio = model

    def run(batches):
        for batch in batches:
            for a, b in slices(batch.column("text")):
                margins = []
                for present in features(batch.column("text")[a:b]):
                    length = np.sqrt(np.sum(ratio[present] ** 2)) or 1.0
                    margins.append(float(weights[present].sum() / length + weights[-1]))
                scores = 1 / (1 + np.exp(-2 * np.clip(margins, -30, 30)))
                yield pa.record_batch([batch.column("doc_id")[a:b], pa.array(scores, pa.float64())],
                                      names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, score double")


def held_out() -> Column:
    """Whether a document's label is kept for measuring the model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a third of the labels is held out of fitting."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score(docs, fit(docs, labels.where(~held_out()))).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
