"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The weights are learned with FTRL-proximal: each feature has a learning rate of its
own, and the L1 penalty leaves most weights at exactly zero. What remains is a short
list of hashes and weights that every task can hold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quire.llm.common import bounded_batches, in_fold, read_table, stored

#: Labelled documents used for training, about so many of each class at most. All others are only scored.
TRAIN_ROWS = 6000
#: Features found in fewer training documents get no weight.
MIN_DOCUMENTS = 4
EPOCHS, ALPHA, BETA, L2 = 12, 2.0, 1.0, 0.01
#: L1 penalty for each document of the rarer class, and its bounds. It grows with the
#: sample so that words shared by a few copied documents stay without weight.
L1_SHARE, L1_LEAST, L1_MOST = 0.03, 0.5, 10.0
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_SLOT = np.uint64(44)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def features(text: str) -> np.ndarray:
    """Hashes of all words, neighbouring pairs, and pairs with one word between, repeats included."""
    words = np.fromiter(map(crc32, _WORDS.findall(text.lower().encode("utf-8", "replace"))), np.uint64)
    one = (words + np.uint64(1)) * _MIX[0]
    pair, skip = one[:-1] * _MIX[1] + one[1:] * _MIX[2], one[:-2] * _MIX[3] + one[2:] * _MIX[4]
    found = np.concatenate([one, pair, skip])
    return found ^ (found >> np.uint64(31))


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(features(t or "")).tobytes() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["toxic", "features"])


def fit(rows: list[np.ndarray], toxic: np.ndarray, prior: float) -> ToxicityModel:
    """FTRL-proximal over the rows' distinct features, in several passes.

    ``prior`` is the log odds of the label among all labelled rows; the intercept
    is moved to it from the odds of the rows given.
    """
    known, seen = np.unique(np.concatenate(rows), return_counts=True)
    known = known[seen >= MIN_DOCUMENTS]
    at = []
    for row in rows:
        place = np.searchsorted(known, row)
        place[place == len(known)] = 0
        at.append(place[known[place] == row] if len(known) else place[:0])
    z, n, bias_z, bias_n = np.zeros(len(known)), np.zeros(len(known)), 0.0, 0.0
    l1 = float(np.clip(L1_SHARE * min(toxic.sum(), len(toxic) - toxic.sum()), L1_LEAST, L1_MOST))
    weight = lambda z, n: np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((BETA + np.sqrt(n)) / ALPHA + L2))
    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            own_z, own_n = z[at[i]], n[at[i]]
            w, bias = weight(own_z, own_n), -bias_z / ((BETA + bias_n**0.5) / ALPHA)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - toxic[i]
            z[at[i]] = own_z + g - (np.sqrt(own_n + g * g) - np.sqrt(own_n)) / ALPHA * w
            n[at[i]] = own_n + g * g
            bias_z += g - ((bias_n + g * g)**0.5 - bias_n**0.5) / ALPHA * bias
            bias_n += g * g
    w = weight(z, n)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = -bias_z / ((BETA + bias_n**0.5) / ALPHA) + prior - np.log(share / (1 - share))
    return ToxicityModel(known[w != 0], w[w != 0], float(bias))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Model learned from ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels``, joined on ``doc_id``.

    About ``TRAIN_ROWS`` documents of each class are used at most, chosen by a hash of
    their ids. Null labels are ignored; with contradicting labels a document counts as
    toxic. Returns None if no labelled document is left.
    """
    bounded_batches(docs.sparkSession)
    own = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    own = stored(own, "toxicity-labels")
    counts = dict(own.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, TRAIN_ROWS / max(counts.get(1, 0), 1)).otherwise(TRAIN_ROWS / max(counts.get(0, 0), 1))
    chosen = own.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
            .mapInArrow(_featurise, "toxic int, features binary"))
    rows = stored(rows, "toxicity-features")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, toxic = [], []
        for batch in batches:
            toxic += batch.column(0).to_pylist()
            found += [np.frombuffer(f, np.uint64) for f in batch.column(1).to_pylist()]
        if found:
            odds = np.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5))
            model = fit(found, np.array(toxic, float), float(odds))
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (model.features, model.weights)]
                                             + [pa.array([model.intercept])], ["features", "weights", "intercept"])

    # One task holds the sample, whose size TRAIN_ROWS limits.
    found = rows.coalesce(1).mapInArrow(learn, "features binary, weights binary, intercept double").first()
    return found and ToxicityModel(np.frombuffer(found.features, np.uint64), np.frombuffer(found.weights), found.intercept)


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """Probability that a text is toxic. Null counts as empty, which gets the share of toxic labels; 0 without a model."""
    if model is None:
        return F.lit(0.0)
    likely = np.zeros(1 << 20, bool)
    likely[model.features >> _SLOT] = True

    @arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        scores = []
        for text in texts.to_pylist():
            found = features(text or "")
            found = np.unique(found[likely[found >> _SLOT]])
            place = np.searchsorted(model.features[:-1], found)
            scores.append(model.intercept + (model.weights[place[model.features[place] == found]].sum() if len(found) else 0.0))
        return pa.array(1 / (1 + np.exp(-np.clip(scores, -35, 35))), pa.float64())

    return of(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels of four fifths of them.

    A document is held out of the training if the CRC-32 of its ``doc_id`` is divisible by 5.
    """
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = train(docs, labels.where(~held_out))
    bounded_batches(spark)
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .select("*", (F.col("score") >= 0.5).cast("int").alias("predicted")))
