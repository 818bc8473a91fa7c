"""Toxicity by non-negative positive-unlabelled learning.

People confirm toxic texts but rarely vouch for harmless ones, so the classifier
learns from confirmed examples and unlabelled text. With the share of toxic texts
(the class prior), the risk on harmless texts is estimated as the risk of calling
all unlabelled texts harmless, less the prior's part of calling the toxic examples
so. Where that estimate turns negative on a batch, the model has overfitted it,
and the step goes the other way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wxlake.llm.common import documents, extended
from wxlake.llm.hashing import word_hashes
from wxlake.sources.tables import read_table


#: Besides whole words, their first bytes count, which inflected and compound forms share.
BEGINNINGS = (5, 7)
#: Weaker differences than this are left to chance.
CHANCE = 2.5
#: With few confirmed texts hardly any difference is that strong; then this part of the strongest one is enough.
PART_OF_STRONGEST = 0.6


def _features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, the sorted hashes of its words and their beginnings, and how strongly each is there."""
    out = []
    for words, ends, *begun in word_hashes(texts, BEGINNINGS):
        kinds = [words, *(b + np.uint64(k) for k, b in enumerate(begun, 1))]
        for a, b in zip(ends[:-1], ends[1:]):
            found, n = np.unique(np.concatenate([k[a:b] for k in kinds]), return_counts=True)
            out.append((found, _strength(n, b - a)))
    return out


def _strength(n: np.ndarray, words: int) -> np.ndarray:
    return np.sqrt(100 * n / max(words, 30)).astype(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    #: Sorted hashes of the words that carry a weight, and the weights.
    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        raw = [_aligned(f, self.words) @ self.weights + self.bias for f in _features(texts)]
        return 1 / (1 + np.exp(-np.clip(np.array(raw, float), -50, 50)))


def _aligned(features: tuple[np.ndarray, np.ndarray], words: np.ndarray) -> np.ndarray:
    """A text's strengths for the given sorted words."""
    found, strength = features
    if not len(found):
        return np.zeros(len(words), np.float32)
    at = np.minimum(np.searchsorted(found, words), len(found) - 1)
    return np.where(found[at] == words, strength[at], 0).astype(np.float32)


def _telling_words(positive: list, unlabelled: list, most: int) -> np.ndarray:
    """Words whose strength differs most between the two sides, and by ``CHANCE`` times its chance spread, or less if all are weak."""
    words = np.concatenate([f for f, _ in [*positive, *unlabelled]])
    strength = np.concatenate([s for _, s in [*positive, *unlabelled]])
    toxic = np.arange(len(words)) < sum(len(f) for f, _ in positive)
    distinct, at = np.unique(words, return_inverse=True)
    p = np.bincount(at, strength * toxic, len(distinct)) / len(positive)
    u = np.bincount(at, strength * ~toxic, len(distinct)) / len(unlabelled)
    spread = np.sqrt((p + u + 1 / len(positive)) * (1 / len(positive) + 1 / len(unlabelled)))
    surprise = np.abs(p - u) / spread
    first = np.argsort(-surprise, kind="stable")[:most]
    enough = min(CHANCE, PART_OF_STRONGEST * surprise.max(initial=0))
    return np.sort(distinct[first[surprise[first] >= enough]])


def fit(positive: pa.Array, unlabelled: pa.Array, prior: float, words: int = 300, steps: int = 600, decay: float = 2e-4) -> ToxicityModel:
    """Minimise the corrected risk of a linear model under logistic loss by Adam."""
    if not len(positive) or not len(unlabelled):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    ps, us = _features(positive), _features(unlabelled)
    chosen = _telling_words(ps, us, words)
    p, u = (np.array([_aligned(f, chosen) for f in side]) for side in (ps, us))
    w, b = np.zeros(len(chosen) + 1, np.float32), np.random.default_rng(5)
    m, v = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for step in range(1, steps + 1):
        bp, bu = p[b.integers(0, len(p), 256)], u[b.integers(0, len(u), 1024)]
        sp, su = sigmoid(bp @ w[:-1] + w[-1]), sigmoid(bu @ w[:-1] + w[-1])
        mean = lambda x, g: np.append(x.T @ g, g.sum()) / len(x)
        harmless = np.mean(-np.log(1 - su + 1e-9)) - prior * np.mean(-np.log(1 - sp + 1e-9))
        as_toxic, as_harmless = prior * mean(bp, sp - 1), mean(bu, su) - prior * mean(bp, sp)
        grad = as_toxic + as_harmless if harmless >= 0 else -as_harmless
        grad[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w -= np.float32(0.05) * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(chosen, w[:-1], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, most_positive: int = 1500, most_unlabelled: int = 4000) -> ToxicityModel:
    """Fit on up to ``most_positive`` confirmed toxic texts and ``most_unlabelled`` other rows of ``docs``.

    The prior is the toxic share of ``labels``. Rows are chosen by a hash of their
    number. Null texts are left out.
    """
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    first = lambda ids, n: ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    toxic = F.broadcast(first(labels.where("toxic = 1"), most_positive))
    other = F.broadcast(first(texts, most_unlabelled))
    read = lambda ids: texts.join(ids, "doc_id").select("text").toArrow()["text"].combine_chunks()
    return fit(read(toxic), read(other), prior)


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row of ``docs``, which has ``text``, with ``score`` from 0 to 1, in place of such a column.

    Whole texts count, and null and empty texts get the score of a text without
    telling words. Equal texts score equally.
    """
    given = docs.drop("score")

    def scores(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch["text"]))], [*batch.schema.names, "score"])

    return given.mapInArrow(scores, extended(given.schema, "score double"))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen a third of them."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out), read_table(spark, data_dir, "labels").where(~held_out))
    return scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
