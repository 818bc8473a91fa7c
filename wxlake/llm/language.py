"""Language identification by the nearest centroid.

A text is a vector over hashed groups of three letters, weighed by inverse
document frequency and normalised. Each language has several centroids, found by
clustering its labelled texts, and a text gets the language of the centroid with
the greatest cosine. Texts far from every centroid, by the distances of labelled
texts of similar length, are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wxlake.llm.common import documents, extended
from wxlake.llm.hashing import text_bytes
from wxlake.llm.tokens import slices

CELLS = 4096
#: Texts that a task compares with the centroids at once. Each takes a few rows of ``CELLS`` numbers of memory.
TOGETHER = 100
UNKNOWN = "und"
#: Groups of letters from which on a text counts as longer. Short texts lie far from every centroid, in any language.
LENGTHS = (256, 1024)
_LETTER = np.ones(256, bool)
_LETTER[:128] = [chr(c).isalpha() for c in range(128)]
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A"): ord("Z") + 1] += 32
_FOLD[:128][~_LETTER[:128]] = 32


def _cell_counts(texts: pa.Array) -> np.ndarray:
    """For each text, how often each cell's groups of letters occur; runs of anything but letters count as one space."""
    out = []
    for data, ends in text_bytes(texts):
        c = _FOLD[data]
        fresh = np.ones(len(c), bool)
        fresh[1:] = (c[1:] != 32) | (c[:-1] != 32)
        c, ends = c[fresh], np.concatenate(([0], np.cumsum(fresh)))[ends]
        cells = (c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA77) + c[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
        for a, b in zip(ends[:-1], ends[1:]):
            out.append(np.bincount(cells[a: max(a, b - 2)], minlength=CELLS))
    return np.asarray(out, np.float32).reshape(-1, CELLS)


def _directions(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.log1p(counts) * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(LENGTHS, counts.sum(axis=1), side="right")


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    #: The least cosine to the nearest centroid that is not rejected, for each class of length.
    least: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether the text is rejected."""
        counts = _cell_counts(texts)
        near = _directions(counts, self.idf) @ self.centroids.T if len(self.languages) else np.zeros((len(texts), 1))
        best = near.argmax(axis=1)
        score = np.clip(near.max(axis=1), 0, 1).astype(float)
        there = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool) & bool(self.languages)
        lang = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, there)]
        return lang, np.where(there, score, 0.0), ~there | (score < self.least[_length_class(counts)])


def _clusters(vectors: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Centroids by k-means on the unit sphere, started from texts far apart."""
    chosen = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        chosen.append(vectors[np.max(vectors @ np.array(chosen).T, axis=1).argmin()])
    centres = np.array(chosen)
    for _ in range(steps):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.array([vectors[own == i].sum(axis=0) for i in range(len(centres))])
        centres = np.where(np.any(sums, axis=1, keepdims=True), sums, centres)
        centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def _centroids(vectors: np.ndarray, labels: np.ndarray, k: int) -> dict[str, np.ndarray]:
    return {lang: _clusters(vectors[labels == lang], k) for lang in sorted(set(labels))}


def _least_cosines(vectors: np.ndarray, labels: np.ndarray, lengths: np.ndarray, half: np.ndarray, k: int, rejected: float) -> np.ndarray:
    """For each class of length, two thirds of the cosine that all but a share of ``rejected`` reach.

    Each text is compared with centroids of the other ``half`` of the texts, as its
    own would lie too near. A class without texts has no limit.
    """
    cosine = np.zeros(len(vectors))
    for own in (half, ~half):
        if own.any() and not own.all():
            cosine[own] = (vectors[own] @ np.concatenate(list(_centroids(vectors[~own], labels[~own], k).values())).T).max(axis=1)
    classes = [cosine[lengths == c] for c in range(len(LENGTHS) + 1)]
    return np.array([np.quantile(c, rejected) / 1.5 if len(c) else 0.0 for c in classes])


def train(labelled: DataFrame, per_language: int = 400, centroids: int = 4, rejected: float = 0.002) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each value of ``lang``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``. The texts are chosen by a
    hash of their number, so the choice does not depend on partitions. ``rejected``
    is the share of these texts, among those of similar length, that is less like
    any centroid than the limit, which is then eased by a third. Null texts and labels are left out; without any
    labelled text every prediction is unknown.
    """
    from pyspark.sql import Window

    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    rows = known.join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"]).select("lang", "text").toArrow()
    if not rows.num_rows:
        return LanguageModel(np.ones(CELLS, np.float32), np.zeros((0, CELLS), np.float32), [], np.zeros(len(LENGTHS) + 1))
    counts = _cell_counts(rows["text"].combine_chunks())
    labels = np.array(rows["lang"].to_pylist())
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    vectors = _directions(counts, idf)
    parts = _centroids(vectors, labels, centroids)
    half = np.array([crc32(t.encode()) % 2 == 0 for t in rows["text"].to_pylist()])
    least = _least_cosines(vectors, labels, _length_class(counts), half, centroids, rejected)
    return LanguageModel(idf, np.concatenate(list(parts.values())), [lang for lang, c in parts.items() for _ in c], least)


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row of ``docs``, which has ``text``, with ``lang_pred``, ``score`` and ``rejected``, in place of such columns.

    ``lang_pred`` is ``und`` for texts that are null or have no letter; these are
    rejected. Whole texts count. Equal texts get equal results.
    """
    given = docs.drop("lang_pred", "score", "rejected")

    def predicted(batches):
        for batch in (part for whole in batches for part in slices(whole, TOGETHER)):
            lang, score, rejected = model.predict(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)],
                [*batch.schema.names, "lang_pred", "score", "rejected"],
            )

    return given.mapInArrow(predicted, extended(given.schema, "lang_pred string, score double, rejected boolean"))


def in_remainder(modulus: int, remainder: int):
    """Whether a document belongs to the part set aside for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus == remainder


def document_languages(spark, data_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that has not seen a quarter of them."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(in_remainder(4, 2), F.lit(False))
    model = train(docs.where(~held_out))
    return identified(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
