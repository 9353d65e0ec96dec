"""Quality scores by a vote of the nearest labelled documents.

A document's terms are the three-byte sequences that it holds, hashed to a
fixed number of columns, and the share of its words that repeat the word
before them. A truncated singular value decomposition of a labelled sample
turns term weights into short latent vectors. The sample's vectors go to all
executors. Each document's cosine with every one of them is computed exactly,
in blocks, and the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.core import NothingToLearn, flat_bytes, is_held_out, map_arrow, ship_package, steps, strings, table
from farpoint.llm.words import Words

#: At most so many labelled documents are learnt from; their vectors are broadcast.
SAMPLE = 6000
COLUMNS = 1024
DIMENSIONS = 64
NEIGHBOURS = 15
#: Similarities are raised to this power, so that closer neighbours count for more.
SHARPNESS = 4
#: Documents that score lower are rejected.
THRESHOLD = 0.7


def term_matrix(texts: pa.Array) -> np.ndarray:
    """One row per text: which columns its terms fall on, and last its share of repeated words."""
    data, at = flat_bytes(strings(texts))
    out = np.zeros((len(texts), COLUMNS + 1), np.float32)
    if len(data) > 2:
        wide = data.astype(np.uint32)
        code = wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]
        column = code * np.uint32(2654435761) >> np.uint32(32 - COLUMNS.bit_length() + 1)
        row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(at))[:-2]
        inside = np.ones(len(code), bool)  # terms do not run into the next text
        inside[np.clip(np.concatenate([at[1:-1] - 1, at[1:-1] - 2]), 0, len(code) - 1)] = False
        out[row[inside], column[inside]] = 1
    words = Words(texts)
    same = np.zeros(len(words.hashes) + 1, np.int64)
    if len(words.hashes):
        again = np.append(False, words.hashes[1:] == words.hashes[:-1])
        again[words.first[:-1][np.diff(words.first) > 0]] = False
        np.cumsum(again, out=same[1:])
    repeats = np.diff(same[words.first])
    # A word or two said twice is ordinary writing.
    out[:, -1] = np.sqrt(np.maximum(repeats - 2, 0) / np.maximum(np.diff(words.first), 1))
    return out


@dataclass
class NeighbourVote:
    """Labelled latent vectors and what turns a text into one."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, terms: np.ndarray, labels: np.ndarray) -> NeighbourVote:
        found = (terms[:, :-1] > 0).sum(0)
        weights = (np.log((1 + len(terms)) / (1 + found)) + 0.1).astype(np.float32)
        model = cls(weights, np.eye(terms.shape[1], dtype=np.float32), terms, labels.astype(np.float32))
        scaled = model._scaled(terms)
        # The right singular vectors are the eigenvectors of this small matrix.
        _, axes = np.linalg.eigh(scaled.T @ scaled)
        model.axes = np.ascontiguousarray(axes[:, ::-1][:, :DIMENSIONS])
        model.vectors = model.latent(terms)
        return model

    def _scaled(self, terms: np.ndarray) -> np.ndarray:
        scaled = terms.copy()
        scaled[:, :-1] *= self.weights
        scaled[:, :-1] /= np.maximum(np.linalg.norm(scaled[:, :-1], axis=1, keepdims=True), 1e-9)
        return scaled

    def latent(self, terms: np.ndarray) -> np.ndarray:
        vectors = self._scaled(terms) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, texts: pa.Array, block: int = 512) -> np.ndarray:
        """The neighbours' weighted share of label 1, from 0 to 1.

        A text that resembles no labelled document, such as an empty one, scores 0.
        """
        scores = []
        for lo in range(0, len(texts), block):
            cosine = self.latent(term_matrix(texts.slice(lo, block))) @ self.vectors.T
            most = min(NEIGHBOURS, cosine.shape[1])
            near = np.argpartition(cosine, cosine.shape[1] - most, 1)[:, -most:]
            weight = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(float) ** SHARPNESS
            total = weight.sum(1)
            scores.append((weight * self.labels[near]).sum(1) / np.where(total > 0, total, 1))
        return np.concatenate(scores) if scores else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> NeighbourVote:
    """Learn from at most ``sample`` labelled documents outside the held-out fold.

    Only labels of documents in ``docs`` count towards the sample, so ``labels``
    may be made for a larger corpus. It holds doc_id and quality (0 or 1). Rows with a null are left
    out; where a document has several labels, the highest counts.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .join(docs.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # ``sample`` bounds this side's size.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])

    def terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrix = term_matrix(batch["text"])
        rows = pa.array([row.tobytes() for row in matrix], pa.binary())
        return pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], rows], ["doc_id", "quality", "terms"])

    rows = map_arrow(found, terms, "doc_id long, quality int, terms binary").toArrow().sort_by("doc_id")
    if not len(rows):
        raise NothingToLearn("No labelled documents to learn from")
    matrix = np.frombuffer(b"".join(rows["terms"].to_pylist()), np.float32).reshape(len(rows), -1)
    return NeighbourVote.fit(matrix, rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: NeighbourVote, text_col: str = "text", to: str = "score") -> DataFrame:
    """Add the score of every whole text as the column ``to``; null texts count as empty."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = steps(pa.RecordBatch.from_arrays([texts], ["text"]))
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(part["text"]) for part in parts)]))

    return docs.withColumn(to, score(F.col(text_col)))


def rate_quality(docs: DataFrame, labels: DataFrame, to: str = "score") -> DataFrame:
    """Learn from the labelled documents and score all.

    If there are none to learn from, nothing speaks against any document, and all score 1.
    """
    try:
        return score_quality(docs, fit_quality(docs, labels), to=to)
    except NothingToLearn:
        return docs.withColumn(to, F.lit(1.0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, and say whether it could have been learnt from."""
    scored = rate_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
