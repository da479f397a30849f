"""Judge texts by the labels of the most similar labelled texts."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.arrow_text import portions

#: Three bytes in a row are a term; they share this many columns.
TERM_BITS = 11
#: One more term counts the words that repeat the word before them. It stands against hundreds of others, so it weighs more.
REPEATS_WEIGHT = 6
#: Dimensions of the latent space.
DIMENSIONS = 64
#: A neighbour's vote weighs its cosine to this power, so that near ones decide.
SHARPNESS = 8
#: Texts compared at a time.
AT_ONCE = 256


def term_counts(texts: list[bytes]) -> np.ndarray:
    """For each text, the logarithm of one plus the count of every term."""
    counts = np.zeros((len(texts), (1 << TERM_BITS) + 1), np.float32)
    for row, text in zip(counts, texts, strict=True):
        letters = np.frombuffer(b" " + text + b"  ", np.uint8).astype(np.uint32)
        triples = letters[:-2] << np.uint32(16) | letters[1:-1] << np.uint32(8) | letters[2:]
        hashed = triples * np.uint32(2654435761) >> np.uint32(32 - TERM_BITS)
        row[:-1] = np.bincount(hashed, minlength=1 << TERM_BITS)
        words = text.split()
        row[-1] = sum(map(eq, words, words[1:]))
    return np.log1p(counts)


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one; a zero vector stays as it is."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


class NeighbourVotes:
    """Labelled texts in a latent semantic space: the leading directions of their weighted term counts.

    ``counts`` has a row of term counts, and ``labels`` a 0 or 1, for each.
    """

    def __init__(self, counts: np.ndarray, labels: np.ndarray, neighbours: int):
        self.labels, self.neighbours = labels.astype(np.float32), neighbours
        self.weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32)
        self.weights[-1] *= REPEATS_WEIGHT
        terms = unit(counts * self.weights)
        # subspace iteration: the directions settle within a few rounds
        space = np.random.default_rng(0).standard_normal((terms.shape[1], DIMENSIONS + 16)).astype(np.float32)
        for _ in range(4):
            space = np.linalg.qr(terms.T @ (terms @ space))[0]
        turn = np.linalg.svd(terms @ space, full_matrices=False)[2]
        self.space = (space @ turn.T)[:, :DIMENSIONS]
        self.vectors = unit(terms @ self.space)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Between 0 and 1 for each text: the labels of its neighbours, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        near = unit(unit(term_counts(texts) * self.weights) @ self.space) @ self.vectors.T
        count = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-near, count - 1, axis=1)[:, :count]
        votes = np.maximum(np.take_along_axis(near, nearest, axis=1), 0) ** SHARPNESS
        total = votes.sum(axis=1)
        share = (votes * self.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.clip(np.where(total > 0, share, self.labels.mean()), 0, 1).astype(float)


def labelled_counts(docs: DataFrame, labels: DataFrame, references: int) -> tuple[np.ndarray, np.ndarray]:
    """Term counts and labels of at most ``references`` labelled texts, those whose ids have the smallest hashes."""
    known = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(references)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in portions(batches):
            rows = [row.astype("<f2").tobytes() for row in term_counts(texts)]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(rows, pa.binary())], names=["label", "counts"])

    found = docs.join(F.broadcast(chosen), "doc_id").select("text", "label").mapInArrow(counted, "label int, counts binary").toArrow()
    rows = np.frombuffer(b"".join(found.column("counts").to_pylist()), "<f2").astype(np.float32)
    return rows.reshape(-1, (1 << TERM_BITS) + 1), found.column("label").to_numpy()


def neighbour_scores(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "label",
    references: int = 4096,
    neighbours: int = 16,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score every whole text by the labels of the labelled texts most like it.

    ``labels`` has a 0 or 1 in the column ``label`` for some ids; rows with a
    null in either are left out. At most ``references`` labelled texts are
    used, so what every task holds is bounded: about a megabyte for each 4,096.
    Each text is compared with all of them, and the ``neighbours`` nearest vote.

    Returns ``doc_id, score`` for each row, the score from 0 to 1, higher where
    label 1 is likelier. A null text counts as empty. Without any labelled text
    every score is 0.5.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).dropna()
    judge = spark.sparkContext.broadcast(NeighbourVotes(*labelled_counts(named, known, references), neighbours))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in portions(batches):
            scores = [judge.value.scores(texts[i : i + AT_ONCE]) for i in range(0, len(texts), AT_ONCE)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.concatenate(scores))], names=["doc_id", "score"])

    return named.mapInArrow(scored, f"doc_id {named.schema['doc_id'].dataType.simpleString()}, score double")
