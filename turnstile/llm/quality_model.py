"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

A document's features are its words, its pairs of neighbouring words and its
word shapes, alone and in triples (``Word,`` has the shape ``Aa,``), each hashed to one of
``2 ** BITS`` weights. A feature counts by its share of the document, so length
does not decide. Training follows the regularised leader, which leaves most
weights at zero; a score is the dot product over the features present.

The model learns from a bounded sample of labelled documents
(``MAX_TRAINING_DOCS``, chosen by a hash of the id). Scoring covers every text.

Edge cases: an empty or null text has no features and gets the score of the
intercept; labels that are null or for unknown documents are ignored; with no
labels at all every score is 0.5; rows that share a ``doc_id`` are scored each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.frames import map_batches
from turnstile.llm.words import HashedWords, ngram_hashes

BITS = 18
MAX_TRAINING_DOCS = 6_000
EPOCHS = 4
# Learning rate and its offset, and the L1 and L2 penalties of the FTRL update.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.005, 0.1
# Scale of the shares, so that weights stay of the order of one.
SCALE = 20.0
TEXTS_AT_ONCE = 500

_RUNS = ((re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[0-9]+"), b"0"))


def word_shape(word: bytes) -> bytes:
    """A word with each run of small letters, capitals or digits replaced by one ``a``, ``A`` or ``0``."""
    for run, mark in _RUNS:
        word = run.sub(mark, word)
    return word


class Features:
    """Turns texts into positions in the weight vector."""

    def __init__(self):
        self.words, self.shapes = HashedWords(), HashedWords(word_shape)

    def of(self, text: bytes) -> np.ndarray:
        """The position of every feature of a text; a feature that occurs twice is listed twice."""
        words = text.split()
        if not words:
            return np.zeros(0, np.int32)
        hashed, shapes = self.words.hashes(words), self.shapes.hashes(words)
        pairs = ngram_hashes(hashed, 2)
        pairs[hashed[1:] == hashed[:-1]] = 1  # a word said twice is one feature, whatever the word
        found = np.concatenate((hashed, pairs, shapes, ngram_hashes(shapes, min(3, len(words)))))
        return (found >> np.uint64(64 - BITS)).astype(np.int32)


def train(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Weights and intercept from ``(features, label)`` pairs, by FTRL-proximal updates in the given order.

    The intercept is the log odds of the labels, so a text with few known features gets the usual score.
    """
    good = sum(label for _, label in examples)
    intercept = float(np.log((good + 1) / (len(examples) - good + 1)))
    z, n, weights = (np.zeros(2 ** BITS) for _ in range(3))
    # One block for all examples: it goes back to the system whole, which thousands of small arrays would not.
    block, counted, end = np.empty((2, sum(len(f) for f, _ in examples)), np.int32), [], 0
    for f, label in examples:
        if len(f):
            at, counts = np.unique(f, return_counts=True)
            held = block[:, end:end + len(at)]
            held[:] = at, counts
            counted.append((*held, label))
            end += len(at)
    for _ in range(epochs):
        for at, counts, label in counted:
            x, w = counts * (SCALE / counts.sum()), weights[at]
            gradient = x * (1 / (1 + np.exp(-np.clip(intercept + w @ x, -35, 35))) - label)
            squared = n[at] + gradient ** 2
            pull = z[at] + gradient - (np.sqrt(squared) - np.sqrt(n[at])) / ALPHA * w
            z[at], n[at] = pull, squared
            weights[at] = np.where(np.abs(pull) <= L1, 0.0,
                                   (np.sign(pull) * L1 - pull) / ((BETA + np.sqrt(squared)) / ALPHA + L2))
    return weights.astype(np.float32), intercept


def score(features: np.ndarray, weights: np.ndarray, intercept: float) -> float:
    """Probability of label 1."""
    total = intercept + (float(weights[features].sum(dtype=np.float64)) * SCALE / len(features) if len(features) else 0)
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def fit(docs: DataFrame, labels: DataFrame, usable: Column) -> tuple[np.ndarray, float]:
    """Train on labelled documents; ``usable`` says which ids of ``labels`` may be learned from."""
    chosen = (
        labels.where(usable & F.col("quality").isNotNull()).select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_DOCS))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract = Features()
        for batch in batches:
            found = [extract.of(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.binary())],
                                             ["doc_id", "quality", "features"])

    texts = docs.join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").cast("bigint"), F.col("quality").cast("int"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = map_batches(texts, features, "doc_id bigint, quality int, features binary") \
        .orderBy(F.xxhash64("doc_id"), "features").limit(MAX_TRAINING_DOCS).toArrow()
    # Views of the table's own memory, without a copy for each document.
    examples = [(np.frombuffer(f.as_buffer(), np.int32) if f.as_buffer().size else np.zeros(0, np.int32), label)
                for f, label in zip(rows["features"], rows["quality"].to_pylist(), strict=True)]
    return train(examples)


def with_score(docs: DataFrame, model: tuple[np.ndarray, float], columns: list[str]) -> DataFrame:
    """``row, score``: the named columns of each document as a struct, and its score between 0 and 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract = Features()
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = [score(extract.of(t), *shared.value) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(found)], ["row", "score"])

    rows = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in columns]).alias("row"))
    return map_batches(rows, scores, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))


def keep_good(docs: DataFrame, model: tuple[np.ndarray, float], least: float) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, with all their columns."""
    return with_score(docs, model, docs.columns).where(F.col("score") >= least).select("row.*")
