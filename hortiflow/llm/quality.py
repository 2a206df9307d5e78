"""Text quality classifier: random-index word vectors pooled per document, and a two-layer network.

Every byte trigram and every word has a fixed random index vector with two entries of
+1 or -1. A word's vector has two parts: the sum of its own index vector and those of its
trigrams, so that unseen words still resemble words built alike (upper and lower case
differ), and the sum of the index vectors of its neighbours over all documents, so that it
resembles words used alike. A text's vector is the mean over its words. A network with one hidden layer, trained with numpy on
a bounded sample of labelled rows, turns it into a probability, whose temperature is set
on rows kept out of the training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflow.llm import contexts
from hortiflow.llm.frames import with_text_columns
from hortiflow.llm.tokens import WHITE_SPACE, hash_words, mix, slices, text_buffers

SIZE = 256
_TRIGRAMS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def _add_indexes(out: np.ndarray, rows: np.ndarray, codes: np.ndarray) -> None:
    """Add the two signed entries that each 32-bit code stands for to its row."""
    flat = rows * SIZE
    for shift in (23, 14):
        place = flat + ((codes >> np.uint32(shift)) & np.uint32(SIZE - 1))
        sign = 1.0 - 2.0 * ((codes >> np.uint32(shift - 9 if shift == 23 else 5)) & np.uint32(1))
        out += np.bincount(place, sign, out.size)


def text_vectors(texts: pa.Array, files: list[str | None]) -> np.ndarray:
    """One vector per text: its spelling, then the contexts (in ``files``) of its words."""
    return np.hstack([spelling_vectors(texts), contexts.pooled(files, texts)])


def spelling_vectors(texts: pa.Array) -> np.ndarray:
    """One pooled vector per text, with the logarithm of its word count at the end; zeros for empty and null texts."""
    out = np.zeros((len(texts), SIZE + 1), np.float32)
    data, offsets = text_buffers(texts)
    for row, last in slices(offsets):
        bounds = offsets[row:last + 1] - offsets[row]
        own = data[offsets[row]:offsets[last]]
        sums = np.zeros((last - row) * SIZE)
        words, first = hash_words(data, offsets[row:last + 1], WHITE_SPACE)
        counts = np.diff(first)
        _add_indexes(sums, np.repeat(np.arange(last - row), counts), (words >> np.uint64(32)).astype(np.uint32))
        if len(own) > 2:
            wide = own.astype(np.uint32)
            codes = wide[:-2] * _TRIGRAMS[0] + wide[1:-1] * _TRIGRAMS[1] + wide[2:] * _TRIGRAMS[2]
            codes = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            rows = np.repeat(np.arange(last - row), np.diff(bounds))
            inside = rows[:-2] == rows[2:]
            _add_indexes(sums, rows[:-2][inside], codes[inside])
        out[row:last, :SIZE] = sums.reshape(-1, SIZE) / np.maximum(counts, 1)[:, None]
        out[row:last, SIZE] = np.log1p(counts)
    return out


@dataclass
class Classifier:
    """Scaling, weights and temperature of a trained network, and the files of the word contexts that it reads."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0
    contexts: list[str | None] | None = None

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        inner, bias, outer, shift = self.weights
        return np.maximum(np.clip((vectors - self.mean) / self.scale, -8, 8) @ inner + bias, 0) @ outer + shift[0]

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(vectors) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(vectors: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 20, seed: int = 0) -> Classifier:
    """Train on 0/1 labels with Adam; each fifth row sets the temperature. One class alone gives a constant score."""
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    size = vectors.shape[1]
    made = Classifier(np.zeros(size), np.ones(size), [np.zeros((size, hidden)), np.zeros(hidden), np.zeros(hidden),
                                                      np.array([np.log(share / (1 - share))])])
    if len(np.unique(labels)) < 2:
        return made
    order = rng.permutation(len(labels))
    kept_out, order = order[::5], np.delete(order, np.s_[::5])
    made.mean, made.scale = vectors[order].mean(0), vectors[order].std(0) + 1e-3
    made.weights[0], made.weights[2] = rng.normal(0, size ** -0.5, (size, hidden)), rng.normal(0, hidden ** -0.5, hidden)
    x = np.clip((vectors - made.mean) / made.scale, -8, 8)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in made.weights]
    step = 0
    for _ in range(epochs):
        rng.shuffle(order)
        for at in range(0, len(order), 128):
            rows = order[at:at + 128]
            inner, bias, outer, shift = made.weights
            active = np.maximum(x[rows] @ inner + bias, 0)
            error = (sigmoid(active @ outer + shift[0]) - labels[rows]) / len(rows)
            back = np.outer(error, outer) * (active > 0)
            step += 1
            for w, g, (m, v) in zip(made.weights, (x[rows].T @ back + 1e-4 * inner, back.sum(0), active.T @ error, error.sum(keepdims=True)), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.002 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    logits, truth = made.logits(vectors[kept_out]), labels[kept_out]
    loss = lambda t: -np.mean(np.log(np.where(truth == 1, sigmoid(logits / t), sigmoid(-logits / t))))
    made.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return made


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 20_000, text: str = "text", key: str = "doc_id") -> Classifier:
    """Add up word contexts over all of ``docs``, then fit on at most ``most`` labelled documents, chosen by the hash of their key.

    ``labels`` has ``key`` and a 0/1 column ``label``; rows with nulls in either are left
    out, as are keys that ``docs`` lacks.
    """
    files = contexts.train(docs, text)
    chosen = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna().dropDuplicates(["key"])
              .orderBy(F.xxhash64("key"), "key").limit(most))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")  # ``most`` rows
    rows = (with_text_columns(texts, "vector binary", lambda: lambda column: [[v.tobytes() for v in text_vectors(column, files)]])
            .select("key", "label", "vector").dropDuplicates(["key"]).toArrow().sort_by("key"))
    vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float32)
    made = fit(vectors.reshape(-1, SIZE + 1 + contexts.SIZE), rows["label"].to_numpy())
    made.contexts = files
    return made


def score(docs: DataFrame, classifier: Classifier, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1 for each whole text (null: as empty), to ``docs``; it replaces such a column."""
    return with_text_columns(docs, "score double", lambda: lambda column: [classifier.probabilities(text_vectors(column, classifier.contexts))], text)
