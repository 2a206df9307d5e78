"""Word vectors by random indexing: what stands next to a word, added up over the whole corpus.

Every word has a fixed random index vector with ``MARKS`` entries of +1 or -1. Passing over
the texts, the index vectors of the words up to ``REACH`` places away are added to a
word's row, so that words used alike get rows alike. Rows are found by hash: their number is
fixed, so the table has the same size whatever the corpus, and words that meet in a row
share it. Each task adds up its own table and sends it as compressed stretches of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from hortiflow.llm.arrays import map_array, run_starts, write_array
from hortiflow.llm.tokens import WHITE_SPACE, word_batches
from hortiflow.session import fresh_path

ROWS = 1 << 17
SIZE = 64
MARKS = 2
REACH = 2
STRETCHES = 32
CHUNK = 1 << 16  # words whose vectors are held at once


def rows_of(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(ROWS - 1)).astype(np.int64)


def add_neighbours(table: np.ndarray, words: np.ndarray, first: np.ndarray) -> None:
    """Add the index vectors of each word's neighbours within its text to its row of the flat ``table``."""
    rows, texts = rows_of(words) * SIZE, np.repeat(np.arange(len(first) - 1), np.diff(first))
    for mark in range(MARKS):
        code = words >> np.uint64(20 + 8 * mark)
        place = (code & np.uint64(SIZE - 1)).astype(np.int64)
        sign = 1 - 2 * ((code >> np.uint64(7)) & np.uint64(1)).astype(np.int32)
        for away in range(1, REACH + 1):
            near = texts[:-away] == texts[away:]
            np.add.at(table, (rows[:-away] + place[away:])[near], sign[away:][near])
            np.add.at(table, (rows[away:] + place[:-away])[near], sign[:-away][near])


def train(docs: DataFrame, text: str = "text") -> list[str | None]:
    """Add up the contexts of all words of ``docs``; returns the files of the table, None for stretches without words."""
    folder = fresh_path(docs.sparkSession, "contexts")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            for *_, words, first in word_batches(batch.column(0), WHITE_SPACE):
                if len(words):
                    table = np.zeros(ROWS * SIZE, np.int32) if table is None else table
                    add_neighbours(table, words, first)
        for k, own in enumerate(() if table is None else np.split(table, STRETCHES)):
            if own.any():
                yield pa.RecordBatch.from_pydict({"stretch": pa.array([k], pa.int32()), "block": [zstandard.compress(own.tobytes(), 1)]})

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, block in zip(batch["stretch"].to_pylist(), batch["block"]):
                sums.setdefault(k, np.zeros(ROWS * SIZE // STRETCHES))
                sums[k] += np.frombuffer(zstandard.decompress(block.as_py()), np.int32)
        for k, own in sums.items():
            vectors = own.reshape(-1, SIZE)
            vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
            yield pa.RecordBatch.from_pydict({"stretch": pa.array([k], pa.int32()), "file": [write_array(folder, vectors.astype(np.float32).reshape(-1))]})

    found = dict(docs.select(text).mapInArrow(add_up, "stretch int, block binary").repartition(STRETCHES, "stretch")
                 .mapInArrow(store, "stretch int, file string").collect())  # one row per stretch
    return [found.get(k) for k in range(STRETCHES)]


@lru_cache(maxsize=1)
def _load(files: tuple[str | None, ...]) -> np.ndarray:
    return np.concatenate([map_array(f) if f else np.zeros(ROWS * SIZE // STRETCHES, np.float32) for f in files]).reshape(-1, SIZE)


def pooled(files: list[str | None], texts: pa.Array) -> np.ndarray:
    """The mean of the vectors of each text's words; zeros for texts without words."""
    table, out = _load(tuple(files)), np.zeros((len(texts), SIZE), np.float32)
    for row, last, words, first in word_batches(texts, WHITE_SPACE):
        counts = np.diff(first)
        owners, rows = np.repeat(np.arange(row, last), counts), rows_of(words)
        for at in range(0, len(words), CHUNK):
            own = owners[at:at + CHUNK]
            starts = run_starts(own)
            out[own[starts]] += np.add.reduceat(table[rows[at:at + CHUNK]], starts)
        out[row:last] /= np.maximum(counts, 1)[:, None]
    return out
