"""Find passages of benchmark items in documents with Wu-Manber multi-pattern search over words.

A pattern is each run of ``size`` words of an item, or a shorter item whole. Words
are runs of letters and digits, with A to Z in lower case. The search looks at the
last two words of the window before it: a table of word pairs tells how far the
window can move without missing a pattern, so most words are never looked at. A pair
that ends patterns selects a bucket, and a comparison with its patterns, word by
word, confirms the occurrence. Patterns of equal length share tables.

Items are compiled in blocks of bounded size, which tasks load one at a time from
the shared work folder; one pass over the documents serves all blocks.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflow.llm.frames import with_text_columns
from hortiflow.llm.tokens import NOT_ALPHANUMERIC, ngrams, word_batches
from hortiflow.session import fresh_path

BLOCK_BYTES = 8 << 20
FOUND = "n_words bigint, hits array<struct<first:bigint,last:bigint>>, items array<string>"


class Patterns:
    """Shift table and buckets for patterns of one length."""

    def __init__(self, length: int) -> None:
        self.length, self.block = length, min(2, length)
        self.shifts: dict[int, int] = {}
        self.buckets: dict[int, dict[bytes, list[str]]] = defaultdict(dict)

    def add(self, words: np.ndarray, item: str) -> None:
        blocks = ngrams(words, self.block).tolist()
        for at, block in enumerate(blocks):
            self.shifts[block] = min(self.shifts.get(block, len(blocks)), len(blocks) - 1 - at)
        owners = self.buckets[blocks[-1]].setdefault(words.tobytes(), [])
        if item not in owners:
            owners.append(item)

    def search(self, words: np.ndarray):
        """(index of the first word, items) of every occurrence."""
        blocks, at = ngrams(words, self.block).tolist(), self.length - self.block
        farthest, shift, reach = at + 1, self.shifts.get, self.length - self.block
        while at < len(blocks):
            if step := shift(blocks[at], farthest):
                at += step
                continue
            first = at - reach
            if items := self.buckets[blocks[at]].get(words[first:first + self.length].tobytes()):
                yield first, items
            at += 1


def compile_items(items: list[tuple[str, str]], size: int) -> list[Patterns]:
    """Patterns of (item id, text) pairs, by length."""
    found: dict[int, Patterns] = {}
    names, texts = [str(i) for i, _ in items], pa.array([t for _, t in items], pa.large_string())
    for row, last, words, first in word_batches(texts, NOT_ALPHANUMERIC):
        for item in range(row, last):
            own = words[first[item - row]:first[item - row + 1]]
            length = min(size, len(own))
            if length:
                patterns = found.setdefault(length, Patterns(length))
                for at in range(len(own) - length + 1):
                    patterns.add(own[at:at + length], names[item])
    return list(found.values())


@lru_cache(maxsize=1)
def _load(address: str) -> list[Patterns]:
    store, path = fs.FileSystem.from_uri(address)
    with store.open_input_stream(path) as source:
        return pickle.loads(source.read())


def spans(hit: np.ndarray) -> list[tuple[int, int]]:
    """(first, last) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def find_items(docs: DataFrame, items: DataFrame, size: int = 10, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add to ``docs`` what its texts share with ``items``.

    ``n_words`` counts a text's words, ``hits`` has the first and last word (from 0) of
    each stretch covered by patterns, and ``items`` the ids of the items concerned, as
    sorted strings. Null texts have no words, null or wordless items no patterns; rows
    that share an item id count as one item; a null id is the empty string. Columns of
    ``docs`` with the new names are replaced.
    """
    folder = fresh_path(docs.sparkSession, "patterns")
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).distinct().collect()
        with store.open_output_stream(f"{path}/{k}") as out:
            out.write(pickle.dumps(compile_items([(r["id"], r["text"]) for r in rows], size)))

    def start():
        def work(texts: pa.Array) -> list:
            counts, hits, names = np.zeros(len(texts), np.int64), [[] for _ in texts], [set() for _ in texts]
            parts = list(word_batches(texts, NOT_ALPHANUMERIC))
            marks = [np.zeros(len(words), bool) for *_, words, _ in parts]
            for k in range(blocks):
                for patterns in _load(f"{folder}/{k}"):
                    for (row, last, words, first), mark in zip(parts, marks):
                        for at, found in patterns.search(words):
                            doc = int(np.searchsorted(first, at, "right")) - 1
                            if at + patterns.length <= first[doc + 1]:
                                mark[at:at + patterns.length] = True
                                names[row + doc].update(found)
            for (row, last, words, first), mark in zip(parts, marks):
                counts[row:last] = np.diff(first)
                for doc in range(row, last):
                    if names[doc]:
                        hits[doc] = [{"first": a, "last": b} for a, b in spans(mark[first[doc - row]:first[doc - row + 1]])]
            return [counts, hits, [sorted(x) for x in names]]
        return work

    return with_text_columns(docs, FOUND, start, text)
