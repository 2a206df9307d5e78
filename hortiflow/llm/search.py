"""Exact BM25 search of documents like given ones: an inverted index for each shard of the corpus, merged by global statistics.

A first pass counts in how many documents each word occurs. Queries are whole texts, with
all their words that other documents have too. A second pass takes the corpus in shards of
bounded size: each builds an inverted index and answers all queries. A query of hundreds of
words meets nearly every document, and bounds on scores rule out few of them, so all
postings of its words are added up: those of common words for many queries at once, by matrix
products. All shards use the same statistics, so the best of their answers are the best of the
corpus. A task keeps only the best answers of all its shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hortiflow.llm.arrays import KeyCounts, SortedTable, by_range, map_array, run_starts, sum_by_key, unpack, write_array
from hortiflow.llm.frames import pieces
from hortiflow.llm.tokens import WHITE_SPACE, word_batches
from hortiflow.session import fresh_path

K1, B = 1.2, 0.75
COMMON = 10  # words that at least one of so many documents holds are added up by matrix products
TOGETHER = 128  # queries in one matrix product
ROUGH = 1 - 1e-9  # sums that differ only in their order are closer than this
SHARD_WORDS = 4_000_000
TASKS_PER_CORE = 2


@dataclass
class Statistics:
    """How many documents hold each word, how many documents there are, and their mean length in words."""

    found_in: SortedTable
    documents: int
    mean_length: float

    def rarity(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = self.found_in.find(words)
        return n, np.log1p((self.documents - n + 0.5) / (n + 0.5))


def word_counts(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, text, count) for the different words of each text, by word, then text."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.argsort(words, kind="stable")
    words, doc = words[order], doc[order]
    at = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])])) if len(words) else np.zeros(0, np.int64)
    return words[at], doc[at], np.diff(at, append=len(words))


def count_words(texts: DataFrame) -> Statistics:
    """Statistics over the one text column of ``texts``."""
    parts, folder = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), fresh_path(texts.sparkSession, "word-counts")

    def run(batches):
        held, documents, length = KeyCounts(), 0, 0
        rows = lambda x: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*x), (pa.int32(), pa.binary(), pa.int64(), pa.int64()))], ["part", "block", "documents", "words"])
        blocks = lambda counted: rows([(part, block, 0, 0) for part, block in by_range(counted[0], parts, counted[1])])
        for batch in batches:
            for row, last, words, first in word_batches(batch.column(0), WHITE_SPACE):
                documents, length = documents + last - row, length + len(words)
                yield from map(blocks, held.add(word_counts(words, first)[0]))
        yield from (blocks(c) for c in held.rest() if len(c[0]))
        yield rows([(0, None, documents, length)])

    def store(group: pa.Table) -> pa.Table:
        found = [unpack(b) for b in group["block"].to_pylist() if b is not None]
        keys, counts = sum_by_key(*(np.concatenate(x) for x in zip(*found))) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        return pa.table({"part": pa.array([group["part"][0].as_py()], pa.int32()), "keys": [write_array(folder, keys) if found else None], "counts": [write_array(folder, counts.astype(np.uint32)) if found else None],
                         "documents": [sum(group["documents"].to_pylist())], "words": [sum(group["words"].to_pylist())]},
                        schema=pa.schema([("part", pa.int32()), ("keys", pa.string()), ("counts", pa.string()), ("documents", pa.int64()), ("words", pa.int64())]))

    files = {r["part"]: r for r in texts.mapInArrow(run, "part int, block binary, documents bigint, words bigint").groupBy("part")
             .applyInArrow(store, "part int, keys string, counts string, documents bigint, words bigint").collect()}
    documents = sum(r["documents"] for r in files.values())
    return Statistics(SortedTable([files[k]["keys"] if k in files else None for k in range(parts)], [files[k]["counts"] if k in files else None for k in range(parts)]),
                      documents, sum(r["words"] for r in files.values()) / max(documents, 1))


def store_queries(queries: DataFrame, statistics: Statistics, query_words: int | None = None) -> list[list[str]]:
    """Write the weighted words of (id, text) rows, all or the ``query_words`` weightiest, in blocks of three arrays: words in order, query ids, weights."""
    folder = fresh_path(queries.sparkSession, "search-queries")

    def run(batches):
        for whole in batches:
            for batch in pieces(whole):
                ids, found = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64), []
                for row, _, words, first in word_batches(batch.column(1), WHITE_SPACE):
                    words, doc, counts = word_counts(words, first)
                    n, rarity = statistics.rarity(words)
                    weight = np.where(n > 1, rarity * counts, 0)
                    order = np.lexsort((words, -weight, doc))
                    place = np.arange(len(order)) - np.searchsorted(doc[order], doc[order])
                    best = order[(weight[order] > 0) & (query_words is None or place < query_words)]
                    found.append((words[best], ids[row + doc[best]], weight[best]))
                words, owner, weight = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(words)
                yield pa.RecordBatch.from_arrays([pa.array([[write_array(folder, x[order]) for x in (words, owner, weight)]])], ["files"])

    return [r["files"] for r in queries.mapInArrow(run, "files array<string>").collect()]


class Postings(NamedTuple):
    """Documents that hold words of a query, and what each occurrence adds to the score."""

    docs: np.ndarray
    scores: np.ndarray


class Common(NamedTuple):
    """What a query's common words add to the score: ``rough`` for all documents, and their rows and weights to add up in order."""

    rough: np.ndarray
    parts: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    def exact(self, docs: np.ndarray) -> np.ndarray:
        """The sums word by word. Matrix products add in any order, so equal texts might differ by a last digit there."""
        return np.cumsum(self.parts[np.ix_(self.rows, docs)] * self.weights[:, None], axis=0)[-1] if len(self.rows) else np.zeros(len(docs))


def best_matches(lists: list[Postings], k: int, common: Common | None = None, least: float = 0.0) -> list[tuple[float, int]]:
    """The ``k`` documents of greatest score, ``least`` or more, as (score, -number); of equal scores, those of least number."""
    total = np.bincount(np.concatenate([p.docs for p in lists]), np.concatenate([p.scores for p in lists]), len(common.rough) if common else 0)
    rough = total + common.rough if common else total
    near = np.flatnonzero(rough >= max(least * ROUGH, np.finfo(float).tiny))
    if len(near) > k:
        near = near[rough[near] >= np.partition(rough[near], -k)[-k] * ROUGH]
    scores = total[near] + common.exact(near) if common else total[near]
    best = np.argsort(-scores, kind="stable")[:k]
    return list(zip(scores[best].tolist(), (-near[best]).tolist()))


class Best:
    """The best documents so far for each query of a block: scores in descending order, 0 where there is none yet."""

    def __init__(self, files: list[str], k: int):
        self.queries = np.unique(map_array(files[1]))
        self.scores, self.docs = np.zeros((len(self.queries), k)), np.zeros((len(self.queries), k), np.int64)

    def add(self, at: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores[at], scores]), np.concatenate([self.docs[at], docs])
        order = np.lexsort((docs, -scores))[:self.scores.shape[1]]
        self.scores[at], self.docs[at] = scores[order], docs[order]

    def rows(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.scores)
        return pa.RecordBatch.from_arrays([pa.array(self.queries[query], pa.int64()), pa.array(self.docs[query, place]), pa.array(self.scores[query, place])],
                                          ["query_id", "doc_id", "score"])


def answer(ids: np.ndarray, words: np.ndarray, first: np.ndarray, statistics: Statistics, queries: list[list[str]], best: list[Best]) -> None:
    """Add one shard's documents to the best ones of each query."""
    order = np.argsort(ids, kind="stable")
    number = np.empty(len(ids), np.int64)
    number[order] = np.arange(len(ids))
    terms, doc, counts = word_counts(words, first)
    length, doc = np.diff(first)[doc], number[doc]
    parts = counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / max(statistics.mean_length, 1e-9)))
    starts = np.append(run_starts(terms), len(terms))
    own, sizes = terms[starts[:-1]], np.diff(starts)
    common = statistics.found_in.find(own) * COMMON >= statistics.documents  # the same in all shards, so equal texts get equal sums
    row, dense = np.cumsum(common) - 1, np.repeat(common, sizes)
    often = np.zeros((np.count_nonzero(common), len(ids)))
    often[np.repeat(row, sizes)[dense], doc[dense]] = parts[dense]
    for files, found in zip(queries, best):
        wanted, owner, weight = map(map_array, files)
        place = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
        there = np.flatnonzero(own[place] == wanted)
        there = there[np.argsort(owner[there], kind="stable")]
        place, weight, query = place[there], weight[there], np.searchsorted(found.queries, owner[there])
        bounds = np.searchsorted(query, np.arange(len(found.queries) + 1))
        for block in range(0, len(found.queries), TOGETHER):
            a, b = bounds[block], bounds[min(block + TOGETHER, len(found.queries))]
            a += np.flatnonzero(common[place[a:b]])
            weights = np.zeros((TOGETHER, len(often)))
            weights[query[a] - block, row[place[a]]] = weight[a]
            for at, rough in enumerate(weights @ often, block):
                if at == len(found.queries):
                    break
                run = slice(bounds[at], bounds[at + 1])
                words, heavy = place[run], weight[run]
                many = common[words]
                rare, n = words[~many], sizes[words[~many]]
                hits = np.arange(n.sum()) + np.repeat(starts[rare] - np.cumsum(n) + n, n)
                lists = [Postings(doc[hits], parts[hits] * np.repeat(heavy[~many], n))]
                new = best_matches(lists, found.scores.shape[1], Common(rough, often, row[words[many]], heavy[many]), found.scores[at, -1])
                if new:
                    scores, docs = map(np.array, zip(*new))
                    found.add(at, scores, ids[order[-docs]])


def search_shards(batches: Iterable[pa.RecordBatch], statistics: Statistics, queries: list[list[str]], k: int, shard_words: int) -> Iterator[pa.RecordBatch]:
    """(query_id, doc_id, score) of each query's ``k`` best documents among all (id, text) rows, taken shard by shard."""
    def shards():
        ids, words, lengths, n = [], [], [], 0
        for batch in batches:
            own = batch.column(0).to_numpy()
            for row, last, found, first in word_batches(batch.column(1), WHITE_SPACE):
                ids.append(own[row:last])
                words.append(found)
                lengths.append(np.diff(first))
                n += max(len(found), int((last - row) * statistics.mean_length))  # many short texts fill a shard as well
                if n >= shard_words:
                    yield ids, words, lengths
                    ids, words, lengths, n = [], [], [], 0
        if n:
            yield ids, words, lengths

    best = [Best(files, k) for files in queries]
    for shard in shards():
        ids, words, lengths = map(np.concatenate, shard)
        if len(words):
            answer(ids, words, np.concatenate([[0], np.cumsum(lengths)]), statistics, queries, best)
    yield from (found.rows() for found in best)


def similar_documents(docs: DataFrame, queries: DataFrame, k: int = 10, query_words: int | None = None, text: str = "text", row_id: str = "doc_id",
                      shard_words: int = SHARD_WORDS) -> DataFrame:
    """(query_id, rank, doc_id, score): the ``k`` documents with the best BM25 scores for each row of ``queries``.

    Both tables have ``row_id``, a whole number, and ``text``; rows with null ids are left out.
    A query searches by all its words unless ``query_words`` bounds their number, and is its own
    best match if it is among ``docs``. Equal scores rank by id; rows with
    equal query ids are one query. Queries without a word that two documents hold have no rows.
    """
    docs = docs.select(F.col(row_id).cast("bigint").alias("id"), F.col(text).alias("text")).dropna(subset=["id"])
    queries = queries.select(F.col(row_id).cast("bigint").alias("id"), F.col(text).alias("text")).dropna(subset=["id"]).dropDuplicates(["id"])
    statistics = count_words(docs.select("text"))
    files = store_queries(queries, statistics, query_words)

    def run(batches):
        yield from search_shards(batches, statistics, files, k, shard_words)

    # Each task returns its best documents for every query, so there are as many tasks as the cluster can use, however large the corpus.
    docs = docs.coalesce(TASKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (docs.mapInArrow(run, "query_id bigint, doc_id bigint, score double").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score"))
