"""Interpolated modified Kneser-Ney bigram model: counted in Spark, scored from memory-mapped arrays.

Words are runs of non-white-space characters with A to Z in lower case. Each text
ends with an end mark, which is a token, and follows a begin mark, which is not;
null and empty texts consist of the end mark alone. Training passes over the texts
twice: for the counts of words, then for the counts of word pairs, from which come
the statistics that discounting and backing off need. All of them lie in files of
sorted keys in the shared work folder; workers map those files and look up many
keys at once.

With c(v,w) the count of a pair, N1, N2 and N3 the numbers of words that follow v
once, twice and more often, and D1 to D3 the discounts:

    p(w|v) = max(c(v,w) - D, 0) / c(v) + (D1 N1 + D2 N2 + D3 N3) / c(v) * p(w)

p(w) comes in the same way from the number of different words before w, and backs
off to an equal share for each known word and one unknown word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hortiflow.llm.arrays import KeyCounts, RowTable, SortedTable, by_range, pack, run_starts, sum_by_key, unpack, write_array
from hortiflow.llm.frames import with_text_columns
from hortiflow.llm.tokens import WHITE_SPACE, mix, unmix, word_batches
from hortiflow.session import fresh_path

END = np.uint64(0x5EED0E4D)
WIDTH = 1 << 20  # words whose statistics share one file
LOW = np.uint64(0xFFFFFFFF)
SCORES = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


@dataclass
class Model:
    """Tables and totals of a trained model.

    A word's id is its rank by hash; the begin mark has the id ``vocabulary``. The
    columns of ``statistics`` are c(v), N1, N2, N3, the number of different words
    before the word, and the word's own count.
    """

    words: SortedTable
    pairs: SortedTable
    statistics: RowTable
    tokens: int
    vocabulary: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    pair_types: int
    word_backoff: float


def token_batches(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row, word hashes with an end mark after each text, and where each text begins (one more at the end)."""
    for row, last, words, first in word_batches(texts, WHITE_SPACE):
        yield row, last, np.insert(words, first[1:], END), first + np.arange(len(first))


def pair_keys(ids: np.ndarray, first: np.ndarray, begin: int) -> np.ndarray:
    """(previous word, word) of each token as one evenly spread 64-bit key."""
    before = np.empty(len(ids), np.int64)
    before[1:] = ids[:-1]
    before[first[:-1]] = begin
    return mix((before.astype(np.uint64) << np.uint64(32)) | (ids.astype(np.uint64) & LOW))


def discounts(seen: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and more, from how many types were seen one to four times.

    Tables too small to have all four take 0.5, 1 and 1.5.
    """
    if not all(seen[:4]):
        return np.array([0, 0.5, 1, 1.5])
    y = seen[0] / (seen[0] + 2 * seen[1])
    return np.array([0, *(min(max(k - (k + 1) * y * seen[k] / seen[k - 1], 0.05), k) for k in (1, 2, 3))])


def _count(docs: DataFrame, text: str, parts: int, keys_of: Callable[[pa.Array], Iterator[np.ndarray]]) -> DataFrame:
    """Packed blocks (part, block) of the counted keys that ``keys_of`` finds in the texts."""
    def run(batches):
        def blocks(counted):
            for keys, counts in counted:
                part, block = zip(*by_range(keys, parts, counts))
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(block, pa.binary())], ["part", "block"])

        held = KeyCounts()
        for batch in batches:
            for keys in keys_of(batch.column(0)):
                yield from blocks(held.add(keys))
        yield from blocks(held.rest())

    return docs.select(text).mapInArrow(run, "part int, block binary")


def _total(group: pa.Table) -> tuple[np.ndarray, ...]:
    return sum_by_key(*(np.concatenate(x) for x in zip(*map(unpack, group["block"].to_pylist()))))


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def train(docs: DataFrame, text: str = "text", parts: int | None = None) -> Model:
    """Count a model over the whole ``text`` column; a table without rows gives a model that knows no word.

    ``parts`` is the number of files per table, by default the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = fresh_path(spark, "language-model")
    word_file = pa.schema([("part", pa.int32()), ("n", pa.int64()), ("total", pa.int64()), ("keys", pa.string())])

    def store_words(group: pa.Table) -> pa.Table:
        keys, counts = _total(group)
        return _rows([(group["part"][0].as_py(), len(keys), int(counts.sum()), write_array(folder, keys))], word_file)

    found = {r["part"]: r for r in _count(docs, text, parts, lambda texts: (tokens for *_, tokens, _ in token_batches(texts)))
             .groupBy("part").applyInArrow(store_words, "part int, n bigint, total bigint, keys string").collect()}
    firsts = np.cumsum([0, *(found[k]["n"] if k in found else 0 for k in range(parts))]).tolist()
    vocabulary = firsts[-1]
    if vocabulary >= 1 << 32:
        raise ValueError("the model holds at most 4 billion different words")
    words = SortedTable([found[k]["keys"] if k in found else None for k in range(parts)], firsts=firsts)

    def keys_of(texts: pa.Array) -> Iterator[np.ndarray]:
        for *_, tokens, first in token_batches(texts):
            yield pair_keys(words.find(tokens), first, vocabulary)

    made = pa.schema([("words", pa.int32()), ("part", pa.int32()), ("block", pa.binary()), ("keys", pa.string()),
                      ("counts", pa.string()), ("types", pa.list_(pa.int64()))])

    def store_pairs(group: pa.Table) -> pa.Table:
        """Write one file of pairs, and pass on what its pairs add to the statistics of each word."""
        keys, counts = _total(group)
        rows = [(-1, group["part"][0].as_py(), None, write_array(folder, keys), write_array(folder, counts.astype(np.uint32)),
                 [*(int((counts == k).sum()) for k in (1, 2, 3, 4)), len(keys)])]
        plain = unmix(keys)
        once, twice, more = (np.int64(1) * x for x in (counts == 1, counts == 2, counts > 2))
        for ids, *values in (sum_by_key(plain >> np.uint64(32), counts, once, twice, more),
                             sum_by_key(plain & LOW, np.ones_like(counts), counts)):
            ranges = ids // np.uint64(WIDTH)
            for a, b in zip(at := run_starts(ranges), [*at[1:], len(ids)]):
                rows.append((int(ranges[a]), None, pack(ids[a:b], *(v[a:b] for v in values)), None, None, None))
        return _rows(rows, made)

    (_count(docs, text, parts, keys_of).groupBy("part")
     .applyInArrow(store_pairs, "words int, part int, block binary, keys string, counts string, types array<bigint>")
     .write.parquet(f"{folder}/pairs.parquet"))
    stored = spark.read.parquet(f"{folder}/pairs.parquet")
    files = {r["part"]: r for r in stored.where("words < 0").select("part", "keys", "counts", "types").collect()}
    statistics_file = pa.schema([("words", pa.int32()), ("file", pa.string()), ("types", pa.list_(pa.int64()))])

    def store_statistics(group: pa.Table) -> pa.Table:
        part = group["words"][0].as_py()
        out = np.zeros((min(WIDTH, vocabulary + 1 - part * WIDTH), 6), np.uint32)
        for block in group["block"].to_pylist():
            keys, *values = unpack(block)
            at = (keys - np.uint64(part * WIDTH)).astype(np.int64)
            for column, value in zip(range(4) if len(values) == 4 else (4, 5), values):
                out[at, column] += value
        return _rows([(part, write_array(folder, out.reshape(-1)), [int((out[:, 4] == k).sum()) for k in (1, 2, 3, 4)])], statistics_file)

    ranges = {r["words"]: r for r in stored.where("words >= 0").select("words", "block").groupBy("words")
              .applyInArrow(store_statistics, "words int, file string, types array<bigint>").collect()}
    pair_types = np.sum([r["types"] for r in files.values()] or [[0] * 5], axis=0)
    word_types = np.sum([r["types"] for r in ranges.values()] or [[0] * 4], axis=0)
    off = discounts(word_types)
    backoff = off @ [0, *word_types[:2], vocabulary - word_types[:2].sum()] / max(pair_types[4], 1) if vocabulary else 1.0
    return Model(words, SortedTable([files[k]["keys"] if k in files else None for k in range(parts)],
                                    [files[k]["counts"] if k in files else None for k in range(parts)]),
                 RowTable([ranges[k]["file"] if k in ranges else None for k in range(vocabulary // WIDTH + 1)], WIDTH, 6),
                 sum(r["total"] for r in found.values()), vocabulary, discounts(pair_types), off, int(pair_types[4]), float(backoff))


def log_probabilities(model: Model, ids: np.ndarray, first: np.ndarray, own: np.ndarray) -> np.ndarray:
    """log10 p(word | previous word) per token; ``own`` has the statistics of the tokens themselves."""
    before = np.empty_like(own)
    before[1:] = own[:-1]
    before[first[:-1]] = model.statistics.take(np.array([model.vocabulary]))
    kinds = own[:, 4]
    single = np.maximum(kinds - model.word_discounts[np.minimum(kinds, 3)], 0) / max(model.pair_types, 1)
    single += model.word_backoff / (model.vocabulary + 1)
    known = np.flatnonzero(ids >= 0)
    counts = np.zeros(len(ids), np.int64)
    counts[known] = model.pairs.find(pair_keys(ids, first, model.vocabulary)[known])
    followed = np.maximum(before[:, 0], 1)
    held_back = np.where(before[:, 0] > 0, before[:, 1:4] @ model.pair_discounts[1:] / followed, 1.0)
    return np.log10(np.maximum(counts - model.pair_discounts[np.minimum(counts, 3)], 0) / followed + held_back * single)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add each text's token counts and log10 probabilities to ``docs``.

    ``score`` is the model's; ``base_score`` adds up log10((c + 0.5) / (N + 0.5 (V + 1)))
    over the tokens, c being a token's count among the N training tokens of V kinds.
    Columns of ``docs`` with these names are replaced. Perplexity is 10 ** (-score / n_tokens).
    """
    def start():
        def work(texts: pa.Array) -> list[np.ndarray]:
            out = [np.zeros(len(texts), t) for t in (np.int64, np.int64, np.int64, float, float)]
            for row, last, tokens, first in token_batches(texts):
                ids = model.words.find(tokens, -1)
                own = model.statistics.take(ids)
                base = np.log10((own[:, 5] + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
                sums = (np.diff(first), np.add.reduceat(np.int64(1) * (ids >= 0), first[:-1]), model.tokens,
                        np.add.reduceat(base, first[:-1]), np.add.reduceat(log_probabilities(model, ids, first, own), first[:-1]))
                for column, value in zip(out, sums):
                    column[row:last] = value
            return out
        return work

    return with_text_columns(docs, SCORES, start, text)
