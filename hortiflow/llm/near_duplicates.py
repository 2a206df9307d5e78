"""Group documents with nearly equal sets of word shingles: a multi-index Hamming join over MinHash signatures.

A signature has ``CHUNKS * WIDTH`` symbols, each the least hash of the set under another
function; symbols of two sets agree with the probability of their similarity. Signatures
that differ in fewer than ``2 * CHUNKS`` symbols have a chunk with at most one difference.
Leaving out each symbol of each chunk in turn enumerates these differences, so all such
pairs share a key. Beyond that distance pairs are still found by chance: of pairs with a
similarity of 0.8, all but one in ten million meet.

Pairs that meet are compared unless their sketches prove them too different: each of
``CELLS`` bits tells whether a cell holds an odd number of the set's shingles, so the bits
in which two sets disagree count the shingles that only one of them has. Of sets with more
than ``SKETCHED`` shingles every second, fourth, ... shingle counts. The limit on these bits
lies ``SIGMAS`` standard deviations above what the least similar linked pair has.

Equal sets count as one. In a group that shares a key, every set is first compared with the
pivot, the set that meets most others over all keys; in a group of copies that is the text
they come from. Afterwards only sets that are still apart are compared with each other, so
the pairs of a large group are never listed. All comparisons use the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hortiflow.llm.arrays import run_starts, store_keys
from hortiflow.llm.frames import pieces, with_text_columns, without
from hortiflow.llm.tokens import WHITE_SPACE, mix, ngrams, word_batches
from hortiflow.operators.graph import min_label_components
from hortiflow.session import fresh_path

CHUNKS, WIDTH = 12, 5
CELLS, SKETCHED, SIGMAS = 1024, 2000, 6
_FACTORS = (mix(np.arange(CHUNKS * WIDTH, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_PLACES = mix(np.arange(1, CHUNKS * WIDTH + 1, dtype=np.uint64) << np.uint64(32))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, distinct shingle hashes in order) of each text; a text of fewer words is one shingle, one without words has none."""
    for row, last, words, first in word_batches(texts, WHITE_SPACE):
        hashed = ngrams(words, size)
        for doc in range(last - row):
            a, b = first[doc], first[doc + 1]
            own = np.sort(hashed[a:b - size + 1] if b - a >= size else ngrams(words[a:b], b - a))
            yield row + doc, own[run_starts(own)]


def set_hash(shingles: np.ndarray) -> int:
    return int(mix(np.array([np.sum(mix(shingles ^ _PLACES[0]))]))[0].astype(np.int64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    low, least = shingles.astype(np.uint32), np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 1 << 13):
        np.minimum(least, (low[at:at + (1 << 13)] * _FACTORS[:, None]).min(axis=1), out=least)
    return least


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """Per signature, a key for each chunk with each one of its symbols left out."""
    symbols = mix(signatures.astype(np.uint64) ^ _PLACES).reshape(len(signatures), CHUNKS, WIDTH)
    return mix(symbols.sum(axis=2, dtype=np.uint64)[:, :, None] - symbols).reshape(len(signatures), -1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """How often the set was halved before its shingles were counted, then the parities of all cells as the bits of ``CELLS / 64`` numbers."""
    halved = max(0, int(np.ceil(np.log2(len(shingles) / SKETCHED))))
    cells = (shingles >> np.uint64(32)).astype(np.int64)
    odd = np.bincount(cells[(cells // CELLS) % (1 << halved) == 0] % CELLS, minlength=CELLS) & 1
    return np.concatenate([np.array([halved], np.uint64), np.packbits(odd.astype(bool)).view(np.uint64)])


def sign(docs: DataFrame, size: int = 4, text: str = "text") -> DataFrame:
    """Add ``n_shingles`` and ``set_hash`` (null for texts without words) to ``docs``."""
    def work(texts: pa.Array) -> list:
        counts, hashes = [0] * len(texts), [None] * len(texts)
        for row, shingles in shingle_sets(texts, size):
            if len(shingles):
                counts[row], hashes[row] = len(shingles), set_hash(shingles)
        return [counts, hashes]

    return with_text_columns(docs, "n_shingles bigint, set_hash bigint", lambda: work, text)


def _chunks(docs: DataFrame, size: int) -> DataFrame:
    """(set_hash, n, sketch, keys) of each set, at least once in each task: its hash, size, sketch and chunk keys."""
    def run(batches):
        seen: set[int] = set()
        for whole in batches:
            for batch in pieces(whole):
                names, counts, signatures, sketches = [], [], [], []
                for _, shingles in shingle_sets(batch.column(0), size):
                    if len(shingles) and (name := set_hash(shingles)) not in seen:
                        seen.add(name)
                        names.append(name)
                        counts.append(len(shingles))
                        signatures.append(signature(shingles))
                        sketches.append(sketch(shingles))
                if len(seen) > 1_000_000:
                    seen.clear()
                if names:
                    rows = (pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1).view(np.int64)), x.shape[1]).cast(pa.list_(pa.int64()))
                            for x in (np.stack(sketches), chunk_keys(np.stack(signatures))))
                    yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(counts, pa.int64()), *rows], ["set_hash", "n", "sketch", "keys"])

    return docs.mapInArrow(run, "set_hash bigint, n bigint, sketch array<bigint>, keys array<bigint>")


def _full_sets(docs: DataFrame, wanted, size: int) -> DataFrame:
    """(node, shingles) of the sets whose hash is in the table ``wanted``."""
    def run(batches):
        seen: set[int] = set()
        for whole in batches:
            for batch in pieces(whole):
                names, sets = [], []
                for _, shingles in shingle_sets(batch.column(0), size):
                    if len(shingles) and (name := set_hash(shingles)) not in seen:
                        names.append(name)
                        sets.append(shingles)
                if not names:
                    continue
                there = np.flatnonzero(wanted.find(np.array(names, np.int64).view(np.uint64), -1) >= 0)
                there = [int(k) for k in there if not (names[k] in seen or seen.add(names[k]))]
                yield pa.RecordBatch.from_arrays([pa.array([names[k] for k in there], pa.int64()), pa.array([sets[k].tobytes() for k in there], pa.binary())],
                                                 ["node", "shingles"])

    return docs.mapInArrow(run, "node bigint, shingles binary").groupBy("node").agg(F.first("shingles").alias("shingles"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (src, dst) whose full sets are similar enough."""
    def run(batches):
        for whole in batches:
            for batch in pieces(whole):
                linked = np.zeros(len(batch), bool)
                for k, (a, b) in enumerate(zip(batch.column("a"), batch.column("b"))):
                    both = np.sort(np.concatenate([np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)]))
                    common = np.count_nonzero(both[1:] == both[:-1])
                    linked[k] = 100 * common >= percent * (len(both) - common)
                yield batch.select(["src", "dst"]).filter(pa.array(linked))

    joined = (pairs.join(sets.select(F.col("node").alias("src"), F.col("shingles").alias("a")), "src")
              .join(sets.select(F.col("node").alias("dst"), F.col("shingles").alias("b")), "dst"))
    return joined.select("src", "dst", "a", "b").mapInArrow(run, "src bigint, dst bigint")


def _may_link(one: str, other: str, percent: int) -> Column:
    """Whether two sets may be linked, by their sizes and sketches."""
    n, m, halved = F.col(f"{one}n"), F.col(f"{other}n"), F.col(f"{one}sketch_0")
    differing = sum((F.bit_count(F.col(f"{one}sketch_{k}").bitwiseXOR(F.col(f"{other}sketch_{k}"))) for k in range(1, CELLS // 64 + 1)), F.lit(0))
    most = (n + m) * (100 - percent) / (100 + percent)  # shingles that only one of two linked sets has
    odd = (1 - F.exp(most * (-2 / CELLS) * F.pow(F.lit(0.5), halved))) / 2
    likely = CELLS * odd + SIGMAS * F.sqrt(CELLS * odd * (1 - odd)) + SIGMAS
    return ((n * 100 >= m * percent) & (m * 100 >= n * percent)
            & ((halved != F.col(f"{other}sketch_0")) | (differing <= F.least(most, likely))))


def _components(links: DataFrame) -> DataFrame:
    """(node, label) of all ends of links; the label is the same for all nodes that links connect."""
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst"))
    return min_label_components(nodes, links, [], "node").withColumnRenamed("group_id", "label")


def link_sets(texts: DataFrame, size: int = 4, percent: int = 80) -> DataFrame:
    """(set_hash, group) of each shingle set in the one text column of ``texts`` that resembles another one.

    Sets are linked if ``100 * common >= percent * all`` holds for their shingles; ``group`` is
    the same for all sets that links connect.
    """
    spark = texts.sparkSession
    folder = fresh_path(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(_chunks(texts, size).groupBy("set_hash").agg(*[F.first(c).alias(c) for c in ("n", "sketch", "keys")]).withColumnRenamed("set_hash", "node"), "signatures")
    keys = signed.select("node", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("met")).where("met > 1")
    meeting = keys.join(shared, "key").groupBy("node").agg(F.sum("met").alias("weight"), F.collect_list("key").alias("keys"))
    facts = ["node", "n", *(f"sketch_{k}" for k in range(CELLS // 64 + 1))]
    buckets = stored(meeting.join(signed.drop("keys"), "node").select(
        F.explode("keys").alias("key"), "weight", "node", "n", *(F.col("sketch")[k].alias(f"sketch_{k}") for k in range(CELLS // 64 + 1))), "buckets")
    sets = stored(_full_sets(texts, store_keys(buckets, "node", int(spark.conf.get("spark.sql.shuffle.partitions"))), size), "sets")

    pivots = buckets.groupBy("key").agg(F.max(F.struct("weight", *facts)).alias("p")).select("key", *(F.col(f"p.{c}").alias(f"pivot_{c}") for c in facts))
    near = buckets.join(pivots, "key").where((F.col("node") != F.col("pivot_node")) & _may_link("", "pivot_", percent))
    links = stored(_linked(near.select(F.col("node").alias("src"), F.col("pivot_node").alias("dst")).distinct(), sets, percent), "links")
    labels = stored(_components(links), "labels")

    own = buckets.drop("weight").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = own.groupBy("key").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b").select("key")
    apart = stored(own.join(mixed, "key", "left_semi"), "apart")
    x, y = apart.alias("x"), apart.alias("y")
    rest = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.label") < F.col("y.label")) & _may_link("x.", "y.", percent))
    more = stored(_linked(rest.select(F.col("x.node").alias("src"), F.col("y.node").alias("dst")).distinct(), sets, percent), "more")
    bridges = more
    for end in ("src", "dst"):
        bridges = bridges.join(labels.select(F.col("node").alias(end), "label"), end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
    joined = _components(bridges.distinct()).select(F.col("node").alias("label"), F.col("label").alias("group"))
    nodes = labels.union(more.select("src", "src").union(more.select("dst", "dst")).distinct().join(labels, F.col("src") == labels["node"], "left_anti"))
    return nodes.join(joined, "label", "left").select(F.col("node").alias("set_hash"), F.coalesce("group", "label").alias("group"))


def group_documents(docs: DataFrame, size: int = 4, percent: int = 80, text: str = "text", row_id: str = "doc_id", keep_text: bool = True) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``kept`` and ``component_hash`` to ``docs``.

    ``component_id`` is the least id among the documents that links connect, a document
    without words being alone; ``kept`` is true where it is the document's own id. Null ids
    are never kept if another document of the group has an id. Rows with equal ids fare
    alike. ``component_hash`` tells groups apart even if they share an id or have none; it is
    null for texts without words. Columns of ``docs`` with the new names are replaced.
    """
    signed = without(sign(docs, size, text), ["component_id", "kept", "component_hash", "group", *([] if keep_text else [text])])
    groups = link_sets(docs.select(text), size, percent)
    ids = (sign(docs.select(row_id, text), size, text).select(F.col(row_id).alias("_id"), "set_hash").dropna(subset=["set_hash"])
           .groupBy("set_hash").agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("_n")).join(groups, "set_hash", "left"))
    alone = ids.where("group is null and _n > 1").select("set_hash", F.col("_id").alias("component_id"), F.col("set_hash").alias("group"))
    linked = ids.where("group is not null")
    least = linked.groupBy("group").agg(F.min("_id").alias("component_id"))
    classes = alone.union(linked.join(least, "group").select("set_hash", "component_id", "group"))
    own = F.coalesce("component_id", row_id)
    return (signed.join(classes, "set_hash", "left").withColumn("component_id", own)
            .withColumn("kept", F.col(row_id).eqNullSafe(F.col("component_id")))
            .withColumn("component_hash", F.coalesce("group", "set_hash")).drop("set_hash", "group"))
