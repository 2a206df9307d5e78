"""SentencePiece encoding and decoding with a relational lattice.

Texts are cut wherever no piece of the model holds the two neighbouring characters, which
leaves mostly words. Each different word is encoded once: its substrings are joined to the
piece table, the matches (edges) are grouped by word, and a higher-order aggregate folds
them into the word's pieces. For unigram models the fold is the Viterbi search for the best
sum of scores. Merge models (BPE) aren't defined by a best sum: there the edges come in the
order of the merges, and each one joins two neighbouring parts if they still are apart. The
encoded words lie in sorted arrays in the shared work folder, where tasks look them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hortiflow.llm.arrays import SortedTable, map_array, range_bounds, run_starts, write_array
from hortiflow.llm.frames import pieces as cut_batch
from hortiflow.llm.frames import with_text_columns
from hortiflow.llm.tokens import hash_spans, mix, slices, text_buffers
from hortiflow.session import fresh_path

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
HELD = 150_000  # parts that a task remembers, so as not to send them again
SHORT = 62  # characters of a part whose cuts fit the bits of one number


@dataclass
class PieceModel:
    """Pieces with their scores and kinds by id; ``merges`` tells a merge model from a unigram model."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    merges: bool
    numbers: np.ndarray = field(init=False, repr=False)
    pairs: np.ndarray = field(init=False, repr=False)

    def __post_init__(self) -> None:
        inner = [p for p, k in zip(self.pieces, self.kinds) if k == NORMAL]
        letters = sorted({c for p in inner for c in p})
        self.numbers = np.zeros(0x110000, np.uint16)
        self.numbers[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.pairs = np.unique([int(self.numbers[ord(a)]) << 16 | int(self.numbers[ord(b)]) for p in inner for a, b in zip(p, p[1:])]).astype(np.uint32)

    def byte_ids(self) -> list[int]:
        """The id of the piece for each byte, or the unknown piece's id."""
        unknown = self.kinds.index(UNKNOWN)
        found = {p: i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k == BYTE}
        return [found.get(f"<0x{b:02X}>", unknown) for b in range(256)]


def read_model(path: str) -> PieceModel:
    """Read a SentencePiece model file that leaves texts as they are but for a space put before them."""
    from sentencepiece import sentencepiece_model_pb2

    stored = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as source:
        stored.ParseFromString(source.read())
    rules = stored.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
        raise ValueError(f"{path} changes texts in other ways than by a space before them")
    return PieceModel([p.piece for p in stored.pieces], [p.score for p in stored.pieces], [p.type for p in stored.pieces], stored.trainer_spec.model_type == 2)


class Cutter:
    """Cuts texts into the parts that are encoded on their own."""

    def __init__(self, model: PieceModel) -> None:
        self.numbers = model.numbers
        size = int(model.numbers.max()) + 1
        self.joined = np.zeros((size, size), bool)
        self.joined[model.pairs >> 16, model.pairs & 0xFFFF] = True

    def cut(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per slice: first and last row, characters, where parts begin (one more at the end), their hashes, and each text's first part."""
        data, offsets = text_buffers(texts)
        for row, last in slices(offsets):
            bounds = offsets[row:last + 1]
            own = data[bounds[0]:bounds[-1]]
            chars = np.frombuffer(own.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
            begin = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])[bounds - bounds[0]]
            filled = begin[:-1] < begin[1:]
            chars = np.insert(np.where(chars == 32, np.uint32(ord(SPACE)), chars), begin[:-1][filled], ord(SPACE))
            first = begin + np.concatenate([[0], np.cumsum(filled)])
            numbers = self.numbers[chars]
            apart = np.ones(len(chars), bool)
            apart[1:] = ~self.joined[numbers[:-1], numbers[1:]]
            apart[first[:-1][filled]] = True
            starts = np.append(np.flatnonzero(apart), len(chars))
            yield row, last, chars, starts, hash_spans(mix(chars.astype(np.uint64) + np.uint64(1)), starts[:-1], starts[1:]), np.searchsorted(starts[:-1], first)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes start, start + 1, ... for stretches of an array, one stretch after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def different_parts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """(hash, part) of the different parts of all texts."""
    def run(batches):
        cutter, seen = Cutter(model), set()
        for whole in batches:
            for batch in cut_batch(whole):
                for _, _, chars, starts, hashes, _ in cutter.cut(batch.column(0)):
                    order = np.argsort(hashes)
                    at = order[run_starts(hashes[order])]
                    new = [k for k, h in zip(at.tolist(), hashes[at].tolist()) if h not in seen]
                    seen.update(hashes[new].tolist())
                    text, bounds = chars.tobytes().decode("utf-32-le"), starts.tolist()
                    yield pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64)), pa.array([text[bounds[k]:bounds[k + 1]] for k in new], pa.string())], ["hash", "part"])
                    if len(seen) > HELD:
                        seen.clear()

    return docs.mapInArrow(run, "hash bigint, part string").groupBy("hash").agg(F.first("part").alias("part"))


def encode_parts(parts: DataFrame, model: PieceModel) -> DataFrame:
    """(hash, ids) of each row of ``parts`` (hash, part)."""
    spark = parts.sparkSession
    ranks = {s: k for k, s in enumerate(sorted({s for s, k in zip(model.scores, model.kinds) if k == NORMAL}, reverse=True))}
    rows = [(p, i, -s, ranks[s]) for i, (p, s, k) in enumerate(zip(model.pieces, model.scores, model.kinds)) if k == NORMAL]
    table = F.broadcast(spark.createDataFrame(rows, "piece string, id int, cost double, rank bigint"))  # the model's vocabulary
    longest = max((len(p) for p, *_ in rows), default=1)
    # Parts are dealt out before their lattices are made, so that edges already lie beside those of the same part.
    # The number of tasks is set, as adaptive execution would go by the size of the parts, not by that of their lattices.
    parts = parts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "hash").withColumn("n", F.char_length("part"))
    spans = parts.withColumn("start", F.explode(F.expr("sequence(0, n - 1)"))).withColumn("size", F.explode(F.expr(f"sequence(1, least({longest}, n - start))")))
    found = spans.join(table, F.expr("substring(part, start + 1, size)") == F.col("piece"), "left").where("id is not null or size = 1")
    # A character without a piece keeps its edge, without an id, and is spelt in bytes. Only such edges take the text along.
    found = found.select("hash", "n", "start", "size", "id", "cost", "rank", F.when(F.col("id").isNull(), F.col("part")).alias("part"))
    bytes_of = f"array({','.join(map(str, model.byte_ids()))})"
    spell = lambda at: f"transform(regexp_extract_all(hex(encode(substring(part, {at} + 1, 1), 'UTF-8')), '(..)', 1), h -> {bytes_of}[int(conv(h, 16, 10))])"
    if not model.merges:
        return _fold(found, f"""aggregate(sequence(1, n), array(struct(double(0) as cost, array(int(0)) as cuts)), (best, at) -> concat(best, array(array_min(
            transform(filter(edges, e -> e.end = at), e -> struct(best[e.start].cost + e.cost as cost, concat(best[e.start].cuts, array(at)) as cuts))))))[n].cuts""", spell)
    long = _fold(found.where(f"n > {SHORT}"), """aggregate(filter(edges, e -> e.end - e.start > 1), sequence(0, n), (cuts, e) ->
            if(array_position(cuts, e.start) > 0 and array_position(cuts, e.end) - array_position(cuts, e.start) = 2,
               array_remove(cuts, element_at(cuts, int(array_position(cuts, e.start)) + 1)), cuts))""", spell)
    return _fold_bits(found.where(f"n <= {SHORT}"), spell).union(long)


def _fold(found: DataFrame, cuts: str, spell) -> DataFrame:
    """Group edges by part, cheapest first, find the cuts with the expression ``cuts``, and list the ids between them."""
    edge = F.struct(F.coalesce("cost", F.lit(1e9)).alias("cost"), "start", (F.col("start") + F.col("size")).alias("end"), "id")
    edges = found.groupBy("hash").agg(F.max("part").alias("part"), F.max("n").alias("n"), F.sort_array(F.collect_list(edge)).alias("edges"))
    path = edges.withColumn("cuts", F.expr(cuts)).withColumn("path", F.expr(
        "transform(sequence(1, size(cuts) - 1), k -> filter(edges, e -> e.start = cuts[k - 1] and e.end = cuts[k])[0])"))
    return path.select("hash", F.expr(f"flatten(transform(path, e -> if(e.id is null, {spell('e.start')}, array(e.id))))").alias("ids"))


def _fold_bits(found: DataFrame, spell) -> DataFrame:
    """The merges of short parts. Cuts are the bits of one number, and so is each edge: rank, start, size and id, from the high bits down."""
    edge = F.expr("shiftleft(coalesce(rank, 1048575), 43) | shiftleft(bigint(start), 37) | shiftleft(bigint(size), 31) | coalesce(id, 2147483647)")
    rows = found.select("hash", edge.alias("edge"), "part")  # what is sorted by part stays narrow; the last single character tells the length
    edges = rows.groupBy("hash").agg(F.max("part").alias("part"), F.sort_array(F.collect_list("edge")).alias("edges"))
    start, size = "int(shiftright(e, 37) & 63)", "int(shiftright(e, 31) & 63)"
    between = f"shiftleft(shiftleft(1L, {size} - 1) - 1, {start} + 1)"
    ends = f"(shiftleft(1L, {start}) | shiftleft(1L, {start} + {size}))"
    cuts = f"""aggregate(edges, shiftleft(1L, n + 1) - 1, (cuts, e) ->
        if(cuts & {ends} = {ends} and bit_count(cuts & {between}) = 1, cuts & ~{between}, cuts))"""
    chosen = f"filter(edges, e -> cuts & {ends} = {ends} and cuts & {between} = 0)"
    edges = edges.withColumn("n", F.expr(f"array_max(transform(edges, e -> {start} + {size}))"))
    path = edges.withColumn("cuts", F.expr(cuts)).withColumn("path", F.expr(f"array_sort(transform({chosen}, e -> struct({start} as start, int(e & 2147483647) as id)))"))
    plain = F.expr("transform(path, e -> e.id)")
    return path.select("hash", F.when(F.array_contains(plain, 2147483647), F.expr(f"flatten(transform(path, e -> if(e.id = 2147483647, {spell('e.start')}, array(e.id))))"))
                       .otherwise(plain).alias("ids"))


@dataclass
class Encoded:
    """Where the encoded parts lie: their ends in the list of ids of the same file."""

    keys: SortedTable
    ends: list[str | None]
    ids: list[str | None]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in order, and how many belong to each."""
        different, back = _different(hashes)
        rank = self.keys.find(different)
        lists, lengths = [], np.zeros(len(different), np.int64)
        file = np.searchsorted(self.keys.firsts, rank, "right") - 1
        for k in np.unique(file):
            at = np.flatnonzero(file == k)
            ends, own = map_array(self.ends[k]), rank[at] - self.keys.firsts[k]
            stop = ends[own].astype(np.int64)
            start = np.where(own > 0, ends[own - 1], 0).astype(np.int64)
            lengths[at] = stop - start
            lists.append(map_array(self.ids[k])[spread(start, stop - start)])
        ids = np.concatenate(lists) if lists else np.zeros(0, np.uint32)
        return ids[spread((np.cumsum(lengths) - lengths)[back], lengths[back])], lengths[back]


def _different(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and the place of each value among them."""
    order = np.argsort(values)
    at = run_starts(values[order])
    back = np.empty(len(values), np.int64)
    back[order] = np.repeat(np.arange(len(at)), np.diff(at, append=len(values)))
    return values[order][at], back


def store_parts(encoded: DataFrame, parts: int) -> Encoded:
    """Write (hash, ids) as sorted arrays, one file per range of hashes."""
    folder, bounds = fresh_path(encoded.sparkSession, "pieces"), range_bounds(parts)

    def tag(batches):
        for batch in batches:
            part = np.searchsorted(bounds, batch.column("hash").to_numpy().view(np.uint64), "right")
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *batch.columns], ["part", "hash", "ids"])

    def store(group: pa.Table) -> pa.Table:
        keys = group["hash"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        ids = group["ids"].combine_chunks().take(pa.array(order))
        ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
        ends = np.cumsum(ids.value_lengths().to_numpy()).astype(np.uint32)
        return pa.table({"part": pa.array([group["part"][0].as_py()], pa.int32()), "n": [len(keys)], "keys": [write_array(folder, keys[order])],
                         "ends": [write_array(folder, ends)], "ids": [write_array(folder, ids.flatten().to_numpy().astype(np.uint32))]})

    files = {r["part"]: r for r in encoded.mapInArrow(tag, "part int, hash bigint, ids array<int>").groupBy("part")
             .applyInArrow(store, "part int, n bigint, keys string, ends string, ids string").collect()}
    of = lambda name: [files[k][name] if k in files else None for k in range(parts)]
    return Encoded(SortedTable(of("keys"), firsts=np.cumsum([0, *(n or 0 for n in of("n"))]).tolist()), of("ends"), of("ids"))


def encode(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` to ``docs``: the ids of each whole text, an empty list for null and empty ones; it replaces such a column."""
    folder = fresh_path(docs.sparkSession, "parts")
    different_parts(docs.select(text), model).write.parquet(folder)
    table = store_parts(encode_parts(docs.sparkSession.read.parquet(folder), model), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def start():
        cutter = Cutter(model)

        def work(texts: pa.Array) -> list:
            ids, counts = [], np.zeros(len(texts), np.int64)
            for row, last, _, _, hashes, first in cutter.cut(texts):
                own, lengths = table.find(hashes)
                ids.append(own)
                counts[row:last] = np.diff(np.concatenate([[0], np.cumsum(lengths)])[first])
            return [lists(np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32), counts)]
        return work

    return with_text_columns(docs, "piece_ids array<int>", start, text)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def decode(encoded: DataFrame, model: PieceModel, ids: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text of each list of ids; null lists give an empty text, control pieces nothing."""
    plain = [bytes([int(p[3:5], 16)]) if k == BYTE else b"" if k == CONTROL else " ⁇ ".encode() if k == UNKNOWN else p.replace(SPACE, " ").encode()
             for p, k in zip(model.pieces, model.kinds)]
    table = pa.array(plain, pa.large_binary())

    def work(column: pa.Array) -> list:
        _, offsets, data = table.take(column.flatten()).buffers()
        text, counts = memoryview(data), np.array(column.value_lengths().fill_null(0))
        ends = np.frombuffer(offsets, np.int64)[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [[bytes(text[a:b]).removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]]

    return with_text_columns(encoded, "decoded string", lambda: work, ids)
