"""Cut a corpus into shards of nearly equal bytes with a histogram sort.

Rows are ordered by a 63-bit key: the hash of the text, then that of the row id, so equal
texts lie side by side and still can be told apart. The search for splitters counts the
exact bytes of ever finer key ranges around each wanted cut until the bytes below a range's
edge are close enough to the wanted number. Then the rows move once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hortiflow.llm.frames import without
from hortiflow.session import fresh_path

KEY_BITS, ROW_BITS, DIGIT = 63, 24, 6


def row_key(text: str, row_id: str) -> Column:
    """The sort key: 39 bits of the text's hash, 24 bits of the row id's."""
    high = F.shiftleft(F.xxhash64(F.coalesce(F.col(text), F.lit(""))).bitwiseAND((1 << KEY_BITS - ROW_BITS) - 1), ROW_BITS)
    return high.bitwiseOR(F.xxhash64(row_id).bitwiseAND((1 << ROW_BITS) - 1))


def find_splitters(sizes: DataFrame, total: int, parts: int, tolerance: float) -> list[int]:
    """Keys that cut the table (key, size) into ``parts`` ranges of nearly equal size.

    A cut is accepted once the bytes before it differ from the wanted number by at most
    ``tolerance`` of one part, or when its range cannot be divided further.
    """
    wanted = {k: total * k / parts for k in range(1, parts)}
    inside = {k: (0, 0) for k in wanted}  # the range that holds the cut, and the bytes before that range
    cuts: dict[int, int] = {}
    left = KEY_BITS
    digit = min(left, DIGIT + parts.bit_length())
    while wanted.keys() - cuts.keys():
        near = sizes if left == KEY_BITS else sizes.where(F.shiftright("key", left).isin([int(x) for x in {inside[k][0] for k in wanted if k not in cuts}]))
        left -= digit
        found = near.groupBy(F.shiftright("key", left).alias("range")).agg(F.sum("size").alias("size")).orderBy("range").collect()
        ranges, bytes_in = np.array([r["range"] for r in found]), np.array([r["size"] for r in found])
        for k in wanted.keys() - cuts.keys():
            outer, before = inside[k]
            a, b = np.searchsorted(ranges >> digit, [outer, outer + 1])
            below = before + np.concatenate([[0], np.cumsum(bytes_in[a:b])])
            at = int(np.clip(np.searchsorted(below, wanted[k], "right") - 1, 0, b - a - 1))
            edge = min((abs(below[at] - wanted[k]), int(ranges[a + at])), (abs(below[at + 1] - wanted[k]), int(ranges[a + at]) + 1))
            if edge[0] <= tolerance * total / parts or left == 0:
                cuts[k] = edge[1] << left
            else:
                inside[k] = int(ranges[a + at]), int(below[at])
        digit = min(DIGIT, left)
    return [cuts[k] for k in sorted(cuts)]


def shard(docs: DataFrame, shards: int = 8, tolerance: float = 0.002, piece_bytes: int = 16 << 20, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to ``docs``; shards hold nearly equal bytes, slots count from 0 without gaps.

    A row's size is its text's UTF-8 bytes plus one (null texts: one). Each shard is sorted in
    pieces of about ``piece_bytes``, so its rows never meet in one task. Equal texts share a
    shard unless a cut within ``tolerance`` has to fall among them; repeated rows (equal text
    and id) always do. Columns of ``docs`` with the new names are replaced.
    """
    spark = docs.sparkSession
    docs = without(docs, ["size", "shard", "slot", "_key", "_piece"])
    keyed = docs.withColumns({"_key": row_key(text, row_id), "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1})
    narrow = fresh_path(spark, "sizes")
    keyed.select(F.col("_key").alias("key"), "size").write.parquet(narrow)
    sizes = spark.read.parquet(narrow)
    total = sizes.agg(F.sum("size")).first()[0] or 0
    each = max(1, round(total / (shards * piece_bytes)))
    splitters = np.array(find_splitters(sizes, total, shards * each, tolerance) if total else [0] * (shards - 1), np.int64)

    @F.pandas_udf("int")
    def piece(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for key in keys:
            yield pd.Series(np.searchsorted(splitters, key.to_numpy(), "right"))

    rows = np.zeros(shards * each, np.int64)
    for r in sizes.groupBy(piece("key").alias("piece")).count().collect():  # one row per piece
        rows[r["piece"]] = r["count"]
    before = (np.cumsum(rows.reshape(shards, each), axis=1) - rows.reshape(shards, each)).reshape(-1)
    starts = F.array(*[F.lit(int(x)).cast("bigint") for x in before]) if len(before) < 1000 else None
    if starts is None:
        starts = F.from_json(F.lit(str(before.tolist())), "array<bigint>")
    order = Window.partitionBy("_piece").orderBy("_key", row_id, text)
    return (keyed.withColumn("_piece", piece("_key"))
            .withColumn("slot", F.row_number().over(order) - 1 + F.element_at(starts, F.col("_piece") + 1))
            .withColumn("shard", F.floor(F.col("_piece") / each).cast("int"))
            .drop("_key", "_piece"))
