"""A Merkle manifest of a dataset: one root digest for all rows, and a witness that ties each row to it.

The rows of each group (a source, say) form a tree, and the roots of these trees form one more.
In a tree, every ``WIDTH`` consecutive nodes become one node, the digest of their digests, until
a single node remains. A witness lists, level by level, the digests on either side of a node's own,
so whoever has a row and its witness can recompute the root.

Rows are numbered within their tree and dealt out in aligned blocks. Within a block, leaves are
appended one after another: each open subtree holds the partial witnesses of its leaves, and they
grow whenever it is completed together with its siblings. The roots of all blocks are appended in
the same way one storey further up, in blocks again, so that no task sees more than ``BLOCK``
nodes however large a tree is. Witnesses are then completed from the top down.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hortiflow.llm.frames import stored, without

WIDTH = 16
BLOCK = WIDTH ** 3
_HEX = 64
_STEPS = "array<struct<before string, after string>>"


def field(column: Column) -> Column:
    """A value as text that no other value gives: its length in bytes, a colon and the value; ``-`` for null."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*columns: Column) -> Column:
    """Hexadecimal SHA-256 of a row's values."""
    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all digests in a witness, level by level from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)


class Subtree:
    """Takes digests one by one; ``witnesses`` has for each one the siblings met so far, from the leaf upwards."""

    def __init__(self) -> None:
        self.witnesses: list[list[dict]] = []
        self.open: list[list[tuple[str, int, int]]] = [[]]

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1, len(self.witnesses))

    def _add(self, level: int, digest: str, first: int, last: int) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, first, last))
        if len(self.open[level]) == WIDTH:
            self._complete(level)

    def _complete(self, level: int) -> None:
        nodes, self.open[level] = self.open[level], []
        digests = "".join(node[0] for node in nodes)
        for k, (_, first, last) in enumerate(nodes):
            step = {"before": digests[:k * _HEX], "after": digests[(k + 1) * _HEX:]}
            for witness in self.witnesses[first:last]:
                witness.append(step)
        self._add(level + 1, hashlib.sha256(digests.encode()).hexdigest(), nodes[0][1], nodes[-1][2])

    def close(self, levels: int) -> str:
        """Complete what is open on the first ``levels`` levels and return the digest above them."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0][0]


def _grow(nodes: pa.Table) -> tuple[Subtree, str]:
    """The subtree over one block of nodes, given in any order, and its root."""
    total, levels = nodes["total"][0].as_py(), 0
    while levels < 3 and WIDTH ** levels < total:
        levels += 1
    tree = Subtree()
    for digest in nodes["digest"].to_pylist():
        tree.append(digest)
    return tree, tree.close(levels)


def _block_root(key: tuple, nodes: pa.Table) -> pa.Table:
    total = -(-nodes["total"][0].as_py() // BLOCK)
    root = _grow(nodes.sort_by("place"))[1]
    return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "total": [total], "digest": [root]},
                    pa.schema([("tree", pa.string()), ("place", pa.int64()), ("total", pa.int64()), ("digest", pa.string())]))


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in the order of their tree, from 0, and the tree's ``total``.

    One exchange sorts all rows by tree and order over many tasks, so a large tree is numbered by many of them.
    """
    keys = ["tree", *order]
    row = stored(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()), "numbered")
    row = row.withColumn("_part", F.shiftright("_row", 33))
    parts = row.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    parts = parts.withColumns({"_earlier": earlier, "total": F.sum("_n").over(tree)}).drop("_n")
    return (row.join(parts, ["tree", "_part"]).withColumn("place", F.col("_row") - F.col("_first") + F.col("_earlier"))
            .drop("_row", "_part", "_first", "_earlier"))


def _storeys(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the block roots above them, storey by storey, until each tree has one root."""
    storeys = [nodes]
    while not storeys[-1].where("total > 1").isEmpty() or len(storeys) == 1:
        below = storeys[-1] if len(storeys) == 1 else storeys[-1].where("total > 1")
        roots = below.select("tree", F.expr(f"place div {BLOCK}").alias("block"), "place", "total", "digest")
        storeys.append(stored(roots.groupBy("tree", "block").applyInArrow(_block_root, "tree string, place bigint, total bigint, digest string"),
                               "storey"))
    return storeys


def _descend(storeys: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes of the lowest storey with ``subroot``, ``root`` and ``witness``.

    ``tops`` has these for the root of each tree: what is above it.
    """
    above = None
    for number in range(len(storeys) - 2, -1, -1):
        nodes, roots = storeys[number], storeys[number + 1]
        ended = roots.where("total = 1").select("tree", F.col("place").alias("block")).join(tops, "tree")
        above = ended if above is None else ended.unionByName(above.select("tree", F.col("place").alias("block"), "subroot", "root", "witness"))
        if number:
            nodes = nodes.where("total > 1")
        schema = StructType([*nodes.schema.fields, *tops.select("subroot", "root", "witness").schema.fields])

        def complete(nodes: pa.Table, above: pa.Table) -> pa.Table:
            nodes = nodes.drop_columns("block").sort_by("place")
            upper = above["witness"][0].as_py()
            witness = pa.array([own + upper for own in _grow(nodes)[0].witnesses], above["witness"].type)
            same = {name: pa.repeat(above[name][0], len(nodes)) for name in ("subroot", "root")}
            return nodes.append_column("subroot", same["subroot"]).append_column("root", same["root"]).append_column("witness", witness)

        blocks = nodes.withColumn("block", F.expr(f"place div {BLOCK}"))
        above = blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(complete, schema)
        if number:
            above = stored(above, "witnesses")
    return above


def add_witnesses(leaves: DataFrame, group: str = "source", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Add ``subroot`` (of the group's tree), ``root`` and ``witness`` to rows that have their digest in the column ``leaf``.

    Leaves stand in the order of ``key``, nulls first, equal keys by digest; trees in the order of ``group``, null
    first, text by its bytes. A tree of one leaf has that leaf as its root. Columns of ``leaves`` named like a new
    one are replaced, all others are kept. Without rows there is no root, and the result is empty.
    """
    leaves = without(leaves, ["subroot", "root", "witness"])
    own = [F.col(f"`{c.replace('`', '``')}`") for c in leaves.columns]
    rows = leaves.select(F.struct(*own).alias("row"), field(F.col(group)).alias("tree"), F.col(group).alias("label"),
                         F.col(key).alias("key"), F.col(leaf).alias("digest"))
    nodes = _numbered(stored(rows, "leaves"), ["key", "digest"]).select("tree", "place", "total", "digest", "label", "row")
    storeys = _storeys(nodes.select("tree", "place", "total", "digest", "row"))
    ends = [storey.where("total = 1").select("tree", "digest") for storey in storeys[1:]]
    subroots = ends[0]
    for more in ends[1:]:
        subroots = subroots.unionByName(more)
    labels = nodes.where("place = 0").select("tree", "label")
    trees = _numbered(subroots.join(labels, "tree").select(F.lit("").alias("tree"), "label", "digest", F.col("tree").alias("row")), ["label"])
    upper = _storeys(trees.select("tree", "place", "total", "digest", "row"))
    root = upper[-1].where("total = 1").select("tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                                              F.array().cast(_STEPS).alias("witness"))
    tops = stored(_descend(upper, root).select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), "root", "witness"), "subroots")
    return _descend(storeys, tops).select("row.*", "subroot", "root", "witness")
