import hashlib

import pytest
from pyspark.sql import functions as F

from hortiflow.llm import manifest
from tests.llm.rows import odd_texts


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over a list of digests, and for each one its siblings level by level."""
    witnesses = [[] for _ in nodes]
    level = 0
    while len(nodes) > 1:
        runs = [nodes[k:k + 16] for k in range(0, len(nodes), 16)]
        for leaf, witness in enumerate(witnesses):
            run, place = divmod(leaf // 16 ** level, 16)
            witness.append(("".join(runs[run][:place]), "".join(runs[run][place + 1:])))
        nodes, level = [digest("".join(run)) for run in runs], level + 1
    return nodes[0], witnesses


def check(rows: list, group: str, order) -> None:
    groups = {}
    for r in rows:
        groups.setdefault(r[group], []).append(r)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: plain_tree([r["leaf"] for r in sorted(groups[name], key=order)]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    for name, upper in zip(names, above):
        for r, own in zip(sorted(groups[name], key=order), trees[name][1]):
            assert (r["subroot"], r["root"]) == (trees[name][0], root)
            assert [tuple(step) for step in r["witness"]] == own + upper


@pytest.mark.parametrize("sizes", [[1], [16, 1, 17], [4096, 4097, 3], [1] * 20])
def test_witnesses_equal_a_plain_tree(spark, sizes):
    rows = [(k, None if s == 0 else f"é{s}", digest(f"{s} {k}"), "x") for s, n in enumerate(sizes) for k in range(n)]
    leaves = spark.createDataFrame(rows, "doc_id int, source string, leaf string, Root string").repartition(5)
    proved = manifest.add_witnesses(leaves)
    got = proved.collect()
    assert len(got) == len(rows)
    check(got, "source", lambda r: r["doc_id"])
    wrong = proved.where(manifest.fold(F.col("leaf"), F.col("witness")) != F.col("root"))
    assert wrong.isEmpty()
    changed = proved.where(manifest.fold(F.sha2("leaf", 256), F.col("witness")) == F.col("root"))
    assert changed.isEmpty()


def test_odd_rows(spark):
    rows = [(None if k % 3 else k, t, "b") for k, t in enumerate(odd_texts() * 3)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, label string")
    got = manifest.add_witnesses(docs.withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("text"))), group="label").collect()
    assert sorted(map(str, ((r["doc_id"], r["text"], r["label"]) for r in got))) == sorted(map(str, rows))
    check(got, "label", lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["leaf"]))
    assert {r["leaf"] for r in got if r["doc_id"] is None and r["text"] is None} == {digest("--")}
    assert manifest.add_witnesses(spark.createDataFrame([], "doc_id int, source string, leaf string")).collect() == []
