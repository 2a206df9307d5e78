"""Operators on small hand-built rows, including nulls, NaN, repeats and junk text."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from hortiflow.functions.dates import iso_date, open_end_date
from hortiflow.functions.numbers import lenient_long
from hortiflow.operators.graph import min_label_components, resolve_chains
from hortiflow.operators.intervals import overlapping_pairs, point_in_interval_join
from hortiflow.operators.merge import AmbiguousMergeError, changed_condition, merge_update_insert, merge_upsert
from hortiflow.operators.relational import bounded_broadcast, first_value, with_key_presence


def test_iso_date_is_strict(spark):
    rows = [("2024-02-29",), ("2023-02-29",), ("2024-13-01",), ("31/12/2024",), ("n/a",), ("",), (None,),
            (" 2024-01-01",), ("2024-1-05",), ("2024-01-05",)]
    df = spark.createDataFrame(rows, "d string")
    got = [r[0] for r in df.select(iso_date("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None, None, None, dt.date(2024, 1, 5)]
    ends = [r[0] for r in df.select(open_end_date("d")).collect()]
    assert ends[-1] == dt.date(2024, 1, 5) and ends[4] == dt.date(2099, 12, 31)


def test_lenient_table_count(spark):
    df = spark.createDataFrame([("12",), (" 7 ",), ("3.9",), ("-2.5",), ("n/a",), ("",), (None,), ("NaN",)], "t string")
    assert [r[0] for r in df.select(lenient_long("t")).collect()] == [12, 7, 3, -2, 0, 0, 0, 0]


def test_key_presence_never_multiplies_and_null_rules(spark):
    facts = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "k string")
    dim = spark.createDataFrame([("a",), ("a",), (None,)], "code string")
    exact = with_key_presence(facts, dim, "k", "code", "ok")
    assert sorted((str(r.k), r.ok) for r in exact.collect()) == [("None", False), ("a", True), ("a", True),
                                                                  ("b", False)]
    nullsafe = with_key_presence(facts, dim, "k", "code", "ok", null_matches=True)
    assert {r.k: r.ok for r in nullsafe.collect()}[None] is True
    assert nullsafe.count() == 4


def test_first_value_skips_nulls_and_orders(spark):
    df = spark.createDataFrame([(1, 3, None), (1, 2, "x"), (1, 1, "y"), (2, 5, None)], "g int, seq int, v string")
    out = {r.g: r.v for r in df.groupBy("g").agg(first_value("v", ["seq"], descending=True).alias("v")).collect()}
    assert out == {1: "x", 2: None}


def test_merge_upsert_semantics(spark):
    schema = "k string, d date, v double"
    target = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1.0), ("b", dt.date(2024, 1, 1), 2.0),
                                    (None, dt.date(2024, 1, 1), 3.0)], schema)
    source = spark.createDataFrame([("a", dt.date(2024, 1, 1), 10.0), ("c", dt.date(2024, 1, 2), 30.0),
                                    (None, dt.date(2024, 1, 1), 40.0), ("c", dt.date(2024, 1, 2), 31.0)], schema)
    merged = merge_upsert(target, source, ["k", "d"], ["v"])
    rows = sorted((r.k or "", r.v) for r in merged.collect())
    # Null keys never match (inserted); unmatched repeats are both inserted; 'b' is kept.
    assert rows == [("", 3.0), ("", 40.0), ("a", 10.0), ("b", 2.0), ("c", 30.0), ("c", 31.0)]
    again = merge_upsert(merged.filter(F.col("k").isNotNull() & (F.col("k") != "c")),
                         source.filter(F.col("k") == "a"), ["k", "d"], ["v"])
    assert sorted((r.k, r.v) for r in again.collect()) == [("a", 10.0), ("b", 2.0)]


def test_merge_upsert_raises_on_ambiguous_source(spark):
    target = spark.createDataFrame([("a", 1.0)], "k string, v double")
    source = spark.createDataFrame([("a", 2.0), ("a", 3.0)], "k string, v double")
    with pytest.raises(AmbiguousMergeError):
        merge_upsert(target, source, ["k"])


def test_merge_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    source = spark.createDataFrame([("a", 5.0), ("z", 9.0)], "k string, v double")
    once = merge_upsert(target, source, ["k"])
    twice = merge_upsert(once, source, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_changed_condition_ignores_changes_to_or_from_null(spark):
    target = spark.createDataFrame([("a", "x"), ("b", None), ("c", "y")], "k string, s string")
    source = spark.createDataFrame([("a", None), ("b", "new"), ("c", "z")], "k string, s string")
    merged = merge_upsert(target, source, ["k"], ["s"], check=False, update_condition=changed_condition(["s"]),
                          action_col="action")
    assert sorted((r.k, r.s, r.action) for r in merged.collect()) == [
        ("a", "x", "unchanged"), ("b", None, "unchanged"), ("c", "z", "updated")]


def test_update_insert_appends_repeats_and_updates_from_one_row(spark):
    target = spark.createDataFrame([("a", 1.0, 0.0), ("b", 2.0, 0.0)], "k string, n double, w double")
    source = spark.createDataFrame([("a", 5.0, 1.0), ("a", 6.0, 1.0), ("c", 7.0, 0.0), ("c", 7.0, 0.0),
                                    (None, 8.0, 0.0)], "k string, n double, w double")
    out = sorted((r.k or "", r.n) for r in merge_update_insert(target, source, ["k"], ["n", "w"]).collect())
    assert out == [("", 8.0), ("a", 5.0), ("b", 2.0), ("c", 7.0), ("c", 7.0)]


def _brute_pairs(rows):
    out = set()
    for g1, i1, s1, e1 in rows:
        for g2, i2, s2, e2 in rows:
            if g1 == g2 and i1 < i2 and max(s1, s2) <= min(e1, e2):
                out.add((g1, i1, i2, max(s1, s2), min(e1, e2)))
    return out


def test_overlapping_pairs_match_brute_force(spark):
    rnd = random.Random(7)
    base = dt.date(2023, 1, 1)
    rows = []
    for i in range(60):
        s = base + dt.timedelta(days=rnd.randint(0, 700))
        e = s + dt.timedelta(days=rnd.choice([0, 5, 40, 200, 400]))
        if i % 17 == 0:
            e = dt.date(2099, 12, 31)
        rows.append((f"g{rnd.randint(0, 3)}", f"b{i:03d}", s, e))
    df = spark.createDataFrame(rows, "g string, id string, s date, e date")
    got = {(r.g, r.id_a, r.id_b, r.overlap_start, r.overlap_end)
           for r in overlapping_pairs(df, ["g"], "id", "s", "e").collect()}
    assert got == _brute_pairs(rows)
    assert overlapping_pairs(df, ["g"], "id", "s", "e").count() == len(got)


@pytest.mark.parametrize("max_rows", [1_000_000, 1])
def test_point_in_interval_both_strategies(spark, max_rows):
    facts = spark.createDataFrame([("g", dt.date(2024, 1, 5), 1.0), ("g", dt.date(2024, 3, 1), 2.0),
                                   ("h", dt.date(2024, 1, 5), 3.0), (None, dt.date(2024, 1, 5), 4.0)],
                                  "k string, d date, v double")
    spans = spark.createDataFrame([("g", dt.date(2024, 1, 1), dt.date(2024, 1, 31), "A"),
                                   ("g", dt.date(2024, 1, 5), dt.date(2099, 12, 31), "B")],
                                  "ik string, s date, e date, name string")
    out = point_in_interval_join(facts, spans, [("k", "ik")], "d", "s", "e", max_broadcast_rows=max_rows)
    got = sorted((r.v, r.name) for r in out.collect())
    assert got == [(1.0, "A"), (1.0, "B"), (2.0, "B"), (3.0, None), (4.0, None)]


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [("x", f"n{i:02d}") for i in range(40)] + [(None, "lonely")]
    edges = [("x", f"n{rnd.randrange(40):02d}", f"n{rnd.randrange(40):02d}") for _ in range(25)]
    parent = {n: n for _, n in nodes}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a
    for _, a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {n: find(n) for _, n in nodes}
    ndf = spark.createDataFrame(nodes, "g string, id string")
    edf = spark.createDataFrame(edges, "g string, src string, dst string")
    got = {r.id: r.group_id for r in min_label_components(ndf, edf, ["g"], "id").collect()}
    assert got == expected


def test_chains_with_cycles(spark):
    nodes = spark.createDataFrame([(c,) for c in "abcdefgh"], "code string")
    succ = spark.createDataFrame([("a", "b"), ("b", "c"), ("d", "e"), ("e", "d"), ("f", "d"), ("g", "h")],
                                 "code string, next string")
    got = {r.code: (r.final_code, r.hops, r.in_cycle) for r in resolve_chains(nodes, succ).collect()}
    assert got == {"a": ("c", 2, False), "b": ("c", 1, False), "c": ("c", 0, False), "d": (None, None, True),
                   "e": (None, None, True), "f": (None, None, True), "g": ("h", 1, False), "h": ("h", 0, False)}


def test_broadcast_only_within_bound(spark):
    small = spark.createDataFrame([(i,) for i in range(5)], "k int")
    big = spark.range(100).withColumnRenamed("id", "k")
    joined_small = big.join(bounded_broadcast(small, max_rows=10), "k")
    joined_big = big.join(bounded_broadcast(small, max_rows=2), "k")
    assert "broadcast" in joined_small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in joined_big._jdf.queryExecution().analyzed().toString().lower()
    assert math.isclose(joined_big.count(), 5)


def test_small_helpers(spark):
    from hortiflow.functions.numbers import flag, lenient_double
    from hortiflow.functions.text import string_match
    from hortiflow.operators.relational import (add_missing_columns, drop_columns, except_rows, preview,
                                                union_distinct)
    df = spark.createDataFrame([(1, "Red Big Chili", None, "x"), (2, None, 3.0, "y"), (3, "Tomato", 1.0, "z")],
                               "id int, sub string, w double, tmp_flag string")
    assert drop_columns(df, ["w", "nope"], containing="flag").columns == ["id", "sub"]
    assert add_missing_columns(df, {"w": F.lit(9.0), "pic": F.lit("N/A")}).select("w", "pic").first() == (None, "N/A")
    assert [r.id for r in preview(df, [F.col("id").desc()], 2).collect()] == [3, 2]
    assert union_distinct(df, df).count() == 3
    assert sorted(r.id for r in except_rows(df, df.filter("id = 2"), ["id"]).collect()) == [1, 3]
    got = df.select(string_match("sub", "contains", "Chili").alias("a"), string_match("sub", "prefix", "Tom").alias("b"),
                    flag(F.col("w") > 2).alias("f"), lenient_double(F.lit(" 2.5 ")).alias("d")).collect()
    assert [(r.a, r.b, r.f, r.d) for r in got] == [(True, False, 0, 2.5), (False, False, 1, 2.5), (False, True, 0, 2.5)]


def test_scan_sql_over_staging_views(spark, sf001):
    from hortiflow.sources.tables import scan_sql
    out = scan_sql(spark, sf001, "WITH g AS (SELECT gh_code FROM gh_construction WHERE gh_code IS NOT NULL) "
                                 "SELECT count(*) AS n FROM (SELECT DISTINCT gh_code FROM g) d", ["gh_construction"])
    assert out.first().n > 0
