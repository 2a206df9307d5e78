"""Sorting and numbering a whole table over several tasks."""

from hortiflow.operators.ordering import number_lines, sort_ascending


def test_order_numbers_and_running_totals(spark, tmp_path):
    values = [None, "Z", "a", "é", "", "a"] * 50
    rows = spark.createDataFrame([(k, v, None if i % 7 == 0 else float(i)) for i, v in enumerate(values) for k in (i,)], "n int, k string, kg double").repartition(7)
    want = sorted(enumerate(values), key=lambda x: (x[1] is not None, (x[1] or "").encode(), x[0]))
    got = number_lines(rows, ["k", "n"], "kg").orderBy("line_no").collect()
    total = 0.0
    for line, (r, (n, k)) in enumerate(zip(got, want), 1):
        total += 0 if n % 7 == 0 else n
        assert (r["line_no"], r["n"], r["k"], r["running"]) == (line, n, k, total)
    assert len(got) == len(want)
    assert [(r["n"], r["k"]) for r in sort_ascending(rows, ["k", "n"]).collect()] == want
    assert number_lines(rows.limit(0), ["k"], "kg").collect() == []


def test_numbered_lines_come_in_order(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(500).selectExpr("id * 37 % 500 AS n", "1.0D AS kg").repartition(5)
        assert [r["line_no"] for r in number_lines(rows, ["n"], "kg").collect()] == list(range(1, 501))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
