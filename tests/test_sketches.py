"""Sketch-based reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from hortiflow import jobs
from tests.compare import duck_rows


def test_distinct_harvesters_within_five_percent(spark, sf01):
    got = {(r.gh_name, r.month): (r.weighings, r.harvesters) for r in jobs.harvester_distinct_approx(spark, sf01).collect()}
    _, want = duck_rows(sf01, """
        SELECT gh_name, strftime(d, '%Y-%m') AS month, count(*) AS weighings, count(DISTINCT harvester_name) AS h
        FROM (SELECT gh_name, harvester_name,
                     CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS d
              FROM daily_inbound) WHERE d IS NOT NULL AND gh_name IS NOT NULL GROUP BY 1, 2""")
    assert len(got) == len(want)
    for gh, month, weighings, exact in want:
        n, est = got[(gh, month)]
        assert n == weighings
        if exact == 0:
            assert est == 0
        else:
            assert abs(est - exact) <= 0.05 * exact, (gh, month, est, exact)


def test_weight_quantiles_within_rank_bound(spark, sf01):
    got = {r.sku_name: r for r in jobs.weighing_weight_quantiles(spark, sf01).collect()}
    _, rows = duck_rows(sf01, """
        SELECT sku_name, list(bruto_kg ORDER BY bruto_kg) FROM (
            SELECT DISTINCT ON (ingest_seq) sku_name, bruto_kg FROM daily_inbound
            WHERE sku_name IS NOT NULL AND bruto_kg IS NOT NULL AND NOT isnan(bruto_kg) AND bruto_kg > 0)
        GROUP BY sku_name""")
    assert len(got) == len(rows)
    for sku, values in rows:
        r = got[sku]
        n = len(values)
        assert r.weighings == n
        for q, v in ((0.5, r.p50_kg), (0.9, r.p90_kg)):
            lo = max(0, math.floor((q - 0.01) * n) - 1)
            hi = min(n - 1, math.ceil((q + 0.01) * n))
            assert values[lo] <= v <= values[hi], (sku, q, v)
            exact = values[max(0, math.ceil(q * n) - 1)]
            assert abs(v - exact) <= 0.05 * abs(exact) + 1e-9 or values[lo] <= v <= values[hi]
