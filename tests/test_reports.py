"""Reports without a fixed answer: held-out accuracy and structural laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hortiflow import jobs
from hortiflow.plans import allocation
from hortiflow.sources.tables import Staging


def test_forecast_one_row_per_open_batch(spark, sf001):
    st = Staging(spark, sf001)
    rollup = jobs._rollup(st)
    fc = jobs.batch_yield_forecast(spark, sf001)
    assert fc.count() == rollup.count()
    assert fc.select("gh_name", "batch_id").distinct().count() == fc.count()


def test_area_share_sums_to_area(spark, sf01):
    area = jobs._area(Staging(spark, sf01))
    per_gh = (area.filter(F.col("total_population") > 0)
                  .groupBy("gh_name").agg(F.sum("variety_sqm").alias("s"), F.max("area_sqm").alias("a"),
                                          F.count(F.lit(1)).alias("n")).collect())
    assert per_gh
    for r in per_gh:
        if r.a is not None:
            assert abs(r.s - r.a) <= 1e-6 * max(1.0, r.a)


def test_mart_has_37_columns_and_crew_fan_out(spark, sf001):
    st = Staging(spark, sf001)
    mart = jobs.allocation_mart(spark, sf001)
    assert len(mart.columns) == 37 == len(allocation.MART_COLUMNS)
    crews = jobs.batch_crew_assignment(spark, sf001)
    age = jobs.batch_crop_age(spark, sf001)
    # Every mart row is one crew assignment row times its curve matches.
    curve_rows = age.groupBy("gh_name", "batch_id").count().withColumnRenamed("count", "m")
    expected = crews.join(curve_rows, ["gh_name", "batch_id"]).agg(F.sum("m")).first()[0]
    assert mart.count() == expected


def test_rollup_latest_only_never_doubles_harvest(spark, sf01):
    from hortiflow.plans import status
    st = Staging(spark, sf01)
    statuses = status.status_load(st.gh_status, st.batch_stage).filter(F.col("outcome") == "passed")
    totals = jobs._batch_totals(st)
    every = {(r.gh_name, r.batch_id): r.bruto_kg for r in allocation.open_batch_rollup(statuses, totals).collect()}
    latest = {(r.gh_name, r.batch_id): r.bruto_kg
              for r in allocation.open_batch_rollup(statuses, totals, latest_only=True).collect()}
    assert every.keys() == latest.keys()
    assert all(latest[k] <= every[k] + 1e-9 for k in every)
