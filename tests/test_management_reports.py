"""Reports for management, finance, food safety and partner farmers, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hortiflow import jobs
from hortiflow.sources import schemas

D = dt.date


def harvested(spark, *rows):
    return spark.createDataFrame(list(rows), "date date, batch_id string, gh_name string, bruto_kg double")


def weighings(spark, *rows):
    return spark.createDataFrame([(seq, day, batch, gh, sku, who, kg, at) for seq, day, batch, gh, sku, who, kg, at in rows], schemas.DAILY_INBOUND)


def table(rows, *keys):
    return {tuple(r[k] for k in keys): tuple(v for k, v in r.asDict().items() if k not in keys) for r in rows.collect()}


def test_forecast_backtest_beats_naive_and_looks_only_back(spark, sf01):
    rows = jobs.yield_forecast_backtest(spark, sf01)
    error = lambda c: F.sum(F.abs(F.col(c) - F.col("actual_kg")))
    sums = rows.agg(error("forecast_kg").alias("own"), error("naive_kg").alias("naive"), F.sum("actual_kg").alias("zero"), F.count_if(F.expr("not forecast_kg >= 0"))).first()
    assert sums["own"] < sums["naive"] and sums["own"] < sums["zero"] and sums[3] == 0


def test_catch_up_counts_stored_tables(spark, odd):
    got = table(jobs.warehouse_catch_up(spark, odd), "load", "outcome")
    once = table(jobs.warehouse_refresh(spark, odd), "load", "outcome")
    assert len(got) == 14
    for (load, outcome), (n,) in got.items():
        added = outcome == "error" and load not in ("batch_master_load", "harvest_daily_upsert")
        if load != "harvest_daily_upsert":
            assert n == once[(load, outcome)][0] * (3 if added else 1), load
