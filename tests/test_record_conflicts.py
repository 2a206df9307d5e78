"""Contradictions between a batch's master record, statuses and harvest, on rows made up for the test."""

import datetime as dt

from hortiflow.functions.dates import OPEN_END
from hortiflow.plans import audit
from hortiflow.sources import schemas


def test_each_conflict_is_counted(spark):
    stage = [("A", "G1", "Chili", "2024-01-01", "2024-01-05", "2024-03-01"), ("A", "G1", "Chili", "2024-01-01", "2024-01-05", "2024-03-01"),
             ("B", "G1", None, "2024-01-01", "2024-01-05", "-"), ("C", "G2", "Chili", "2024-01-01", "tbd", "2024-02-01"), ("D", "G2", "Chili", "2024-01-01", "2024-01-01", None)]
    names = ["batch_id", "gh_name", "vegetable_variety", "batch_start_date", "transplant_date", "batch_end_date"]
    batches = spark.createDataFrame([{**dict.fromkeys(schemas.STAGING["batch_stage"].names), **dict(zip(names, row))} for row in stage], schemas.STAGING["batch_stage"])
    closed = dt.date(2024, 2, 1)
    statuses = spark.createDataFrame([("A", "G1", "Chili", OPEN_END), ("A", "G9", "Chili", OPEN_END), ("B", "G1", None, closed), ("D", "G2", "Chili", OPEN_END)],
                                     "batch_id string, gh_name string, vegetable_variety string, end_date date")
    days = {"A": ["2024-01-04", "2024-01-05", "2024-03-02"], "C": ["2023-01-01", "2024-02-02"], "D": ["2024-05-05"]}
    harvest = spark.createDataFrame([(b, dt.date.fromisoformat(d)) for b, found in days.items() for d in found], "batch_id string, date date")
    got = {(r["batch_id"], r["conflict"]): r["cases"] for r in audit.batch_record_conflicts(batches, statuses, harvest).collect()}
    assert got == {("A", "harvest_outside_period"): 2, ("A", "open_after_end"): 2, ("A", "several_open_statuses"): 2, ("A", "status_elsewhere"): 1,
                   ("B", "no_open_status"): 1, ("C", "harvest_outside_period"): 1}
