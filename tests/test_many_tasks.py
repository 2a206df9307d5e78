"""Steps that handle all weighings spread them over as many tasks, and as few files, as their number asks for."""

from pyspark.sql import functions as F

from hortiflow.operators.merge import assert_unambiguous
from hortiflow.plans import harvest
from hortiflow.sources import files
from hortiflow.sources.tables import Staging
from hortiflow.streaming.inbound import first_arrivals


def test_seen_entries_of_a_day_lie_in_one_file(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        batch = spark.range(300).selectExpr("id AS ingest_seq", "timestamp_ntz'2025-01-01 10:00:00' + make_interval(0, 0, 0, int(id % 3)) AS input_time")
        assert first_arrivals(batch, 0, f"{tmp_path}/seen").count() == 300
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(len(list(day.glob("*.parquet"))) for day in tmp_path.glob("seen/batch=0/entered=*")) == [1, 1, 1]
    assert first_arrivals(batch, 1, f"{tmp_path}/seen").count() == 0


def test_more_weighings_are_attributed_by_more_tasks(spark, sf001, monkeypatch):
    st = Staging(spark, sf001)
    monkeypatch.setattr(harvest, "ROWS_PER_TASK", 100)
    totals = harvest.attributed_totals(st.daily_inbound.limit(2000), st.sku_master, st.batch_stage)
    assert totals.rdd.getNumPartitions() == 20


def test_csv_exports_have_files_of_bounded_length(spark, tmp_path):
    files.write_csv(spark.range(25).coalesce(1), f"{tmp_path}/out", rows_per_file=10)
    assert sorted(len(f.read_text().splitlines()) - 1 for f in tmp_path.glob("out/*.csv")) == [5, 10, 10]


def test_a_merge_of_distinct_keys_is_checked_without_the_stored_rows(spark):
    stored = spark.range(10).select(F.expr("CASE WHEN id >= 0 THEN raise_error('stored rows were read') ELSE id END").cast("bigint").alias("k"))
    assert_unambiguous(stored, spark.range(10).withColumnRenamed("id", "k"), ["k"])
