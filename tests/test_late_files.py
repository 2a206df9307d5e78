"""Weighing files that arrive out of order, with replays and a restart; all rows are made up for the test."""

import datetime as dt

from hortiflow.sources import schemas
from hortiflow.streaming import inbound


def _deliver(spark, folder, name, rows):
    made = [(seq, day, "B1", gh, "Tomato", "Ani", kg, entered) for seq, day, gh, kg, entered in rows]
    spark.createDataFrame(made, schemas.DAILY_INBOUND).coalesce(1).write.parquet(f"{folder}/{name}")
    return f"{folder}/{name}"


WAVES = [
    [(1, "2024-03-09", "G1", 5.0, dt.datetime(2024, 3, 9, 8)), (2, "2024-03-09", "G1", 7.0, dt.datetime(2024, 3, 20, 8))],
    [(3, "2024-03-01", "G1", 2.0, dt.datetime(2024, 3, 1, 9)), (1, "2024-03-09", "G1", 5.0, dt.datetime(2024, 3, 9, 8))],
    [(4, "2024-03-09", "G1", 1.0, dt.datetime(2024, 3, 10, 9)), (3, "2024-03-01", "G1", 2.0, dt.datetime(2024, 3, 1, 9))],
]


def test_no_entry_is_lost_or_repeated(spark, tmp_path):
    one = spark.createDataFrame([("G1",)], "gh_code string")
    skus, batches = spark.createDataFrame([("Tomato",)], "sku_variant_name string"), spark.createDataFrame([("B1",)], "batch_id string")
    for number, wave in enumerate(WAVES):
        _deliver(spark, f"{tmp_path}/landing", f"day={number}", wave)
        landing = f"{tmp_path}/landing/*"
        inbound.start_daily_totals(spark, landing, f"{tmp_path}/totals", f"{tmp_path}/c1").awaitTermination()
        inbound.start_quarantine(spark, landing, f"{tmp_path}/clean", f"{tmp_path}/bad", f"{tmp_path}/c2", one, skus, batches).awaitTermination()
    totals = {(str(r["date"]), r["weighings"], r["bruto_kg"], r["dropped_late"]) for r in inbound.daily_totals_table(spark, f"{tmp_path}/totals").collect()}
    assert totals == {("2024-03-09", 2, 6.0, 1), ("2024-03-01", 1, 2.0, 0)}
    feeds = inbound.quarantine_feeds(spark, f"{tmp_path}/clean", f"{tmp_path}/bad").collect()
    assert sorted(r["ingest_seq"] for r in feeds) == [1, 2, 3, 4]
