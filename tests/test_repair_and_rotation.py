"""Repair of mistyped codes with its reload, and yields by preceding crop, on rows made up for the tests."""

import datetime as dt

from hortiflow.plans import harvest, loads, repair, rotation
from hortiflow.sources import schemas

D = dt.date
AT = dt.datetime(2024, 5, 2)


def dimension(spark, column, *values):
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


def test_repaired_codes_reload_the_harvest(spark, tmp_path):
    greenhouses = dimension(spark, "gh_code", "GH1", "GH2", "Gh2", None)
    skus, batches = dimension(spark, "sku_variant_name", "Tomato", "Tomato", "Chili"), dimension(spark, "batch_id", "B1", "B2")
    typed = [(1, "2024-05-01", "B1", "GH1", "Tomato", 2.0), (2, "2024-05-01", "b1 ", "gh1", "Tomato", 3.0),  # joins the total above
             (3, "2024-05-01", "B2", "GH1 ", "CHILI", 4.0),                                                  # passes only once repaired
             (4, "2024-05-01", "B2", "gh2", "Tomato", 5.0),                                                  # GH2 or Gh2: stays as typed
             (5, "2024-05-01", "B9", "GH1", "Tomato", 6.0), (6, "2024-05-02", "B1", "GH1", "Tomato", 7.0)]
    inbound = spark.createDataFrame([(seq, day, batch, gh, sku, "Al", kg, AT) for seq, day, batch, gh, sku, kg in typed], schemas.DAILY_INBOUND)
    masters = {"gh_name": (greenhouses, "gh_code"), "batch_number": (batches, "batch_id"), "sku_name": (skus, "sku_variant_name")}
    repaired = repair.repair_codes(inbound, masters)
    assert repaired.columns == inbound.columns
    codes = {r["ingest_seq"]: (r["batch_number"], r["gh_name"], r["sku_name"]) for r in repaired.collect()}
    assert codes == {1: ("B1", "GH1", "Tomato"), 2: ("B1", "GH1", "Tomato"), 3: ("B2", "GH1", "Chili"), 4: ("B2", "gh2", "Tomato"),
                     5: ("B9", "GH1", "Tomato"), 6: ("B1", "GH1", "Tomato")}
    assert sorted(repair.repair_codes(repaired, masters).collect()) == sorted(repaired.collect())

    def load(rows):
        return harvest.harvest_daily(rows, greenhouses, skus, batches)

    stored = loads.publish(spark, "harvest_daily_upsert", load(inbound), f"{tmp_path}/passed", f"{tmp_path}/error")
    assert stored.error.read().count() == 4
    changes = {(r["date"], r["batch_id"], r["gh_name"]): (r["harvest_variant_name"], r["kg_before"], r["kg_after"])
               for r in repair.reload_repaired(stored, load(repaired)).collect()}
    day = D(2024, 5, 1)
    assert changes == {(day, "B1", "GH1"): ("Tomato", 2.0, 5.0), (day, "B2", "GH1"): ("Chili", None, 4.0)}
    kept = {(r["date"], r["batch_id"], r["gh_name"]): r["bruto_kg"] for r in stored.passed.read().collect()}
    assert kept == {(day, "B1", "GH1"): 5.0, (day, "B2", "GH1"): 4.0, (D(2024, 5, 2), "B1", "GH1"): 7.0}
    assert {(r["batch_number"], r["gh_name"]) for r in stored.error.read().collect()} == {("B2", "gh2"), ("B9", "GH1")}
    again = loads.Published(load(repaired), stored.passed, stored.error)
    assert repair.reload_repaired(again, load(repaired)).collect() == []


def test_yield_after_each_preceding_crop(spark):
    varieties = spark.createDataFrame([("t", "Tomato", 1), ("t", "Other", 2), ("c", "Chili", 3), ("n", None, 4)],
                                      "vegetable_variant string, vegetable_subcategory string, ingest_seq bigint")
    rows = [("a", "G", "t", D(2023, 1, 1), D(2023, 3, 1), 1.0),
            ("b", "G", "c", D(2023, 1, 1), D(2023, 3, 1), 9.0),    # ends with a: the smaller id counts
            ("c", "G", "c", D(2023, 3, 1), D(2023, 6, 1), 3.0),    # starts on the day the others end: no predecessor
            ("d", "G", "c", D(2023, 3, 11), D(2023, 5, 1), 2.0),
            ("e", "G", "c", D(2023, 3, 4), D(2023, 4, 1), 4.0),
            ("f", "G", "n", D(2023, 7, 1), D(2023, 6, 20), 0.0),   # ends before it starts: not its own predecessor
            ("g", "H", "t", D(2024, 1, 1), D(2024, 2, 1), 5.0),    # alone in its greenhouse
            ("h", "G", "t", D(2023, 6, 3), D(2023, 9, 1), None)]
    closed = spark.createDataFrame(rows, "batch_id string, gh_name string, vegetable_variety string, transplant_date date, batch_end_date date, kg_per_plant double")
    got = {(r["previous_crop"], r["crop"]): tuple(r)[2:] for r in rotation.rotation_yield(closed, varieties).collect()}
    assert got == {("Tomato", "Chili"): (2, 3.0, 6.5, 3.0 / 3.5), ("Chili", None): (1, 0.0, 30.0, None)}
