"""Tables keep their versions: a write that stops half way, time travel, months, and a replayed stream batch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hortiflow.operators.merge import AmbiguousMergeError
from hortiflow.plans import loads
from hortiflow.sources import schemas
from hortiflow.sources.versions import VersionedTable
from hortiflow.streaming import inbound

SCHEMA = "date date, k string, kg double"
DAY = dt.date(2024, 1, 3)


def rows(spark, *values):
    return spark.createDataFrame([(DAY + dt.timedelta(days=d), k, kg) for d, k, kg in values], SCHEMA)


def held(table, **at):
    return sorted(((r["date"] - DAY).days, r["k"], r["kg"]) for r in table.read(**at).collect())


@pytest.mark.parametrize("grain", [None, "month", "day"])
def test_a_stop_before_the_switch_leaves_the_old_version(spark, tmp_path, monkeypatch, grain):
    table = VersionedTable(spark, f"{tmp_path}/t", grain)
    first, second = rows(spark, (0, "a", 1.0), (40, "b", 2.0)), rows(spark, (0, "a", 5.0), (1, "c", 3.0))
    table.merge(first, ["date", "k"])

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_switch", stopped)
        with pytest.raises(KeyboardInterrupt):
            table.merge(second, ["date", "k"])
    assert held(table) == [(0, "a", 1.0), (40, "b", 2.0)]
    for _ in range(2):
        table.merge(second, ["date", "k"])
    assert held(table) == [(0, "a", 5.0), (1, "c", 3.0), (40, "b", 2.0)]


def test_modes_schema_and_time_travel(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t", "month")
    assert table.current() is None
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(spark), written=dt.datetime(2024, 1, 1))
    assert held(table) == []
    table.append(rows(spark, (0, "a", 1.0)), written=dt.datetime(2024, 1, 2))
    table.append(rows(spark, (0, "a", 1.0), (31, "b", 1.0)), written=dt.datetime(2024, 1, 3))
    assert held(table) == [(0, "a", 1.0), (0, "a", 1.0), (31, "b", 1.0)]
    table.replace(spark.createDataFrame([(7, "z")], "kg int, k string"), keep_schema=True, written=dt.datetime(2024, 1, 4))
    assert table.read().dtypes == [("date", "date"), ("k", "string"), ("kg", "double")]
    assert [tuple(r) for r in table.read().collect()] == [(None, "z", 7.0)]
    assert held(table, at=dt.datetime(2024, 1, 2, 12)) == [(0, "a", 1.0)]
    table.replace(rows(spark, (0, "a", 1.0)))
    with pytest.raises(AmbiguousMergeError):
        table.merge(rows(spark, (0, "a", 1.0), (0, "a", 2.0)), ["date", "k"])
    assert held(table) == [(0, "a", 1.0)]


def test_loads_write_in_their_modes_and_refuse_empty_staging(spark, tmp_path):
    def flagged(*values):
        return spark.createDataFrame([(o, n, 1) for o, n in values], "outcome string, unit_id string, n int")

    def run(name, found, staging=None):
        return loads.publish(spark, name, found, f"{tmp_path}/{name}/p", f"{tmp_path}/{name}/e", staging=staging)

    expected = {  # after a run with one good and one bad row, and one with another good and the same bad row
        "variety_master_load": (["b"], ["x", "x"]), "greenhouse_master_load": (["b"], ["x", "x"]),
        "batch_master_load": (["b"], ["x"]), "farmer_group_load": (["a", "b"], ["x"]), "unit_master_load": (["b"], ["x", "x"]),
        "packing_house_load": (["b"], ["x"])}
    for name, (passed, errors) in expected.items():
        run(name, flagged(("passed", "a"), ("error", "x")))
        done = run(name, flagged(("passed", "b"), ("error", "x")))
        assert [sorted(r["unit_id"] for r in t.read().collect()) for t in (done.passed, done.error)] == [passed, errors], name
    for name in ("unit_master_load", "packing_house_load"):
        assert [r["unit_id"] for r in run(name, flagged(("error", "y"))).passed.read().collect()] == ["b"]
    with pytest.raises(ValueError):
        run("variety_master_load", flagged(("passed", "c")), staging=flagged())
    assert [r["unit_id"] for r in VersionedTable(spark, f"{tmp_path}/variety_master_load/p").read().collect()] == ["b"]


def test_replayed_stream_batch_finishes_what_a_stop_left_open(spark, tmp_path, monkeypatch):
    # Made-up weighings of one batch; the stop falls between the ledger's and the totals' new version.
    one = spark.createDataFrame([("G1",)], "gh_code string")
    skus, batches = spark.createDataFrame([("Tomato",)], "sku_variant_name string"), spark.createDataFrame([("B1",)], "batch_id string")
    entry = lambda seq, kg: (seq, "2024-03-01", "B1", "G1", "Tomato", "Ani", kg, dt.datetime(2024, 3, 1, 8))
    frame = lambda *entries: spark.createDataFrame(list(entries), schemas.DAILY_INBOUND)
    handler = inbound.HarvestUpsert(str(tmp_path), one, skus, batches)
    handler(frame(entry(1, 5.0)), 0)
    replace = VersionedTable.replace_parts

    def stops_at_totals(table, *args):
        if table.path.endswith("totals"):
            raise KeyboardInterrupt
        replace(table, *args)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "replace_parts", stops_at_totals)
        with pytest.raises(KeyboardInterrupt):
            handler(frame(entry(2, 7.0)), 1)
    assert [r["bruto_kg"] for r in inbound.harvest_tables(spark, str(tmp_path)).collect()] == [5.0]
    for _ in range(2):
        handler(frame(entry(2, 7.0)), 1)
    assert [r["bruto_kg"] for r in inbound.harvest_tables(spark, str(tmp_path)).collect()] == [12.0]
    assert inbound.harvest_tables(spark, str(tmp_path)).where(F.col("outcome") != "passed").isEmpty()
