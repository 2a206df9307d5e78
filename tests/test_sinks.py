"""Load modes, merges to new copies and file round trips on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hortiflow.operators.merge import AmbiguousMergeError
from hortiflow.plans import harvest, loads
from hortiflow.session import fresh_path, local_path
from hortiflow.sources import files, schemas, sinks
from hortiflow.sources.versions import VersionedTable

T0 = dt.datetime(2025, 1, 1, 18, 0)


def _weighings(spark, rows):
    return spark.createDataFrame(rows, schemas.DAILY_INBOUND)


def _dims(spark):
    gh = spark.createDataFrame([("GH1",), ("GH2",)], "gh_code string")
    sku = spark.createDataFrame([("Tomato A",), ("Chili B",)], "sku_variant_name string")
    bt = spark.createDataFrame([("B1",), ("B2",)], "batch_id string")
    return gh, sku, bt


def test_daily_load_rules_on_odd_rows(spark):
    t = dt.datetime(2024, 5, 2, 8, 0)
    nan = float("nan")
    rows = [
        (1, "2024-05-01", "B1", "GH1", "Tomato A", 10.0, None, t),
        (1, "2024-05-01", "B1", "GH1", "Tomato A", 10.0, None, t),   # replayed entry: counted once
        (2, "2024-05-01", "B1", "GH1", "Chili B", 10.0, None, t),    # equal weight, later entry: dropped
        (3, "2024-05-01", "B1", "GH1", "Chili B", 5.5, None, t),
        (4, "2024-05-01", None, "GH1", "Tomato A", 7.0, None, t),    # no batch: not totalled
        (5, "31/12/2024", "B1", "GH1", "Tomato A", 1.0, None, t),    # junk date
        (6, "2024-05-01", "B1", "GH1", "Tomato A", nan, None, t),    # NaN weight
        (7, "2024-05-01", "BX", "gh1", "Unknown", 2.0, None, t),     # three failed checks
    ]
    rows = [(r[0], r[1], r[2], r[3], r[4], "made-up harvester", r[5], r[7]) for r in rows]
    out = harvest.harvest_daily(_weighings(spark, rows), *_dims(spark), load_time=T0)
    got = {(r.batch_id, r.gh_name): (r.outcome, r.bruto_kg, r.harvest_variant_name, r.error_reason)
           for r in out.collect()}
    assert got == {
        ("B1", "GH1"): ("passed", 15.5, "Tomato A", None),
        ("BX", "gh1"): ("error", 2.0, "Unknown",
                        "Invalid GH code; Invalid harvest variant name; Invalid batch ID; "),
    }


def test_publish_truncate_keeps_schema_and_skip_empty_leaves_table(spark):
    path = fresh_path(spark, "units")
    spark.createDataFrame([("kg", 1.0)], "unit_id string, rate_conv double").write.parquet(path)
    new = spark.createDataFrame([(2, "g")], "rate_conv int, unit_id string")
    sinks.truncate_load(spark, new, path)
    back = spark.read.parquet(path)
    assert back.columns == ["unit_id", "rate_conv"] and dict(back.dtypes)["rate_conv"] == "double"
    assert [tuple(r) for r in back.collect()] == [("g", 2.0)]
    assert sinks.skip_empty(new.limit(0), path) is False
    assert back.count() == 1


def test_harvest_merge_publish_is_rerunnable(spark):
    t = dt.datetime(2024, 5, 2, 8, 0)
    rows = [(1, "2024-05-01", "B1", "GH1", "Tomato A", "made-up harvester", 10.0, t),
            (2, "2024-06-02", "B2", "GH2", "Chili B", "made-up harvester", 4.0, t)]
    flagged = harvest.harvest_daily(_weighings(spark, rows), *_dims(spark), load_time=T0)
    target, errors = fresh_path(spark, "harvest"), fresh_path(spark, "harvest-errors")
    loads.publish(spark, "harvest_daily_upsert", flagged, target, errors, T0)
    later = rows + [(3, "2024-05-01", "B1", "GH1", "Tomato A", "made-up harvester", 2.0, t)]
    flagged2 = harvest.harvest_daily(_weighings(spark, later), *_dims(spark), load_time=T0)
    loads.publish(spark, "harvest_daily_upsert", flagged2, target, errors, T0)
    a = sorted(tuple(r) for r in VersionedTable(spark, target).read().collect())
    loads.publish(spark, "harvest_daily_upsert", flagged2, target, errors, T0)
    b = sorted(tuple(r) for r in VersionedTable(spark, target).read().collect())
    assert a == b and len(a) == 2
    assert {r.bruto_kg for r in VersionedTable(spark, target).read().collect()} == {12.0, 4.0}


def test_cost_merge_raises_when_corrections_collide(spark):
    from hortiflow.plans import cost

    def usage(qs):
        rows = [("U1", "item", "Fert", "x", "loc", dt.date(2024, 1, 1), "2024-01", q, "kg", "S1", "Hardy", 1.0, 1.0,
                 "IDR", 1.0, 1.0, "loc") for q in qs]
        return spark.createDataFrame(rows, schemas.COGS_USAGE)
    target = fresh_path(spark, "usage")
    loads.publish(spark, "cost_usage_merge", cost.usage_load(usage([1.0])), target, fresh_path(spark, "ue"))
    with pytest.raises(AmbiguousMergeError):
        loads.publish(spark, "cost_usage_merge", cost.usage_load(usage([2.0, 3.0])), target, fresh_path(spark, "ue"))


def test_csv_quarantine_keeps_bad_lines_whole(spark):
    folder = local_path(fresh_path(spark, "csv"))
    os.makedirs(folder)
    # Made-up delivery: good lines, a short line, a bad number and an extra field.
    lines = ["ingest_seq,date,batch_number,gh_name,sku_name,harvester_name,bruto_kg,input_time",
             '1,2024-01-01,B1,GH1,"Tomato, A",Ana,1.5,2024-01-01 08:00:00.000000',
             "2,2024-01-01,B1,GH1,Tomato A,,NaN,2024-01-01 08:00:00.000000",
             "3,2024-01-01,B1",
             "4,2024-01-01,B1,GH1,Tomato A,Ana,heavy,2024-01-01 08:00:00.000000",
             "5,2024-01-01,B1,GH1,Tomato A,Ana,1.0,2024-01-01 08:00:00.000000,extra"]
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    out = files.read_csv_checked(spark, folder, schemas.DAILY_INBOUND).collect()
    by_outcome = {}
    for r in out:
        by_outcome.setdefault(r.outcome, []).append(r)
    assert len(by_outcome["loaded"]) == 2 and len(by_outcome["quarantined"]) == 3
    loaded = {r.ingest_seq: r for r in by_outcome["loaded"]}
    assert loaded[1].sku_name == "Tomato, A" and loaded[2].harvester_name is None
    assert str(loaded[2].bruto_kg) == "nan"
    assert {r.raw_line for r in by_outcome["quarantined"]} == {lines[3], lines[4], lines[5]}


def test_json_round_trip_turns_nan_into_null(spark):
    rows = [(1, "2024-01-01", None, "GH1", "Tomato A", "Zoë Ñandú " * 50, float("nan"), dt.datetime(2024, 1, 1, 8))]
    df = spark.createDataFrame(rows, schemas.DAILY_INBOUND)
    path = fresh_path(spark, "json")
    files.write_json_lines(df, path)
    back = files.read_json_lines(spark, path, schemas.DAILY_INBOUND).collect()
    assert len(back) == 1 and back[0].bruto_kg is None and back[0].harvester_name == rows[0][5]
    assert back[0].input_time == rows[0][7]


def test_csv_into_table_appends_by_position(spark):
    rows = [("B1", "GH1", "Tomato", dt.date(2024, 1, 1), dt.date(2024, 1, 10), dt.date(2099, 12, 31), 100,
             dt.datetime(2025, 1, 1, 18)), ("", None, "Chili", None, None, dt.date(2024, 6, 1), 0, None)]
    df = spark.createDataFrame(rows, schemas.BATCH_MASTER)
    path = fresh_path(spark, "batch-csv")
    files.write_csv(df, path, header=False)
    table, location = "batch_master_test_load", fresh_path(spark, "batch-table")
    once = files.csv_into_table(spark, path, table, schemas.BATCH_MASTER, location,
                                timestamp_format=files.TIMESTAMP_FORMAT).collect()
    assert sorted((r.batch_id or "", r.original_population) for r in once) == [("", 0), ("B1", 100)]
    assert [r.batch_id for r in once if r.original_population == 0] == [None]
    twice = files.csv_into_table(spark, path, table, schemas.BATCH_MASTER, location,
                                 timestamp_format=files.TIMESTAMP_FORMAT)
    assert twice.count() == 4


def test_partitioned_export_replaces_only_written_months(spark):
    schema = "date DATE, v DOUBLE, year INT, month INT"
    path = fresh_path(spark, "by-month")
    jan = spark.createDataFrame([(dt.date(2024, 1, 5), 1.0, 2024, 1)], schema)
    feb = spark.createDataFrame([(dt.date(2024, 2, 5), 2.0, 2024, 2)], schema)
    sinks.write_partitioned(jan.unionByName(feb), path, ["year", "month"])
    sinks.write_partitioned(spark.createDataFrame([(dt.date(2024, 2, 6), 3.0, 2024, 2)], schema), path,
                            ["year", "month"])
    sinks.write_partitioned(spark.createDataFrame([(dt.date(2024, 2, 6), 3.0, 2024, 2)], schema), path,
                            ["year", "month"])
    back = sorted((r.date, r.v) for r in spark.read.schema(schema).parquet(path).collect())
    assert back == [(dt.date(2024, 1, 5), 1.0), (dt.date(2024, 2, 6), 3.0)]


def test_month_merge_equals_full_merge_and_keeps_other_months(spark):
    from hortiflow.operators.merge import merge_upsert
    schema = "date DATE, batch_id STRING, gh_name STRING, bruto_kg DOUBLE, harvest_variant_name STRING, " \
             "loading_datetime TIMESTAMP_NTZ"
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    target = spark.createDataFrame([(dt.date(2024, 1, 3), "B1", "GH1", 1.0, "A", t1),
                                    (dt.date(2024, 2, 3), "B1", "GH1", 2.0, "A", t1),
                                    (dt.date(2024, 3, 3), "B2", "GH2", 3.0, "C", t1)], schema)
    source = spark.createDataFrame([(dt.date(2024, 2, 3), "B1", "GH1", 5.0, "B", t2),
                                    (dt.date(2024, 2, 4), "B1", "GH1", 6.0, "B", t2)], schema)
    table = VersionedTable(spark, fresh_path(spark, "harvest-months"), "month")
    folder = lambda month: [f["folder"] for f in table.current()["folders"] if f["part"] == month]
    update = ["bruto_kg", "harvest_variant_name", "loading_datetime"]
    table.merge(target, harvest.TOTAL_KEYS, update)
    february, march = folder(dt.date(2024, 2, 1)), folder(dt.date(2024, 3, 1))
    table.merge(source, harvest.TOTAL_KEYS, update)
    table.merge(source, harvest.TOTAL_KEYS, update)  # a rerun changes nothing
    got = sorted(tuple(r) for r in table.read().collect())
    want = sorted(tuple(r) for r in merge_upsert(target, source, list(harvest.TOTAL_KEYS), update).collect())
    assert got == want
    assert folder(dt.date(2024, 3, 1)) == march and folder(dt.date(2024, 2, 1)) != february


def test_csv_ingest_keeps_quoted_line_breaks_and_stores_bad_lines(spark):
    folder = local_path(fresh_path(spark, "csv"))
    os.makedirs(folder)
    # Made-up delivery with a line break inside a name, and a short line.
    text = ('ingest_seq,date,batch_number,gh_name,sku_name,harvester_name,bruto_kg,input_time\n'
            '1,2024-01-01,B1,GH1,"Tomato\n""A""",Ana,1.5,2024-01-01 08:00:00.000000\n3,2024-01-01,B1\n'
            '2,2024-01-01,B1,GH1,Tomato,Ana,2.5,2024-01-01 08:00:00.000000\n')
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    quarantine = fresh_path(spark, "quarantine")
    got = {(r.outcome, r.ingest_seq, r.sku_name, r.raw_line)
           for r in files.ingest_csv(spark, folder, schemas.DAILY_INBOUND, quarantine).collect()}
    assert got == {("loaded", 1, 'Tomato\n"A"', None), ("loaded", 2, "Tomato", None), ("quarantined", None, None, "3,2024-01-01,B1")}
    assert [r.raw_line for r in spark.read.parquet(quarantine).collect()] == ["3,2024-01-01,B1"]
