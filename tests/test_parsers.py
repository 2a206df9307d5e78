"""Text that only looks like a date or a number, and file formats that must bring every value back."""

import datetime as dt

from pyspark.sql import functions as F

from hortiflow.functions.dates import iso_date
from hortiflow.functions.numbers import lenient_long
from hortiflow.plans import loads
from hortiflow.sources import files
from hortiflow.sources.versions import VersionedTable


def test_dates_and_numbers(spark):
    rows = spark.createDataFrame([("2024-01-01\n", "12d"), ("2024-01-01", "12"), ("2024-02-30", " -3.9 "), (None, "1e3"), ("", ".")], "d string, n string")
    assert [tuple(r) for r in rows.select(iso_date("d"), lenient_long("n")).collect()] == [
        (None, 0), (dt.date(2024, 1, 1), 12), (None, -3), (None, 1000), (None, 0)]


def test_csv_quotes_and_json_microseconds(spark, tmp_path):
    rows = spark.createDataFrame([('Tomato "A", big', dt.datetime(2024, 1, 1, 8, 0, 0, 123456))], "name string, at timestamp_ntz")
    files.write_csv(rows, f"{tmp_path}/csv")
    read = files.read_csv_checked(spark, f"{tmp_path}/csv", rows.schema).first()
    assert (read["outcome"], read["name"], read["at"]) == ("loaded", *rows.first())
    files.write_json_lines(rows, f"{tmp_path}/json")
    assert files.read_json_lines(spark, f"{tmp_path}/json", rows.schema).first() == rows.first()


def test_all_loads_of_the_harvest_table_fit_together(spark, tmp_path):
    def totals(day, kg):
        return spark.createDataFrame([("passed", dt.date(2024, 4, day), "B1", "G1", kg, "Tomato")],
                                     "outcome string, date date, batch_id string, gh_name string, bruto_kg double, harvest_variant_name string").withColumns(
            {"loading_datetime": F.lit("2024-05-01").cast("timestamp_ntz"), "error_reason": F.lit(None).cast("string")})

    table = f"{tmp_path}/harvest"
    kept = lambda: {(r["date"].day, r["bruto_kg"]) for r in VersionedTable(spark, table).read().collect()}
    loads.publish(spark, "harvest_daily_upsert", totals(1, 5.0), table)
    loads.publish(spark, "harvest_backfill_keep_first", totals(2, 6.0).drop("error_reason"), table)
    assert kept() == {(1, 5.0), (2, 6.0)}
    loads.publish(spark, "harvest_rebuild", totals(3, 7.0), table)
    loads.publish(spark, "harvest_daily_upsert", totals(4, 8.0), table)
    for _ in range(2):
        loads.publish(spark, "harvest_attributed", totals(4, 9.0), table)
    assert kept() == {(3, 7.0), (4, 9.0)}
