"""Whole tables in ascending order over many tasks, with line numbers and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hortiflow.session import fresh_path


def sort_ascending(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a whole table by ``keys``, nulls first and text by code point: each task holds one range of it.

    Written as it is, the table's files follow each other in order.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def number_lines(rows: DataFrame, keys: Sequence[str], amount: str, line: str = "line_no", running: str = "running") -> DataFrame:
    """Number the rows 1, 2, 3, ... in ascending order of ``keys`` and add up ``amount`` (null: 0) line by line.

    The rows are stored first, as a sort reads them twice, and stored again in order, so that ranges stay as they are.
    Each range is then numbered on its own, from where the ranges before it end; only one small row per range is handled
    together. The result is in line order: written as it is, its files follow each other.
    """
    spark, given, path = rows.sparkSession, fresh_path(rows.sparkSession, "unsorted"), fresh_path(rows.sparkSession, "sorted")
    rows.write.parquet(given)
    sort_ascending(spark.read.schema(rows.schema).parquet(given), keys).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("_range", F.shiftright("_row", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = stored.groupBy("_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_sum"))
    zero = F.lit(0)
    ranges = ranges.select("_range", "_first", F.coalesce(F.sum("_n").over(before), zero).alias("_lines"),
                           F.coalesce(F.sum("_sum").over(before), zero).alias("_total"))
    within = Window.partitionBy("_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (stored.repartitionByRange("_range").join(F.broadcast(ranges), "_range")  # one row per task of the sort
            .withColumns({line: F.col("_row") - F.col("_first") + F.col("_lines") + 1,
                          running: F.col("_total") + F.coalesce(F.sum(amount).over(within), zero)})
            .drop("_range", "_row", "_first", "_lines", "_total"))
