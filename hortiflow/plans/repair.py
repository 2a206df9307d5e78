"""Repair mistyped codes in weighings, and reload the harvest that they kept out of the harvest table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflow.functions.text import normal_code
from hortiflow.operators.relational import union_all_by_name
from hortiflow.plans import harvest
from hortiflow.plans.common import DEFAULT_LOAD_TIME
from hortiflow.plans.loads import HARVEST_UPDATE, Published


def repair_codes(rows: DataFrame, masters: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Replace codes that no master row has, but that equal exactly one master code after trimming and ignoring case.

    ``masters`` maps each column to repair to its master table and that table's key column. Other values, ambiguous
    ones among them, stay as typed. One pass finds the distinct codes of all columns.
    """
    codes = union_all_by_name(*(table.select(F.lit(column).alias("column"), F.col(key).alias("code")) for column, (table, key) in masters.items()))
    codes = codes.where("code is not null").distinct()
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("code")) for c in masters)))
    unknown = rows.select(pairs.alias("p")).select("p.*").distinct().join(codes, ["column", "code"], "left_anti").where("code is not null")
    single = (codes.groupBy("column", normal_code("code").alias("normal")).agg(F.count(F.lit(1)).alias("n"), F.min("code").alias("meant"))
              .where("n = 1"))
    fixes = unknown.withColumn("normal", normal_code("code")).join(single, ["column", "normal"]).select("column", "code", "meant").checkpoint()
    for column in masters:
        own = fixes.where(F.col("column") == column).select(F.col("code").alias("__typed"), F.col("meant").alias("__meant"))
        rows = (rows.join(own, F.col(column) == F.col("__typed"), "left")
                .withColumn(column, F.coalesce("__meant", column)).drop("__typed", "__meant"))
    return rows


def changed_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily totals that only one of two sets of passed rows has, or whose kilograms or variant differ."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*harvest.TOTAL_KEYS, F.round("bruto_kg", 3).alias(f"kg_{name}"),
                           F.col("harvest_variant_name").alias(f"__variant_{name}"), F.lit(True).alias(f"__{name}"))

    both = side(before, "before").join(side(after, "after"), list(harvest.TOTAL_KEYS), "full")
    same = (F.col("__before") & F.col("__after") & F.col("kg_before").eqNullSafe(F.col("kg_after"))
            & F.col("__variant_before").eqNullSafe(F.col("__variant_after")))
    variant = F.when(F.col("__after"), F.col("__variant_after")).otherwise(F.col("__variant_before"))
    return both.where(~F.coalesce(same, F.lit(False))).select(*harvest.TOTAL_KEYS, variant.alias("harvest_variant_name"), "kg_before", "kg_after")


def reload_repaired(stored: Published, repaired: DataFrame, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Bring the tables of a daily harvest load up to date with its repaired totals, and return the totals that change.

    ``repaired`` is the same load over repaired weighings. Changed totals are merged into the harvest table; the error
    table keeps only what still fails. Running it again changes nothing.
    """
    repaired = repaired.checkpoint()
    passed = harvest.passed_rows(repaired)
    changes = changed_totals(harvest.passed_rows(stored.flagged), passed).checkpoint()
    stored.passed.merge(passed.join(changes, list(harvest.TOTAL_KEYS), "left_semi"), harvest.TOTAL_KEYS, HARVEST_UPDATE, written=load_time)
    stored.error.replace(harvest.error_table_rows(repaired.where("outcome = 'error'"), load_time), written=load_time)
    return changes
