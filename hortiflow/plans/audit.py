"""Data-steward audits of staging tables: key-rule summaries, per-rule violations, white-space
faults in codes, code repair suggestions and a null / blank / NaN profile."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from hortiflow.functions.dates import OPEN_END, iso_date
from hortiflow.functions.numbers import is_missing
from hortiflow.functions.text import doubled_space, is_blank, is_padded, leading_space, normal_code, \
    trailing_space
from hortiflow.operators.quality import errors_per_rule
from hortiflow.operators.relational import bounded_broadcast, union_all_by_name, with_key_presence
from hortiflow.plans.common import DEFAULT_AS_OF
from hortiflow.plans.masters import batch_dates


def weighing_key_sets(greenhouses: DataFrame, skus: DataFrame, batches: DataFrame):
    """Prepared key sets for :func:`weighing_key_flags`, for reuse across many batches of rows."""
    from hortiflow.operators.relational import key_set

    return (key_set(greenhouses, "gh_code", "__gh_found"), key_set(skus, "sku_variant_name", "__sku_found"),
            key_set(batches, "batch_id", "__batch_found"))


def weighing_key_flags(inbound: DataFrame, greenhouses: DataFrame, skus: DataFrame, batches: DataFrame) -> DataFrame:
    """Raw weighings with exact-text presence flags for greenhouse, SKU and batch (dimension
    tables or the prepared key sets of :func:`weighing_key_sets`)."""
    df = with_key_presence(inbound, greenhouses, "gh_name", "gh_code", "__gh_found")
    df = with_key_presence(df, skus, "sku_name", "sku_variant_name", "__sku_found")
    return with_key_presence(df, batches, "batch_number", "batch_id", "__batch_found")


def inbound_fk_summary(inbound: DataFrame, greenhouses: DataFrame, skus: DataFrame, batches: DataFrame) -> DataFrame:
    """Per key rule: rows breaking it, null values, distinct unknown values, and whether any does.

    All three rules are counted in one aggregate over one scan, then stacked.
    """
    df = weighing_key_flags(inbound, greenhouses, skus, batches)
    rules = (("gh_name", "__gh_found"), ("sku_name", "__sku_found"), ("batch_number", "__batch_found"))
    aggs, stack_args = [], []
    for i, (rule, found) in enumerate(rules):
        value = F.col(rule)
        aggs += [F.count_if(~F.col(found)).alias(f"v{i}"), F.count_if(value.isNull()).alias(f"n{i}"),
                 F.countDistinct(F.when(value.isNotNull() & ~F.col(found), value)).alias(f"d{i}")]
        stack_args.append(f"'{rule}', v{i}, n{i}, d{i}")
    wide = df.agg(*aggs)
    out = wide.selectExpr(f"stack({len(rules)}, {', '.join(stack_args)}) "
                          "AS (rule, violations, null_values, distinct_bad_values)")
    return out.withColumn("any_violation", F.col("violations") > 0)


def weighing_rules(flags: DataFrame) -> list[tuple[F.Column, str]]:
    """The raw-weighing rules as (broken condition, rule name), over :func:`weighing_key_flags` output."""
    return [
        (iso_date("date").isNull(), "bad_date"),
        (is_missing("bruto_kg"), "missing_weight"),
        (F.coalesce(F.col("bruto_kg") < 0, F.lit(False)), "negative_weight"),
        (F.col("batch_number").isNull(), "missing_batch"),
        (F.col("batch_number").isNotNull() & ~F.col("__batch_found"), "unknown_batch"),
        (~F.col("__gh_found"), "unknown_gh"),
        (~F.col("__sku_found"), "unknown_sku"),
    ]


def inbound_rule_violations(inbound: DataFrame, greenhouses: DataFrame, skus: DataFrame,
                            batches: DataFrame) -> DataFrame:
    """One row per (raw weighing, broken rule), in a single pass over the weighings."""
    df = weighing_key_flags(inbound, greenhouses, skus, batches)
    return errors_per_rule(df, weighing_rules(df)).select("ingest_seq", "rule", "date", "batch_number", "gh_name",
                                                          "sku_name", "bruto_kg")


def code_whitespace_audit(columns: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Distinct codes with leading, trailing or doubled white space, with their occurrence counts.

    ``columns`` lists (table name, column name, frame holding that column).
    """
    parts = []
    for table, column, df in columns:
        v = F.col(column)
        parts.append(df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                               v.alias("value"))
                       .filter(v.isNotNull() & (leading_space(v) | trailing_space(v) | doubled_space(v))))
    rows = union_all_by_name(*parts)
    v = F.col("value")
    return rows.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows")).select(
        "table_name", "column_name", "value", leading_space(v).alias("leading"), trailing_space(v).alias("trailing"),
        doubled_space(v).alias("doubled"), "rows")


def inbound_code_repair_candidates(inbound: DataFrame, greenhouses: DataFrame) -> DataFrame:
    """For weighing greenhouse names matching no code exactly: codes equal after trimming and case folding."""
    codes = greenhouses.select("gh_code").filter(F.col("gh_code").isNotNull()).distinct()
    by_norm = bounded_broadcast(codes.groupBy(normal_code("gh_code").alias("__norm")).agg(
        F.count(F.lit(1)).alias("candidates"), F.min("gh_code").alias("__one")), bound=greenhouses)
    exact = bounded_broadcast(codes.select(F.col("gh_code").alias("__exact")), bound=greenhouses)
    names = (inbound.filter(F.col("gh_name").isNotNull()).groupBy("gh_name")
                    .agg(F.count(F.lit(1)).alias("rows")))
    unmatched = names.join(exact, F.col("gh_name") == F.col("__exact"), "left_anti")
    out = unmatched.join(by_norm, normal_code("gh_name") == F.col("__norm"), "left")
    n = F.coalesce(F.col("candidates"), F.lit(0)).cast("long")
    return out.select("gh_name", F.when(n == 1, F.col("__one")).alias("suggested_code"), n.alias("candidates"),
                      "rows")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, nulls, blank text, blank-padded text and NaN numbers.

    One aggregate per table computes every column's counts in a single scan;
    the wide result is then stacked into rows.
    """
    parts = []
    for name, df in tables.items():
        aggs, stack_args = [F.count(F.lit(1)).alias("__rows")], []
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            is_text = isinstance(field.dataType, StringType)
            is_float = isinstance(field.dataType, (DoubleType, FloatType))
            aggs += [
                F.count_if(c.isNull()).alias(f"n{i}"),
                (F.count_if(is_blank(c)) if is_text else F.lit(0).cast("long")).alias(f"b{i}"),
                (F.count_if(is_padded(c)) if is_text else F.lit(0).cast("long")).alias(f"p{i}"),
                (F.count_if(F.isnan(c)) if is_float else F.lit(0).cast("long")).alias(f"x{i}"),
            ]
            stack_args.append(f"'{field.name}', n{i}, b{i}, p{i}, x{i}")
        wide = df.agg(*aggs)
        stacked = wide.selectExpr(
            f"'{name}' AS table_name", "__rows AS rows",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, nulls, blanks, padded, nans)")
        parts.append(stacked.select("table_name", "column_name", "rows", "nulls", "blanks", "padded", "nans"))
    return union_all_by_name(*parts)


def batch_record_conflicts(stg: DataFrame, statuses: DataFrame, harvest: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Batches whose master record, passed statuses and checked harvest contradict each other, with the number of cases.

    Harvest and statuses are first reduced to a few counts per batch; each batch then gives one row per conflict.
    """
    rows = batch_dates(stg)
    periods = rows.groupBy("batch_id").agg(F.min("transplant_date").alias("planted"), F.max("batch_end_date").alias("ended"))
    spans = periods.select(F.col("batch_id").alias("_id"), "planted", "ended")
    outside = (harvest.join(spans, F.col("batch_id") == F.col("_id"))
               .groupBy(F.col("batch_id").alias("_harvested"))
               .agg(F.count_if((F.col("date") < F.col("planted")) | (F.col("date") > F.col("ended"))).alias("outside")))
    places = rows.select(F.col("batch_id").alias("_b"), F.col("gh_name").alias("_g"), F.col("vegetable_variety").alias("_v")).distinct()
    known = ((F.col("batch_id") == F.col("_b")) & F.col("gh_name").eqNullSafe(F.col("_g"))
             & F.col("vegetable_variety").eqNullSafe(F.col("_v")))
    states = (statuses.join(places, known, "left").groupBy(F.col("batch_id").alias("_status"))
              .agg(F.count_if(F.col("end_date") == F.lit(OPEN_END)).alias("open"), F.count_if(F.col("_b").isNull()).alias("elsewhere")))
    day = F.lit(as_of)
    found = (periods.join(outside, F.col("batch_id") == F.col("_harvested"), "left").join(states, F.col("batch_id") == F.col("_status"), "left")
             .fillna(0, ["outside", "open", "elsewhere"]))
    growing = day.between(F.col("planted"), F.col("ended"))
    cases = {"harvest_outside_period": F.col("outside"), "open_after_end": F.when(F.col("ended") < day, F.col("open")),
             "several_open_statuses": F.when(F.col("open") >= 2, F.col("open")), "status_elsewhere": F.col("elsewhere"),
             "no_open_status": F.when(growing & (F.col("open") == 0), 1)}
    conflicts = F.array(*[F.struct(F.lit(name).alias("conflict"), n.cast("bigint").alias("cases")) for name, n in cases.items()])
    return found.select("batch_id", F.inline(conflicts)).where("cases > 0")
