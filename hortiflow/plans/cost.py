"""Cost of goods: usage load and merge, conflicting corrections, monthly summaries, unit
conversion, cost per harvested kilogram and top materials."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflow.functions.dates import month_text, stamp
from hortiflow.functions.text import blank_to_null
from hortiflow.operators import quality as Q
from hortiflow.operators.relational import bounded_broadcast, top_n_per_group, with_group_count
from hortiflow.plans.common import DEFAULT_LOAD_TIME
from hortiflow.sources.schemas import COGS_USAGE

USAGE_COLUMNS = tuple(f.name for f in COGS_USAGE.fields)


def usage_load(stg: DataFrame, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Blank text to null; rows without usage id or quantity are errors; repeated (id, quantity)
    pairs among passed rows are flagged."""
    df = blank_to_null(stg.select(*USAGE_COLUMNS))
    missing = F.col("usage_id").isNull() | F.col("quantity_used").isNull()
    df = df.withColumns({"loading_datetime": stamp(load_time), "__missing": missing})
    # Passed rows only share (id, quantity) with other passed rows: both parts non-null.
    df = with_group_count(df, ["usage_id", "quantity_used"], "__copies")
    dup = F.when(~F.col("__missing"), (F.col("__copies") > 1).cast("int"))
    return df.select(
        F.when(F.col("__missing"), F.lit("error")).otherwise(F.lit("passed")).alias("outcome"),
        *USAGE_COLUMNS, "loading_datetime",
        dup.alias("duplicate_flag"),
        F.when(F.col("__missing"), Q.null_flag("usage_id")).alias("usage_id_null_flag"),
        F.when(F.col("__missing"), Q.null_flag("quantity_used")).alias("quantity_used_null_flag"),
    )


def usage_rows(flagged: DataFrame) -> DataFrame:
    """Passed usage rows in the table layout."""
    return flagged.filter(F.col("outcome") == "passed").select(*USAGE_COLUMNS, "loading_datetime")


def usage_conflicts(stg: DataFrame) -> DataFrame:
    """Usage ids staged as two or more distinct rows, with the columns whose values differ.

    Rows are first collapsed to distinct rows (with their copy counts), so a
    column differs exactly when its least and greatest non-null values differ.
    """
    df = blank_to_null(stg.select(*USAGE_COLUMNS)).filter(F.col("usage_id").isNotNull())
    distinct_rows = df.groupBy(*USAGE_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    others = [c for c in USAGE_COLUMNS if c != "usage_id"]
    aggs = [F.count(F.lit(1)).alias("versions"), F.sum("__n").alias("rows"),
            F.min("quantity_used").alias("min_quantity"), F.max("quantity_used").alias("max_quantity")]
    for c in others:
        aggs += [F.min(c).alias(f"__lo_{c}"), F.max(c).alias(f"__hi_{c}")]
    per_id = distinct_rows.groupBy("usage_id").agg(*aggs).filter("versions >= 2")
    changed = F.array_sort(F.array_compact(F.array(
        *[F.when(F.col(f"__lo_{c}") != F.col(f"__hi_{c}"), F.lit(c)) for c in others])))
    return per_id.select("usage_id", "versions", F.col("rows").cast("long").alias("rows"), "min_quantity",
                         "max_quantity", changed.alias("changed_columns"))


def distinct_usage(flagged: DataFrame) -> DataFrame:
    """Passed usage rows, rows equal in every input column counted once."""
    return flagged.filter(F.col("outcome") == "passed").select(*USAGE_COLUMNS).distinct()


def monthly_summary(usage: DataFrame) -> DataFrame:
    """Cost per month, site and material category in local currency."""
    return usage.groupBy("month", "site", "category_1").agg(
        F.count(F.lit(1)).alias("usage_rows"), F.countDistinct("item_name").alias("distinct_items"),
        F.sum("final_usage").alias("final_usage_idr"), F.count_if(F.col("currency") == "USD").alias("usd_rows"))


def quantity_converted(usage: DataFrame, units: DataFrame) -> DataFrame:
    """Each usage quantity in its unit's conversion unit; 'unknown' or 'ambiguous' units get no value."""
    pairs = (units.filter(F.col("unit_id").isNotNull() & F.col("unit_name_conv").isNotNull()
                          & F.col("rate_conv").isNotNull())
                  .select("unit_id", "unit_name_conv", "rate_conv").distinct()
                  .groupBy(F.col("unit_id").alias("__unit"))
                  .agg(F.count(F.lit(1)).alias("__pairs"), F.min("unit_name_conv").alias("__conv"),
                       F.min("rate_conv").alias("__rate")))
    out = usage.join(bounded_broadcast(pairs, bound=units), F.col("units") == F.col("__unit"), "left")
    n = F.coalesce(F.col("__pairs"), F.lit(0))
    ok = n == 1
    return out.select(
        "usage_id", "usage_date", "item_name", "quantity_used", "units",
        F.when(ok, F.col("__conv")).alias("conv_unit"),
        F.when(ok, F.col("quantity_used") * F.col("__rate")).alias("conv_quantity"),
        F.when(ok, F.lit("ok")).when(n == 0, F.lit("unknown")).otherwise(F.lit("ambiguous")).alias("unit_status"))


def cost_per_kg(summary: DataFrame, harvest: DataFrame, greenhouses: DataFrame) -> DataFrame:
    """Material cost per harvested kilogram per month and site (full outer on both sides)."""
    cost = summary.groupBy(F.col("month").alias("c_month"), F.col("site").alias("c_site")).agg(
        F.sum("final_usage_idr").alias("cost_idr"), F.lit(True).alias("c_seen"))
    sites = bounded_broadcast(greenhouses.filter(F.col("gh_code").isNotNull())
                                         .select(F.col("gh_code").alias("__code"), F.col("site").alias("__site")),
                              bound=greenhouses)
    kg = (harvest.join(sites, F.col("gh_name") == F.col("__code"))
                 .groupBy(month_text("date").alias("h_month"), F.col("__site").alias("h_site"))
                 .agg(F.sum("bruto_kg").alias("harvest_kg"), F.lit(True).alias("h_seen")))
    j = cost.join(kg, (F.col("c_month") == F.col("h_month")) & (F.col("c_site") == F.col("h_site")), "full_outer")
    return j.select(F.coalesce("c_month", "h_month").alias("month"), F.coalesce("c_site", "h_site").alias("site"),
                    "cost_idr", "harvest_kg",
                    F.when(F.col("harvest_kg") != 0, F.col("cost_idr") / F.col("harvest_kg")).alias("cost_per_kg"))


def top_items(usage: DataFrame, n: int = 10) -> DataFrame:
    """Top materials by summed cost per site and year."""
    per_item = (usage.filter(F.col("item_name").isNotNull())
                     .groupBy("site", F.year("usage_date").alias("year"), "item_name")
                     .agg(F.sum("final_usage").alias("final_usage_idr")))
    ranked = top_n_per_group(per_item, ["site", "year"], [F.col("final_usage_idr").desc_nulls_last(),
                                                          F.col("item_name").asc()], n)
    return ranked.select("site", F.col("year").cast("int").alias("year"), F.col("rank").cast("int").alias("rank"),
                         "item_name", "final_usage_idr")
