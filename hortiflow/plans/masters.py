"""Master-data loads: varieties, SKUs, greenhouses, batches, materials, units, yield curve and crews.

Each load returns one frame with an ``outcome`` column. Passed and error rows
are not always complements: some rules reject, some only report, and a row can
appear on both sides. Masters are small, so their window functions and lookups
run in a handful of tasks; nothing here grows with the weighing table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflow.functions.dates import CREW_OPEN_END, iso_date, open_end_date, stamp, stamp_zoned
from hortiflow.functions.numbers import fill_int, lenient_long, nan_to_null
from hortiflow.functions.text import whitespace_fault
from hortiflow.operators import quality as Q
from hortiflow.operators.relational import count_over, dedupe_keep_first, with_key_presence
from hortiflow.plans.common import DEFAULT_LOAD_TIME, tagged


# ---------------------------------------------------------------- varieties

def variety_master(stg: DataFrame, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Rows missing variant or category are errors with tags; every other row passes, repeats included."""
    missing = F.col("vegetable_variant").isNull() | F.col("vegetable_category").isNull()
    tags = Q.tag_errors(*Q.MISSING_FIELDS)
    return stg.select(
        F.when(missing, F.lit("error")).otherwise(F.lit("passed")).alias("outcome"),
        "vegetable_variant", "vegetable_subcategory", "vegetable_category", "days_to_panen", "ingest_seq",
        stamp(load_time).alias("loading_datetime"),
        F.when(missing, tags["error_type"]).alias("error_type"),
        F.when(missing, tags["error_description"]).alias("error_description"),
        F.when(missing, tags["flagging"]).alias("flagging"),
        F.when(missing, Q.null_flag("vegetable_variant")).alias("vegetable_variant_na"),
    )


# ---------------------------------------------------------------- SKUs

SKU_RENAMES = {
    "sku_code": "harvest_code",
    "sku_variant_name": "harvest_variant_name",
    "sku_name": "harvest_name",
    "sku_other_name": "harvest_other_name",
    "vegetable_variant": "vegetable_variety",
    "sku_category": "vegetable_category",
    "source": "vegetable_in_house",
}
SKU_REQUIRED = ("harvest_code", "harvest_variant_name", "harvest_name", "harvest_other_name", "vegetable_category")
SKU_COLUMNS = ("harvest_code", "harvest_variant_name", "harvest_name", "harvest_other_name",
               "vegetable_variety", "vegetable_category", "vegetable_in_house", "new_code", "ingest_seq")


def sku_master(stg: DataFrame, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Rename, drop rows missing required fields, keep the first row per code and variant name.

    Every kept row passes; a kept row with any null is reported once more as an error.
    """
    kept = dedupe_keep_first(stg.withColumnsRenamed(SKU_RENAMES).dropna(subset=list(SKU_REQUIRED)),
                             ["harvest_code", "harvest_variant_name"], [F.col("ingest_seq")])
    kept = kept.select(*SKU_COLUMNS, stamp(load_time).alias("loading_datetime"))
    return tagged(kept, "passed").unionByName(tagged(kept.filter(Q.any_null(list(SKU_COLUMNS))), "error"))


def sku_lookup(stg: DataFrame, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Passed SKU rows in the checked layout."""
    return sku_master(stg, load_time).filter("outcome = 'passed'").drop("outcome")


# ---------------------------------------------------------------- greenhouses

GH_RENAMES = {
    "nama_gh": "gh_long_name",
    "type": "construction_type",
    "gable": "no_of_gables",
    "table": "no_of_tables",
    "holes_or_polybag": "no_of_polybags",
    "tandon": "tandon_name",
}
GH_COLUMNS = ("phase", "phase_breakdown", "site", "gh_long_name", "construction_type", "area_sqm",
              "no_of_gables", "no_of_tables", "no_of_polybags", "tandon_name", "tandon_netsuite", "gh_code",
              "gh_code_lama", "phase_complete", "tank_assign")


def greenhouse_master(stg: DataFrame, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Rename, parse the table count, profile the code and split.

    Passed: rows whose code is not repeated (a null code is never repeated).
    Errors: every row of a repeated code, every null code, and once more every
    code with stray white space.
    """
    df = stg.withColumnsRenamed(GH_RENAMES).withColumn("no_of_tables", lenient_long("no_of_tables"))
    code = F.col("gh_code")
    df = df.select(
        *GH_COLUMNS,
        F.when(code.isNotNull(), count_over(["gh_code"])).alias("gh_name_count"),
        Q.null_flag("gh_code").alias("gh_name_na"),
    ).withColumn("flagging", F.coalesce((F.col("gh_name_count") > 1).cast("int"), F.lit(0)))
    df = df.withColumn("loading_datetime", stamp(load_time))
    # One tagged copy per rule a row falls under: pass, repeat-or-null, white space.
    rules = F.array_compact(F.array(
        F.when(F.col("flagging") == 0, F.lit("passed")),
        F.when((F.col("flagging") == 1) | code.isNull(), F.lit("error")),
        F.when(whitespace_fault(code), F.lit("error")),
    ))
    out = df.withColumn("outcome", F.explode(rules))
    return out.select("outcome", *[c for c in df.columns])


def greenhouse_lookup(stg: DataFrame, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Passed greenhouse rows in the checked layout."""
    return greenhouse_master(stg, load_time).filter("outcome = 'passed'").drop("outcome")


# ---------------------------------------------------------------- batches

FK_GH = ("Foreign Key Check Failed: gh_name", "No match found in the greenhouse master for gh_name.")
FK_VARIETY = ("Foreign Key Check Failed: vegetable_variety",
              "No match found in the variety master for vegetable_variety.")


def batch_dates(stg: DataFrame) -> DataFrame:
    """Batch rows with population filled and the three dates parsed (open end as 2099-12-31)."""
    return stg.select(
        "batch_id", "gh_name", "vegetable_variety",
        iso_date("batch_start_date").alias("batch_start_date"),
        iso_date("transplant_date").alias("transplant_date"),
        open_end_date("batch_end_date").alias("batch_end_date"),
        fill_int("number_population").alias("original_population"),
    )


def batch_master(stg: DataFrame, greenhouses: DataFrame, varieties: DataFrame,
                 load_time: _dt.datetime = DEFAULT_LOAD_TIME, gh_key: str = "gh_code",
                 variety_key: str = "vegetable_variant") -> DataFrame:
    """Check greenhouse, then variety; a failing row is reported once, under its first failure.

    Lookups join to distinct keys, so repeated dimension rows never multiply
    batches; a null key matches a null lookup value.
    """
    df = batch_dates(stg)
    df = with_key_presence(df, greenhouses, "gh_name", gh_key, "gh_ok", null_matches=True)
    df = with_key_presence(df, varieties, "vegetable_variety", variety_key, "variety_ok", null_matches=True)
    gh_bad, var_bad = ~F.col("gh_ok"), ~F.col("variety_ok")
    return df.select(
        F.when(gh_bad | var_bad, F.lit("error")).otherwise(F.lit("passed")).alias("outcome"),
        "batch_id", "gh_name", "vegetable_variety", "batch_start_date", "transplant_date", "batch_end_date",
        "original_population",
        stamp_zoned(load_time).alias("loading_datetime"),
        F.when(gh_bad, F.lit(FK_GH[0])).when(var_bad, F.lit(FK_VARIETY[0])).alias("error_type"),
        F.when(gh_bad, F.lit(FK_GH[1])).when(var_bad, F.lit(FK_VARIETY[1])).alias("error_description"),
        F.when(gh_bad | var_bad, F.lit(1)).alias("flagging"),
    )


def batch_lookup(stg: DataFrame, greenhouses: DataFrame, varieties: DataFrame,
                 load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Passed batch rows in the checked layout."""
    return batch_master(stg, greenhouses, varieties, load_time).filter("outcome = 'passed'").select(
        "batch_id", "gh_name", "vegetable_variety", "batch_start_date", "transplant_date", "batch_end_date",
        "original_population", "loading_datetime")


def unique_batches(batches: DataFrame) -> DataFrame:
    """Checked batches whose ``batch_id`` is held by exactly one distinct row."""
    distinct = batches.drop("loading_datetime").distinct()
    return distinct.withColumn("__n", count_over(["batch_id"])).filter("__n = 1").drop("__n")


# ---------------------------------------------------------------- cost masters

def material_master(stg: DataFrame, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Rows missing id, name or unit are errors with tags; all other rows pass, repeats included."""
    missing = Q.any_null(["material_id", "material_name", "unit"])
    tags = Q.tag_errors(*Q.MISSING_FIELDS)
    return stg.select(
        F.when(missing, F.lit("error")).otherwise(F.lit("passed")).alias("outcome"),
        "material_id", "category_1", "category_2", "material_name", "unit", "cek",
        stamp(load_time).alias("loading_datetime"),
        F.when(missing, tags["error_type"]).alias("error_type"),
        F.when(missing, tags["error_description"]).alias("error_description"),
        F.when(missing, tags["flagging"]).alias("flagging"),
        F.when(missing, Q.null_flag("material_id")).alias("material_id_na"),
    )


UNIT_COLUMNS = ("unit_id", "unit_name_yes", "unit_name_plural_yes", "unit_name_conv", "unit_name_plural_conv",
                "based_conv", "rate_conv")


def unit_master(stg: DataFrame, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Null unit ids are errors (code 1); rows repeated on all seven columns pass and are
    reported once more (code 2). A row with any null is never such a repeat."""
    df = stg.select(*UNIT_COLUMNS, stamp(load_time).alias("loading_datetime"))
    null_id = F.col("unit_id").isNull()
    complete = ~Q.any_null(list(UNIT_COLUMNS))
    df = df.withColumn("__n", count_over(list(UNIT_COLUMNS)))
    repeat = ~null_id & complete & (F.col("__n") > 1)
    rules = F.array_compact(F.array(
        F.when(null_id, F.lit("missing")).otherwise(F.lit("passed")),
        F.when(repeat, F.lit("repeat")),
    ))
    df = df.withColumn("__rule", F.explode(rules))
    rule = F.col("__rule")
    missing_tags, repeat_tags = Q.MISSING_FIELDS, Q.DUPLICATE_COLUMNS
    return df.select(
        F.when(rule == "passed", F.lit("passed")).otherwise(F.lit("error")).alias("outcome"),
        *UNIT_COLUMNS, "loading_datetime",
        F.when(rule == "missing", F.lit(missing_tags[0])).when(rule == "repeat", F.lit(repeat_tags[0]))
         .alias("error_type"),
        F.when(rule == "missing", F.lit(missing_tags[1])).when(rule == "repeat", F.lit(repeat_tags[1]))
         .alias("error_description"),
        F.when(rule == "missing", F.lit(1)).when(rule == "repeat", F.lit(2)).alias("flagging"),
        F.when(rule == "missing", F.lit(1)).alias("unit_id_na"),
    )


def unit_lookup(stg: DataFrame, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    return unit_master(stg, load_time).filter("outcome = 'passed'").drop("outcome")


# ---------------------------------------------------------------- yield curve

def yield_curve(stg: DataFrame, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Copy the curve with a load stamp; NaN becomes null, nothing is dropped or added."""
    return stg.select(
        "days_from_transplant",
        nan_to_null("gh_yield").alias("gh_yield"),
        nan_to_null("cumulative_yield").alias("cumulative_yield"),
        stamp(load_time).alias("loading_datetime"),
    )


# ---------------------------------------------------------------- crews

CREW_RENAMES = {"pic_1": "farmer_name", "hand_over_date": "ho_date", "end_date_helper": "end_date"}
CREW_INPUT = ("gh_name", "pic_1", "block_leader", "agronomist", "hand_over_date", "end_date_helper")


def crew_history(stg: DataFrame, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Rows naming a greenhouse pass; rows with any null are reported (a row can be both)."""
    df = stg.select(
        "gh_name", F.col("pic_1").alias("farmer_name"), "block_leader", "agronomist",
        F.col("hand_over_date").alias("ho_date"), F.col("end_date_helper").alias("end_date"),
        stamp_zoned(load_time).alias("loading_datetime"),
        Q.any_null(list(CREW_INPUT)).alias("__has_null"),
    )
    rules = F.array_compact(F.array(
        F.when(F.col("gh_name").isNotNull(), F.lit("passed")),
        F.when(F.col("__has_null"), F.lit("error")),
    ))
    out = df.withColumn("outcome", F.explode(rules))
    return out.select("outcome", "gh_name", "farmer_name", "block_leader", "agronomist", "ho_date", "end_date",
                      "loading_datetime")


def current_crew(stg: DataFrame, open_end: _dt.date = CREW_OPEN_END) -> DataFrame:
    """One row per distinct open (greenhouse, farmer, agronomist, block leader); nulls group together."""
    open_rows = stg.filter(F.col("end_date_helper").isNull() | (F.col("end_date_helper") == F.lit(open_end)))
    return (open_rows.select("gh_name", F.col("pic_1").alias("farmer_name"), "agronomist", "block_leader")
                     .distinct()
                     .withColumn("end_date", F.lit(open_end)))


def crew_coverage(greenhouses: DataFrame, crews: DataFrame) -> DataFrame:
    """Current crews per greenhouse code: 'none', 'one' or 'several'."""
    codes = greenhouses.select("gh_code").filter(F.col("gh_code").isNotNull()).distinct()
    counts = crews.filter(F.col("gh_name").isNotNull()).groupBy("gh_name").agg(F.count(F.lit(1)).alias("n"))
    joined = codes.join(counts, codes["gh_code"] == counts["gh_name"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return joined.select(
        "gh_code", n.alias("current_crews"),
        F.when(n == 0, F.lit("none")).when(n == 1, F.lit("one")).otherwise(F.lit("several")).alias("coverage"))


# ---------------------------------------------------------------- table counts

def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table as one frame (empty tables report 0)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- SKU replacement chains

def sku_code_resolution(stg: DataFrame) -> DataFrame:
    """Follow each SKU code's replacement chain to its final code; chains entering a cycle have none.

    A code's successor is the ``new_code`` of its lowest-``ingest_seq`` row when
    that is non-null, differs from the code and is itself a code.
    """
    from hortiflow.operators.graph import resolve_chains

    codes = stg.filter(F.col("sku_code").isNotNull())
    nodes = codes.select(F.col("sku_code").alias("code")).distinct()
    first_new = (codes.groupBy(F.col("sku_code").alias("code"))
                      .agg(F.min(F.struct("ingest_seq", "new_code")).getField("new_code").alias("next")))
    succ = (first_new.filter(F.col("next").isNotNull() & (F.col("next") != F.col("code")))
                     .join(nodes.select(F.col("code").alias("__node")), F.col("next") == F.col("__node"), "left_semi"))
    out = resolve_chains(nodes, succ)
    return out.select(F.col("code").alias("sku_code"), "final_code", "hops", "in_cycle")


# ---------------------------------------------------------------- partner-farmer groups

FARMER_KEY = ("id_farmer", "farmer_name", "assign_group")


def farmer_groups(stg: DataFrame, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Partner-farmer register: rows unique on (id, name, group) pass, nulls included; rows with a
    null key part are reported with null flags and a duplicate flag recomputed among the errors
    on (name, group)."""
    df = stg.select(
        *FARMER_KEY,
        F.try_to_timestamp(F.col("transplant_date")).alias("transplant_date"),
        F.try_to_timestamp(F.col("end_date")).alias("end_date"),
        stamp_zoned(load_time).alias("loading_datetime"),
    ).withColumn("duplicate_flag", (count_over(list(FARMER_KEY)) > 1).cast("int"))
    passed = df.filter(F.col("duplicate_flag") == 0).select(
        F.lit("passed").alias("outcome"), *FARMER_KEY, "transplant_date", "end_date", "loading_datetime",
        "duplicate_flag", *[F.lit(None).cast("int").alias(c)
                            for c in ("farmer_id_na", "farmer_name_na", "assign_group_na")])
    errors = df.filter(Q.any_null(list(FARMER_KEY))).select(
        F.lit("error").alias("outcome"), *FARMER_KEY, "transplant_date", "end_date", "loading_datetime",
        (count_over(["farmer_name", "assign_group"]) > 1).cast("int").alias("duplicate_flag"),
        Q.null_flag("id_farmer").alias("farmer_id_na"), Q.null_flag("farmer_name").alias("farmer_name_na"),
        Q.null_flag("assign_group").alias("assign_group_na"))
    return passed.unionByName(errors)
