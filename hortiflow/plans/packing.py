"""Packing-house intake: load with one error row per fault, bulk upsert, waste rates and
reconciliation against field weighings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflow.functions.dates import stamp
from hortiflow.functions.numbers import safe_ratio
from hortiflow.operators import quality as Q
from hortiflow.operators.merge import merge_update_insert
from hortiflow.operators.relational import with_group_count, with_key_presence
from hortiflow.plans.common import DEFAULT_LOAD_TIME
from hortiflow.sources.versions import VersionedTable

REQUIRED = ("tanggal_proses", "tanggal_panen", "gh_actual", "bruto_kg")
REPEAT_KEY = ("tanggal_proses", "gh_actual", "tanggal_panen", "bruto_kg", "netto_kg")
INTAKE_KEY = ("tanggal_proses", "tanggal_panen", "gh_actual", "bruto_kg", "harvest_name_final")
UPDATED = ("netto_kg", "waste_tangkai", "waste_buah_busuk", "loading_datetime")
TABLE_COLUMNS = ("tanggal_proses", "tanggal_panen", "gh_actual", "harvest_variant_name", "harvest_name_final",
                 "bruto_kg", "netto_kg", "waste_tangkai", "waste_buah_busuk")


def packing_load(stg: DataFrame, skus: DataFrame, greenhouses: DataFrame,
                 load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Only repeated intake rows are rejected; every fault adds its own error row.

    ``skus`` and ``greenhouses`` are the checked (passed) master rows; a null
    key fails its check unless the master itself holds a null.
    """
    df = with_group_count(stg, list(REPEAT_KEY), "__copies")
    df = df.withColumn("duplicate_flag", (F.col("__copies") > 1).cast("int")).drop("__copies")
    # Harvest dates per processing day: a pre-aggregated, one-row-per-day lookup joined back,
    # so a busy day never gathers its rows into one task. Its size is only known once it is
    # computed, so the join strategy is left to adaptive execution (broadcast when small).
    per_day = (stg.filter(F.col("tanggal_proses").isNotNull())
                  .groupBy(F.col("tanggal_proses").alias("__day"))
                  .agg(F.count("tanggal_panen").alias("harvest_name_count")))
    df = df.join(per_day, F.col("tanggal_proses") == F.col("__day"), "left").drop("__day")
    df = with_key_presence(df, skus, "harvest_name_final", "harvest_name", "__sku_ok", null_matches=True)
    df = with_key_presence(df, greenhouses, "gh_actual", "gh_code", "__gh_ok", null_matches=True)
    df = df.withColumn("loading_datetime", stamp(load_time))
    rules = F.array_compact(F.array(
        F.when(F.col("duplicate_flag") == 0, F.lit("passed")),
        F.when(Q.any_null(list(REQUIRED)), F.lit("error")),
        F.when(F.col("duplicate_flag") == 1, F.lit("error")),
        F.when(~F.col("__sku_ok"), F.lit("error")),
        F.when(~F.col("__gh_ok"), F.lit("error"))))
    out = df.withColumn("outcome", F.explode(rules))
    err = F.col("outcome") == "error"
    tags = Q.tag_errors(*Q.PK_CHECK_FAILURE)
    return out.select(
        "outcome", *TABLE_COLUMNS, "loading_datetime", "duplicate_flag",
        F.when(err, tags["error_type"]).alias("error_type"),
        F.when(err, tags["error_description"]).alias("error_description"),
        F.when(err, tags["flagging"]).alias("flagging"),
        F.when(err, Q.null_text_flag("tanggal_panen")).alias("tanggal_panen_na"),
        F.when(err, Q.null_text_flag("harvest_name_final")).alias("harvest_name_final_na"),
        *[F.when(err, Q.null_float_flag(c)).alias(f"{c}_na")
          for c in ("bruto_kg", "netto_kg", "waste_tangkai", "waste_buah_busuk")],
        F.when(err, F.col("harvest_name_count")).cast("long").alias("harvest_name_count"),
    )


def packing_table(flagged: DataFrame) -> DataFrame:
    """The packing table: passed intake rows."""
    return flagged.filter(F.col("outcome") == "passed").select(*TABLE_COLUMNS, "loading_datetime")


def packing_upsert(target: DataFrame, source: DataFrame) -> DataFrame:
    """Update weights and waste of known intake keys from one matching source row; append new intake rows.

    Inserts and updates are decided in bulk against the target as it was.
    """
    return merge_update_insert(target, source, list(INTAKE_KEY), list(UPDATED))


def upsert_intake(table: VersionedTable, source: DataFrame) -> DataFrame:
    """Apply :func:`packing_upsert` to a stored packing table and return its new version."""
    table.replace(packing_upsert(table.read(), source))
    return table.read()


def waste_rate(table: DataFrame) -> DataFrame:
    """Monthly gross, net and waste kilograms per greenhouse, and the share lost."""
    rows = table.filter(F.col("gh_actual").isNotNull() & F.col("tanggal_panen").isNotNull())
    out = rows.groupBy("gh_actual", F.trunc("tanggal_panen", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("intake_rows"), F.sum("bruto_kg").alias("bruto_kg"),
        F.sum("netto_kg").alias("netto_kg"), F.sum("waste_tangkai").alias("waste_tangkai_kg"),
        F.sum("waste_buah_busuk").alias("waste_buah_busuk_kg"))
    return out.withColumn("loss_rate", 1 - safe_ratio("netto_kg", "bruto_kg"))


def reconciliation(harvest: DataFrame, table: DataFrame) -> DataFrame:
    """Field kilograms against packed kilograms per greenhouse and harvest day (full outer)."""
    field = harvest.groupBy(F.col("gh_name").alias("f_gh"), F.col("date").alias("f_date")).agg(
        F.sum("bruto_kg").alias("field_kg"))
    packed = (table.filter(F.col("gh_actual").isNotNull() & F.col("tanggal_panen").isNotNull())
                   .groupBy(F.col("gh_actual").alias("p_gh"), F.col("tanggal_panen").alias("p_date"))
                   .agg(F.sum("bruto_kg").alias("packed_kg"), F.lit(True).alias("p_seen")))
    field = field.withColumn("f_seen", F.lit(True))
    j = field.join(packed, (F.col("f_gh") == F.col("p_gh")) & (F.col("f_date") == F.col("p_date")), "full_outer")
    f_seen, p_seen = F.col("f_seen").isNotNull(), F.col("p_seen").isNotNull()
    return j.select(
        F.coalesce("f_gh", "p_gh").alias("gh_name"), F.coalesce("f_date", "p_date").alias("date"),
        "field_kg", "packed_kg",
        (F.coalesce("field_kg", F.lit(0.0)) - F.coalesce("packed_kg", F.lit(0.0))).alias("diff_kg"),
        F.when(f_seen & p_seen, F.lit("both")).when(f_seen, F.lit("field_only"))
         .otherwise(F.lit("packing_only")).alias("status"))
