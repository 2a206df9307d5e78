"""Declared schemas of the staging tables and of the files the jobs exchange.

Types are declared, never inferred: a staging file whose types drift fails at
read time instead of silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, DT, TS, TSZ = StringType(), LongType(), DoubleType(), DateType(), TimestampNTZType(), TimestampType()

VEG_MASTER = _schema(
    ("vegetable_variant", S), ("vegetable_subcategory", S), ("vegetable_category", S),
    ("days_to_panen", L), ("ingest_seq", L))

SKU_MASTER = _schema(
    ("sku_code", S), ("sku_variant_name", S), ("sku_name", S), ("sku_other_name", S),
    ("vegetable_variant", S), ("sku_category", S), ("source", S), ("new_code", S), ("ingest_seq", L))

YIELD_CURVE = _schema(("days_from_transplant", L), ("gh_yield", D), ("cumulative_yield", D))

UNIT_MASTER = _schema(
    ("unit_id", S), ("unit_name_yes", S), ("unit_name_plural_yes", S), ("unit_name_conv", S),
    ("unit_name_plural_conv", S), ("based_conv", D), ("rate_conv", D))

MATERIAL_MASTER = _schema(
    ("material_id", S), ("category_1", S), ("category_2", S), ("material_name", S), ("unit", S), ("cek", S))

GH_CONSTRUCTION = _schema(
    ("phase", S), ("phase_breakdown", S), ("site", S), ("nama_gh", S), ("type", S), ("area_sqm", D),
    ("gable", D), ("table", S), ("holes_or_polybag", L), ("tandon", S), ("tandon_netsuite", S),
    ("gh_code", S), ("gh_code_lama", S), ("phase_complete", S), ("tank_assign", S))

BATCH_STAGE = _schema(
    ("batch_id", S), ("gh_name", S), ("vegetable_variety", S), ("batch_start_date", S),
    ("transplant_date", S), ("batch_end_date", S), ("number_population", D))

GH_STATUS = _schema(
    ("batch_id", S), ("gh_name", S), ("status", S), ("start_date", S), ("end_date", S),
    ("vegetable_variety", S), ("leader", S), ("pic", S), ("pic_2", S), ("actual_harvest", L),
    ("reason_to_exterminate", S), ("remarks", S), ("actual_population", L), ("ingest_seq", L))

CREW_HISTORY = _schema(
    ("gh_name", S), ("pic_1", S), ("block_leader", S), ("agronomist", S),
    ("hand_over_date", DT), ("end_date_helper", DT))

DAILY_INBOUND = _schema(
    ("ingest_seq", L), ("date", S), ("batch_number", S), ("gh_name", S), ("sku_name", S),
    ("harvester_name", S), ("bruto_kg", D), ("input_time", TS))

PACKING_HOUSE = _schema(
    ("tanggal_proses", DT), ("tanggal_panen", DT), ("gh_actual", S), ("harvest_variant_name", S),
    ("harvest_name_final", S), ("bruto_kg", D), ("netto_kg", D), ("waste_tangkai", D),
    ("waste_buah_busuk", D))

COGS_USAGE = _schema(
    ("usage_id", S), ("item_name", S), ("category_1", S), ("category_level_2", S),
    ("usage_location", S), ("usage_date", DT), ("month", S), ("quantity_used", D), ("units", S),
    ("site", S), ("leafy_or_hardy", S), ("unit_price", D), ("usage_value", D), ("currency", S),
    ("kurs", D), ("final_usage", D), ("location", S))

# Partner-farmer group register (id, name, group and membership period).
FARMER_GROUPS = _schema(
    ("id_farmer", L), ("farmer_name", S), ("assign_group", S), ("transplant_date", S), ("end_date", S))

STAGING = {
    "veg_master": VEG_MASTER,
    "sku_master": SKU_MASTER,
    "yield_curve": YIELD_CURVE,
    "unit_master": UNIT_MASTER,
    "material_master": MATERIAL_MASTER,
    "gh_construction": GH_CONSTRUCTION,
    "batch_stage": BATCH_STAGE,
    "gh_status": GH_STATUS,
    "crew_history": CREW_HISTORY,
    "daily_inbound": DAILY_INBOUND,
    "packing_house": PACKING_HOUSE,
    "cogs_usage": COGS_USAGE,
    "farmer_group": FARMER_GROUPS,
}

# Checked harvest table: one total per day, batch and greenhouse.
HARVEST = _schema(
    ("date", DT), ("batch_id", S), ("gh_name", S), ("bruto_kg", D),
    ("harvest_variant_name", S), ("loading_datetime", TS))

# Checked batch master as exported to relational stores.
BATCH_MASTER = _schema(
    ("batch_id", S), ("gh_name", S), ("vegetable_variety", S), ("batch_start_date", DT),
    ("transplant_date", DT), ("batch_end_date", DT), ("original_population", L),
    ("loading_datetime", TSZ))
