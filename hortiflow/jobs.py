"""Entry points: one function per job, each taking a session and the folder holding
the staging tables, returning the job's result as a lazy DataFrame.

A load writes its passed and error tables to a fresh warehouse folder, in its own modes, and
returns the rows it wrote with their outcome. Parameters such as the run's load time use the module defaults so that a run
is reproducible; callers that schedule real loads call the plan functions in
``hortiflow.plans`` with their own values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hortiflow.plans import (allocation, analytics, audit, cost, forecast, harvest, loads, masters, packing, refresh,
                             repair, reports, rotation, status, weighings)
from hortiflow.session import fresh_path
from hortiflow.sources import files, schemas, sinks
from hortiflow.sources.tables import Staging
from hortiflow.sources.versions import VersionedTable

# Year loaded by the yearly backfills when none is given.
BACKFILL_YEAR = 2024


def _load(spark: SparkSession, name: str, flagged: DataFrame, staging: DataFrame) -> DataFrame:
    """Write a load's tables and return its rows."""
    folder = fresh_path(spark, name)
    return loads.publish(spark, name, flagged, f"{folder}/passed", f"{folder}/error", staging=staging).flagged


def harvest_daily_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Daily harvest load: passed and error totals with reasons."""
    st = Staging(spark, base)
    return _load(spark, "harvest_daily_upsert", _daily(st), st.daily_inbound)


STAGING_TABLES = ("veg_master", "sku_master", "gh_construction", "batch_stage", "gh_status", "crew_history",
                  "daily_inbound", "packing_house", "cogs_usage", "material_master", "unit_master", "yield_curve")


def variety_master_load(spark: SparkSession, base: str) -> DataFrame:
    """Variety master load: tagged errors for missing variant or category."""
    st = Staging(spark, base)
    return _load(spark, "variety_master_load", masters.variety_master(st.veg_master), st.veg_master)


def sku_master_load(spark: SparkSession, base: str) -> DataFrame:
    """SKU master load: first row per code and variant name; kept rows with nulls reported."""
    st = Staging(spark, base)
    return _load(spark, "sku_master_load", masters.sku_master(st.sku_master), st.sku_master)


def greenhouse_master_load(spark: SparkSession, base: str) -> DataFrame:
    """Greenhouse master load: repeated codes rejected; null and blank-padded codes reported."""
    st = Staging(spark, base)
    return _load(spark, "greenhouse_master_load", masters.greenhouse_master(st.gh_construction), st.gh_construction)


def batch_master_load(spark: SparkSession, base: str) -> DataFrame:
    """Batch master load: dates parsed, greenhouse then variety checked."""
    st = Staging(spark, base)
    return _load(spark, "batch_master_load", masters.batch_master(st.batch_stage, st.gh_construction, st.veg_master), st.batch_stage)


def material_master_load(spark: SparkSession, base: str) -> DataFrame:
    """Material master load: tagged errors for missing id, name or unit."""
    st = Staging(spark, base)
    return _load(spark, "material_master_load", masters.material_master(st.material_master), st.material_master)


def unit_master_load(spark: SparkSession, base: str) -> DataFrame:
    """Unit master load: null ids rejected, full-row repeats reported."""
    st = Staging(spark, base)
    return _load(spark, "unit_master_load", masters.unit_master(st.unit_master), st.unit_master)


def yield_curve_load(spark: SparkSession, base: str) -> DataFrame:
    """Ideal yield curve copied with a load stamp."""
    st = Staging(spark, base)
    return _load(spark, "yield_curve_load", masters.yield_curve(st.yield_curve), st.yield_curve)


def crew_history_load(spark: SparkSession, base: str) -> DataFrame:
    """Crew hand-over history load."""
    st = Staging(spark, base)
    return _load(spark, "crew_history_load", masters.crew_history(st.crew_history), st.crew_history)


def current_crew(spark: SparkSession, base: str) -> DataFrame:
    """Open crew combinations per greenhouse."""
    return masters.current_crew(Staging(spark, base).crew_history)


def crew_coverage_check(spark: SparkSession, base: str) -> DataFrame:
    """Greenhouses with no current crew or several."""
    st = Staging(spark, base)
    return masters.crew_coverage(st.gh_construction, masters.current_crew(st.crew_history))


def staging_table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count of every staging table."""
    st = Staging(spark, base)
    return masters.table_counts({name: st.table(name) for name in STAGING_TABLES})


def status_load(spark: SparkSession, base: str) -> DataFrame:
    """Status load: repeated keys quarantined, unknown batches rejected."""
    st = Staging(spark, base)
    return _load(spark, "status_load", status.status_load(st.gh_status, st.batch_stage), st.gh_status)



def status_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Status keys repeated in staging, with counts."""
    return status.duplicate_keys(Staging(spark, base).gh_status)


def latest_batch_status(spark: SparkSession, base: str) -> DataFrame:
    """Most recent status per batch and greenhouse, and whether it is open."""
    return status.latest_status(Staging(spark, base).gh_status)


def _daily(st: Staging, **kw) -> DataFrame:
    return harvest.harvest_daily(st.daily_inbound, st.gh_construction, st.sku_master, st.batch_stage, **kw)


def harvest_backfill_drop_all(spark: SparkSession, base: str) -> DataFrame:
    """Yearly backfill removing every copy of a repeated weighing; no reasons."""
    st = Staging(spark, base)
    return _load(spark, "harvest_backfill_drop_all", _daily(st, year=BACKFILL_YEAR, repeats="drop_all", reasons=False), st.daily_inbound)


def harvest_backfill_keep_first(spark: SparkSession, base: str) -> DataFrame:
    """Yearly backfill keeping the first of repeated weighings; no reasons."""
    st = Staging(spark, base)
    return _load(spark, "harvest_backfill_keep_first", _daily(st, year=BACKFILL_YEAR, repeats="keep_first", reasons=False), st.daily_inbound)


def harvest_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Full rebuild: daily load with value rules added to the error reasons."""
    st = Staging(spark, base)
    return _load(spark, "harvest_rebuild", _daily(st, value_rules=True), st.daily_inbound)


def harvest_stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows surviving each step of the daily load."""
    st = Staging(spark, base)
    return harvest.stage_counts(st.daily_inbound, st.gh_construction, st.sku_master, st.batch_stage)


def harvest_attributed(spark: SparkSession, base: str) -> DataFrame:
    """Weighings attributed to batches by greenhouse, variety and date range, totalled and checked."""
    st = Staging(spark, base)
    flagged = harvest.harvest_attributed(st.daily_inbound, st.sku_master, st.batch_stage, st.gh_construction)
    return _load(spark, "harvest_attributed", flagged, st.daily_inbound)


def harvest_attributed_append(spark: SparkSession, base: str) -> DataFrame:
    """Yearly attributed backfill keeping only clean, unrepeated totals."""
    st = Staging(spark, base)
    flagged = harvest.harvest_attributed_append(st.daily_inbound, st.sku_master, st.batch_stage, st.gh_construction,
                                                BACKFILL_YEAR)
    return _load(spark, "harvest_attributed_append", flagged, st.daily_inbound)


def inbound_surrogate_check(spark: SparkSession, base: str) -> DataFrame:
    """Raw weighings checked against staging keys and a surrogate key."""
    st = Staging(spark, base)
    return _load(spark, "inbound_surrogate_check", harvest.surrogate_check(st.daily_inbound, st.batch_stage, st.gh_construction, st.sku_master), st.daily_inbound)


def inbound_enriched_split(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned weighings enriched with dimension attributes, split valid / invalid."""
    st = Staging(spark, base)
    split = harvest.enriched_split(st.daily_inbound, st.gh_construction, st.sku_master, st.batch_stage).checkpoint(eager=True)
    folder = fresh_path(spark, "enriched")
    for outcome in ("valid", "invalid"):
        VersionedTable(spark, f"{folder}/{outcome}", "month").replace(split.where(F.col("outcome") == outcome).drop("outcome"))
    return split


def harvest_error_trend(spark: SparkSession, base: str) -> DataFrame:
    """Failed daily totals per month and reason."""
    return harvest.error_trend(_daily(Staging(spark, base)))



def harvest_partitioned_export(spark: SparkSession, base: str) -> DataFrame:
    """Passed daily totals published as year/month partition folders and read back."""
    rows = harvest.passed_rows(_daily(Staging(spark, base)))
    rows = rows.withColumns({"year": F.year("date"), "month": F.month("date")})
    path = fresh_path(spark, "harvest-by-month")
    sinks.write_partitioned(rows, path, ["year", "month"])
    schema = ("date DATE, batch_id STRING, gh_name STRING, bruto_kg DOUBLE, harvest_variant_name STRING, "
              "loading_datetime TIMESTAMP_NTZ, year INT, month INT")
    return spark.read.schema(schema).parquet(path)


def _harvest(st: Staging) -> DataFrame:
    """The checked harvest table (passed daily totals)."""
    return harvest.passed_rows(_daily(st))


def _checked_greenhouses(st: Staging) -> DataFrame:
    return masters.greenhouse_lookup(st.gh_construction)


def _checked_batches(st: Staging) -> DataFrame:
    return masters.batch_lookup(st.batch_stage, st.gh_construction, st.veg_master)


def greenhouse_daily_yield(spark: SparkSession, base: str) -> DataFrame:
    """Daily kilograms per greenhouse and per square metre."""
    st = Staging(spark, base)
    return analytics.greenhouse_daily_yield(_harvest(st), _checked_greenhouses(st))


def top_greenhouse_yield_per_sqm(spark: SparkSession, base: str) -> DataFrame:
    """Each month's five greenhouses with the most kilograms per square metre."""
    st = Staging(spark, base)
    return analytics.top_greenhouse_yield_per_sqm(
        analytics.greenhouse_daily_yield(_harvest(st), _checked_greenhouses(st)))


def monthly_harvest_by_variety(spark: SparkSession, base: str) -> DataFrame:
    """Checked kilograms per month and vegetable subcategory."""
    st = Staging(spark, base)
    return analytics.monthly_harvest_by_variety(_harvest(st), st.sku_master, st.veg_master)


def crew_harvest_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Checked kilograms credited to the farmer in charge on the harvest day, per month."""
    st = Staging(spark, base)
    return analytics.crew_harvest_attribution(_harvest(st), st.crew_history)


def _growth(st: Staging) -> DataFrame:
    return analytics.batch_growth(masters.unique_batches(_checked_batches(st)), _harvest(st), st.yield_curve)


def batch_cumulative_yield_vs_curve(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative kilograms per plant by batch and day against the ideal curve."""
    return _growth(Staging(spark, base)).drop("vegetable_variety")


def empirical_yield_curve(spark: SparkSession, base: str) -> DataFrame:
    """Observed median cumulative yield per plant by subcategory and crop age."""
    st = Staging(spark, base)
    return analytics.empirical_yield_curve(_growth(st), st.veg_master)


def batch_days_to_first_harvest(spark: SparkSession, base: str) -> DataFrame:
    """Days from transplant to first checked harvest, against the variety's expectation."""
    st = Staging(spark, base)
    return analytics.days_to_first_harvest(masters.unique_batches(_checked_batches(st)), _harvest(st),
                                           st.veg_master)


def closed_batch_yield(spark: SparkSession, base: str) -> DataFrame:
    """Final yield of batches that have ended."""
    st = Staging(spark, base)
    return analytics.closed_batch_yield(masters.unique_batches(_checked_batches(st)), _harvest(st))


def greenhouse_daily_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Daily share of each greenhouse's plant bags held by active batches."""
    st = Staging(spark, base)
    return analytics.greenhouse_daily_occupancy(_checked_batches(st), _checked_greenhouses(st))


def batch_interval_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of batches of one variety in one greenhouse with overlapping growing periods."""
    spans = analytics.batch_spans(masters.batch_dates(Staging(spark, base).batch_stage))
    return analytics.batch_interval_overlaps(spans)


def overlapping_batch_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of batches chained by overlapping growing periods."""
    spans = analytics.batch_spans(masters.batch_dates(Staging(spark, base).batch_stage))
    return analytics.overlapping_batch_groups(spans, analytics.batch_interval_overlaps(spans))


def harvester_distinct_approx(spark: SparkSession, base: str) -> DataFrame:
    """Weighings and approximate distinct harvesters per greenhouse and month."""
    return weighings.harvester_distinct_approx(Staging(spark, base).daily_inbound)


def weighing_weight_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile weight per SKU."""
    return weighings.weighing_weight_quantiles(Staging(spark, base).daily_inbound)


def late_weighings_report(spark: SparkSession, base: str) -> DataFrame:
    """Entry lateness per greenhouse and month."""
    return weighings.late_weighings_report(Staging(spark, base).daily_inbound)


def weighing_outlier_flags(spark: SparkSession, base: str) -> DataFrame:
    """Non-positive weighings and weighings above ten times their SKU's median."""
    return weighings.weighing_outlier_flags(Staging(spark, base).daily_inbound)


def replayed_weighings(spark: SparkSession, base: str) -> DataFrame:
    """Entries received more than once."""
    return weighings.replayed_weighings(Staging(spark, base).daily_inbound)


def harvester_daily_output(spark: SparkSession, base: str) -> DataFrame:
    """Kilograms and weighings per harvester per day."""
    return weighings.harvester_daily_output(Staging(spark, base).daily_inbound)


def greenhouse_hourly_intake(spark: SparkSession, base: str) -> DataFrame:
    """Weighings and kilograms entered per greenhouse per hour."""
    return weighings.greenhouse_hourly_intake(Staging(spark, base).daily_inbound)


def inbound_fk_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per key rule of the weighing table: violations, nulls and distinct unknown values."""
    st = Staging(spark, base)
    return audit.inbound_fk_summary(st.daily_inbound, st.gh_construction, st.sku_master, st.batch_stage)


def inbound_rule_violations(spark: SparkSession, base: str) -> DataFrame:
    """One row per raw weighing and rule it breaks."""
    st = Staging(spark, base)
    return audit.inbound_rule_violations(st.daily_inbound, st.gh_construction, st.sku_master, st.batch_stage)


def code_whitespace_audit(spark: SparkSession, base: str) -> DataFrame:
    """Codes with leading, trailing or doubled white space in greenhouse, batch and weighing tables."""
    st = Staging(spark, base)
    return audit.code_whitespace_audit([
        ("gh_construction", "gh_code", st.table("gh_construction", ["gh_code"])),
        ("batch_stage", "gh_name", st.table("batch_stage", ["gh_name"])),
        ("batch_stage", "batch_id", st.table("batch_stage", ["batch_id"])),
        ("daily_inbound", "gh_name", st.table("daily_inbound", ["gh_name"])),
        ("daily_inbound", "batch_number", st.table("daily_inbound", ["batch_number"])),
        ("daily_inbound", "sku_name", st.table("daily_inbound", ["sku_name"])),
    ])


def inbound_code_repair_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Suggested greenhouse codes for weighing names that match none exactly."""
    st = Staging(spark, base)
    return audit.inbound_code_repair_candidates(st.daily_inbound, st.gh_construction)


def staging_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Null, blank, padded and NaN counts per column of the weighing, packing and usage tables."""
    st = Staging(spark, base)
    return audit.null_profile({name: st.table(name) for name in ("daily_inbound", "packing_house", "cogs_usage")})


def _packing(st: Staging, **kw) -> DataFrame:
    return packing.packing_load(st.packing_house, masters.sku_lookup(st.sku_master), _checked_greenhouses(st), **kw)


def packing_house_load(spark: SparkSession, base: str) -> DataFrame:
    """Packing intake load: repeats rejected, every fault reported as its own row."""
    st = Staging(spark, base)
    return _load(spark, "packing_house_load", _packing(st), st.packing_house)



def packing_waste_rate(spark: SparkSession, base: str) -> DataFrame:
    """Monthly packing yield and waste per greenhouse."""
    return packing.waste_rate(packing.packing_table(_packing(Staging(spark, base))))


def harvest_packing_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Field weighings against packing intake per greenhouse and harvest day."""
    st = Staging(spark, base)
    return packing.reconciliation(_harvest(st), packing.packing_table(_packing(st)))


def cost_usage_merge(spark: SparkSession, base: str) -> DataFrame:
    """Monthly cost load: blanks to null, required fields, repeated (id, quantity) pairs flagged."""
    st = Staging(spark, base)
    return _load(spark, "cost_usage_merge", cost.usage_load(st.cogs_usage), st.cogs_usage)


def cost_usage_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Usage ids staged more than once with different values."""
    return cost.usage_conflicts(Staging(spark, base).cogs_usage)


def cost_monthly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Monthly cost per site and material category."""
    return cost.monthly_summary(cost.distinct_usage(cost.usage_load(Staging(spark, base).cogs_usage)))


def cost_quantity_converted(spark: SparkSession, base: str) -> DataFrame:
    """Usage quantities in their unit's conversion unit."""
    st = Staging(spark, base)
    usage = cost.usage_load(st.cogs_usage).filter(F.col("outcome") == "passed")
    return cost.quantity_converted(usage, masters.unit_lookup(st.unit_master))


def cost_per_kg_harvested(spark: SparkSession, base: str) -> DataFrame:
    """Monthly material cost per harvested kilogram per site."""
    st = Staging(spark, base)
    summary = cost.monthly_summary(cost.distinct_usage(cost.usage_load(st.cogs_usage)))
    return cost.cost_per_kg(summary, _harvest(st), _checked_greenhouses(st))


def material_usage_top_items(spark: SparkSession, base: str) -> DataFrame:
    """Top ten materials by cost per site and year."""
    return cost.top_items(cost.distinct_usage(cost.usage_load(Staging(spark, base).cogs_usage)))


def sku_code_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Each SKU code's final code along its replacement chain."""
    return masters.sku_code_resolution(Staging(spark, base).sku_master)


def _batch_totals(st: Staging) -> DataFrame:
    varieties = masters.variety_master(st.veg_master).filter(F.col("outcome") == "passed")
    return allocation.batch_harvest_total(_checked_batches(st), masters.sku_lookup(st.sku_master), varieties,
                                          _harvest(st))


def _rollup(st: Staging) -> DataFrame:
    statuses = status.status_load(st.gh_status, st.batch_stage).filter(F.col("outcome") == "passed")
    return allocation.open_batch_rollup(statuses, _batch_totals(st))


def _area(st: Staging) -> DataFrame:
    return allocation.variety_area(_rollup(st), _checked_greenhouses(st))


def batch_harvest_total(spark: SparkSession, base: str) -> DataFrame:
    """Harvest per batch over its variety's SKUs in its greenhouse, transplant to end."""
    return _batch_totals(Staging(spark, base))


def open_batch_rollup(spark: SparkSession, base: str) -> DataFrame:
    """One row per open greenhouse batch with its harvest total and attributes."""
    return _rollup(Staging(spark, base))


def greenhouse_variety_area(spark: SparkSession, base: str) -> DataFrame:
    """Each greenhouse's area shared over its open batches by population."""
    return _area(Staging(spark, base)).select(
        "gh_name", "batch_id", "original_population", *allocation.AREA_COLUMNS, "total_population", "variety_sqm")


def batch_crop_age(spark: SparkSession, base: str) -> DataFrame:
    """Open batches' age, days left in the cycle and ideal cumulative yield at that age."""
    st = Staging(spark, base)
    return allocation.crop_age(_rollup(st), st.yield_curve).select(
        "gh_name", "batch_id", "transplant_date", "hst", "remaining_days", "days_from_transplant", "cumulative_yield")


def batch_ideal_yield(spark: SparkSession, base: str) -> DataFrame:
    """Open batches' harvest against the ideal for their crop type and area."""
    return allocation.ideal_yield(_area(Staging(spark, base))).select(
        "gh_name", "batch_id", "vegetable_subcategory", "variety_sqm", "bruto_kg", "actual_population",
        "ideal_yield_kg", "yield_per_plant", "productivity_per_ideal_yield")


def batch_curve_productivity(spark: SparkSession, base: str) -> DataFrame:
    """Open batches' harvest against the ideal curve at their current age."""
    st = Staging(spark, base)
    return allocation.curve_productivity(allocation.crop_age(_rollup(st), st.yield_curve)).select(
        "gh_name", "batch_id", "hst", "bruto_kg", "actual_population", "hst_ideal_yield_per_polybag_kg",
        "hst_ideal_yield_kg", "productivity_per_hst_ideal_yield")


def batch_occupied_capacity(spark: SparkSession, base: str) -> DataFrame:
    """Area and roof bays each open batch occupies."""
    return allocation.occupied_capacity(_area(Staging(spark, base))).select(
        "gh_name", "batch_id", "original_population", "actual_area_sqm", "actual_gable", "gh_population",
        "seeding_date", "days_after_seeding")


def batch_crew_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Open batch rows with every current crew of their greenhouse."""
    st = Staging(spark, base)
    return allocation.assign_crew(_area(st), masters.current_crew(st.crew_history)).select(
        "gh_name", "batch_id", "variety_sqm", "pic", "agronomist", "block_leader")


def allocation_mart(spark: SparkSession, base: str) -> DataFrame:
    """The 37-column daily allocation report of open batches."""
    st = Staging(spark, base)
    report = allocation.allocation_mart(_rollup(st), _checked_greenhouses(st), masters.current_crew(st.crew_history),
                                        st.yield_curve)
    return reports.publish_report(VersionedTable(spark, fresh_path(spark, "allocation")), report)


def inbound_json_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Weighings exported as UTF-8 JSON Lines and imported back under the declared schema."""
    path = fresh_path(spark, "inbound-json")
    files.write_json_lines(Staging(spark, base).daily_inbound, path)
    return files.read_json_lines(spark, path, schemas.DAILY_INBOUND)


def warehouse_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The master refresh in dependency order, written to a fresh folder; rows per load and outcome."""
    return refresh.refresh_warehouse(Staging(spark, base), fresh_path(spark, "warehouse"))


def warehouse_catch_up(spark: SparkSession, base: str) -> DataFrame:
    """Missed nightly refreshes run in order; the rows that each stored table holds after the last one."""
    return refresh.catch_up(Staging(spark, base), fresh_path(spark, "warehouse"))


def _stored_harvest(st: Staging) -> VersionedTable:
    """The harvest table as the daily load leaves it in a new warehouse folder."""
    folder = fresh_path(st.spark, "harvest")
    return loads.publish(st.spark, "harvest_daily_upsert", _daily(st), folder, staging=st.daily_inbound).passed


def executive_harvest_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly harvest of the farm, its sites and greenhouses, with year-to-date and last year's figures."""
    st = Staging(spark, base)
    harvested = reports.require_stored(_stored_harvest(st))
    return reports.publish_report(VersionedTable(spark, fresh_path(spark, "executive-report")),
                                  reports.executive_report(harvested, st.gh_construction))


def month_close_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Each month's harvest per greenhouse as known at its close, and as known now."""
    st = Staging(spark, base)
    return reports.month_close_revisions(st.daily_inbound, st.gh_construction, st.sku_master, st.batch_stage)


def packing_lot_trace(spark: SparkSession, base: str) -> DataFrame:
    """The batches and harvesters that supplied each packed lot."""
    st = Staging(spark, base)
    return reports.packing_lot_trace(packing.packing_table(_packing(st)), st.daily_inbound)


def batch_production_cost(spark: SparkSession, base: str) -> DataFrame:
    """Material cost of each batch and of each kilogram it yielded."""
    st = Staging(spark, base)
    summary = cost.monthly_summary(cost.distinct_usage(cost.usage_load(st.cogs_usage)))
    return reports.batch_production_cost(summary, masters.unique_batches(_checked_batches(st)), st.gh_construction,
                                         _harvest(st))


def partner_group_harvest(spark: SparkSession, base: str) -> DataFrame:
    """Monthly harvest of each partner-farmer group."""
    st = Staging(spark, base)
    return reports.partner_group_harvest(_harvest(st), st.crew_history, st.farmer_group)


def batch_status_timeline(spark: SparkSession, base: str) -> DataFrame:
    """The status of each batch on each day."""
    return reports.batch_status_timeline(Staging(spark, base).gh_status)


def yield_forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """The 30-day forecast at past month ends beside the harvest that followed and a naive forecast."""
    st = Staging(spark, base)
    return forecast.backtest(masters.unique_batches(_checked_batches(st)), _harvest(st), st.yield_curve)


def batch_yield_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next-30-day harvest forecast for each open batch."""
    st = Staging(spark, base)
    return forecast.yield_forecast(_rollup(st), _harvest(st), st.yield_curve)


def monthly_harvest_by_current_sku(spark: SparkSession, base: str) -> DataFrame:
    """Checked kilograms per month under each SKU's current code (replacement chains followed)."""
    st = Staging(spark, base)
    return analytics.monthly_harvest_by_current_sku(_harvest(st), st.sku_master,
                                                    masters.sku_code_resolution(st.sku_master))


def harvest_by_growth_stage(spark: SparkSession, base: str) -> DataFrame:
    """Checked kilograms per month credited to the batch's growth stage on the harvest day."""
    st = Staging(spark, base)
    statuses = status.status_load(st.gh_status, st.batch_stage).filter(F.col("outcome") == "passed")
    return analytics.harvest_by_growth_stage(_harvest(st), statuses)


def water_tank_monthly_harvest(spark: SparkSession, base: str) -> DataFrame:
    """Checked kilograms per month and water tank, for irrigation planning."""
    st = Staging(spark, base)
    return analytics.water_tank_monthly_harvest(_harvest(st), st.gh_construction)


def farmer_group_load(spark: SparkSession, base: str) -> DataFrame:
    """The partner-farmer register load."""
    st = Staging(spark, base)
    return _load(spark, "farmer_group_load", masters.farmer_groups(st.farmer_group), st.farmer_group)


def weighing_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Numbered ledger of all weighings with their fate in the daily load, stored in line order."""
    st = Staging(spark, base)
    ledger = harvest.weighing_ledger(st.daily_inbound, st.gh_construction, st.sku_master, st.batch_stage)
    table = VersionedTable(spark, fresh_path(spark, "ledger"))
    table.replace(ledger)
    return table.read()


def batch_record_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Batches whose master record, statuses and harvest contradict each other."""
    st = Staging(spark, base)
    statuses = status.status_load(st.gh_status, st.batch_stage).where("outcome = 'passed'")
    return audit.batch_record_conflicts(st.batch_stage, statuses, _harvest(st))


def harvest_repair_reload(spark: SparkSession, base: str) -> DataFrame:
    """Daily totals that change in the stored harvest once mistyped codes in weighings are repaired."""
    st, folder = Staging(spark, base), fresh_path(spark, "harvest")
    stored = loads.publish(spark, "harvest_daily_upsert", _daily(st), f"{folder}/passed", f"{folder}/error", staging=st.daily_inbound)
    repaired = repair.repair_codes(st.daily_inbound, {"gh_name": (st.gh_construction, "gh_code"), "batch_number": (st.batch_stage, "batch_id"),
                                                      "sku_name": (st.sku_master, "sku_variant_name")})
    return repair.reload_repaired(stored, harvest.harvest_daily(repaired, st.gh_construction, st.sku_master, st.batch_stage))


def crop_rotation_yield(spark: SparkSession, base: str) -> DataFrame:
    """Yield per plant of each crop after each preceding crop in the same greenhouse."""
    st = Staging(spark, base)
    closed = analytics.closed_batch_yield(masters.unique_batches(_checked_batches(st)), _harvest(st), keep=("transplant_date", "batch_end_date"))
    return rotation.rotation_yield(closed, st.veg_master)
