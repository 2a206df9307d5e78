"""The daily allocation report of open batches and its steps.

Harvest per batch comes from an interval join of checked harvest totals to
batch x SKU rows (the only step that touches a large table); every later step
works on one row per open greenhouse batch and joins small dimensions. The
steps keep the report's intended fan-out: two open statuses of a batch count
its harvest twice, and a greenhouse with two current crews repeats its rows,
after its area has been shared out.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hortiflow.functions.dates import OPEN_END
from hortiflow.functions.numbers import ratio_zero_on_zero, safe_ratio
from hortiflow.functions.text import fill_text, first_match_rate, regex_normalize
from hortiflow.operators.relational import bounded_broadcast, dedupe_keep_first, first_value
from hortiflow.plans.common import DEFAULT_AS_OF

# Yield rates in kilograms per square metre by crop type, in the order they are tried.
IDEAL_YIELD_RATES = (("Big Chili", 7.0), ("Rawit Chili", 4.5), ("Tomato Cherry", 6.0))
# Subcategory spellings folded into one crop type before the rates apply.
SUBCATEGORY_RULES = ((r"(Green|Red) Big Chili.*", "Big Chili"), (r"(Green|Red) Rawit Chili.*", "Rawit Chili"))
CYCLE_DAYS = 360
SEEDING_PLACEHOLDER = "2099-12-31"

BHT_KEY = ("batch_id", "gh_name", "vegetable_variety", "batch_start_date", "transplant_date", "batch_end_date",
           "original_population", "vegetable_subcategory")


def batch_harvest_total(batches: DataFrame, skus: DataFrame, varieties: DataFrame, harvest: DataFrame) -> DataFrame:
    """Harvest per batch over all SKUs of its variety in its greenhouse, transplant to end (inclusive).

    Batch x SKU x variety rows are small and broadcast; each harvest total
    meets only the rows of its own greenhouse and SKU. Sums are taken over the
    joined pairs, so repeated lookup rows repeat harvest as a SQL join would,
    and batches without harvest keep one row with a null total.
    """
    b = batches.select("batch_id", "gh_name", F.col("vegetable_variety").alias("__b_variety"),
                       "batch_start_date", "transplant_date", "batch_end_date", "original_population")
    s = skus.select(F.col("vegetable_variety").alias("__s_variety"), F.col("harvest_variant_name").alias("__s_hvn"))
    v = varieties.select(F.col("vegetable_variant").alias("__v_variant"), "vegetable_subcategory")
    rows = (b.join(s, F.col("__b_variety") == F.col("__s_variety"), "left")
             .join(v, F.col("__s_variety") == F.col("__v_variant"), "left")
             .select(*[F.col(c) for c in ("batch_id", "gh_name")], F.col("__s_variety").alias("vegetable_variety"),
                     "batch_start_date", "transplant_date", "batch_end_date", "original_population",
                     "vegetable_subcategory", "__s_hvn"))
    keys = rows.select(*BHT_KEY, F.lit(None).cast("double").alias("bruto_kg"))
    probe = bounded_broadcast(rows.filter(F.col("__s_hvn").isNotNull()).select(
        *BHT_KEY, F.col("gh_name").alias("__r_gh"), "__s_hvn",
        F.col("transplant_date").alias("__r_from"), F.col("batch_end_date").alias("__r_to")).drop("gh_name"))
    h = harvest.select(F.col("gh_name").alias("__h_gh"), F.col("harvest_variant_name").alias("__h_hvn"),
                       F.col("date").alias("__h_date"), F.col("bruto_kg"))
    cond = ((F.col("__h_gh") == F.col("__r_gh")) & (F.col("__h_hvn") == F.col("__s_hvn"))
            & F.col("__h_date").between(F.col("__r_from"), F.col("__r_to")))
    matched = h.join(probe, cond).select(F.col("__r_gh").alias("gh_name"), *[c for c in BHT_KEY if c != "gh_name"],
                                         "bruto_kg")
    both = keys.unionByName(matched.select(*BHT_KEY, "bruto_kg"))
    return both.groupBy(*BHT_KEY).agg(F.sum("bruto_kg").alias("bruto_kg"))


ROLLUP_FIRST = ("actual_population", "vegetable_subcategory", "status", "batch_start_date", "start_date", "end_date",
                "original_population", "vegetable_variety", "transplant_date", "batch_end_date")


def open_batch_rollup(statuses: DataFrame, totals: DataFrame, open_end: _dt.date = OPEN_END,
                      latest_only: bool = False) -> DataFrame:
    """One row per open (greenhouse, batch): summed harvest and the newest non-null attributes.

    ``statuses`` are checked status rows; every open one joins its batch's
    harvest rows (null matching null on batch, greenhouse and variety), so two
    open statuses of one batch count its harvest twice. ``latest_only`` keeps
    only the newest open status per (greenhouse, batch) instead.
    """
    open_rows = statuses.filter(F.col("end_date") == F.lit(open_end)).select(
        "batch_id", "gh_name", "vegetable_variety", "status", "start_date", "end_date", "actual_population",
        "ingest_seq")
    if latest_only:
        open_rows = dedupe_keep_first(open_rows, ["gh_name", "batch_id"],
                                      [F.col("start_date").desc_nulls_last(), F.col("ingest_seq").desc()])
    t = totals.select(*[F.col(c).alias(f"__t_{c}") for c in ("batch_id", "gh_name", "vegetable_variety")],
                      "batch_start_date", "transplant_date", "batch_end_date", "original_population",
                      "vegetable_subcategory", "bruto_kg")
    cond = (F.col("batch_id").eqNullSafe(F.col("__t_batch_id")) & F.col("gh_name").eqNullSafe(F.col("__t_gh_name"))
            & F.col("vegetable_variety").eqNullSafe(F.col("__t_vegetable_variety")))
    # Both sides hold one row per batch-level key; the join strategy is left to adaptive
    # execution, which sees their measured sizes (counting the totals here would re-run
    # the harvest plan just to size them).
    joined = open_rows.join(t, cond, "left").filter(
        F.col("gh_name").isNotNull() & F.col("batch_id").isNotNull())
    order = [F.col("start_date"), F.col("ingest_seq")]
    return joined.groupBy("gh_name", "batch_id").agg(
        F.coalesce(F.sum("bruto_kg"), F.lit(0.0)).alias("bruto_kg"),
        *[first_value(c, order, descending=True).alias(c) for c in ROLLUP_FIRST])


AREA_COLUMNS = ("gh_long_name", "phase_breakdown", "area_sqm", "no_of_gables", "tandon_netsuite", "tank_assign",
                "no_of_polybags")


def variety_area(rollup: DataFrame, greenhouses: DataFrame) -> DataFrame:
    """Share each greenhouse's area over its open batches by planted population."""
    g = greenhouses.select(F.col("gh_code").alias("__g_code"), *AREA_COLUMNS)
    rows = rollup.join(bounded_broadcast(g, bound=greenhouses), F.col("gh_name") == F.col("__g_code"), "left").drop("__g_code")
    total = F.sum(F.coalesce(F.col("original_population"), F.lit(0))).over(Window.partitionBy("gh_name"))
    rows = rows.withColumn("total_population", total.cast("long"))
    share = F.when(F.col("total_population") != 0,
                   F.col("area_sqm") / F.col("total_population") * F.col("original_population"))
    return rows.withColumn("variety_sqm", share)


def crop_age(rows: DataFrame, curve: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Age since transplant, days left in the cycle and the ideal cumulative yield at that age."""
    aged = rows.withColumns({
        "hst": F.datediff(F.lit(as_of), F.col("transplant_date")),
        "remaining_days": F.lit(CYCLE_DAYS) - F.datediff(F.lit(as_of), F.col("transplant_date")),
    })
    c = curve.select(F.col("days_from_transplant").alias("__c_day"), F.col("cumulative_yield"))
    out = aged.join(bounded_broadcast(c, bound=curve), F.col("hst") == F.col("__c_day"), "left")
    return out.withColumn("days_from_transplant", F.coalesce(F.col("__c_day"), F.lit(0)).cast("long")).drop("__c_day")


def unify_subcategory(c) -> F.Column:
    return regex_normalize(c, SUBCATEGORY_RULES)


def ideal_yield(rows: DataFrame) -> DataFrame:
    """Ideal kilograms for the crop type and area, yield per plant and productivity against the ideal."""
    rows = rows.withColumn("vegetable_subcategory", unify_subcategory(F.col("vegetable_subcategory")))
    rows = rows.withColumn("ideal_yield_kg",
                           first_match_rate(F.col("vegetable_subcategory"), F.col("variety_sqm"), IDEAL_YIELD_RATES))
    return rows.withColumns({
        "yield_per_plant": safe_ratio("bruto_kg", "actual_population"),
        "productivity_per_ideal_yield": ratio_zero_on_zero("bruto_kg", "ideal_yield_kg"),
    })


def curve_productivity(rows: DataFrame) -> DataFrame:
    """Harvest against the ideal curve at the batch's current age."""
    rows = rows.withColumn("hst_ideal_yield_per_polybag_kg", F.col("cumulative_yield"))
    rows = rows.withColumn("hst_ideal_yield_kg", F.col("actual_population") * F.col("hst_ideal_yield_per_polybag_kg"))
    return rows.withColumn("productivity_per_hst_ideal_yield", safe_ratio("bruto_kg", "hst_ideal_yield_kg"))


def occupied_capacity(rows: DataFrame) -> DataFrame:
    """Area and roof bays a batch occupies from its share of the greenhouse's plant bags."""
    share = safe_ratio("original_population", "no_of_polybags")
    return rows.withColumns({
        "actual_area_sqm": share * F.col("area_sqm"),
        "actual_gable": share * F.col("no_of_gables"),
        "gh_population": F.col("no_of_polybags").cast("long"),
        "seeding_date": F.col("batch_start_date"),
        "days_after_seeding": F.lit(SEEDING_PLACEHOLDER),
    })


def assign_crew(rows: DataFrame, crews: DataFrame) -> DataFrame:
    """Attach every current crew of the greenhouse; 'N/A' when there is none."""
    c = crews.select(F.col("gh_name").alias("__c_gh"), "farmer_name", "agronomist", "block_leader")
    out = rows.join(bounded_broadcast(c, bound=crews), F.col("gh_name") == F.col("__c_gh"), "left").drop("__c_gh")
    return out.withColumn("pic", fill_text(F.col("farmer_name"), "N/A", ("nan",))).drop("farmer_name")


MART_COLUMNS = (
    "gh_name", "batch_id", "bruto_kg", "actual_population", "vegetable_subcategory", "status", "batch_start_date",
    "start_date", "end_date", "original_population", "vegetable_variety", "transplant_date", "batch_end_date",
    "gh_long_name", "phase_breakdown", "area_sqm", "no_of_gables", "tandon_netsuite", "tank_assign", "variety_sqm",
    "pic", "agronomist", "block_leader", "hst", "remaining_days", "days_from_transplant", "ideal_yield_kg",
    "yield_per_plant", "productivity_per_ideal_yield", "hst_ideal_yield_per_polybag_kg", "hst_ideal_yield_kg",
    "productivity_per_hst_ideal_yield", "seeding_date", "days_after_seeding", "actual_area_sqm", "actual_gable",
    "gh_population",
)


def allocation_mart(rollup: DataFrame, greenhouses: DataFrame, crews: DataFrame, curve: DataFrame,
                    as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The 37-column report: area share, crew, crop age, ideal and curve productivity, capacity."""
    rows = variety_area(rollup, greenhouses)
    rows = assign_crew(rows, crews)
    rows = crop_age(rows, curve, as_of)
    rows = curve_productivity(ideal_yield(rows))
    rows = occupied_capacity(rows)
    return rows.select(*MART_COLUMNS)
