"""Reports over the checked harvest and batch tables: yields per greenhouse, variety and crew,
batch growth against the ideal curve, first harvests, closed-batch yields, occupancy and
overlapping growing periods."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hortiflow.functions.dates import month_text
from hortiflow.functions.numbers import positive_ratio, safe_ratio
from hortiflow.operators.intervals import overlapping_pairs, point_in_interval_join
from hortiflow.operators.relational import bounded_broadcast, top_n_per_group
from hortiflow.operators.stats import exact_median
from hortiflow.plans.common import DEFAULT_AS_OF

OCCUPANCY_FROM = _dt.date(2023, 1, 1)
OCCUPANCY_TO = _dt.date(2025, 12, 31)


def first_by_seq(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Per non-null ``key``: ``value`` of the lowest-``ingest_seq`` row."""
    return (df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"__{alias}_key"))
              .agg(F.min(F.struct("ingest_seq", value)).getField(value).alias(alias)))


def unique_area(greenhouses: DataFrame) -> DataFrame:
    """Area per greenhouse code from checked rows; null when a code has several rows."""
    return (greenhouses.filter(F.col("gh_code").isNotNull()).groupBy("gh_code")
                       .agg(F.count(F.lit(1)).alias("__n"), F.first("area_sqm").alias("__area"))
                       .select(F.col("gh_code").alias("__area_code"),
                               F.when(F.col("__n") == 1, F.col("__area")).alias("area_sqm")))


def greenhouse_daily_yield(harvest: DataFrame, greenhouses: DataFrame) -> DataFrame:
    """Kilograms and distinct batches per (greenhouse, day), with area and kilograms per square metre."""
    daily = harvest.groupBy("gh_name", "date").agg(F.sum("bruto_kg").alias("bruto_kg"),
                                                   F.countDistinct("batch_id").alias("batches"))
    area = bounded_broadcast(unique_area(greenhouses), bound=greenhouses)
    out = daily.join(area, F.col("gh_name") == F.col("__area_code"), "left")
    return out.select("gh_name", "date", "bruto_kg", "batches", "area_sqm",
                      safe_ratio("bruto_kg", "area_sqm").alias("kg_per_sqm"))


def top_greenhouse_yield_per_sqm(daily_yield: DataFrame, n: int = 5) -> DataFrame:
    """Each month's ``n`` greenhouses with the most kilograms per square metre."""
    monthly = (daily_yield.filter(F.col("area_sqm") > 0)
               .groupBy(month_text("date").alias("month"), "gh_name")
               .agg(F.sum("bruto_kg").alias("bruto_kg"), F.first("area_sqm").alias("area_sqm"))
               .withColumn("kg_per_sqm", F.col("bruto_kg") / F.col("area_sqm")))
    ranked = top_n_per_group(monthly, ["month"], [F.col("kg_per_sqm").desc(), F.col("gh_name").asc()], n)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "gh_name", "bruto_kg", "area_sqm",
                         "kg_per_sqm")


def monthly_harvest_by_variety(harvest: DataFrame, skus: DataFrame, varieties: DataFrame) -> DataFrame:
    """Checked kilograms per month and vegetable subcategory, with distinct batches and greenhouses."""
    variety = bounded_broadcast(first_by_seq(skus, "sku_variant_name", "vegetable_variant", "variety"), bound=skus)
    subcat = bounded_broadcast(first_by_seq(varieties, "vegetable_variant", "vegetable_subcategory",
                                            "vegetable_subcategory"), bound=varieties)
    rows = (harvest.join(variety, F.col("harvest_variant_name") == F.col("__variety_key"), "left")
                   .join(subcat, F.col("variety") == F.col("__vegetable_subcategory_key"), "left"))
    return (rows.groupBy(month_text("date").alias("month"), "vegetable_subcategory")
                .agg(F.sum("bruto_kg").alias("bruto_kg"), F.countDistinct("batch_id").alias("batches"),
                     F.countDistinct("gh_name").alias("greenhouses")))


def crew_periods(crews: DataFrame) -> DataFrame:
    """Who is in charge of which greenhouse from when to when; an open end lies far in the future."""
    return crews.filter(F.col("gh_name").isNotNull() & F.col("pic_1").isNotNull()).select(
        F.col("gh_name").alias("__c_gh"), F.col("pic_1").alias("farmer_name"),
        F.col("hand_over_date").alias("__c_from"),
        F.coalesce(F.col("end_date_helper"), F.lit(_dt.date(9999, 12, 31))).alias("__c_to"))


def crew_harvest_attribution(harvest: DataFrame, crews: DataFrame) -> DataFrame:
    """Credit each checked total to every crew period of its greenhouse holding its day, per month."""
    credited = point_in_interval_join(harvest, crew_periods(crews), [("gh_name", "__c_gh")], "date", "__c_from", "__c_to")
    return (credited.groupBy("farmer_name", month_text("date").alias("month"))
                    .agg(F.sum("bruto_kg").alias("bruto_kg"), F.count(F.lit(1)).alias("harvest_rows"),
                         F.countDistinct("gh_name").alias("greenhouses")))


# ---------------------------------------------------------------- batches against the curve

def batch_growth(batches: DataFrame, harvest: DataFrame, curve: DataFrame) -> DataFrame:
    """Per (batch, harvest day): crop age, cumulative kilograms per plant and the ideal at that age.

    ``batches`` are checked batches with one distinct row per ``batch_id``. The
    running total is a window per batch over its own harvest days.
    """
    b = batches.filter(F.col("transplant_date").isNotNull() & (F.col("original_population") > 0)).select(
        F.col("batch_id").alias("__b_id"), "transplant_date", "original_population", "vegetable_variety")
    daily = harvest.groupBy("batch_id", "date").agg(F.sum("bruto_kg").alias("__kg"))
    rows = daily.join(bounded_broadcast(b, bound=batches), F.col("batch_id") == F.col("__b_id")).filter(
        F.col("date") >= F.col("transplant_date"))
    w = Window.partitionBy("batch_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({
        "hst": F.datediff("date", "transplant_date"),
        "cum_kg_per_plant": F.sum("__kg").over(w) / F.col("original_population"),
    })
    ideal = bounded_broadcast(curve.groupBy("days_from_transplant").agg(
        F.min("cumulative_yield").alias("ideal_cum_kg_per_plant")), bound=curve)
    rows = rows.join(ideal, F.col("hst") == F.col("days_from_transplant"), "left")
    return rows.select("batch_id", "date", "hst", "cum_kg_per_plant", "ideal_cum_kg_per_plant",
                       (F.col("cum_kg_per_plant") - F.col("ideal_cum_kg_per_plant")).alias("gap"),
                       "vegetable_variety")


def empirical_yield_curve(growth: DataFrame, varieties: DataFrame, max_day: int = 359) -> DataFrame:
    """Median observed cumulative yield per plant by subcategory and crop age, beside the ideal."""
    subcat = bounded_broadcast(first_by_seq(varieties, "vegetable_variant", "vegetable_subcategory",
                                            "vegetable_subcategory"), bound=varieties)
    rows = (growth.filter(F.col("hst").between(0, max_day))
                  .join(subcat, F.col("vegetable_variety") == F.col("__vegetable_subcategory_key"), "left"))
    stats = rows.groupBy("vegetable_subcategory", "hst").agg(
        F.count(F.lit(1)).alias("batches"), F.first("ideal_cum_kg_per_plant", ignorenulls=True)
        .alias("ideal_cum_kg_per_plant"))
    med = exact_median(rows, ["vegetable_subcategory", "hst"], "cum_kg_per_plant", "median_cum_kg_per_plant")
    med = med.withColumnsRenamed({"vegetable_subcategory": "__m_sub", "hst": "__m_hst"})
    cond = F.col("vegetable_subcategory").eqNullSafe(F.col("__m_sub")) & (F.col("hst") == F.col("__m_hst"))
    return stats.join(med, cond, "left").select("vegetable_subcategory", "hst", "batches",
                                                "median_cum_kg_per_plant", "ideal_cum_kg_per_plant")


def days_to_first_harvest(batches: DataFrame, harvest: DataFrame, varieties: DataFrame) -> DataFrame:
    """Days from transplant to first checked harvest per batch, against the variety's expectation."""
    b = batches.filter(F.col("transplant_date").isNotNull())
    first = harvest.groupBy(F.col("batch_id").alias("__h_id")).agg(F.min("date").alias("first_harvest"))
    expected = bounded_broadcast(first_by_seq(varieties, "vegetable_variant", "days_to_panen", "expected_days"),
                                 bound=varieties)
    out = (b.join(first, F.col("batch_id") == F.col("__h_id"), "left")
            .join(expected, F.col("vegetable_variety") == F.col("__expected_days_key"), "left"))
    days = F.datediff("first_harvest", "transplant_date")
    return out.select("batch_id", "gh_name", "vegetable_variety", "transplant_date", "first_harvest",
                      days.alias("days_to_first_harvest"), F.col("expected_days").cast("long").alias("expected_days"),
                      (days.cast("long") - F.col("expected_days")).alias("delay_days"))


def closed_batch_yield(batches: DataFrame, harvest: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Final yield of batches that ended before ``as_of``: total, per plant and per day of cycle, after the columns ``keep``."""
    b = batches.filter(F.col("transplant_date").isNotNull() & (F.col("batch_end_date") < F.lit(as_of)))
    totals = harvest.groupBy(F.col("batch_id").alias("__h_id")).agg(F.sum("bruto_kg").alias("__kg"))
    out = b.join(totals, F.col("batch_id") == F.col("__h_id"), "left")
    total = F.coalesce(F.col("__kg"), F.lit(0.0))
    cycle = F.datediff("batch_end_date", "transplant_date") + 1
    return out.select(*keep, "batch_id", "gh_name", "vegetable_variety", "original_population",
                      cycle.alias("cycle_days"), total.alias("total_kg"),
                      positive_ratio(total, F.col("original_population")).alias("kg_per_plant"),
                      positive_ratio(total, cycle).alias("kg_per_day"))


def greenhouse_daily_occupancy(batches: DataFrame, greenhouses: DataFrame, from_date: _dt.date = OCCUPANCY_FROM,
                               to_date: _dt.date = OCCUPANCY_TO) -> DataFrame:
    """Share of each greenhouse's plant bags held by active batches, for every day in a range.

    Batches become +population on their first active day and -population the
    day after their last; a running sum per greenhouse over its calendar gives
    occupancy in time linear in batches plus days, whatever the batch lengths.
    """
    lo, hi = F.lit(from_date), F.lit(to_date)
    active = batches.filter(F.col("transplant_date").isNotNull()).distinct().filter(
        (F.col("transplant_date") <= hi) & (F.col("batch_end_date") >= lo))
    start = F.greatest(F.col("transplant_date"), lo)
    stop = F.date_add(F.least(F.col("batch_end_date"), hi), 1)
    events = (active.select(F.col("gh_name").alias("gh_code"), start.alias("day"),
                            F.col("original_population").alias("dp"), F.lit(1).alias("db"))
                    .unionByName(active.select(F.col("gh_name").alias("gh_code"), stop.alias("day"),
                                               (-F.col("original_population")).alias("dp"), F.lit(-1).alias("db")))
                    .groupBy("gh_code", "day").agg(F.sum("dp").alias("dp"), F.sum("db").alias("db")))
    gh = greenhouses.filter(F.col("gh_code").isNotNull()).select("gh_code", "no_of_polybags")
    grid = gh.withColumn("day", F.explode(F.sequence(lo, hi)))
    w = Window.partitionBy("gh_code").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = grid.join(events, ["gh_code", "day"], "left").withColumns({
        "active_batches": F.sum(F.coalesce(F.col("db"), F.lit(0))).over(w).cast("long"),
        "occupied_population": F.sum(F.coalesce(F.col("dp"), F.lit(0))).over(w).cast("long"),
    })
    return out.select("gh_code", "day", "active_batches", "occupied_population",
                      F.col("no_of_polybags").cast("long").alias("no_of_polybags"),
                      safe_ratio("occupied_population", "no_of_polybags").alias("occupancy"))


# ---------------------------------------------------------------- overlapping growing periods

def batch_spans(batches_parsed: DataFrame) -> DataFrame:
    """Distinct (batch, greenhouse, variety, transplant, end) with a batch id and a transplant date."""
    return (batches_parsed.select("batch_id", "gh_name", "vegetable_variety", "transplant_date", "batch_end_date")
                          .filter(F.col("batch_id").isNotNull() & F.col("transplant_date").isNotNull())
                          .distinct())


def batch_interval_overlaps(spans: DataFrame) -> DataFrame:
    """Pairs of batches of one variety in one greenhouse whose growing periods share a day."""
    pairs = overlapping_pairs(spans, ["gh_name", "vegetable_variety"], "batch_id", "transplant_date",
                              "batch_end_date")
    return pairs.select("gh_name", "vegetable_variety", F.col("id_a").alias("batch_id_a"),
                        F.col("id_b").alias("batch_id_b"), "overlap_start", "overlap_end",
                        (F.datediff("overlap_end", "overlap_start") + 1).alias("overlap_days"))


def overlapping_batch_groups(spans: DataFrame, pairs: DataFrame) -> DataFrame:
    """Connected groups of batches linked by overlapping periods; the group id is its smallest batch id."""
    from hortiflow.operators.graph import min_label_components

    node_cols = ["gh_name", "vegetable_variety", "batch_id"]
    nodes = spans.select(*node_cols).distinct()
    edges = pairs.select("gh_name", "vegetable_variety", F.col("batch_id_a").alias("src"),
                         F.col("batch_id_b").alias("dst"))
    labels = min_label_components(nodes, edges, ["gh_name", "vegetable_variety"], "batch_id")
    sizes = labels.groupBy(F.col("gh_name").alias("s_gh"), F.col("vegetable_variety").alias("s_variety"),
                           F.col("group_id").alias("s_group")).agg(F.count(F.lit(1)).alias("group_size"))
    cond = (F.col("gh_name").eqNullSafe(F.col("s_gh")) & F.col("vegetable_variety").eqNullSafe(F.col("s_variety"))
            & (F.col("group_id") == F.col("s_group")))
    return labels.join(sizes, cond).select("gh_name", "vegetable_variety", "batch_id", "group_id", "group_size")


def monthly_harvest_by_current_sku(harvest: DataFrame, skus: DataFrame, resolution: DataFrame) -> DataFrame:
    """Checked kilograms per month under each SKU's current code.

    A total's code is the ``sku_code`` of the lowest-``ingest_seq`` SKU row with
    its variant name; the replacement chains then map it to its final code.
    Codes caught in a replacement cycle stay under their own code; totals with
    no SKU row fall under a null code.
    """
    code = bounded_broadcast(first_by_seq(skus, "sku_variant_name", "sku_code", "sku_code"), bound=skus)
    final = bounded_broadcast(resolution.select(F.col("sku_code").alias("__r_code"), "final_code", "in_cycle"),
                              bound=skus)
    rows = (harvest.join(code, F.col("harvest_variant_name") == F.col("__sku_code_key"), "left")
                   .join(final, F.col("sku_code") == F.col("__r_code"), "left"))
    current = F.when(F.col("in_cycle"), F.col("sku_code")).otherwise(F.coalesce("final_code", "sku_code"))
    return (rows.groupBy(month_text("date").alias("month"), current.alias("current_sku_code"))
                .agg(F.sum("bruto_kg").alias("bruto_kg"), F.count(F.lit(1)).alias("totals"),
                     F.countDistinct("sku_code").alias("codes_merged")))


def harvest_by_growth_stage(harvest: DataFrame, statuses: DataFrame) -> DataFrame:
    """Checked kilograms per month and growth stage: each total is credited to the status period of
    its batch and greenhouse (start to end date, inclusive) that holds its day; of overlapping periods
    the one that started last counts. Totals outside every period fall under a null stage."""
    periods = statuses.filter(F.col("start_date").isNotNull()).select(
        F.col("batch_id").alias("__s_batch"), F.col("gh_name").alias("__s_gh"), F.col("status").alias("stage"),
        F.col("start_date").alias("__s_from"), F.col("end_date").alias("__s_to"))
    credited = point_in_interval_join(harvest, periods, [("batch_id", "__s_batch"), ("gh_name", "__s_gh")],
                                      "date", "__s_from", "__s_to")
    credited = credited.groupBy("date", "batch_id", "gh_name").agg(
        F.first("bruto_kg").alias("bruto_kg"), F.max(F.struct("__s_from", "stage")).getField("stage").alias("stage"))
    return (credited.groupBy(month_text("date").alias("month"), "stage")
                    .agg(F.sum("bruto_kg").alias("bruto_kg"), F.count(F.lit(1)).alias("totals"),
                         F.countDistinct("batch_id").alias("batches")))


def water_tank_monthly_harvest(harvest: DataFrame, greenhouses: DataFrame) -> DataFrame:
    """Checked kilograms per month and water tank, with the tank's greenhouses and floor area.

    A greenhouse whose code is registered more than once counts with the tank
    and area of its row with the greatest tank name, then area. A tank's area
    and greenhouse count cover all its greenhouses, harvesting or not. Totals
    of greenhouses without a tank fall under a null tank.
    """
    gh = (greenhouses.filter(F.col("gh_code").isNotNull()).groupBy(F.col("gh_code").alias("__t_code"))
                     .agg(F.max(F.struct(F.col("tandon").alias("tank"), "area_sqm")).alias("row"))
                     .select("__t_code", "row.tank", "row.area_sqm"))
    per_tank = gh.groupBy(F.col("tank").alias("__t_tank")).agg(
        F.count(F.lit(1)).alias("greenhouses"), F.sum("area_sqm").alias("tank_area_sqm"))
    kg = (harvest.join(bounded_broadcast(gh.drop("area_sqm"), bound=greenhouses),
                       F.col("gh_name") == F.col("__t_code"), "left")
                 .groupBy(month_text("date").alias("month"), "tank")
                 .agg(F.sum("bruto_kg").alias("bruto_kg"), F.countDistinct("gh_name").alias("harvesting_greenhouses")))
    out = kg.join(bounded_broadcast(per_tank, bound=greenhouses), F.col("tank").eqNullSafe(F.col("__t_tank")), "left")
    return out.select("month", "tank", "bruto_kg", "harvesting_greenhouses", "greenhouses", "tank_area_sqm",
                      safe_ratio("bruto_kg", "tank_area_sqm").alias("kg_per_sqm"))
