"""Reports over raw weighings: labour, weight distributions, lateness, outliers, replays and intake.

Replayed entries repeat an ``ingest_seq`` with identical values, so "one per
distinct entry" is a ``dropDuplicates`` on ``ingest_seq``: a shuffle on a
uniformly spread key that no hot greenhouse or SKU can skew. Later aggregates
combine partially before their own, much smaller, shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflow.functions.dates import iso_date, month_start, month_text
from hortiflow.functions.numbers import is_missing
from hortiflow.operators.stats import exact_median

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most count / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_entries(inbound: DataFrame) -> DataFrame:
    """One row per ``ingest_seq`` (replays are identical copies)."""
    return inbound.dropDuplicates(["ingest_seq"])


def harvester_distinct_approx(inbound: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Weighings (exact) and distinct harvesters (sketch) per greenhouse and month."""
    rows = inbound.select("gh_name", "harvester_name", iso_date("date").alias("d")).filter(
        F.col("d").isNotNull() & F.col("gh_name").isNotNull())
    return rows.groupBy("gh_name", month_text("d").alias("month")).agg(
        F.count(F.lit(1)).alias("weighings"),
        F.approx_count_distinct("harvester_name", rsd).alias("harvesters"))


def weighing_weight_quantiles(inbound: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of positive single-weighing weights per SKU, from a mergeable sketch."""
    rows = distinct_entries(inbound.filter(
        F.col("sku_name").isNotNull() & ~is_missing("bruto_kg") & (F.col("bruto_kg") > 0)))
    q = F.percentile_approx("bruto_kg", [0.5, 0.9], accuracy)
    return rows.groupBy("sku_name").agg(F.count(F.lit(1)).alias("weighings"), q.alias("q")).select(
        "sku_name", "weighings", F.col("q")[0].alias("p50_kg"), F.col("q")[1].alias("p90_kg"))


def late_weighings_report(inbound: DataFrame) -> DataFrame:
    """How many days after the harvest day weighings are entered, per greenhouse and month."""
    rows = distinct_entries(inbound).select(
        "gh_name", iso_date("date").alias("d"), F.to_date("input_time").alias("entered")).filter(
        F.col("d").isNotNull() & F.col("gh_name").isNotNull())
    lag = F.datediff("entered", "d")
    return rows.groupBy("gh_name", month_start("d").alias("month")).agg(
        F.count(F.lit(1)).alias("weighings"),
        F.count_if(lag >= 1).alias("late_1d"),
        F.count_if(lag >= 7).alias("late_7d"),
        F.count_if(lag >= 30).alias("late_30d"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count_if(lag < 0).alias("early"))


def weighing_outlier_flags(inbound: DataFrame, factor: float = 10.0) -> DataFrame:
    """Weighings that are non-positive or above ``factor`` times their SKU's median positive weight."""
    rows = distinct_entries(inbound.filter(F.col("sku_name").isNotNull() & ~is_missing("bruto_kg"))).select(
        "ingest_seq", "sku_name", "gh_name", "bruto_kg")
    med = exact_median(rows.filter(F.col("bruto_kg") > 0), ["sku_name"], "bruto_kg", "median_kg")
    med = med.withColumnRenamed("sku_name", "__m_sku")
    joined = rows.join(med, F.col("sku_name") == F.col("__m_sku"), "left")
    reason = (F.when(F.col("bruto_kg") <= 0, F.lit("non_positive"))
               .when(F.col("bruto_kg") > F.lit(factor) * F.col("median_kg"), F.lit("over_10x_median")))
    return joined.select("ingest_seq", "sku_name", "gh_name", "bruto_kg", "median_kg", reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def replayed_weighings(inbound: DataFrame) -> DataFrame:
    """Entries received more than once: copies, whether all copies are identical, first entry time.

    Identity compares the least and greatest row of the entry, which aggregates
    partially and never gathers the copies themselves.
    """
    row = F.struct(*[F.col(c) for c in inbound.columns])
    return (inbound.groupBy("ingest_seq")
                   .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("__lo"), F.max(row).alias("__hi"),
                        F.min("input_time").alias("first_input_time"))
                   .filter("copies >= 2")
                   .select("ingest_seq", "copies", F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical"),
                           "first_input_time"))


def harvester_daily_output(inbound: DataFrame) -> DataFrame:
    """Kilograms and weighings per harvester (outer blanks trimmed) per day, from valid weighings."""
    name = F.regexp_replace(F.col("harvester_name"), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    rows = distinct_entries(inbound).select(
        name.alias("harvester_name"), iso_date("date").alias("date"), "gh_name", "bruto_kg").filter(
        F.col("date").isNotNull() & F.col("harvester_name").isNotNull() & ~is_missing("bruto_kg")
        & (F.col("bruto_kg") > 0))
    return rows.groupBy("harvester_name", "date").agg(
        F.count(F.lit(1)).alias("weighings"), F.sum("bruto_kg").alias("bruto_kg"),
        F.countDistinct("gh_name").alias("greenhouses"))


def hourly_intake(weighings: DataFrame) -> DataFrame:
    """Weighings, good kilograms and bad weights per greenhouse and hour of entry."""
    bad = is_missing("bruto_kg") | (F.col("bruto_kg") <= 0)
    good_kg = F.when(~is_missing("bruto_kg"), F.col("bruto_kg"))
    return (weighings.filter(F.col("gh_name").isNotNull())
                     .groupBy("gh_name", F.date_trunc("hour", "input_time").cast("timestamp_ntz")
                              .alias("window_start"))
                     .agg(F.count(F.lit(1)).alias("weighings"), F.sum(good_kg).alias("bruto_kg"),
                          F.count_if(bad).alias("bad_weights")))


def greenhouse_hourly_intake(inbound: DataFrame) -> DataFrame:
    """Hourly intake monitor over distinct entries."""
    return hourly_intake(distinct_entries(inbound))
