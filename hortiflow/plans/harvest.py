"""Daily harvest loads: clean weighings, remove repeats, total per day, batch and greenhouse,
check three keys and label failures.

The weighing table is the largest input. Its plan is one scan with the null
filters pushed into Parquet, one shuffle on (date, batch_id, gh_name) that
serves both the repeat removal and the daily totals, and three lookups against
small, size-checked, broadcast key sets.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hortiflow.functions.dates import iso_date, stamp
from hortiflow.functions.numbers import nan_to_null
from hortiflow.operators.ordering import number_lines
from hortiflow.operators.quality import error_reasons
from hortiflow.operators.relational import bounded_broadcast, with_key_presence

from hortiflow.plans.common import DEFAULT_LOAD_TIME

TOTAL_KEYS = ("date", "batch_id", "gh_name")
REPEAT_KEYS = ("date", "batch_id", "gh_name", "bruto_kg")
REQUIRED = ("date", "gh_name", "harvest_variant_name", "bruto_kg")

# Error reasons of the daily load, in the order they are written.
REASON_GH = "Invalid GH code; "
REASON_VARIANT = "Invalid harvest variant name; "
REASON_BATCH = "Invalid batch ID; "
REASON_MISSING_BATCH = "Missing batch_id; "
REASON_NEGATIVE = "Negative bruto_kg; "
REASON_OLD_DATE = "Invalid date; "
OLDEST_VALID_DATE = _dt.date(2020, 1, 1)

# Weighings that one task sorts when they are attributed to batches.
ROWS_PER_TASK = 250_000

OUTPUT_COLUMNS = ("outcome", "date", "batch_id", "gh_name", "bruto_kg", "harvest_variant_name",
                  "loading_datetime", "error_reason")


def clean_weighings(inbound: DataFrame, *also: str) -> DataFrame:
    """Rename to the checked layout, parse the ISO date and treat NaN weights as null; ``also`` names columns to keep."""
    return inbound.select(
        F.col("ingest_seq"),
        iso_date("date").alias("date"),
        F.col("batch_number").alias("batch_id"),
        F.col("gh_name"),
        F.col("sku_name").alias("harvest_variant_name"),
        nan_to_null("bruto_kg").alias("bruto_kg"),
        *also,
    )


def complete_rows(weighings: DataFrame, required=REQUIRED) -> DataFrame:
    """Drop rows with a null in any required column."""
    return weighings.dropna(subset=list(required))


def in_year(weighings: DataFrame, year: int | None) -> DataFrame:
    if year is None:
        return weighings
    return weighings.filter(F.year("date") == year)


def daily_totals(weighings: DataFrame, repeats: str = "keep_first") -> DataFrame:
    """Total cleaned weighings per (date, batch_id, gh_name).

    ``repeats='keep_first'`` keeps the lowest-``ingest_seq`` row of each repeated
    (date, batch_id, gh_name, bruto_kg); ``'drop_all'`` removes every row of such
    a repeat. Rows with a null batch are dropped before totalling. The variant
    name of a total is that of its lowest ``ingest_seq`` row.

    Both steps group on a superset of (date, batch_id, gh_name), so one hash
    partitioning on those three keys serves them and the rows cross the network
    once.
    """
    rows = weighings.filter(F.col("batch_id").isNotNull()).repartition(*TOTAL_KEYS)
    first = F.min(F.struct("ingest_seq", "harvest_variant_name"))
    per_weight = rows.groupBy(*REPEAT_KEYS).agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
    if repeats == "drop_all":
        per_weight = per_weight.filter("copies = 1")
    elif repeats != "keep_first":
        raise ValueError(f"unknown repeat policy {repeats!r}")
    return (per_weight.groupBy(*TOTAL_KEYS)
                      .agg(F.sum("bruto_kg").alias("bruto_kg"),
                           F.min("first").getField("harvest_variant_name").alias("harvest_variant_name")))


def check_keys(totals: DataFrame, greenhouses: DataFrame, skus: DataFrame, batches: DataFrame,
               gh_key: str = "gh_code", sku_key: str = "sku_variant_name",
               batch_key: str = "batch_id") -> DataFrame:
    """Add ``gh_ok``, ``variant_ok`` and ``batch_ok``: exact-text presence in the three dimensions.

    Each dimension may also be given as a prepared key set (see :func:`key_sets`).
    """
    out = with_key_presence(totals, greenhouses, "gh_name", gh_key, "gh_ok")
    out = with_key_presence(out, skus, "harvest_variant_name", sku_key, "variant_ok")
    return with_key_presence(out, batches, "batch_id", batch_key, "batch_ok")


def key_sets(greenhouses: DataFrame, skus: DataFrame, batches: DataFrame, gh_key: str = "gh_code",
             sku_key: str = "sku_variant_name", batch_key: str = "batch_id") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three dimensions' key sets, checked for size once, for repeated use by :func:`check_keys`."""
    from hortiflow.operators.relational import key_set

    return (key_set(greenhouses, gh_key, "gh_ok"), key_set(skus, sku_key, "variant_ok"),
            key_set(batches, batch_key, "batch_ok"))


def _key_rules() -> list[tuple[Column, str]]:
    return [(~F.col("gh_ok"), REASON_GH), (~F.col("variant_ok"), REASON_VARIANT),
            (~F.col("batch_ok"), REASON_BATCH)]


def label(checked: DataFrame, load_time: _dt.datetime, reasons: bool = True,
          value_rules: bool = False, missing_batch_rule: bool = False,
          extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Turn the key flags into ``outcome`` and, optionally, ``error_reason``."""
    rules = _key_rules()
    if missing_batch_rule:
        rules.append((F.col("batch_id").isNull(), REASON_MISSING_BATCH))
    passed = F.lit(True)
    for failed, _ in rules:
        passed = passed & ~failed
    cols = [F.when(passed, F.lit("passed")).otherwise(F.lit("error")).alias("outcome"),
            "date", "batch_id", "gh_name"]
    if extra_columns:
        cols += ["harvest_variant_name", *extra_columns, "bruto_kg"]
    else:
        cols += ["bruto_kg", "harvest_variant_name"]
    cols.append(stamp(load_time).alias("loading_datetime"))
    if reasons:
        reason_rules = list(rules)
        if value_rules:
            reason_rules += [(F.col("bruto_kg") < 0, REASON_NEGATIVE),
                             (F.col("date") < F.lit(OLDEST_VALID_DATE), REASON_OLD_DATE)]
        cols.append(F.when(~passed, error_reasons(reason_rules)).alias("error_reason"))
    return checked.select(*cols)


def harvest_daily(inbound: DataFrame, greenhouses: DataFrame, skus: DataFrame, batches: DataFrame,
                  load_time: _dt.datetime = DEFAULT_LOAD_TIME, year: int | None = None,
                  repeats: str = "keep_first", reasons: bool = True,
                  value_rules: bool = False, gh_key: str = "gh_code", sku_key: str = "sku_variant_name",
                  batch_key: str = "batch_id") -> DataFrame:
    """The daily harvest load as one flagged frame (``outcome`` 'passed' / 'error').

    Covers the daily upsert (defaults), the yearly backfills (``year`` with
    ``repeats='keep_first'`` or ``'drop_all'`` and ``reasons=False``) and the
    rebuild (``value_rules=True``: negative totals and pre-2020 dates annotate
    rows that already failed a key check).
    """
    rows = in_year(complete_rows(clean_weighings(inbound)), year)
    totals = daily_totals(rows, repeats)
    return label(check_keys(totals, greenhouses, skus, batches, gh_key, sku_key, batch_key), load_time, reasons,
                 value_rules)


def passed_rows(flagged: DataFrame) -> DataFrame:
    """The checked harvest table: passed totals without the outcome columns."""
    return flagged.filter(F.col("outcome") == "passed").select(
        "date", "batch_id", "gh_name", "bruto_kg", "harvest_variant_name", "loading_datetime")


def error_table_rows(flagged: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """Rows for the harvest error table: source column name restored and ``error_date`` as text."""
    out = flagged.filter(F.col("outcome") == "error").drop("outcome").withColumnRenamed("batch_id", "batch_number")
    return out.withColumn("error_date", F.date_format(stamp(load_time), "yyyy-MM-dd"))


# ---------------------------------------------------------------- stage counts

def stage_counts(inbound: DataFrame, greenhouses: DataFrame, skus: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows surviving each step of the daily load, and totals failing each key check.

    Each stage is one aggregate; stages are stacked into rows without joining.
    """
    cleaned = clean_weighings(inbound)
    complete = F.lit(True)
    for c in REQUIRED:
        complete = complete & F.col(c).isNotNull()
    scan = cleaned.agg(F.count(F.lit(1)).alias("input"), F.count_if(complete).alias("after_nulls"))
    deduped = (complete_rows(cleaned).groupBy(*REPEAT_KEYS).agg(F.lit(1).alias("one"))
               .agg(F.count(F.lit(1)).alias("after_dedupe")))
    checked = check_keys(daily_totals(complete_rows(cleaned)), greenhouses, skus, batches)
    ok = F.col("gh_ok") & F.col("variant_ok") & F.col("batch_ok")
    totals = checked.agg(F.count(F.lit(1)).alias("after_rollup"), F.count_if(ok).alias("passed"),
                         F.count_if(~ok).alias("error"), F.count_if(~F.col("gh_ok")).alias("bad_gh"),
                         F.count_if(~F.col("variant_ok")).alias("bad_variant"),
                         F.count_if(~F.col("batch_ok")).alias("bad_batch"))

    def stacked(df: DataFrame, names: list[str]) -> DataFrame:
        args = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names)
        return df.selectExpr(f"stack({len(names)}, {args}) AS (stage, rows)")

    return (stacked(scan, ["input", "after_nulls"])
            .unionByName(stacked(deduped, ["after_dedupe"]))
            .unionByName(stacked(totals, ["after_rollup", "passed", "error", "bad_gh", "bad_variant", "bad_batch"])))


# ---------------------------------------------------------------- interval attribution

def attributed_totals(inbound: DataFrame, skus: DataFrame, batches: DataFrame, year: int | None = None) -> DataFrame:
    """Attribute each weighing to every batch growing its variety in its greenhouse on its day.

    The typed batch number is ignored. A weighing's variety comes from every SKU
    row with its variant name; it then meets every batch with equal greenhouse
    and variety whose start to end dates (inclusive) hold the day, or none.
    Repeated weighings (same day, batch, greenhouse, SKU and weight) count once,
    then weights are totalled per (date, gh_name, sku_name, batch_id, variety).
    """
    from hortiflow.plans.masters import batch_dates
    from hortiflow.operators.intervals import point_in_interval_join

    w = inbound.filter(F.col("sku_name").isNotNull()).select(
        "ingest_seq", iso_date("date").alias("date"), "gh_name", "sku_name",
        nan_to_null("bruto_kg").alias("bruto_kg"))
    if year is not None:
        w = w.filter(F.year("date") == year)
    variety = skus.select(F.col("sku_variant_name").alias("__sku"), F.col("vegetable_variant").alias("variety"))
    w = w.join(bounded_broadcast(variety, bound=skus), F.col("sku_name") == F.col("__sku"), "left").drop("__sku")
    spans = batch_dates(batches).select(
        F.col("batch_id"), F.col("gh_name").alias("__b_gh"), F.col("vegetable_variety").alias("__b_variety"),
        F.col("batch_start_date").alias("__b_start"), F.col("batch_end_date").alias("__b_end"))
    joined = point_in_interval_join(w, spans, [("gh_name", "__b_gh"), ("variety", "__b_variety")],
                                    "date", "__b_start", "__b_end")
    # Every later grouping (per weighing, per SKU total, per total weight) contains
    # (date, batch_id, gh_name): one hash partitioning on those keys serves them all. Rows take far more
    # room when they are sorted than in a shuffle's files, so their number sets that of the tasks.
    tasks = max(inbound.sparkSession.sparkContext.defaultParallelism, -(-inbound.count() // ROWS_PER_TASK))
    joined = joined.repartition(tasks, "date", "batch_id", "gh_name")
    one_each = (joined.groupBy("date", "batch_id", "gh_name", "sku_name", "bruto_kg")
                      .agg(F.min("variety").alias("variety")))
    return (one_each.groupBy("date", "gh_name", "sku_name", "batch_id", "variety")
                    .agg(F.round(F.sum("bruto_kg"), 6).alias("bruto_kg")))


def harvest_attributed(inbound: DataFrame, skus: DataFrame, batches: DataFrame, greenhouses: DataFrame,
                       load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Interval-attributed daily totals, checked and labelled like the daily load plus a missing-batch reason."""
    totals = attributed_totals(inbound, skus, batches).dropna(subset=["date", "gh_name", "sku_name", "bruto_kg"])
    # Per (date, batch_id, gh_name, total weight) keep the smallest SKU name. Totals are rounded,
    # so the order of summation cannot split equal ones.
    picked = (totals.groupBy("date", "batch_id", "gh_name", "bruto_kg")
                    .agg(F.min(F.struct("sku_name", "variety")).alias("p"))
                    .select("date", "batch_id", "gh_name", "bruto_kg",
                            F.col("p.sku_name").alias("harvest_variant_name"),
                            F.col("p.variety").alias("vegetable_variety")))
    checked = check_keys(picked, greenhouses, skus, batches)
    return label(checked, load_time, reasons=True, missing_batch_rule=True, extra_columns=("vegetable_variety",))


def harvest_attributed_append(inbound: DataFrame, skus: DataFrame, batches: DataFrame, greenhouses: DataFrame,
                              year: int, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Yearly attributed backfill: unmatched weighings and every repeated total dropped; no reasons."""
    from hortiflow.operators.relational import dedupe_drop_all

    totals = (attributed_totals(inbound, skus, batches, year)
              .withColumnsRenamed({"sku_name": "harvest_variant_name", "variety": "vegetable_variety"})
              .dropna(subset=["date", "batch_id", "gh_name", "harvest_variant_name", "bruto_kg"]))
    kept = dedupe_drop_all(totals, ["date", "batch_id", "gh_name", "bruto_kg"])
    checked = check_keys(kept, greenhouses, skus, batches)
    return label(checked, load_time, reasons=False, extra_columns=("vegetable_variety",))


# ---------------------------------------------------------------- raw-row checks

def surrogate_check(inbound: DataFrame, batches: DataFrame, greenhouses: DataFrame, skus: DataFrame) -> DataFrame:
    """Per raw weighing: three staging-key checks and a surrogate key (SKU, greenhouse, batch, date text).

    A row failing a check is an error once; a row whose key is null or shared is
    an error once more; rows in neither group pass. Shared keys are found by an
    aggregate joined back on the key, so a hot key is pre-aggregated before the
    shuffle and a skewed join partition is split by adaptive execution.
    """
    from hortiflow.functions.text import surrogate_key

    df = inbound.withColumn("surrogate_key", surrogate_key(["sku_name", "gh_name", "batch_number", "date"]))
    df = with_key_presence(df, batches, "batch_number", "batch_id", "batch_ok")
    df = with_key_presence(df, greenhouses, "gh_name", "nama_gh", "gh_ok")
    df = with_key_presence(df, skus, "sku_name", "sku_variant_name", "sku_ok")
    keyed = df.filter(F.col("surrogate_key").isNotNull())
    shared = (keyed.groupBy("surrogate_key")
                   .agg(F.count(F.lit(1)).alias("__holders")).filter("__holders > 1")
                   .select(F.col("surrogate_key").alias("__shared_key"), F.lit(True).alias("__shared")))
    # Rows without a key are errors anyway and skip the join, so a large null group never
    # lands in a single shuffle partition.
    df = (keyed.join(shared, F.col("surrogate_key") == F.col("__shared_key"), "left").drop("__shared_key")
               .unionByName(df.filter(F.col("surrogate_key").isNull()).withColumn("__shared", F.lit(None)
                                                                                 .cast("boolean"))))
    key_bad = F.col("surrogate_key").isNull() | F.coalesce(F.col("__shared"), F.lit(False))
    check_bad = ~(F.col("batch_ok") & F.col("gh_ok") & F.col("sku_ok"))
    tags = F.array_compact(F.array(
        F.when(~check_bad & ~key_bad, F.lit("passed")),
        F.when(check_bad, F.lit("error")),
        F.when(key_bad, F.lit("error"))))
    return df.select(F.explode(tags).alias("outcome"), *inbound.columns, "surrogate_key")


def enriched_split(inbound: DataFrame, greenhouses: DataFrame, skus: DataFrame, batches: DataFrame) -> DataFrame:
    """Cleaned weighings, one per repeated weight, enriched with greenhouse, SKU and batch attributes.

    ``outcome`` is 'valid' when all three lookups find their key. A repeated
    lookup key contributes its smallest value.
    """
    w = complete_rows(inbound.select(
        "ingest_seq", iso_date("date").alias("date"), F.col("batch_number").alias("batch_id"), "gh_name",
        F.col("sku_name").alias("harvest_variant_name"), "harvester_name",
        nan_to_null("bruto_kg").alias("bruto_kg")))
    kept = (w.groupBy(*REPEAT_KEYS)
             .agg(F.min(F.struct("ingest_seq", "harvest_variant_name", "harvester_name")).alias("k"))
             .select(*REPEAT_KEYS, "k.harvest_variant_name", "k.harvester_name"))

    def lookup(df: DataFrame, key: str, value, alias: str, found: str) -> DataFrame:
        return (df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"__{alias}_key"))
                  .agg(F.min(value).alias(alias)).withColumn(found, F.lit(True)))

    gh = bounded_broadcast(lookup(greenhouses, "gh_code", F.col("nama_gh"), "gh_long_name", "__gh"), bound=greenhouses)
    sku = bounded_broadcast(lookup(skus, "sku_variant_name", F.col("vegetable_variant"), "vegetable_variety", "__sku"),
                            bound=skus)
    bt = bounded_broadcast(lookup(batches, "batch_id", iso_date("transplant_date"), "transplant_date", "__bt"),
                           bound=batches)
    out = (kept.join(gh, F.col("gh_name") == F.col("__gh_long_name_key"), "left")
               .join(sku, F.col("harvest_variant_name") == F.col("__vegetable_variety_key"), "left")
               .join(bt, F.col("batch_id") == F.col("__transplant_date_key"), "left"))
    valid = F.col("__gh").isNotNull() & F.col("__sku").isNotNull() & F.col("__bt").isNotNull()
    return out.select(F.when(valid, F.lit("valid")).otherwise(F.lit("invalid")).alias("outcome"),
                      "date", "batch_id", "gh_name", "bruto_kg", "harvest_variant_name", "harvester_name",
                      "gh_long_name", "vegetable_variety", "transplant_date")


def error_trend(flagged: DataFrame) -> DataFrame:
    """Failed totals per month and reason; a total counts once under each of its reasons."""
    reasons = F.array_compact(F.array(
        F.when(F.col("error_reason").contains(REASON_GH), F.lit(REASON_GH.rstrip("; "))),
        F.when(F.col("error_reason").contains(REASON_VARIANT), F.lit(REASON_VARIANT.rstrip("; "))),
        F.when(F.col("error_reason").contains(REASON_BATCH), F.lit(REASON_BATCH.rstrip("; ")))))
    errors = flagged.filter(F.col("outcome") == "error")
    return (errors.select(F.trunc("date", "month").alias("month"), F.explode(reasons).alias("reason"), "bruto_kg")
                  .groupBy("month", "reason")
                  .agg(F.count(F.lit(1)).alias("error_rows"), F.sum("bruto_kg").alias("bruto_kg")))


# ---------------------------------------------------------------- ledger

def weighing_ledger(inbound: DataFrame, greenhouses: DataFrame, skus: DataFrame, batches: DataFrame) -> DataFrame:
    """Every weighing once, numbered by greenhouse, date and entry, with what the daily load did with it.

    ``fate`` is 'incomplete', 'repeated', 'no_batch', 'rejected' or 'counted'; ``running_kg`` adds up the counted ones.
    """
    entries = clean_weighings(inbound).dropDuplicates(["ingest_seq"])
    complete = complete_rows(entries)
    kept = complete.groupBy(*REPEAT_KEYS).agg(F.min("ingest_seq").alias("_kept")).select("_kept")
    totals = harvest_daily(inbound, greenhouses, skus, batches).select(*[F.col(c).alias(f"_{c}") for c in (*TOTAL_KEYS, "outcome")])
    same = [F.col(c) == F.col(f"_{c}") for c in TOTAL_KEYS]
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    fate = (F.when(missing, "incomplete").when(F.col("_kept").isNull(), "repeated").when(F.col("batch_id").isNull(), "no_batch")
            .when(F.col("_outcome") == "passed", "counted").otherwise("rejected"))
    judged = (entries.join(kept, F.col("ingest_seq") == F.col("_kept"), "left").join(totals, same, "left").withColumn("fate", fate)
              .withColumn("_counted", F.when(F.col("fate") == "counted", F.col("bruto_kg"))))
    lines = number_lines(judged, ["gh_name", "date", "ingest_seq"], "_counted", running="running_kg")
    return lines.select("line_no", "gh_name", "date", "ingest_seq", F.col("batch_id").alias("batch_number"),
                        F.col("harvest_variant_name").alias("sku_name"), "bruto_kg", "fate",
                        F.round(F.col("running_kg").cast("double"), 3).alias("running_kg"))
