"""Greenhouse batch status: load with repeat quarantine and batch check, change-only merge,
repeated-key report and latest status per batch."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflow.functions.dates import OPEN_END, iso_date, open_end_date, stamp, stamp_text
from hortiflow.operators.merge import changed_condition, merge_upsert
from hortiflow.operators.relational import count_over, dedupe_keep_first, with_key_presence
from hortiflow.plans.common import DEFAULT_LOAD_TIME
from hortiflow.sources.versions import VersionedTable

STATUS_KEY = ("batch_id", "gh_name", "vegetable_variety", "start_date", "status", "actual_population")
MERGE_KEY = ("batch_id", "gh_name", "vegetable_variety", "start_date")
COMPARED = ("status", "leader", "pic", "pic_2", "actual_population", "reason_to_exterminate", "remarks", "end_date")

CLEAN_COLUMNS = ("batch_id", "gh_name", "status", "start_date", "end_date", "vegetable_variety", "leader", "pic",
                 "pic_2", "reason_to_exterminate", "remarks", "actual_population", "ingest_seq")


def clean_status(stg: DataFrame) -> DataFrame:
    """Defaults and dates: population 0, ISO start date, open end 2099-12-31, 'N/A' for a missing pic."""
    return stg.select(
        "batch_id", "gh_name", "status",
        iso_date("start_date").alias("start_date"),
        open_end_date("end_date").alias("end_date"),
        "vegetable_variety", "leader",
        F.coalesce(F.col("pic"), F.lit("N/A")).alias("pic"),
        F.coalesce(F.col("pic_2"), F.lit("N/A")).alias("pic_2"),
        "reason_to_exterminate", "remarks",
        F.coalesce(F.col("actual_population"), F.lit(0)).cast("long").alias("actual_population"),
        "ingest_seq",
    )


def _key_complete(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def status_load(stg: DataFrame, batches: DataFrame, load_time: _dt.datetime = DEFAULT_LOAD_TIME,
                key=STATUS_KEY, batch_key: str = "batch_id") -> DataFrame:
    """Quarantine every row of a repeated status key, then check the batch of the rest."""
    df = clean_status(stg).withColumn("loading_datetime", stamp_text(load_time))
    df = df.withColumn("__n", F.when(_key_complete(key), count_over(list(key))))
    df = with_key_presence(df, batches, "batch_id", batch_key, "batch_ok")
    dup = F.coalesce(F.col("__n") > 1, F.lit(False))
    return df.select(
        F.when(~dup & F.col("batch_ok"), F.lit("passed")).otherwise(F.lit("error")).alias("outcome"),
        *CLEAN_COLUMNS, "loading_datetime",
        F.when(dup, F.lit("Duplicate")).when(~F.col("batch_ok"), F.lit("Not Passed FK Check")).alias("error_flag"),
        F.when(dup, F.col("__n")).cast("long").alias("pk_count"),
    )


def status_merge_changed(target: DataFrame, source: DataFrame, key=MERGE_KEY, compared=COMPARED) -> DataFrame:
    """Merge cleaned status rows: a matched row is updated only when a compared column changed
    under SQL ``!=``; unmatched source rows are inserted. ``action`` tells which."""
    def latest(df: DataFrame) -> DataFrame:
        return dedupe_keep_first(df, list(key), [F.col("ingest_seq").desc()])

    cols = ["batch_id", "gh_name", "vegetable_variety", "start_date", "status", "end_date", "leader", "pic", "pic_2",
            "actual_population", "reason_to_exterminate", "remarks", "ingest_seq"]
    merged = merge_upsert(latest(target).select(*cols), latest(source).select(*cols), list(key),
                          update_cols=[*compared, "ingest_seq"], check=False,
                          update_condition=changed_condition(compared), action_col="action")
    return merged.select("action", *cols)


def merge_extract(table: VersionedTable, extract: DataFrame, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Merge a cleaned extract into a stored status table as its next version, and return that with each row's ``action``.

    Inserted and updated rows get ``load_time``; unchanged ones keep theirs.
    """
    stored = table.read() if table.current() else extract.limit(0).withColumn("loading_datetime", stamp(load_time))
    merged = status_merge_changed(stored.drop("loading_datetime"), extract)
    before = stored.select(F.col("ingest_seq").alias("_seq"), F.col("loading_datetime").alias("_before")).distinct()
    merged = (merged.join(before, F.col("ingest_seq") == F.col("_seq"), "left")
              .withColumn("loading_datetime", F.when(F.col("action") == "unchanged", F.col("_before")).otherwise(stamp(load_time)))
              .drop("_seq", "_before").checkpoint(eager=True))
    table.replace(merged.drop("action"), written=load_time)
    return merged


def duplicate_keys(stg: DataFrame) -> DataFrame:
    """Status keys (raw start date, population null as 0) held by two or more rows."""
    df = stg.select("batch_id", "gh_name", "vegetable_variety", "start_date", "status",
                    F.coalesce(F.col("actual_population"), F.lit(0)).cast("long").alias("actual_population"))
    key = list(STATUS_KEY)
    return (df.filter(_key_complete(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("pk_count"))
              .filter("pk_count >= 2"))


def latest_status(stg: DataFrame, open_end: _dt.date = OPEN_END) -> DataFrame:
    """Per (batch, greenhouse): the row with the latest start date (nulls last), then highest ingest_seq."""
    df = stg.select("batch_id", "gh_name", "status",
                    iso_date("start_date").alias("start_date"),
                    open_end_date("end_date", open_end).alias("end_date"),
                    "actual_population", "ingest_seq")
    # max of (start_date, ingest_seq, ...) puts a null start date below every real one.
    picked = df.groupBy("batch_id", "gh_name").agg(
        F.max(F.struct("start_date", "ingest_seq", "status", "end_date", "actual_population")).alias("p"))
    return picked.select(
        "batch_id", "gh_name", "p.status", "p.start_date", "p.end_date", "p.actual_population", "p.ingest_seq",
        (F.col("p.end_date") == F.lit(open_end)).alias("is_open"))
