"""Streaming loads of arriving weighings.

Three jobs read a landing folder of weighing files as a stream:

* ``start_harvest_upsert`` keeps the harvest and error tables equal to the
  daily load over everything that has arrived. Each micro-batch merges its
  weighings into a per-weight ledger (the lowest entry per day, batch,
  greenhouse and weight), recomputes the totals of the partitions (days or
  months of harvest) it touched from the ledger, and replaces only those in a
  new version of the ledger and of the totals table. A batch replayed after a stop
  finishes what it had not, so restarts neither lose nor double count.
* ``start_quarantine`` routes each distinct entry to a clean or a quarantine
  sink with its sorted rule list.
* ``start_daily_totals`` totals valid weighings per greenhouse and day; each
  micro-batch writes its own part of the totals, which are added up on reading.

The last two recognise replays by the entry numbers that earlier batches
brought, so entries count once and are never lost, however late a file arrives.
Progress lives in the checkpoint folder given to each job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hortiflow.functions.dates import iso_date
from hortiflow.functions.numbers import is_missing
from hortiflow.plans.audit import weighing_key_flags, weighing_key_sets, weighing_rules
from hortiflow.plans import harvest
from hortiflow.plans.common import DEFAULT_LOAD_TIME
from hortiflow.sources import schemas
from hortiflow.sources.versions import VersionedTable

def read_landing(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Weighing files arriving in a landing folder, read as a stream under the declared schema."""
    reader = spark.readStream.schema(schemas.DAILY_INBOUND)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


class HarvestUpsert:
    """``foreachBatch`` handler that keeps the daily totals table current.

    The ledger holds the first entry of every repeated weight, the totals table every total with its
    outcome; the harvest table is its passed rows and the error table its error rows. Both tables keep
    versions, and each version names the batch it came from. A batch that is replayed after a stop
    therefore skips what it had finished, and finds the rest as it was before.
    """

    def __init__(self, work: str, greenhouses: DataFrame, skus: DataFrame, batches: DataFrame,
                 load_time: _dt.datetime = DEFAULT_LOAD_TIME, grain: str = "month"):
        self.work, self.grain, self.load_time = work, grain, load_time
        self.greenhouses, self.skus, self.batches = greenhouses, skus, batches

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ledger, totals_table = (VersionedTable(batch.sparkSession, f"{self.work}/{name}", self.grain) for name in ("ledger", "totals"))
        rows = harvest.complete_rows(harvest.clean_weighings(batch)).filter(F.col("batch_id").isNotNull())
        entry = F.min(F.struct("ingest_seq", "harvest_variant_name"))
        fresh = rows.groupBy(*harvest.REPEAT_KEYS).agg(entry.alias("first"))
        # The months or days that a batch touches are few (entries reach back weeks, not years): a bounded list.
        parts, label = ledger.parts_of(rows), str(batch_id)
        if not parts:
            return
        known = ledger.current()
        if known is None or known["label"] != label:
            if known:
                fresh = ledger.read(parts=parts).unionByName(fresh).groupBy(*harvest.REPEAT_KEYS).agg(F.min("first").alias("first"))
            ledger.replace_parts(fresh, parts, label)
        done = totals_table.current()
        if done is None or done["label"] != label:
            totals = ledger.read(parts=parts).groupBy(*harvest.TOTAL_KEYS).agg(
                F.sum("bruto_kg").alias("bruto_kg"), F.min("first").getField("harvest_variant_name").alias("harvest_variant_name"))
            flagged = harvest.label(harvest.check_keys(totals, self.greenhouses, self.skus, self.batches), self.load_time)
            totals_table.replace_parts(flagged, parts, label)


def start_harvest_upsert(spark: SparkSession, landing: str, work: str, checkpoint: str, greenhouses: DataFrame,
                         skus: DataFrame, batches: DataFrame, load_time: _dt.datetime = DEFAULT_LOAD_TIME,
                         files_per_batch: int | None = None, available_now: bool = True,
                         grain: str = "month") -> StreamingQuery:
    """Start the streaming harvest upsert; ``work`` holds the ledger and the totals table."""
    # Key sets are built and cached once per run, not once per micro-batch.
    gh_keys, sku_keys, batch_keys = (k.cache() for k in harvest.key_sets(greenhouses, skus, batches))
    handler = HarvestUpsert(work, gh_keys, sku_keys, batch_keys, load_time, grain)
    writer = (read_landing(spark, landing, files_per_batch).writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def harvest_tables(spark: SparkSession, work: str) -> DataFrame:
    """The harvest table's rows followed by the error table's rows, with ``outcome``."""
    return VersionedTable(spark, f"{work}/totals").read().select(*harvest.OUTPUT_COLUMNS)


# ---------------------------------------------------------------- quarantine feed

def rule_flags(weighings: DataFrame, greenhouses: DataFrame, skus: DataFrame, batches: DataFrame) -> DataFrame:
    """The weighing rules as a sorted array of broken rule names per row."""
    df = weighing_key_flags(weighings, greenhouses, skus, batches)
    broken = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in weighing_rules(df)])))
    return df.withColumn("reasons", broken)


def first_arrivals(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The entries of a micro-batch that no earlier one brought, however late they arrive.

    ``seen`` keeps the entry numbers by batch and entry day; only the days at hand are
    read. A replayed batch overwrites its own part, so restarts neither lose nor repeat entries.
    """
    spark = batch.sparkSession
    dated = batch.withColumn("entered", F.coalesce(F.to_date("input_time"), F.lit("1970-01-01").cast("date")))
    days = [r["entered"] for r in dated.select("entered").distinct().collect()]  # a batch spans few entry days
    fresh = dated.dropDuplicates(["ingest_seq"])
    try:
        earlier = (spark.read.schema("ingest_seq BIGINT, batch BIGINT, entered DATE").parquet(seen)
                   .filter((F.col("batch") < batch_id) & F.col("entered").isin(days)).select("ingest_seq"))
        fresh = fresh.join(earlier, "ingest_seq", "left_anti")
    except AnalysisException:  # the first batch
        pass
    fresh = fresh.checkpoint(eager=True)
    # The entries of a day meet in few files, however many tasks there are.
    fresh.select("ingest_seq", "entered").hint("rebalance", "entered").write.mode("overwrite").partitionBy("entered").parquet(f"{seen}/batch={batch_id}")
    return fresh.drop("entered")


class QuarantineRouter:
    """``foreachBatch`` handler writing clean and quarantined entries of a batch to two folders.

    Each batch goes to its own ``batch=<id>`` folder, overwritten on replay, so
    a restart never repeats rows.
    """

    def __init__(self, clean: str, quarantine: str, seen: str, greenhouses: DataFrame, skus: DataFrame, batches: DataFrame):
        self.clean, self.quarantine, self.seen = clean, quarantine, seen
        self.greenhouses, self.skus, self.batches = greenhouses, skus, batches

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        flagged = rule_flags(first_arrivals(batch, batch_id, self.seen), self.greenhouses, self.skus, self.batches).select(
            "ingest_seq", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantined"))
            .alias("outcome"), "reasons", "date", "gh_name", "sku_name", "bruto_kg").checkpoint(eager=True)
        for outcome, path in (("clean", self.clean), ("quarantined", self.quarantine)):
            flagged.filter(F.col("outcome") == outcome).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def start_quarantine(spark: SparkSession, landing: str, clean: str, quarantine: str, checkpoint: str,
                     greenhouses: DataFrame, skus: DataFrame, batches: DataFrame,
                     files_per_batch: int | None = None) -> StreamingQuery:
    """Start the validation stream; entry numbers already routed are kept beside the clean feed."""
    gh_keys, sku_keys, batch_keys = (k.cache() for k in weighing_key_sets(greenhouses, skus, batches))
    handler = QuarantineRouter(clean, quarantine, f"{clean.rstrip('/')}-seen", gh_keys, sku_keys, batch_keys)
    return (read_landing(spark, landing, files_per_batch).writeStream.foreachBatch(handler)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def quarantine_feeds(spark: SparkSession, clean: str, quarantine: str) -> DataFrame:
    """Both feeds as one frame."""
    schema = ("ingest_seq BIGINT, outcome STRING, reasons ARRAY<STRING>, date STRING, gh_name STRING, "
              "sku_name STRING, bruto_kg DOUBLE")
    cols = ["ingest_seq", "outcome", "reasons", "date", "gh_name", "sku_name", "bruto_kg"]
    return (spark.read.schema(schema).parquet(clean).select(*cols)
            .unionByName(spark.read.schema(schema).parquet(quarantine).select(*cols)))


# ---------------------------------------------------------------- daily totals with lateness

DAILY_OUT = "gh_name STRING, date DATE, weighings BIGINT, bruto_kg DOUBLE, dropped_late BIGINT"


def start_daily_totals(spark: SparkSession, landing: str, out: str, checkpoint: str, lateness_days: int = 3,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Start the daily totals stream: each micro-batch adds its own part of the totals to ``out``.

    A weighing counts for its day if it was entered at most ``lateness_days`` days after it,
    whenever its file arrives; others are counted as dropped.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        entries = first_arrivals(batch, batch_id, f"{out.rstrip('/')}-seen").select("gh_name", iso_date("date").alias("date"), "bruto_kg", "input_time")
        valid = entries.filter(F.col("date").isNotNull() & F.col("gh_name").isNotNull() & ~is_missing("bruto_kg") & (F.col("bruto_kg") > 0))
        on_time = F.col("input_time") < F.date_add("date", 1 + lateness_days).cast("timestamp_ntz")
        (valid.groupBy("gh_name", "date")
              .agg(F.count_if(on_time).alias("weighings"), F.sum(F.when(on_time, F.col("bruto_kg"))).alias("bruto_kg"),
                   F.count_if(~F.coalesce(on_time, F.lit(False))).alias("dropped_late"))
              .write.mode("overwrite").parquet(f"{out}/batch={batch_id}"))

    return (read_landing(spark, landing, files_per_batch).writeStream.foreachBatch(add)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def daily_totals_table(spark: SparkSession, out: str) -> DataFrame:
    """Totals per greenhouse and day over all micro-batches so far."""
    rows = spark.read.schema(DAILY_OUT).parquet(out)
    return rows.groupBy("gh_name", "date").agg(
        F.sum("weighings").alias("weighings"), F.sum("bruto_kg").alias("bruto_kg"),
        F.sum("dropped_late").alias("dropped_late"))
