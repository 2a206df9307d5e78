"""Which crop yields how much after which other crop in the same greenhouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hortiflow.plans.analytics import first_by_seq


def with_predecessor(batches: DataFrame) -> DataFrame:
    """Add ``previous``: the last other batch of the greenhouse to end before a batch's transplant date.

    Of batches that end on one day, the one with the smallest id counts. ``batches`` has ``batch_id``, ``gh_name``,
    ``crop``, ``transplant_date`` and ``batch_end_date``; ``previous`` holds id, crop and end date, or is null. All ends and
    starts of a greenhouse are sorted once, so no pairs of batches are formed.
    """
    house = Window.partitionBy("gh_name")
    this = F.struct("batch_id", "crop", "batch_end_date")
    ends = batches.select("gh_name", F.col("batch_end_date").alias("day"), "batch_id", this.alias("this"))
    # A batch that ends before it starts may be the last one itself, so the one before it is kept as well.
    ends = ends.withColumn("one_before", F.lag("this").over(house.orderBy("day", F.desc("batch_id"))))
    starts = batches.select("gh_name", F.col("transplant_date").alias("day"), "batch_id", F.struct(*batches.columns).alias("batch"))
    order = house.orderBy("day", F.col("batch").isNull(), F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, 0)
    last = F.last(F.when(F.col("this").isNotNull(), F.struct("this", "one_before")), ignorenulls=True).over(order)
    found = starts.unionByName(ends, allowMissingColumns=True).withColumn("last", last).where("batch is not null")
    previous = F.when(F.col("last.this.batch_id") == F.col("batch_id"), F.col("last.one_before")).otherwise(F.col("last.this"))
    return found.select("batch.*", previous.alias("previous"))


def rotation_yield(closed: DataFrame, varieties: DataFrame) -> DataFrame:
    """Median yield per plant and idle days for each pair of a crop and the crop before it.

    ``closed`` are finished batches with their dates and ``kg_per_plant``. ``relative_yield`` sets the median beside that of
    all batches of the crop. A batch whose variety has no subcategory is of the crop null.
    """
    crops = first_by_seq(varieties, "vegetable_variant", "vegetable_subcategory", "crop")
    batches = closed.join(crops, F.col("vegetable_variety") == F.col("__crop_key"), "left").select(
        "batch_id", "gh_name", "crop", "transplant_date", "batch_end_date", "kg_per_plant")
    usual = batches.groupBy(F.col("crop").alias("__crop")).agg(F.median("kg_per_plant").alias("__usual"))
    idle = F.datediff("transplant_date", "previous.batch_end_date")
    pairs = (with_predecessor(batches).where("previous is not null and kg_per_plant is not null")
             .groupBy(F.col("previous.crop").alias("previous_crop"), "crop")
             .agg(F.count(F.lit(1)).alias("batches"), F.median("kg_per_plant").alias("median_kg_per_plant"),
                  F.median(idle).alias("median_idle_days")))
    relative = F.when(F.col("__usual") != 0, F.col("median_kg_per_plant") / F.col("__usual"))
    return pairs.join(usual, F.col("crop").eqNullSafe(F.col("__crop"))).select(
        "previous_crop", "crop", "batches", "median_kg_per_plant", "median_idle_days", relative.alias("relative_yield"))
