"""Interval joins: points to the validity intervals that contain them, and overlapping interval pairs.

Spark has no native range join. A point-in-interval join is an equi-join on
the shared keys plus a ``between`` filter. When the interval side is small
(it is a dimension: batches, crew periods) it is broadcast after a size
check and each fact row only meets the intervals of its own keys. Otherwise
intervals are cut into calendar-month buckets and the join also matches on the
bucket, which splits a hot key into many independent tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflow.operators.relational import BROADCAST_MAX_ROWS

_BUCKET = "__month"


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def point_in_interval_join(facts: DataFrame, intervals: DataFrame, keys: Sequence[tuple[str, str]],
                           point: str, start: str, end: str, how: str = "left",
                           max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join each fact to every interval with equal keys whose [start, end] (inclusive) holds ``point``.

    ``keys`` pairs fact columns with interval columns (SQL equality: nulls never
    match). Interval columns must not clash with fact columns.
    """
    n = intervals.limit(max_broadcast_rows + 1).count()
    if n <= max_broadcast_rows:
        cond = F.col(point).between(F.col(start), F.col(end))
        for fk, ik in keys:
            cond = cond & (F.col(fk) == F.col(ik))
        return facts.join(F.broadcast(intervals), cond, how)

    # Large interval side: cut intervals into the months they cover, clipped to
    # the months the facts actually span, and add the month to the join key.
    span = facts.agg(F.min(point).alias("lo"), F.max(point).alias("hi")).first()
    if span is None or span["lo"] is None:
        return facts.join(intervals, F.lit(False), how)
    lo, hi = span["lo"], span["hi"]
    first = F.greatest(F.col(start), F.lit(lo))
    last = F.least(F.col(end), F.lit(hi))
    bucketed = (intervals.filter(F.col(start) <= F.col(end))
                .withColumn(_BUCKET, F.explode(F.sequence(_month_index(first), _month_index(last)))))
    facts_b = facts.withColumn(_BUCKET + "_f", _month_index(F.col(point)))
    cond = (F.col(_BUCKET + "_f") == F.col(_BUCKET)) & F.col(point).between(F.col(start), F.col(end))
    for fk, ik in keys:
        cond = cond & (F.col(fk) == F.col(ik))
    return facts_b.join(bucketed, cond, how).drop(_BUCKET, _BUCKET + "_f")


def overlapping_pairs(intervals: DataFrame, group: Sequence[str], ident: str, start: str, end: str) -> DataFrame:
    """Pairs (a, b), ``a < b`` by ``ident``, of intervals in one group sharing at least one day.

    Each interval is cut into the months it covers, clipped above at the
    latest interval start of its group (no overlap can begin later), and pairs
    are joined on (group, month). A pair is kept only in the month where its
    overlap starts, so it is emitted once, and only intervals alive in the
    same month ever meet.
    """
    base = intervals.filter(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
    latest_start = base.groupBy(*group).agg(F.max(start).alias("__last_start"))
    base = base.join(latest_start, list(group))
    stop = F.least(F.col(end), F.col("__last_start"))
    cut = base.withColumn(_BUCKET, F.explode(F.sequence(_month_index(F.col(start)), _month_index(stop))))
    a = cut.select(*group, F.col(ident).alias("id_a"), F.col(start).alias("start_a"), F.col(end).alias("end_a"),
                   _BUCKET)
    b = cut.select(*[F.col(g).alias(f"__b_{g}") for g in group], F.col(ident).alias("id_b"),
                   F.col(start).alias("start_b"), F.col(end).alias("end_b"), F.col(_BUCKET).alias("__b_month"))
    cond = (F.col(_BUCKET) == F.col("__b_month")) & (F.col("id_a") < F.col("id_b"))
    for g in group:
        cond = cond & (F.col(g) == F.col(f"__b_{g}"))
    pairs = a.join(b, cond)
    o_start = F.greatest("start_a", "start_b")
    o_end = F.least("end_a", "end_b")
    pairs = pairs.filter((o_start <= o_end) & (_month_index(o_start) == F.col(_BUCKET)))
    return pairs.select(*group, "id_a", "id_b", "start_a", "end_a", "start_b", "end_b",
                        o_start.alias("overlap_start"), o_end.alias("overlap_end"))
