"""Upserts expressed as joins, for tables stored as plain Parquet.

Each merge is a pure function from (target, source) to the merged rows; the
caller writes the result to a new location (or replaces only touched
partitions), never over a path the plan is still reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



class AmbiguousMergeError(ValueError):
    """Several source rows match one target row."""


def _match(t_keys: Sequence[Column], s_keys: Sequence[Column], null_safe: bool) -> Column:
    cond = None
    for tk, sk in zip(t_keys, s_keys):
        c = tk.eqNullSafe(sk) if null_safe else tk == sk
        cond = c if cond is None else cond & c
    return cond


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}") for c in df.columns])


def assert_unambiguous(target: DataFrame, source: DataFrame, keys: Sequence[str],
                       null_safe: bool = False) -> None:
    """Raise when a target row would be matched by several source rows."""
    s = source.select(*keys)
    if not null_safe:
        s = s.dropna(subset=list(keys))
    repeated = (s.groupBy(*keys).count().filter("count > 1")
                 .select(*[F.col(k).alias(f"__s_{k}") for k in keys]))
    if repeated.isEmpty():  # the usual case, which spares a pass over the target
        return
    t = target.select(*[F.col(k).alias(f"__t_{k}") for k in keys])
    clash = t.join(repeated, _match([F.col(f"__t_{k}") for k in keys], [F.col(f"__s_{k}") for k in keys],
                                    null_safe), "left_semi")
    if not clash.isEmpty():
        raise AmbiguousMergeError(f"several source rows match one target row on {list(keys)}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 update_cols: Sequence[str] | None = None, null_safe: bool = False,
                 check: bool = True, update_condition: Column | None = None,
                 action_col: str | None = None) -> DataFrame:
    """SQL ``MERGE``: update matched target rows, insert unmatched source rows, keep the rest.

    ``update_cols`` defaults to every non-key column. Keys compare by SQL
    equality (a null part never matches) unless ``null_safe``. With
    ``update_condition`` (written over ``t_<col>`` / ``s_<col>`` columns) a
    matched row is updated only where it holds. ``action_col`` names an output
    column with ``'updated'``, ``'unchanged'`` or ``'inserted'``.
    """
    cols = target.columns
    update_cols = [c for c in cols if c not in keys] if update_cols is None else list(update_cols)
    if check:
        assert_unambiguous(target, source, keys, null_safe)
    t = _prefixed(target, "t_").withColumn("__in_t", F.lit(True))
    s = _prefixed(source.select(*cols), "s_").withColumn("__in_s", F.lit(True))
    cond = _match([F.col(f"t_{k}") for k in keys], [F.col(f"s_{k}") for k in keys], null_safe)
    joined = t.join(s, cond, "full_outer")
    in_t = F.coalesce(F.col("__in_t"), F.lit(False))
    in_s = F.coalesce(F.col("__in_s"), F.lit(False))
    matched = in_t & in_s
    apply = matched if update_condition is None else matched & F.coalesce(update_condition, F.lit(False))
    out = []
    for c in cols:
        tc, sc = F.col(f"t_{c}"), F.col(f"s_{c}")
        if c in update_cols:
            expr = F.when(apply, sc).when(in_t, tc).otherwise(sc)
        else:
            expr = F.when(in_t, tc).otherwise(sc)
        out.append(expr.alias(c))
    if action_col:
        out.append(F.when(apply, F.lit("updated")).when(in_t, F.lit("unchanged"))
                   .otherwise(F.lit("inserted")).alias(action_col))
    # The full outer join yields each target row once (matched or not) and each
    # unmatched source row once, which is exactly the merged table.
    return joined.select(*out)


def changed_condition(compare_cols: Sequence[str]) -> Column:
    """Some compared column differs under SQL ``!=``; a change to or from null does not count."""
    cond = F.lit(False)
    for c in compare_cols:
        cond = cond | F.coalesce(F.col(f"t_{c}") != F.col(f"s_{c}"), F.lit(False))
    return cond


def merge_update_insert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                        update_cols: Sequence[str]) -> DataFrame:
    """Bulk update-then-insert: matched target rows take ``update_cols`` from one matching
    source row; unmatched source rows are appended, repeats included.

    Matching is decided against the target as it was before the load, by SQL
    equality on ``keys``.
    """
    cols = target.columns
    # One whole source row per key (the least by value), so columns never mix across rows.
    picked = (source.dropna(subset=list(keys))
                    .groupBy(*keys)
                    .agg(F.min(F.struct(*update_cols)).alias("__pick")))
    picked = picked.select(*[F.col(k).alias(f"s_{k}") for k in keys],
                           *[F.col("__pick").getField(c).alias(f"s_{c}") for c in update_cols],
                           F.lit(True).alias("__in_s"))
    t = _prefixed(target, "t_")
    cond = _match([F.col(f"t_{k}") for k in keys], [F.col(f"s_{k}") for k in keys], False)
    joined = t.join(picked, cond, "left")
    hit = F.coalesce(F.col("__in_s"), F.lit(False))
    updated = joined.select(*[
        (F.when(hit, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")) if c in update_cols else F.col(f"t_{c}")).alias(c)
        for c in cols
    ])
    t_keys = target.select(*[F.col(k).alias(f"__t_{k}") for k in keys]).dropna().distinct()
    inserts = source.select(*cols).join(
        t_keys, _match([F.col(k) for k in keys], [F.col(f"__t_{k}") for k in keys], False), "left_anti")
    return updated.unionByName(inserts)
