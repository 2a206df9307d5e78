"""Relational building blocks whose null and ordering rules differ from plain Spark defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default ceiling for broadcasting a lookup side. Dimensions of a farm
# (greenhouses, SKUs, batches) stay far below it even on a very large estate.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    ``bound`` may name a cheaper frame whose row count is known to bound
    ``df``'s (the raw lookup table behind a distinct key set): counting it is a
    single scan stage with no shuffle. Beyond the bound the frame is returned
    as is and Spark plans a shuffle join (adaptive execution may still switch
    to broadcast from measured sizes).
    """
    n = (df if bound is None else bound).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def first_value(value: Column | str, order: Sequence[Column | str], descending: bool = False,
                skip_nulls: bool = True) -> Column:
    """Aggregate: ``value`` of the first row in ``order`` (optionally the first non-null one).

    Built as ``min``/``max`` of a struct, so it aggregates partially before the
    shuffle and never depends on physical row order.
    """
    value = F.col(value) if isinstance(value, str) else value
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order_cols)], value.alias("v"))
    if skip_nulls:
        packed = F.when(value.isNotNull(), packed)
    picked = F.max(packed) if descending else F.min(packed)
    return picked.getField("v")


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per key (null keys equal) in the given order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def dedupe_drop_all(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove every row whose key (null keys equal) occurs on more than one row."""
    return with_group_count(df, keys, "__n").filter("__n = 1").drop("__n")


def with_group_count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the number of rows sharing the key (null keys equal), on every row.

    Unlike a window count, the counts are aggregated before the shuffle (a huge
    group of identical copies collapses to one row per task), and the join back
    is an equi-join whose skewed partitions adaptive execution can split.
    """
    aliases = [f"__g{i}" for i in range(len(keys))]
    counts = df.groupBy(*[F.col(k).alias(a) for k, a in zip(keys, aliases)]).agg(F.count(F.lit(1)).alias(name))
    cond = None
    for k, a in zip(keys, aliases):
        part = F.col(k).eqNullSafe(F.col(a))
        cond = part if cond is None else cond & part
    return df.join(counts, cond, "left").drop(*aliases)


def count_over(keys: Sequence[str]) -> Column:
    """Rows sharing the key, on every row (null keys equal)."""
    return F.count(F.lit(1)).over(Window.partitionBy(*keys))


def key_set(lookup: DataFrame, right_key: str, flag: str, null_matches: bool = False,
            max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Distinct values of ``lookup[right_key]`` with a ``flag`` column set to true, size-checked for broadcast.

    Build it once and pass it to :func:`with_key_presence` when the same lookup
    serves many joins (a stream's micro-batches, several checks of one table).
    """
    key_col = f"__{flag}_key"
    keys = lookup.select(F.col(right_key).alias(key_col))
    if not null_matches:
        keys = keys.filter(F.col(key_col).isNotNull())
    return bounded_broadcast(keys.distinct().withColumn(flag, F.lit(True)), max_broadcast_rows, bound=lookup)


def with_key_presence(df: DataFrame, lookup: DataFrame | None, left_key: str, right_key: str,
                      flag: str, null_matches: bool = False,
                      max_broadcast_rows: int = BROADCAST_MAX_ROWS, keys: DataFrame | None = None) -> DataFrame:
    """Add boolean ``flag``: whether ``df[left_key]`` occurs in ``lookup[right_key]``.

    Joins to the distinct lookup keys (or a prepared :func:`key_set`), so a
    repeated lookup key never multiplies rows. With ``null_matches`` a null key
    matches a null lookup value.
    """
    key_col = f"__{flag}_key"
    if keys is None and lookup is not None and {key_col, flag} <= set(lookup.columns):
        keys = lookup  # already a prepared key set
    if keys is None:
        keys = key_set(lookup, right_key, flag, null_matches, max_broadcast_rows)
    left = F.col(left_key)
    cond = left.eqNullSafe(F.col(key_col)) if null_matches else left == F.col(key_col)
    return (df.join(keys, cond, "left")
              .drop(key_col)
              .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def union_all_by_name(*dfs: DataFrame) -> DataFrame:
    """Stack frames with possibly different columns, keeping repeats."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per group by ``order``, numbered 1..n in ``rank_col``.

    Spark plans this as a window group limit, so each task keeps only ``n`` rows
    per group before the final sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def drop_columns(df: DataFrame, names: Sequence[str] = (), containing: str | None = None) -> DataFrame:
    """Drop the named columns that exist, and every column whose name contains ``containing``."""
    doomed = [c for c in df.columns if c in set(names) or (containing is not None and containing in c)]
    return df.drop(*doomed)


def add_missing_columns(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add each column of ``defaults`` that ``df`` lacks; existing columns are kept as they are."""
    return df.withColumns({name: value for name, value in defaults.items() if name not in df.columns})


def preview(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in an explicit order (a top-n, planned as a per-task limit and merge)."""
    return df.orderBy(*order).limit(n)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Stack frames by column name and remove identical rows."""
    return union_all_by_name(*dfs).distinct()


def except_rows(df: DataFrame, rejected: DataFrame, row_id: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose identity (``row_id`` columns, nulls equal) is not among ``rejected``."""
    ids = rejected.select(*[F.col(c).alias(f"__x_{c}") for c in row_id]).distinct()
    cond = None
    for c in row_id:
        part = F.col(c).eqNullSafe(F.col(f"__x_{c}"))
        cond = part if cond is None else cond & part
    return df.join(ids, cond, "left_anti")
