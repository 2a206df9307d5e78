"""Loads as they run: each job's passed and error rows written to its tables in that job's modes.

A load fails before it writes anything if its staging table is empty (where the job
requires rows). Tables keep their versions (see ``sources.versions``), so a load that
stops half way leaves the table it was writing as it was, and can simply run again.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hortiflow.operators.quality import require_non_empty
from hortiflow.plans import cost, harvest
from hortiflow.plans.common import DEFAULT_LOAD_TIME
from hortiflow.sources.versions import VersionedTable


@dataclass(frozen=True)
class LoadModes:
    """How a load writes: ``passed`` and ``error`` are one of 'truncate' (keep the table's columns
    and types), 'overwrite', 'append', 'merge' on ``merge_keys``, 'skip_empty_truncate' or
    'skip_empty_overwrite' (an empty result leaves the table untouched), or None for no table.
    ``require`` names the staging table that must have rows. ``by_month`` marks loads of the harvest
    table, which all writers keep in one folder per month."""

    passed: str | None
    error: str | None
    require: str | None = None
    merge_keys: tuple[str, ...] = ()
    merge_update: tuple[str, ...] | None = None
    error_layout: str = "plain"
    by_month: bool = False


HARVEST_UPDATE = ("bruto_kg", "harvest_variant_name", "loading_datetime")

MODES = {
    "variety_master_load": LoadModes("truncate", "append", "veg_master"),
    "sku_master_load": LoadModes("truncate", "append", "sku_master"),
    "greenhouse_master_load": LoadModes("overwrite", "append"),
    "batch_master_load": LoadModes("overwrite", "overwrite"),
    "material_master_load": LoadModes("truncate", "append", "material_master"),
    "unit_master_load": LoadModes("skip_empty_truncate", "append", "unit_master"),
    "yield_curve_load": LoadModes("truncate", None),
    "crew_history_load": LoadModes("truncate", "append", "crew_history"),
    "status_load": LoadModes("overwrite", "append", "gh_status"),
    "farmer_group_load": LoadModes("append", "overwrite"),
    "harvest_daily_upsert": LoadModes("merge", "append", "daily_inbound", harvest.TOTAL_KEYS,
                                      HARVEST_UPDATE, "harvest", True),
    "harvest_backfill_drop_all": LoadModes("append", "append", by_month=True),
    "harvest_backfill_keep_first": LoadModes("append", "append", by_month=True),
    "harvest_rebuild": LoadModes("overwrite", "append", None, (), None, "harvest", True),
    # A day's total of one batch may be credited to several variants.
    "harvest_attributed": LoadModes("merge", "append", None, (*harvest.TOTAL_KEYS, "harvest_variant_name"),
                                    ("bruto_kg", "loading_datetime"), "harvest", True),
    "harvest_attributed_append": LoadModes("append", "append", by_month=True),
    "inbound_surrogate_check": LoadModes("overwrite", "append"),
    "packing_house_load": LoadModes("skip_empty_overwrite", "overwrite"),
    "cost_usage_merge": LoadModes("merge", "append", None, ("usage_id",), None),
}


@dataclass
class Published:
    """What a load found, row by row, and the tables it wrote (``error`` is None for a load without one)."""

    flagged: DataFrame
    passed: VersionedTable
    error: VersionedTable | None


def _write(table: VersionedTable, rows: DataFrame, mode: str, modes: LoadModes, load_time: _dt.datetime) -> None:
    if mode.startswith("skip_empty_"):
        if rows.isEmpty():
            return
        mode = mode.removeprefix("skip_empty_")
    if mode == "append":
        table.append(rows, written=load_time)
    elif mode in ("overwrite", "truncate"):
        table.replace(rows, keep_schema=mode == "truncate", written=load_time)
    elif mode == "merge":
        table.merge(rows, modes.merge_keys, modes.merge_update, written=load_time)
    else:
        raise ValueError(f"unknown load mode {mode!r}")


def publish(spark: SparkSession, name: str, flagged: DataFrame, passed_path: str, error_path: str | None = None,
            load_time: _dt.datetime = DEFAULT_LOAD_TIME, staging: DataFrame | None = None) -> Published:
    """Write a load's rows to its tables in its modes.

    ``flagged`` are the rows with their ``outcome``. ``staging`` is the table they come from; without it, ``flagged``
    itself must not be empty where the load requires rows.
    """
    modes = MODES[name]
    if modes.require:
        require_non_empty(flagged if staging is None else staging, modes.require)
    # One materialised copy feeds both writes and the caller, so the plan runs once.
    flagged = flagged.checkpoint(eager=True)
    has_outcome = "outcome" in flagged.columns
    passed = flagged.where("outcome = 'passed'").drop("outcome") if has_outcome else flagged
    if name == "cost_usage_merge":
        passed = cost.usage_rows(flagged)
    elif modes.error_layout == "harvest":
        passed = harvest.passed_rows(flagged) if name != "harvest_attributed" else passed.drop("error_reason")
    published = Published(flagged, VersionedTable(spark, passed_path, "month" if modes.by_month else None), None)
    _write(published.passed, passed, modes.passed, modes, load_time)
    if modes.error and error_path is not None and has_outcome:
        errors = flagged.where("outcome = 'error'")
        errors = harvest.error_table_rows(errors, load_time) if modes.error_layout == "harvest" else errors.drop("outcome")
        published.error = VersionedTable(spark, error_path)
        _write(published.error, errors, modes.error, modes, load_time)
    return published
