"""The master refresh: every checked load in dependency order, each written before the next reads it.

Later key checks look up keys in the passed rows of earlier loads, read back from their
stored tables, so a refresh sees one consistent set of masters. Each load writes its tables
in the same modes as when it runs alone. A load that fails (an empty staging table, a failed
write) raises and stops the loads after it; running the refresh again is safe.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflow.plans import harvest, masters, status
from hortiflow.plans.common import DEFAULT_LOAD_TIME
from hortiflow.plans.loads import Published, publish
from hortiflow.sources.tables import Staging

# Evenings whose runs a catch-up repeats when a caller names none.
MISSED_RUNS = tuple(_dt.datetime(2025, 12, day, 18) for day in (29, 30, 31))


def run_loads(st: Staging, out: str, load_time: _dt.datetime, inbound: DataFrame) -> Iterator[tuple[str, Published]]:
    """Run the seven loads into the warehouse folder ``out``, one at each step of the iteration."""
    passed: dict[str, DataFrame] = {}

    def load(name: str, flagged: DataFrame, staging: DataFrame) -> tuple[str, Published]:
        done = publish(st.spark, name, flagged, f"{out}/{name}/passed", f"{out}/{name}/error", load_time, staging)
        passed[name] = done.passed.read()
        return name, done

    yield load("variety_master_load", masters.variety_master(st.veg_master, load_time), st.veg_master)
    yield load("sku_master_load", masters.sku_master(st.sku_master, load_time), st.sku_master)
    yield load("greenhouse_master_load", masters.greenhouse_master(st.gh_construction, load_time), st.gh_construction)
    greenhouses, varieties = passed["greenhouse_master_load"], passed["variety_master_load"]
    yield load("batch_master_load", masters.batch_master(st.batch_stage, greenhouses, varieties, load_time),
               st.batch_stage)
    yield load("crew_history_load", masters.crew_history(st.crew_history, load_time), st.crew_history)
    batches = passed["batch_master_load"]
    yield load("status_load", status.status_load(st.gh_status, batches, load_time), st.gh_status)
    totals = harvest.harvest_daily(inbound, greenhouses, passed["sku_master_load"], batches, load_time,
                                   sku_key="harvest_variant_name")
    yield load("harvest_daily_upsert", totals, inbound)


def _counts(tables: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Rows per (load, outcome), 0 where there are none."""
    parts = [rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("load"),
                                                              F.lit(outcome).alias("outcome"), "rows")
             for name, outcome, rows in tables]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def refresh_warehouse(st: Staging, out: str, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Run the seven loads in order into ``out``; return the rows of each load per outcome."""
    done = list(run_loads(st, out, load_time, st.daily_inbound))
    return _counts([(name, outcome, found.flagged.where(F.col("outcome") == outcome))
                    for name, found in done for outcome in ("passed", "error")])


def catch_up(st: Staging, out: str, run_times: Sequence[_dt.datetime] = MISSED_RUNS) -> DataFrame:
    """Run the refresh once for each missed evening, with the weighings entered before it; return what each
    stored table then holds."""
    done: list[tuple[str, Published]] = []
    for run_time in sorted(run_times):
        known = st.daily_inbound.where(F.col("input_time") < F.lit(run_time).cast("timestamp_ntz"))
        done = list(run_loads(st, out, run_time, known))
    return _counts([(name, outcome, table.read()) for name, found in done
                    for outcome, table in (("passed", found.passed), ("error", found.error))])
