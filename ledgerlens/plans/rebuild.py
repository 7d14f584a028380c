"""Write-once model build: raw layer, staging, calendar and facts in dependency order.

Every step stores one table (with its quarantine) under a target folder and
is skipped when that table is already complete there, so a rerun after a
stop resumes from the first unfinished step and never rewrites a finished
one. Each step reads its inputs from the stored tables of earlier steps,
which also cuts the lineage between steps.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import detail, model, staging
from ledgerlens.sources.store import TargetExistsError, read_stored, store_table, table_exists
from ledgerlens.sources.tables import RAW_TABLE_NAMES, RawTables

RAW_LOAD_SCHEMA = "table_name string, row_count bigint, status string"
STEP_SCHEMA = "step_name string, step_order int, status string, row_count bigint"

LOG = logging.getLogger(__name__)


class RawLayerExistsError(TargetExistsError):
    """Raised after a raw load that found targets already stored; ``report`` holds the statuses."""

    def __init__(self, report: list[tuple[str, int, str]]):
        super().__init__(", ".join(name for name, _, status in report if status == "exists"))
        self.report = report


def raw_path(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/raw/{name}.parquet"


def raw_layer_load(
    spark: SparkSession, raw: RawTables, target: str, fail_on_existing: bool = True
) -> DataFrame:
    """Store each raw input table once under ``target/raw`` and report what happened.

    A table whose target is already complete is left unchanged and reported
    as ``exists``; the others are written (``written``). With
    ``fail_on_existing`` a load that met existing targets raises
    :class:`RawLayerExistsError` after every table has been handled.
    """
    report = []
    for name in RAW_TABLE_NAMES:
        path = raw_path(target, name)
        if table_exists(spark, path):
            report.append((name, read_stored(spark, path).count(), "exists"))
        else:
            report.append((name, store_table(spark, raw.table(name), path), "written"))
    if fail_on_existing and any(status == "exists" for _, _, status in report):
        raise RawLayerExistsError(report)
    return spark.createDataFrame(report, RAW_LOAD_SCHEMA)


@dataclass
class Step:
    name: str
    path: str
    needs: list[str]
    build: Callable[[], tuple[DataFrame, DataFrame | None]] = field(repr=False)


def rebuild_model(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Run raw load, staging, calendar and fact builds under ``target``; one status row per step.

    Status is ``stored`` (written by this run), ``existing`` (complete
    already, left unchanged), ``failed``, or ``not_run`` (a step it depends
    on failed or did not run). ``row_count`` is the stored table's rows (all
    eight raw tables together for the raw load), NULL when nothing is stored.
    """
    t = target.rstrip("/")
    source = RawTables(spark, source_dir)
    layer = RawTables(spark, f"{t}/raw")

    def stored(name: str) -> DataFrame:
        return read_stored(spark, f"{t}/{name}")

    def checked(result):
        return result.rows, result.quarantine

    steps = [
        Step("stage_bank_monthly", f"{t}/stage_bank_monthly", ["raw_layer_load"],
             lambda: checked(staging.stage_bank_monthly(layer.madis_raw(), layer.bank_register()))),
        Step("stage_bank_quarterly", f"{t}/stage_bank_quarterly", ["raw_layer_load"],
             lambda: checked(staging.stage_bank_quarterly(layer.adi_quarterly_raw(), layer.bank_register()))),
        Step("stage_rates_monthly", f"{t}/stage_rates_monthly", ["raw_layer_load"],
             lambda: checked(staging.stage_rates_monthly(layer.rate_monthly_raw()))),
        Step("stage_cpi_monthly", f"{t}/stage_cpi_monthly", ["raw_layer_load"],
             lambda: checked(staging.stage_cpi_monthly(layer.cpi_monthly_raw()))),
        Step("stage_cpi_quarterly", f"{t}/stage_cpi_quarterly", ["raw_layer_load"],
             lambda: checked(staging.stage_cpi_quarterly(layer.cpi_quarterly_raw()))),
        Step("stage_price_detail", f"{t}/stage_price_detail", ["raw_layer_load"],
             lambda: checked(detail.stage_price_detail(layer.sheet_rows(), layer.series_register()))),
        Step("build_dim_date", f"{t}/dim_date", [], lambda: (model.dim_date(spark), None)),
        Step("build_fact_bank_monthly", f"{t}/fact_bank_monthly", ["stage_bank_monthly"],
             lambda: checked(model.fact_bank_monthly(stored("stage_bank_monthly")))),
        Step("build_fact_bank_quarterly", f"{t}/fact_bank_quarterly", ["stage_bank_quarterly"],
             lambda: checked(model.fact_bank_quarterly(stored("stage_bank_quarterly")))),
        Step("build_fact_macro_monthly", f"{t}/fact_macro_monthly",
             ["build_fact_bank_monthly", "stage_rates_monthly", "stage_cpi_monthly"],
             lambda: checked(model.fact_macro_monthly(
                 stored("fact_bank_monthly"), stored("stage_rates_monthly"), stored("stage_cpi_monthly")))),
        Step("build_fact_macro_quarterly", f"{t}/fact_macro_quarterly",
             ["build_fact_bank_quarterly", "stage_rates_monthly", "stage_cpi_quarterly"],
             lambda: checked(model.fact_macro_quarterly(
                 stored("fact_bank_quarterly"), stored("stage_rates_monthly"), stored("stage_cpi_quarterly")))),
    ]

    results: list[tuple[str, int, str, int | None]] = []
    done: set[str] = set()

    # Step 1: the raw layer, table by table.
    try:
        existed = all(table_exists(spark, raw_path(t, n)) for n in RAW_TABLE_NAMES)
        report = raw_layer_load(spark, source, t, fail_on_existing=False).collect()
        results.append(("raw_layer_load", 1, "existing" if existed else "stored", sum(r.row_count for r in report)))
        done.add("raw_layer_load")
    except Exception:
        LOG.exception("raw_layer_load failed")
        results.append(("raw_layer_load", 1, "failed", None))

    for order, step in enumerate(steps, start=2):
        if any(n not in done for n in step.needs):
            results.append((step.name, order, "not_run", None))
            continue
        if table_exists(spark, step.path):
            results.append((step.name, order, "existing", read_stored(spark, step.path).count()))
            done.add(step.name)
            continue
        try:
            rows, quarantine = step.build()
            results.append((step.name, order, "stored", store_table(spark, rows, step.path, quarantine)))
            done.add(step.name)
        except Exception:
            LOG.exception("%s failed", step.name)
            results.append((step.name, order, "failed", None))
    return spark.createDataFrame(results, STEP_SCHEMA)
