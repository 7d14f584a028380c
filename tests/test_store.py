"""Write-once storage, the raw layer and the resumable model build."""

import os

import pytest

from ledgerlens.plans import rebuild
from ledgerlens.sources.store import TargetExistsError, quarantine_path, store_table, table_exists
from ledgerlens.sources.tables import RAW_TABLE_NAMES, RawTables


def test_store_refuses_an_existing_target(spark, scratch):
    path = os.path.join(scratch, "t")
    df = spark.range(5)
    assert store_table(spark, df, path, quarantine=spark.range(2)) == 5
    assert spark.read.parquet(quarantine_path(path)).count() == 2
    assert spark.read.parquet(path).count() == 5
    with pytest.raises(TargetExistsError):
        store_table(spark, spark.range(9), path)
    assert spark.read.parquet(path).count() == 5


def test_raw_layer_rerun_writes_only_missing_tables(spark, scratch, small_dir):
    raw = RawTables(spark, small_dir)
    store_table(spark, raw.table("bank_register"), rebuild.raw_path(scratch, "bank_register"))
    with pytest.raises(rebuild.RawLayerExistsError) as err:
        rebuild.raw_layer_load(spark, raw, scratch)
    statuses = {name: status for name, _, status in err.value.report}
    assert statuses["bank_register"] == "exists"
    assert sum(1 for s in statuses.values() if s == "written") == len(RAW_TABLE_NAMES) - 1
    again = rebuild.raw_layer_load(spark, raw, scratch, fail_on_existing=False).collect()
    assert {r.status for r in again} == {"exists"}
    for r in again:
        src = raw.table(r.table_name)
        stored = spark.read.parquet(rebuild.raw_path(scratch, r.table_name))
        assert r.row_count == src.count()
        assert stored.schema == src.schema
        assert stored.exceptAll(src).count() == 0 and src.exceptAll(stored).count() == 0


def test_rebuild_resumes_without_rewriting(spark, scratch, small_dir):
    first = {r.step_name: r for r in rebuild.rebuild_model(spark, small_dir, scratch).collect()}
    assert len(first) == 12 and {r.status for r in first.values()} == {"stored"}
    assert [r.step_order for r in sorted(first.values(), key=lambda r: r.step_order)] == list(range(1, 13))
    assert table_exists(spark, quarantine_path(os.path.join(scratch, "stage_bank_monthly")))
    second = {r.step_name: r for r in rebuild.rebuild_model(spark, small_dir, scratch).collect()}
    assert {r.status for r in second.values()} == {"existing"}
    assert {k: v.row_count for k, v in second.items()} == {k: v.row_count for k, v in first.items()}


def test_rebuild_marks_dependents_not_run(spark, scratch):
    missing = os.path.join(scratch, "no-tables-here")
    got = {r.step_name: r.status for r in rebuild.rebuild_model(spark, missing, os.path.join(scratch, "m")).collect()}
    assert got["raw_layer_load"] == "failed"
    assert got["build_dim_date"] == "stored"
    assert got["stage_bank_monthly"] == "not_run" and got["build_fact_macro_monthly"] == "not_run"
