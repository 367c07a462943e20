"""Inactive customers' data leaves every table; sales figures and all other rows stay."""

from __future__ import annotations

from conftest import assert_same_rows, data_dir
from partsflow.plans import retention
from partsflow.sources.exports import read_export


def test_only_expired_data_goes_and_a_second_run_removes_nothing(spark, tmp_path):
    root = str(tmp_path / "kept")
    source = data_dir("odd")
    before = {name: read_export(spark, source, name) for name in retention.TABLES}
    active = {r[0] for r in retention.active_customers(before).collect()}
    report = retention.expire_inactive_customers(spark, source, root)
    assert sum(r["rows_deleted"] for r in report.collect()) > 0
    for name, table in before.items():
        rows = [r.asDict() for r in table.collect()]
        expired = [r["cliente_id"] is not None and r["cliente_id"] not in active for r in rows]
        if name in retention.DELETED_FROM:
            rows = [r for r, gone in zip(rows, expired) if not gone]
        else:
            rows = [{c: None if gone and c in retention.CLEARED[name] else v for c, v in r.items()} for r, gone in zip(rows, expired)]
        after = read_export(spark, f"{root}/current", name)
        assert after.columns == table.columns
        assert_same_rows(after.collect(), [tuple(r.values()) for r in rows])

    again = retention.expire_inactive_customers(spark, f"{root}/current", root).collect()
    assert {(r["rows_deleted"], r["rows_cleared"]) for r in again} == {(0, 0)}
    left = {r["table_name"]: r["customers_left"] for r in report.collect()}
    assert {r["table_name"]: r["customers_left"] for r in again} == left


def test_stopped_run_leaves_the_current_tables(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "kept")
    retention.expire_inactive_customers(spark, data_dir("sf0.001"), root)
    files = read_export(spark, f"{root}/current", "hechos").inputFiles()

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(retention.storage, "switch_folder", stop)
    try:
        retention.expire_inactive_customers(spark, data_dir("sf0.001"), root)
    except KeyboardInterrupt:
        pass
    assert read_export(spark, f"{root}/current", "hechos").inputFiles() == files
