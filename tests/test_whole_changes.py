"""Tests that changes appear atomic to readers that query the warehouse through views."""

from __future__ import annotations

import shutil
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby

import pytest
from pyspark.errors import AnalysisException

from meterhouse.models import catalog
from meterhouse.plans.load import load, reload
from meterhouse.privacy.erasure import erase
from meterhouse.storage import FileSystem
from meterhouse.warehouse import LEDGER, RAW, Warehouse
from meterhouse.warehouse.folders import TableFolder
from meterhouse.warehouse.names import CatalogViews
from tests.days import (
    JAN1,
    JAN2,
    JAN3,
    JAN4,
    line,
    create_raw_df,
    requests,
    row,
    read_stored_values,
)

# Each state is (user IDs in the raw table, ledger row counts keyed by day of month).
LOADED = ([1, 2, 3, 4], {1: 2, 2: 1, 3: 1})
RELOADED = ([4, 11, 14, 14], {1: 1, 2: 0, 3: 1, 4: 2})
WITHOUT_USER_1 = ([2, 3, 4], {1: 1, 2: 1, 3: 1})


@pytest.fixture
def loaded(warehouse, folder, source) -> Warehouse:
    for day, user_ids in {JAN1: (1, 2), JAN2: (3,), JAN3: (4,)}.items():
        folder.write(day, [line(day, user_id=user_id) for user_id in user_ids])
    load(warehouse, source, JAN1, JAN3)
    return warehouse


def read_visible_state(
    reader_session, prefix: str = ""
) -> tuple[list[int], dict[int, int]]:
    rows = reader_session.sql(
        f"SELECT NULL, user_id FROM {prefix}int_billing_enriched UNION ALL"
        f" SELECT day(partition_date), row_count FROM {prefix}processed_partitions"
    ).collect()
    return sorted(value for day, value in rows if not day), {
        day: value for day, value in rows if day
    }


@contextmanager
def watched(monkeypatch, look: Callable[[], object]) -> Iterator[list]:
    """Record the states visible to a reader by calling `look` after each publish step.

    Steps run sequentially, so each snapshot matches what a crash at that point would leave.
    """
    states, original_publish = [], Warehouse._publish

    def run_sequentially(_, func, items) -> list:
        return [func(item) for item in items]

    def wrap_with_snapshot(step):
        def wrapper(*args, **kwargs):
            step(*args, **kwargs)
            states.append(look())

        return wrapper

    def publish_with_snapshots(*args):
        with monkeypatch.context() as patch:
            for module in ("store", "folders", "names"):
                patch.setattr(
                    f"meterhouse.warehouse.{module}.in_parallel", run_sequentially
                )
            steps = {
                CatalogViews: ["define"],
                FileSystem: ["rename", "remove"],
                TableFolder: ["empty"],
            }
            for cls, method_names in steps.items():
                for name in method_names:
                    patch.setattr(cls, name, wrap_with_snapshot(getattr(cls, name)))
            original_publish(*args)

    with monkeypatch.context() as publish_patch:
        publish_patch.setattr(Warehouse, "_publish", publish_with_snapshots)
        yield states
    states[:] = [state for state, _ in groupby(states)]


def stop(*_):
    raise KeyboardInterrupt


def run_interrupted_erasure(
    warehouse: Warehouse,
    monkeypatch,
    method_name: str = "take_files",
    inject_failure=stop,
) -> None:
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TableFolder, method_name, inject_failure)
        erase(warehouse, requests(warehouse.spark, 1))


def test_reload_updates_raw_table_and_ledger_atomically(
    spark, loaded, folder, source, monkeypatch
):
    catalog.register_catalog_views(loaded, "billing")
    reader_session = spark.newSession()
    folder.write(JAN1, [line(JAN1, user_id=11)])
    folder.write(JAN2, [])
    folder.write(JAN4, [line(JAN4, user_id=14)] * 2)
    with watched(
        monkeypatch, lambda: read_visible_state(reader_session, "billing.")
    ) as states:
        reload(loaded, source, [JAN1, JAN2, JAN4])
    assert states == [LOADED, RELOADED]


def test_views_stay_consistent_during_erasure_recovery(spark, loaded, monkeypatch):
    reader_session = spark.newSession()
    catalog.create_temp_views(Warehouse(reader_session, loaded.root))
    run_interrupted_erasure(loaded, monkeypatch)
    assert read_visible_state(reader_session) == WITHOUT_USER_1

    with watched(monkeypatch, lambda: read_visible_state(reader_session)) as states:
        erase(Warehouse(spark, loaded.root), requests(spark, 1))
    assert states == [WITHOUT_USER_1]
    assert (
        loaded.leftovers() == [] and len(read_stored_values(loaded, "timestamp")) == 3
    )


def test_views_resolve_when_overwrite_has_deleted_table_directory(
    spark, loaded, monkeypatch
):
    original_empty = TableFolder.empty

    def interrupt_ledger_overwrite(table: TableFolder, dates) -> None:
        if table.path.endswith(LEDGER.name):
            shutil.rmtree(table.path)
            stop()
        original_empty(table, dates)

    run_interrupted_erasure(loaded, monkeypatch, "empty", interrupt_ledger_overwrite)
    new_session = spark.newSession()
    catalog.create_temp_views(Warehouse(new_session, loaded.root))
    assert read_visible_state(new_session) == WITHOUT_USER_1


def test_view_outside_writer_catalog_fails_until_publish_completes(
    spark, loaded, monkeypatch
):
    loaded.expose(RAW)
    # Simulate a writer in another application with its own catalog.
    monkeypatch.setattr(CatalogViews, "has", lambda *_: False)
    run_interrupted_erasure(loaded, monkeypatch)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        spark.table(RAW.name).count()
    erase(loaded, requests(spark, 1))
    assert spark.table(RAW.name).count() == 3


def test_database_points_to_last_registered_warehouse(spark, loaded, tmp_path, capsys):
    other_warehouse = Warehouse(spark, str(tmp_path / "other")).restore(
        create_raw_df(spark, [row(JAN1)])
    )
    for warehouse in (loaded, other_warehouse):
        catalog.register_catalog_views(warehouse, "billing")
    erase(loaded, requests(spark, 1))
    assert read_visible_state(spark, "billing.") == ([9], {})

    spark.table("billing.raw_billing").filter(
        "partition_date = DATE'2024-01-01'"
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == 1
        and "PartitionFilters: [isnotnull(partition_date" in plan
    )
