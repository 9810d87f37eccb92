"""Tests for retention, erasure, pseudonymization and the user index."""

from __future__ import annotations

import hashlib
import hmac
import shutil
from datetime import datetime

import pytest

from meterhouse.models.marts import MART_TABLES, REGION_MART, TIER_MART
from meterhouse.plans import load as loading
from meterhouse.plans.build import build, recompute_erased_dates, update_marts
from meterhouse.plans.load import load, reload
from meterhouse.plans.raw import CopiesRemain
from meterhouse.plans.refresh import refresh
from meterhouse.privacy import erasure, exposure, queries, retention, schedule, sharing
from meterhouse.privacy.classes import PrivacyClass
from meterhouse.quality.audits import audit_loads
from meterhouse.quality.quarantine import publish_with_quarantine
from meterhouse.warehouse import LEDGER, RAW, Warehouse
from meterhouse.warehouse.tables import QUARANTINE
from tests.compare import assert_rows, rows_of, run_sql
from tests.days import (
    JAN1,
    JAN2,
    JAN3,
    JAN4,
    REGION_ROWS,
    list_data_files,
    read_ledger_counts,
    line,
    create_raw_df,
    requests,
    row,
    read_stored_values,
)

# Dummy secret for these tests only.
SECRET = "not a real secret"


@pytest.fixture
def built(warehouse, folder, source) -> Warehouse:
    folder.write_two_days()
    refresh(warehouse.create(MART_TABLES), source, JAN1, JAN2)
    return warehouse


def test_erasure_rewrites_only_affected_partitions_and_is_idempotent(spark, built):
    unaffected_files = list_data_files(built, RAW, JAN1)
    result = erasure.erase(built, requests(spark, 4, 4, None, 77))

    assert (result.rows, result.operation_dates) == ({JAN2: 3}, {JAN2})
    assert list_data_files(built, RAW, JAN1) == unaffected_files
    assert "res-4" not in read_stored_values(built, "resource_id")
    assert_rows(
        audit_loads(built.read(RAW), built.read(LEDGER)).select("status"), [("ok",)] * 2
    )

    raw_files = list_data_files(built, RAW)
    assert erasure.erase(built, requests(spark, 4)).rows == {}
    assert list_data_files(built, RAW) == raw_files
    assert_rows(erasure.erasure_summary(built), [(JAN1, 0, 0, 4), (JAN2, 3, 1, 2)])


def test_fully_erased_date_is_removed_from_both_marts(spark, built):
    unaffected_files = list_data_files(built, REGION_MART.table, JAN2)
    erasure.erase(built, requests(spark, 1, 2, 3))

    assert update_marts(built) == {JAN1}
    assert (
        built.read(RAW, [JAN1]).isEmpty()
        and built.read(TIER_MART.table, [JAN1]).isEmpty()
    )
    assert_rows(built.read(REGION_MART.table), REGION_ROWS[2:])
    assert list_data_files(built, REGION_MART.table, JAN2) == unaffected_files


def test_erasure_and_anonymization_apply_to_quarantine(spark, built, folder, source):
    folder.write(JAN3, [line(JAN3, user_id=user_id, region=None) for user_id in (8, 9)])
    load(built, source, JAN1, JAN3)
    publish_with_quarantine(built)

    erasure.erase(built, requests(spark, 8))
    assert_rows(built.read(QUARANTINE).select("user_id"), [(9,)])
    retention.anonymize_before(built, JAN4)
    assert read_stored_values(built, "invoice_id") == {None}


def stop(*_):
    raise KeyboardInterrupt


def test_jobs_leave_no_residual_copies_when_erasure_is_interrupted_after_commit(
    spark, built, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "publish_table", stop)
        erasure.erase(built, requests(spark, 3))
    erasure.erase(built, requests(spark, 3))
    assert built.read(RAW).count() == 7

    erasure.erase(built, requests(spark, 2))
    assert read_stored_values(built, "resource_id") == {"res-1", "res-4", None}
    retention.delete_before(built, JAN2)
    assert read_stored_values(built, "resource_id") == {"res-4", None}
    retention.anonymize_before(built, JAN3)
    assert (
        read_stored_values(built, "resource_id") == {None} and built.leftovers() == []
    )


@pytest.mark.parametrize("step", ["erasure", "marts", "anonymization"])
def test_privacy_job_recovers_after_interruption(
    spark, built, folder, source, monkeypatch, step
):
    folder.write(JAN3, [line(JAN3, user_id=user_id, region=None) for user_id in (3, 9)])
    load(built, source, JAN1, JAN3)
    publish_with_quarantine(built)
    original_publish = Warehouse._publish
    steps = iter(["erasure", "marts", "anonymization"])

    def publish_or_interrupt(*args):
        (stop if next(steps) == step else original_publish)(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "_publish", publish_or_interrupt)
        schedule.run_privacy_job(built, requests(spark, 3, -1, None), JAN4)
    schedule.run_privacy_job(
        Warehouse(spark, built.root), requests(spark, 3, -1, None), JAN4
    )

    assert_rows(built.read(REGION_MART.table), [REGION_ROWS[0], *REGION_ROWS[2:]])
    assert_rows(built.read(QUARANTINE).select("user_id"), [(-1,)])
    assert built.read(RAW).count() == 8 and read_stored_values(
        built, "resource_id"
    ) == {None}


def test_privacy_jobs_fail_on_residual_copies_from_interrupted_run(
    spark, built, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "_commit", stop)
        erasure.erase(built, requests(spark, 3))
    (folder,) = built.leftovers()
    jobs = (
        lambda: erasure.erase(built, requests(spark, 2, 3)),
        lambda: retention.delete_before(built, JAN2),
        lambda: retention.anonymize_before(built, JAN3),
        lambda: schedule.run_privacy_job(built, requests(spark, 1), JAN3),
    )
    for job in jobs:
        with pytest.raises(CopiesRemain, match=folder):
            job()

    shutil.rmtree(folder)
    assert read_stored_values(built, "resource_id") == {None}
    jobs[0]()


def test_recompute_updates_erased_dates_and_skips_dates_that_failed_validation(
    spark, built, folder, source
):
    folder.write(JAN3, [line(JAN3, region=None)])
    assert not refresh(built, source, JAN1, JAN3).build.passed
    erasure.erase(built, requests(spark, 3))

    assert recompute_erased_dates(built) == {JAN1}
    assert_rows(built.read(REGION_MART.table), [REGION_ROWS[0], *REGION_ROWS[2:]])
    assert recompute_erased_dates(built) == set()


def test_user_usage_permissions_are_restricted_before_write(
    spark, tmp_path, monkeypatch
):
    raw_df = create_raw_df(spark, [row(JAN1)])
    output_path = tmp_path / "usage"
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(sharing, "write_table", stop)
        sharing.publish_user_usage(raw_df, str(output_path))
    assert output_path.stat().st_mode & 0o777 == 0o750

    assert_rows(
        sharing.publish_user_usage(raw_df, str(output_path)),
        [(9, JAN1, "EUR", 1.0, 1, 0, 1, 1)],
    )
    assert output_path.stat().st_mode & 0o777 == 0o750


def test_erased_users_are_excluded_from_loads_and_reloads(spark, built, folder, source):
    erasure.erase(built, requests(spark, 3, 4))
    folder.write(JAN3, [line(JAN3, user_id=3), line(JAN3, user_id=None)])
    report = load(built, source, JAN1, JAN3, force=[JAN1, JAN2])

    assert report.withheld == {JAN1: (1, 1), JAN2: (4, 2), JAN3: (1, 1)}
    assert {record.user_id for record in built.read(RAW).collect()} == {1, 2, 5, None}
    assert read_ledger_counts(built) == {JAN1: 3, JAN2: 1, JAN3: 1}


def test_load_reads_source_file_once_when_filtering_erased_users(
    spark, built, folder, source, monkeypatch
):
    erasure.erase(built, requests(spark, 3))
    # The header is itself a valid row and also appears twice in the file as data.
    path = folder.write(
        JAN3, [line(JAN3), line(JAN3, user_id=3), line(JAN3)], header=line(JAN3)
    )
    original_store = loading._store

    def delete_source_and_store(*args):
        path.unlink()
        return original_store(*args)

    monkeypatch.setattr(loading, "_store", delete_source_and_store)
    assert load(built, source, JAN1, JAN3).withheld == {JAN3: (1, 1)}
    assert_rows(built.read(RAW, [JAN3]), [row(JAN3)] * 2)


def test_user_index_tracks_changes_and_prunes_partitions(spark, built, folder, source):
    erasure.build_user_index(built)
    folder.write(JAN3, [line(JAN3, user_id=1)])
    load(built, source, JAN1, JAN3)
    assert_rows(
        erasure.candidate_partitions(built, requests(spark, 1)), [(1, JAN1), (1, JAN3)]
    )

    # Corrupt this partition so the erasure fails if it reads it.
    for path in list_data_files(built, RAW, JAN2):
        path.write_bytes(b"not Parquet")
    assert erasure.erase(built, requests(spark, 1)).rows == {JAN1: 2, JAN3: 1}
    assert erasure.candidate_partitions(built, requests(spark, 1)).isEmpty()


@pytest.mark.parametrize("tables", ["small_export", "odd_export"])
def test_user_index_has_no_false_negatives_and_few_false_positives(
    spark, request, tables
):
    export = request.getfixturevalue(tables)
    candidate_pairs = rows_of(queries.user_partition_index(spark, export))
    from_clause = "FROM raw_billing SEMI JOIN erasure_requests USING (user_id)"
    expected_pairs = set(
        run_sql(export, f"SELECT user_id, partition_date {from_clause}")
    )
    ((user_count,),) = run_sql(
        export, "SELECT count(DISTINCT user_id) FROM erasure_requests"
    )
    ((day_count,),) = run_sql(
        export, "SELECT count(DISTINCT partition_date) FROM raw_billing"
    )

    assert len(candidate_pairs) == len(set(candidate_pairs)) and expected_pairs <= set(
        candidate_pairs
    )
    assert (
        len(candidate_pairs) - len(expected_pairs)
        <= 0.01 * (user_count * day_count - len(expected_pairs)) + 3
    )


def test_deleted_dates_stay_in_ledger_and_mart_rows_are_frozen(built, folder, source):
    retained_files = list_data_files(built, RAW, JAN2)
    mart_files = list_data_files(built, REGION_MART.table)
    assert retention.delete_before(built, JAN2) == {JAN1}
    assert retention.delete_before(built, JAN1) == set()
    assert (
        list_data_files(built, RAW) == retained_files
        and list_data_files(built, REGION_MART.table) == mart_files
    )

    folder.write(JAN3, [line(JAN3), line(JAN3, timestamp=datetime(2024, 1, 1))])
    assert refresh(built, source, JAN1, JAN3).load.loaded == [JAN3]
    assert_rows(
        built.read(REGION_MART.table),
        [*REGION_ROWS, (JAN3, "west", "EUR", 1.0, 1, 1.0)],
    )

    reload(built, source, [JAN1])
    assert built.read(RAW, [JAN1]).isEmpty()


@pytest.mark.parametrize("current", [True, False])
def test_deletion_warns_when_freezing_stale_marts(spark, built, caplog, current):
    if not current:
        erasure.erase(built, requests(spark, 1))
    retention.delete_before(built, JAN2)
    assert ("not current" in caplog.text) != current


def test_anonymization_removes_identifiers_and_preserves_metrics(built, source):
    unaffected_files = list_data_files(built, RAW, JAN2)
    assert retention.anonymize_before(built, JAN2) == {JAN1}
    assert retention.anonymize_before(built, JAN2) == set()
    reload(built, source, [JAN1])

    assert list_data_files(built, RAW, JAN2) == unaffected_files
    assert read_stored_values(built, "user_id") == {retention.ANONYMOUS_USER, 3, 4, 5}
    assert read_stored_values(built, "invoice_id") == {None, "inv-3", "inv-4"}
    assert build(built).passed
    assert_rows(built.read(REGION_MART.table), REGION_ROWS)


def test_select_allowed_columns_drops_personal_and_unclassified_columns(spark):
    df = create_raw_df(spark, []).selectExpr(
        "user_id", "invoice_id", "region", "'x' AS email"
    )
    assert sharing.select_allowed_columns(df).columns == ["region"]
    allowed_classes = [PrivacyClass.NOT_PERSONAL, PrivacyClass.IN_CONTEXT]
    assert sharing.select_allowed_columns(df, allowed_classes).columns == [
        "invoice_id",
        "region",
    ]


@pytest.mark.parametrize("secret", [SECRET, SECRET * 10])
def test_tokens_match_hmac_of_identifier(spark, secret):
    def compute_token(text: str) -> str:
        return hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()[:32]

    rows = [
        row(JAN1, user_id=7, resource_id="7", invoice_id=""),
        row(JAN1, invoice_id=None),
    ]
    tokens_df = sharing.pseudonymize(create_raw_df(spark, rows), secret)
    assert_rows(
        tokens_df.select("user_token", "resource_token", "invoice_token"),
        [
            (
                compute_token("user_id:7"),
                compute_token("resource_id:7"),
                compute_token("invoice_id:"),
            ),
            (compute_token("user_id:9"), compute_token("resource_id:res-9"), None),
        ],
    )


def test_secret_is_required_and_not_leaked_in_query_plans(spark, odd_export, capsys):
    raw_df = spark.read.parquet(f"{odd_export}/raw_billing.parquet")
    with pytest.raises(ValueError):
        sharing.pseudonymize(raw_df, "")
    sharing.pseudonymize(raw_df, SECRET).explain("extended")
    plan = capsys.readouterr().out.lower()
    for pad in (0, 0x36, 0x5C):
        assert bytes(byte ^ pad for byte in SECRET.encode()).hex() not in plan
    assert SECRET not in plan


def test_erasure_footprint_with_many_users_sharing_a_resource(spark):
    user_ids = range(300)
    rows = [
        row(JAN1, user_id=user_id, resource_id="shared", invoice_id=f"i{user_id}")
        for user_id in user_ids
    ]
    rows.append(row(JAN2, user_id=None, resource_id=None, invoice_id="i0"))
    footprint_df = exposure.erasure_footprint(
        create_raw_df(spark, rows), requests(spark, *user_ids)
    )
    assert_rows(
        footprint_df.select("user_id", "traceable_rows"),
        [(u, 299 + (u == 0)) for u in user_ids],
    )
