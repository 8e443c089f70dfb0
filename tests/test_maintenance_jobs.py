"""Tests for the load, rollover, upsert and refresh jobs, all of which must be idempotent."""

import itertools
from datetime import date

import pytest

from ledgercast import cli
from ledgercast.errors import DataQualityError
from ledgercast.jobs import refresh
from ledgercast.jobs.upserts import get_company_table, upsert_company_batch
from ledgercast.operators.closing import monthly_totals
from ledgercast.plans.cleaning import client_directory
from ledgercast.plans.ingestion import feature_table_upsert
from ledgercast.sources.folders import Location
from ledgercast.sources.formats import CSV
from ledgercast.sources.keyed_tables import KeyedTable
from ledgercast.sources.prediction_report import (
    ReportSnapshotStore,
    publish_report,
    read_report,
)
from ledgercast.sources.published import PublishedTable, publish_csv
from ledgercast.sources.tables import read_ledger
from tests.support import (
    format_export_text,
    list_files_by_partition,
    make_revenue_line,
    get_rewritten_partitions,
    table,
    collect_sorted_tuples,
    write_dataset,
)

FIVE_YEAR_LINES = [make_revenue_line(year, 1, 1) for year in range(2021, 2026)]
ZONES = [{"department_code": "D1", "zone_name": "ACS"}]
PREDICTION = {
    "client_number": "C1",
    "product_line_nm": "Casualty",
    "recurring": "True",
    "prediction_year": "2025",
}


def make_export_table(lines):
    return [{"file_id": 1, "file_text": format_export_text(lines)}]


def write_export_folder(folder, lines) -> str:
    folder.mkdir()
    (folder / "export.csv").write_text(format_export_text(lines))
    return str(folder)


def test_cli_runs_named_query(spark, tmp_path, folder):
    input_dir = write_dataset(tmp_path / "book", revenue_ledger=FIVE_YEAR_LINES)
    cli.main(
        ["query", "client_directory", "--input", input_dir, "--output", folder.uri]
    )
    assert collect_sorted_tuples(
        PublishedTable(folder / "client_directory").read(),
        "client_number",
        "line_count",
    ) == [("C1", 5)]


def test_company_upsert_handles_out_of_order_and_duplicate_batches(spark, folder):
    def make_batch(load_order, industry):
        row = {
            "country_cd": "US",
            "company_number": "A",
            "market_segment": "S",
            "industry": industry,
        }
        return table(spark, "company_map", [{**row, "load_order": load_order}])

    company_table = get_company_table(folder)
    for batch_df in (
        make_batch(2, "newer"),
        make_batch(1, "older"),
        make_batch(3, None),
        make_batch(1, "older"),
    ):
        upsert_company_batch(company_table, batch_df)
    assert collect_sorted_tuples(company_table.read()) == [("A", "newer", "S", 2)]


def test_single_company_upsert_appends_one_row_without_rewriting_files(spark, folder):
    rows = [
        dict(
            country_cd="US", company_number=f"N{n}", market_segment="S", industry="old"
        )
        for n in range(80)
    ]
    company_table = get_company_table(folder)
    upsert_company_batch(company_table, table(spark, "company_map", rows))
    files_before = list_files_by_partition(company_table.batches)
    upsert_company_batch(
        company_table,
        table(spark, "company_map", [{**rows[0], "industry": "new", "load_order": 99}]),
    )
    assert (
        get_rewritten_partitions(files_before, company_table.batches) == ["batch=1"]
        and company_table.batches.read().count() == 81
    )
    assert collect_sorted_tuples(company_table.read().groupBy("industry").count()) == [
        ("new", 1),
        ("old", 79),
    ]


def test_batches_are_compacted_once_larger_than_base_and_replay_is_idempotent(
    spark, folder
):
    keyed_table = KeyedTable(folder, ["id"], batches_before_folding=2)

    def upsert(batch_id: int, num_keys: int) -> list[int]:
        keyed_table.upsert(
            spark.range(num_keys, numPartitions=1).selectExpr(
                "id", f"{batch_id} AS value"
            ),
            batch_id,
        )
        return [
            stored_batch_id for (stored_batch_id,) in keyed_table.batches.partitions()
        ]

    assert [upsert(*batch) for batch in enumerate([5000, 3, 6000])] == [
        [0],
        [0, 1],
        [0, 1, 2],
    ]
    assert upsert(3, 2) == upsert(3, 2) == [2, 3]
    assert collect_sorted_tuples(keyed_table.read().groupBy("value").count()) == [
        (2, 5998),
        (3, 2),
    ]


def test_incomplete_export_is_rejected_even_when_late_lines_offset_missing_rows(
    spark, tmp_path, folder
):
    def make_may_lines(department: str | None, count: int) -> list[dict]:
        return [make_revenue_line(2025, 5, 1, fcs_department_cd=department)] * count

    input_dir = write_dataset(
        tmp_path / "book",
        revenue_ledger=[
            make_revenue_line(2024, 5, 1),
            *make_may_lines("D1", 7),
            *make_may_lines(None, 3),
        ],
    )
    load_args = [
        "load",
        "--input",
        input_dir,
        "--output",
        folder.uri,
        "--max-lost-share",
        "0.1",
        "--exports",
    ]
    with pytest.raises(DataQualityError, match="completeness of the export"):
        cli.main(
            [
                *load_args,
                write_export_folder(
                    tmp_path / "cut short",
                    [*make_may_lines("D1", 11), make_revenue_line(2025, 6, 4)],
                ),
            ]
        )
    movements_table = PublishedTable(folder / "export_movements", CSV)
    assert collect_sorted_tuples(movements_table.read()) == [
        (2025, 5, 10, 11, 3, 1, 10, 11, 1, False),
        (2025, 6, 0, 1, 0, 0, 0, 4, 4, True),
    ]
    assert read_ledger(folder).count() == 11

    cli.main(
        [
            *load_args,
            write_export_folder(
                tmp_path / "complete",
                [*make_may_lines("D1", 7), *make_may_lines(None, 2)],
            ),
        ]
    )
    assert (
        collect_sorted_tuples(movements_table.read(), "lost_lines", "passed")
        == [(1, True)]
        and read_ledger(folder).count() == 10
    )


def test_feature_table_upsert_inserts_updates_and_deletes(spark, tmp_path, folder):
    unchanged_line = make_revenue_line(2025, 1, 1, product_line_nm=None)
    deleted_line = make_revenue_line(2025, 7, 1)
    input_dir = write_dataset(
        tmp_path / "book",
        revenue_ledger=[
            make_revenue_line(2024, 1, 1),
            unchanged_line,
            make_revenue_line(2025, 4, 1),
            deleted_line,
        ],
        ledger_exports=make_export_table(
            [
                make_revenue_line(2024, 1, 9),
                unchanged_line,
                make_revenue_line(2025, 4, 2),
                make_revenue_line(2025, 10, 3),
            ]
        ),
    )
    for _ in range(2):
        merged_df = feature_table_upsert(spark, input_dir, folder.uri)
        assert collect_sorted_tuples(
            merged_df, "ledger_year", "ledger_quarter", "renewal_revenue", "change_type"
        ) == [
            (2024, 1, 1, "unchanged"),
            (2025, 1, 1, "unchanged"),
            (2025, 2, 2, "updated"),
            (2025, 4, 3, "inserted"),
        ]


def test_export_without_csr_revenue_deletes_features_for_its_year(spark, tmp_path):
    lost_business_export = make_export_table(
        [make_revenue_line(2025, 1, 1, production_code="Lost business")]
    )
    input_dir = write_dataset(
        tmp_path,
        revenue_ledger=FIVE_YEAR_LINES[3:],
        ledger_exports=lost_business_export,
    )
    assert collect_sorted_tuples(
        feature_table_upsert(spark, input_dir), "ledger_year"
    ) == [(2024,)]


def test_refresh_overwrites_only_its_own_snapshot(spark, tmp_path, folder):
    input_dir = write_dataset(tmp_path / "book", department_zones=ZONES)
    report_location = Location(spark, str(tmp_path / "report"))
    publish_csv(
        table(spark, "stored_predictions", [{**PREDICTION, "cy_renewal_month": "9.0"}]),
        report_location,
    )
    export_dirs = (tmp_path / f"export-{index}" for index in itertools.count())

    def run_refresh(source, month, lines):
        paths = (
            input_dir,
            source.uri,
            write_export_folder(next(export_dirs), lines),
            folder.uri,
        )
        return refresh.run_monthly_refresh(spark, *paths, date(2025, month, 15))

    renewal_lines = [make_revenue_line(2025, 2, 50)]
    march_df = run_refresh(report_location, 3, renewal_lines)
    publish_report(march_df, folder / "refreshed")
    assert collect_sorted_tuples(
        run_refresh(folder / "refreshed", 7, renewal_lines)
    ) == collect_sorted_tuples(march_df)
    run_refresh(report_location, 7, [*renewal_lines, make_revenue_line(2025, 6, -50)])

    snapshots_df = ReportSnapshotStore(folder / refresh.SNAPSHOTS).read_all()
    assert collect_sorted_tuples(
        snapshots_df, "snapshot_month", "cy_renewal_month"
    ) == [(3, 2), (7, None)]
    assert collect_sorted_tuples(read_report(report_location), "cy_renewal_month") == [
        (9,)
    ]


def test_multiple_prediction_years_are_logged_and_raise_in_strict_mode(
    spark, tmp_path, folder, caplog
):
    input_dir = write_dataset(tmp_path / "book")
    report_location = folder / "report"
    publish_csv(
        table(
            spark,
            "stored_predictions",
            [PREDICTION, {**PREDICTION, "prediction_year": "2024"}],
        ),
        report_location,
    )
    refresh_args = (
        spark,
        input_dir,
        report_location.uri,
        write_export_folder(tmp_path / "export", []),
        folder.uri,
        date(2025, 3, 1),
    )
    assert refresh.run_monthly_refresh(*refresh_args).count() == 2
    assert "[2024, 2025]" in caplog.text
    with pytest.raises(DataQualityError, match="one prediction year"):
        refresh.run_monthly_refresh(*refresh_args, strict=True)


def test_backfill_writes_only_missing_snapshots(spark, tmp_path, folder):
    lines = [make_revenue_line(2025, 2, 50), make_revenue_line(2025, 6, -50)]
    input_dir = write_dataset(
        tmp_path / "book", revenue_ledger=lines, stored_predictions=[PREDICTION]
    )
    snapshot_store = refresh.run_snapshot_backfill(spark, input_dir, folder.uri)
    files_before = list_files_by_partition(snapshot_store.table)
    snapshot_store.replace(snapshot_store.read_all().limit(0), [(2025, 4)])

    cli.main(["backfill", "--input", input_dir, "--output", folder.uri])
    assert get_rewritten_partitions(files_before, snapshot_store.table) == [
        "snapshot_year=2025/snapshot_month=4"
    ]
    renewal_months = [
        month
        for _, month in collect_sorted_tuples(
            snapshot_store.read_all(), "snapshot_month", "cy_renewal_month"
        )
    ]
    assert renewal_months == [None, 2, 2, 2, 2] + [None] * 7
