"""Source file readers. All test files, including malformed ones, are synthetic."""

import csv
import io
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast.book import Book
from ledgercast.errors import MissingColumnsError
from ledgercast.schemas import PREDICTION_REPORT, to_ddl
from ledgercast.session import derive_session
from ledgercast.sources import delimited, exports
from ledgercast.sources.folders import Location
from ledgercast.sources.plan_files import read_plan_folder
from ledgercast.sources.prediction_report import publish_report, read_report
from ledgercast.sources.tables import read_table
from tests.support import (
    MIXED_LINE_ENDS,
    assert_same_rows,
    format_export_text,
    create_df,
    make_input_table,
    make_revenue_line,
    table,
    collect_sorted_tuples,
)

EDGE_CASE_TEXT = st.text(alphabet='a ,"\\\n\r\t#\u00e9\u5546\U0001f600', max_size=8)
FEW_LARGE_EXAMPLES = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module", params=["whole files", "split files", "table"])
def read_export(request, spark, tmp_path_factory):
    """Return a reader for export file contents, parametrized over each supported input mode."""
    split_session = derive_session(spark, {"spark.sql.files.maxPartitionBytes": "2000"})

    def read(*texts: str):
        if request.param == "table":
            files = [{"file_id": i, "file_text": text} for i, text in enumerate(texts)]
            return exports.parse_export_files(table(spark, "ledger_exports", files))
        folder = tmp_path_factory.mktemp("exports")
        for i, text in enumerate(texts):
            (folder / f"{i}.csv").write_bytes(text.encode())
        return exports.read_export_folder(
            split_session if request.param == "split files" else spark, str(folder)
        )

    return read


@FEW_LARGE_EXAMPLES
@given(names=st.lists(EDGE_CASE_TEXT, min_size=100, max_size=200))
def test_quoted_export_values_round_trip(read_export, names):
    lines = [
        make_revenue_line(2025, 1, i, revenue_id=name, product_cd_l4=name)
        for i, name in enumerate(names)
    ]
    accepted_df = exports.accepted_lines(read_export(format_export_text(lines)))
    expected = [(i, name or None, name or None) for i, name in enumerate(names)]
    assert (
        collect_sorted_tuples(accepted_df, "net_revenue", "revenue_id", "product_cd_l4")
        == expected
    )


def test_quarantines_invalid_records_with_rejection_reason(read_export):
    lines = [
        make_revenue_line("2025.0", "3.9", "1,250.00"),
        make_revenue_line("FY25", 1, 1),
        make_revenue_line(2025, 13, 1),
    ]
    records_df = read_export(
        format_export_text(lines) + "\ntoo,short", format_export_text([])
    )
    assert collect_sorted_tuples(
        exports.accepted_lines(records_df), "ledger_year", "ledger_month", "net_revenue"
    ) == [(2025, 3, None)]
    rejected = collect_sorted_tuples(
        exports.rejected_records(records_df), "rejection", "rejected_record"
    )
    assert [reason for reason, _ in rejected] == [
        "bad_period",
        "bad_period",
        "wrong_width",
    ]
    assert ",FY25,1,C1," in rejected[1][1] and "too,short" in rejected[2][1]


def test_preserves_line_endings_only_inside_quotes(read_export):
    accepted_df = exports.accepted_lines(read_export(*MIXED_LINE_ENDS))
    assert collect_sorted_tuples(accepted_df, "client_nm", "product_cd_l4") == [
        ("a\r\nb", "L4")
    ] * len(MIXED_LINE_ENDS)


def test_long_quoted_field_is_not_truncated(read_export):
    name = 'x"y,\n' * 40_000
    accepted_df = exports.accepted_lines(
        read_export(format_export_text([make_revenue_line(2025, 1, 1, client_nm=name)]))
    )
    assert accepted_df.first().client_nm == name


def test_headers_match_in_any_case_and_order(read_export):
    header, record = (
        row[::-1]
        for row in csv.reader(
            io.StringIO(format_export_text([make_revenue_line(2025, 7, 5)]))
        )
    )
    text = f'\ufeff"Remarks, if any",{",".join(header).upper()}\r\nnone,{",".join(record)}\r\n'
    assert collect_sorted_tuples(
        exports.accepted_lines(read_export(text)), "ledger_month", "net_revenue"
    ) == [(7, 5)]


def test_missing_header_error_names_the_column(read_export):
    with pytest.raises(MissingColumnsError, match="lacks the headers: RC_DEPT"):
        read_export(format_export_text([]).replace("RC_DEPT", "Other"))


def test_rejects_files_with_mismatched_headers(read_export):
    text = format_export_text([make_revenue_line(2025, 1, 1)])
    with pytest.raises(Exception, match="header"):
        read_export(text, text.replace("Year,Month", "Month,Year")).collect()


def test_split_files_and_export_table_yield_same_records(spark, medium_book, tmp_path):
    texts = pq.read_table(f"{medium_book}/ledger_exports.parquet")[
        "file_text"
    ].to_pylist()
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    session = derive_session(spark, {"spark.sql.files.maxPartitionBytes": "10000"})
    table_records_df = exports.parse_export_files(
        Book(spark, medium_book).table("ledger_exports")
    )
    assert_same_rows(
        exports.read_export_folder(session, str(tmp_path)).drop("file_name"),
        table_records_df.drop("file_id"),
    )


@pytest.mark.parametrize(
    ("name", "separator", "opening"),
    [("a.txt", "\t", 'a 5" banner\n'), ("a.csv", ",", '"' * 15)],
)
def test_reads_single_plan_sheet_in_parallel(spark, tmp_path, name, separator, opening):
    models = [f'model {i}{separator}"\r\n' + "long\n" * (i % 50) for i in range(300)]
    records = [
        ["header"] * 17,
        *(['"{}"'.format(model.replace('"', '""')), *["1"] * 16] for model in models),
    ]
    (tmp_path / name).write_bytes(
        (opening + "\r\n".join(map(separator.join, records))).encode()
    )
    session = derive_session(spark, {"spark.sql.files.maxPartitionBytes": "2000"})
    assert delimited.read_lines(session.read, str(tmp_path)).rdd.getNumPartitions() > 20
    assert collect_sorted_tuples(
        read_plan_folder(session, str(tmp_path)), "plan_model"
    ) == sorted((model,) for model in models)


def test_reads_tab_and_comma_delimited_plan_sheets(spark, tmp_path):
    header = [f"L4. Name {i}" for i in range(17)]
    record = [
        '"A\t""B"", C"',
        "FY25",
        *[""] * 6,
        "1.005",
        "#N/A",
        "-",
        *["0"] * 5,
        "West Zone",
    ]
    tsv_text = "\r\n".join(
        [
            "\t".join(["banner"] * 17),
            "\t".join(header),
            "",
            "\t".join(record),
            "Total\t1",
        ]
    )
    (tmp_path / "a.txt").write_bytes(tsv_text.encode())
    (tmp_path / "b.csv").write_bytes(
        f'Plan, grid FY25{",".join(header)}\n{",".join(record)}\n'.encode()
    )
    plan_df = read_plan_folder(spark, str(tmp_path))
    expected = ('A\t"B", C', None, Decimal("1.01"), None)
    assert (
        collect_sorted_tuples(
            plan_df, "plan_model", "client_code", "master_actuals", "system_actuals"
        )
        == [expected] * 2
    )


@FEW_LARGE_EXAMPLES
@given(
    cells=st.lists(
        st.tuples(
            st.none() | EDGE_CASE_TEXT, st.floats(allow_nan=False, allow_infinity=False)
        ),
        min_size=100,
        max_size=200,
    )
)
def test_published_report_round_trips(spark, tmp_path_factory, cells):
    rows = [
        (name, name, "Surety", None, True, 2025, 1.0, value, 0.0005, i, None)
        for i, (name, value) in enumerate(cells)
    ]
    folder = Location(spark, str(tmp_path_factory.mktemp("report")))
    publish_report(create_df(spark, to_ddl(PREDICTION_REPORT), rows), folder)
    assert (
        sorted(map(tuple, read_report(folder).collect()), key=lambda row: row[9])
        == rows
    )


def test_reads_table_partitioned_by_year(spark, folder):
    ledger_df = table(
        spark,
        "revenue_ledger",
        [make_revenue_line(2024, 1, 1), make_revenue_line(2025, 1, 2)],
    )
    ledger_df.write.partitionBy("ledger_year").parquet(
        (folder / "revenue_ledger.parquet").uri
    )
    assert collect_sorted_tuples(
        read_table(folder, "revenue_ledger")
    ) == collect_sorted_tuples(ledger_df)


def test_yearly_sources_with_different_schemas_are_unioned_by_name(spark, tmp_path):
    for year, missing_column in ((2024, "country_cd"), (2025, "client_nm")):
        source = make_input_table(
            "revenue_ledger",
            [make_revenue_line(year, 1, 1, client_nm="name", country_cd="US")],
        )
        source = source.drop_columns(missing_column)
        (folder := tmp_path / "revenue_ledger.parquet" / str(year)).mkdir(parents=True)
        pq.write_table(
            source.select(source.column_names[:: -1 if year % 2 else 1]),
            folder / "part.parquet",
        )
    merged_df = read_table(Location(spark, str(tmp_path)), "revenue_ledger")
    assert collect_sorted_tuples(
        merged_df, "ledger_year", "client_nm", "country_cd"
    ) == [(2024, "name", None), (2025, None, "US")]


def test_reads_lookups_and_plan_from_delimited_files(spark, tmp_path):
    ledger = make_input_table(
        "revenue_ledger", [make_revenue_line(2025, 1, 1, product_line_cd="PL10")]
    )
    pq.write_table(ledger, tmp_path / "revenue_ledger.parquet")
    (tmp_path / "department_zones.csv").write_text(
        "RC_DEPT,No.,ZONES\nD1,1,ORG_West Zone\nD1,2,ORG_ACS\n"
    )
    (tmp_path / "plan_sheets").mkdir()
    record = [
        "Field",
        "FY25",
        "US",
        "C1-US",
        "D1",
        "PL10",
        "Mar 25",
        "Renewal",
        *["7"] * 8,
        "ACS",
    ]
    (tmp_path / "plan_sheets" / "2025.txt").write_text(
        "banner\nheader\n" + "\t".join(record)
    )
    plan_df = Book(spark, str(tmp_path)).cleaned_plan
    assert collect_sorted_tuples(
        plan_df, "sales_zone", "client_number", "product_line_nm", "nr_override"
    ) == [("ACS", "C1", "Casualty", 7)]


def test_rejects_table_missing_a_declared_column(spark, tmp_path):
    pq.write_table(
        make_input_table("company_map", []).drop_columns("industry"),
        tmp_path / "company_map.parquet",
    )
    with pytest.raises(
        MissingColumnsError, match="company_map lacks the columns: industry"
    ):
        read_table(Location(spark, str(tmp_path)), "company_map")
