"""Quote handling in delimited source files. All test files, including malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgercast.jobs.tracking import ingest_exports
from ledgercast.session import derive_session
from ledgercast.sources import delimited, exports
from ledgercast.sources.folders import Location
from ledgercast.sources.plan_files import read_plan_folder
from ledgercast.sources.published import PublishedTable
from tests.support import (
    format_export_text,
    create_df,
    make_revenue_line,
    table,
    collect_sorted_tuples,
)


def small_split_session(spark, split_bytes: int, **extra_conf):
    """Return a session configured with small input splits and small Arrow batches."""
    conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    conf |= {
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.files.maxPartitionNum": 8,
        **extra_conf,
    }
    return derive_session(spark, {name: str(value) for name, value in conf.items()})


def write_files(folder, texts) -> str:
    folder.mkdir(exist_ok=True)
    for i, text in enumerate(texts):
        (folder / str(i)).write_bytes(text.encode())
    return str(folder)


def reference_records(text: str, limit: int) -> list[tuple[str, bool, bool]]:
    """Split text into records with Python's csv module. Unclosed or oversized records are split into lines."""

    def split_records(lines: list[str]):
        reader = csv.reader([*(f"{line}\n" for line in lines), "beyond the end\n"])
        start = 0
        for _ in reader:
            yield lines[start : reader.line_num], reader.line_num > len(lines)
            start = reader.line_num

    records = []
    for lines, unclosed in split_records(text.removesuffix("\n").split("\n")):
        if unclosed or len("\n".join(lines).encode()) >= limit:
            records += [(line, next(split_records([line]))[1]) for line in lines]
        else:
            records.append(("\n".join(lines), False))
    records = [
        (record.removesuffix("\r"), unclosed)
        for record, unclosed in records
        if record not in ("", "\r")
    ]
    return [(record, i == 0, unclosed) for i, (record, unclosed) in enumerate(records)]


@pytest.mark.parametrize(
    ("split_bytes", "limit"), [(5, 10_000), (40, 25), (10_000, 25), (None, 25)]
)
def test_record_boundaries_match_csv_module_at_any_split_size(
    spark, tmp_path, split_bytes, limit
):
    rng = random.Random(1)
    tokens = ["a", "é b", ",", ",", '"', '""', ',"', '",', "\n", "\n", "\r\n"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(90))) for _ in range(80)]
    texts += ["\n" * 50 + '"late\n\nheader",b\n1,2', '"' + "\n" * 60 + '"\nx']
    session = small_split_session(
        spark, split_bytes or 10_000, **{delimited.RECORD_BYTES_SETTING: limit}
    )
    if split_bytes:
        lines_df = delimited.read_lines(session.read, write_files(tmp_path, texts))
        actual_df = delimited.records_from_lines(lines_df, "file_name")
    else:
        files_df = create_df(
            session,
            "name string, text string",
            [(str(i), text) for i, text in enumerate(texts)],
        )
        actual_df = delimited.records_from_texts(files_df, "text", "name")
    expected = [
        (str(i), *record)
        for i, text in enumerate(texts)
        for record in reference_records(text, limit)
    ]
    assert collect_sorted_tuples(actual_df) == sorted(expected)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    rows=st.lists(
        st.tuples(*[st.text('a ,""\\\n\r\t#\0', max_size=6)] * 3),
        min_size=150,
        max_size=200,
    )
)
@pytest.mark.parametrize("separator", ",\t")
def test_preserves_literal_quotes_in_unquoted_fields(spark, separator, rows):
    def format_field(value: str) -> str:
        needs_quotes = value.startswith('"') or set(value) & {separator, "\r", "\n"}
        return '"{}"'.format(value.replace('"', '""')) if needs_quotes else value

    records = [separator.join(map(format_field, row)) for row in rows]
    assert list(
        csv.reader(io.StringIO("\n".join(records), newline=""), delimiter=separator)
    ) == list(map(list, rows))
    fields = delimited.expand_fields(
        delimited.parse_fields(F.col("record"), "abc", separator)
    )
    actual_df = create_df(
        spark, "number int, record string", enumerate(records)
    ).select("number", fields)
    assert collect_sorted_tuples(actual_df) == [
        (i, *(value or None for value in row), None) for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize("way", ["folder", "split files", "table", "stream"])
def test_stray_quotes_do_not_drop_export_records(spark, tmp_path, folder, way):
    """Cover files with one inch mark, two inch marks and an unclosed quoted field."""
    clean_text = format_export_text(
        [make_revenue_line(2025, 1, i, client_nm=f"name {i}.") for i in range(1000)]
    )
    inch_mark_text = clean_text.replace("name 10.", '12" Pipe')
    texts = [
        inch_mark_text,
        inch_mark_text.replace("name 900.", '3" Nail'),
        clean_text.replace("name 10.", '"Open'),
    ]
    if way == "stream":
        accepted_df = ingest_exports(
            Location(
                small_split_session(spark, 3000), write_files(tmp_path / "in", texts)
            ),
            folder,
        )
        rejected_df = spark.read.parquet((folder / "ingest_quarantine").uri)
    else:
        if way == "table":
            files_df = table(
                spark, "ledger_exports", [{"file_text": text} for text in texts]
            )
            records_df = exports.parse_export_files(files_df)
        else:
            session = (
                small_split_session(spark, 3000) if way == "split files" else spark
            )
            records_df = exports.read_export_folder(
                session, write_files(tmp_path / "in", texts)
            )
        accepted_df = exports.accepted_lines(records_df)
        rejected_df = exports.rejected_records(records_df)
    actual = collect_sorted_tuples(accepted_df, "net_revenue", "client_nm")
    assert len(actual) == 2999
    assert [row for row in actual if '"' in row[1]] == [
        (10, '12" Pipe'),
        (10, '12" Pipe'),
        (900, '3" Nail'),
    ]
    assert collect_sorted_tuples(rejected_df, "rejection", "rejected_record") == [
        ("unclosed_quote", texts[2].split("\n")[11])
    ]


@pytest.mark.parametrize("split_bytes", [3000, 10**6])
def test_plan_reader_keeps_valid_records_and_quarantines_invalid_ones(
    spark, tmp_path, folder, caplog, split_bytes
):
    names = ['12" Pipe' if i % 450 == 10 else f"name {i}" for i in range(1000)]
    records = [
        ["header"] * 17,
        *([name, *["1"] * 16] for name in names),
        ["Total", "1"],
    ]
    (sheets_dir := tmp_path / "sheets").mkdir()
    for name, separator, preamble in (
        ("a.txt", "\t", '"banner\n'),
        ("b.csv", ",", '"' + "x" * 14),
    ):
        (sheets_dir / name).write_text(
            preamble + "\n".join(map(separator.join, records))
        )
    plan_df = read_plan_folder(
        small_split_session(spark, split_bytes), str(sheets_dir), folder
    )
    assert collect_sorted_tuples(plan_df, "plan_model") == sorted(
        (name,) for name in names * 2
    )
    expected_rejected = [
        ("a.txt", "wrong_width", "Total\t1"),
        ("b.csv", "wrong_width", "Total,1"),
    ]
    assert (
        collect_sorted_tuples(PublishedTable(folder).read()) == expected_rejected
        and "{'wrong_width': 2}" in caplog.text
    )


def test_records_within_a_split_are_not_shuffled(spark, tmp_path):
    text = format_export_text(
        [make_revenue_line(2025, 1, i, client_nm="two\nlines") for i in range(300)]
    )
    lines_df = delimited.read_lines(
        small_split_session(spark, 1000).read, write_files(tmp_path, [text])
    )
    plan = (
        delimited.records_from_lines(lines_df, "file_name")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    within_splits, _, across_splits = plan.partition("ExistingRDD")
    assert "Exchange" not in within_splits and "ExistingRDD" not in across_splits
