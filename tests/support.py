"""Test helpers for comparing results and building small tables."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.schemas import AMOUNT_TYPE, EXPORT_HEADERS, INPUT_TABLES
from ledgercast.sources.published import PublishedTable

_INT_COLUMN_PATTERN = re.compile(
    "(year|quarters?|month|months_seen|offset|horizon|iteration|step|rank|index|slot|indicator_count|^label)$"
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    AMOUNT_TYPE: pa.decimal128(18, 2),
}


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    """Run a SQL statement in DuckDB with the folder's input tables registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(folder) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, type families and rows match, ignoring row order and floating-point noise."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert list(map(_get_type_family, actual.schema)) == list(
        map(_get_type_family, expected.schema)
    ), (actual.schema, expected.schema)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in fields_floats_last
        if not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(
                actual_value, expected_value
            ), f"{name} is {actual_value!r}, not {expected_value!r}: {actual.slice(index, 1).to_pylist()}"


def _get_type_family(field: pa.Field) -> str:
    """Return a column's type without its width, which varies between engines."""
    if pa.types.is_decimal(field.type):
        return (
            f"decimal with {field.type.scale} places"
            if field.type.scale
            else "whole number"
        )
    return (
        "whole number"
        if pa.types.is_integer(field.type)
        else str(field.type).removeprefix("large_")
    )


def assert_standard_numeric_types(schema: pa.Schema) -> None:
    """Calendar fields and positions are ints, other whole numbers are bigints, and money has its two precisions."""
    for field in schema:
        if pa.types.is_integer(field.type):
            assert (field.type == pa.int32()) == bool(
                _INT_COLUMN_PATTERN.search(field.name)
            ), field
        elif pa.types.is_decimal(field.type):
            assert field.type in (pa.decimal128(18, 2), pa.decimal128(28, 2)), field


def list_files_by_partition(table: PublishedTable) -> dict[str, set[str]]:
    """Return a table's current file names, grouped by partition directory."""
    files_by_partition = defaultdict(set)
    for uri in table.read().inputFiles():
        partition, _, file_name = uri.partition(f"{table.folder.uri}/")[2].rpartition(
            "/"
        )
        files_by_partition[partition].add(file_name)
    return files_by_partition


def get_rewritten_partitions(
    before: Mapping[str, set[str]], table: PublishedTable
) -> list[str]:
    """Return the partitions whose files differ from an earlier ``list_files_by_partition`` result."""
    after = list_files_by_partition(table)
    return sorted(
        partition
        for partition in {*before, *after}
        if before.get(partition) != after.get(partition)
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def make_input_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial rows. ``load_order`` defaults to the row position, other columns to null."""
    column_types = INPUT_TABLES[name]

    def coerce_value(column: str, value):
        return (
            Decimal(str(value))
            if column_types.get(column) == AMOUNT_TYPE and value is not None
            else value
        )

    records = [
        {
            "load_order": position,
            **{column: coerce_value(column, value) for column, value in row.items()},
        }
        for position, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {
                column: _ARROW_TYPES[sql_type]
                for column, sql_type in column_types.items()
            }
        ),
    )


def write_dataset(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_input_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def make_revenue_line(year: int, month: int, amount, **overrides) -> dict:
    """Build a revenue line, defaulting to a Casualty renewal for client C1 in department D1."""
    defaults = {
        "client_number": "C1",
        "product_line_nm": "Casualty",
        "production_code": "Renewal",
        "fcs_department_cd": "D1",
    }
    return {
        **defaults,
        "ledger_year": year,
        "ledger_month": month,
        "net_revenue": amount,
        **overrides,
    }


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_input_table(name, rows))


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def arrow_to_rows(arrow_table: pa.Table) -> list[Row]:
    """Convert an Arrow table to a list of Spark Rows."""
    return [Row(**row) for row in arrow_table.to_pylist()]


def values(df: DataFrame, expression) -> list:
    """Collect one column or expression from a small DataFrame, preserving row order."""
    return [value for (value,) in df.select(expression).collect()]


def format_export_text(lines: Iterable[Mapping]) -> str:
    """Format revenue lines as the contents of a CSV export file."""

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"{}"'.format(text.replace('"', '""'))
            if set(text) & set(',"\r\n')
            else text
        )

    records = [
        EXPORT_HEADERS,
        *(map(row.get, EXPORT_HEADERS.values()) for row in lines),
    ]
    return "".join(",".join(map(format_field, record)) + "\n" for record in records)


# The same export file with each combination of LF and CRLF line endings. The client name has an embedded line break.
_HEADER, _RECORD = format_export_text(
    [make_revenue_line(2025, 1, 5, client_nm="a\r\nb", product_cd_l4="L4")]
)[:-1].split("\n", 1)
MIXED_LINE_ENDS = [
    template.format(_HEADER, _RECORD)
    for template in ("{}\r\n{}\r\n", "{}\n{}\r\n", "{}\r\n{}\n", "\r\n\n{}\n{}")
]


def compute_roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute the area under the ROC curve from the rank sum of the positive class."""
    is_positive = np.array(list(labels)) == 1
    ranks = pd.Series(list(scores)).rank().to_numpy()
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def find_best_threshold(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Grid-search for the lowest threshold that maximizes sensitivity plus specificity, using exact fractions."""
    is_positive, scores = np.array(list(labels)) == 1, np.array(list(scores))

    def score_threshold(threshold: float) -> Fraction:
        is_correct = (scores >= threshold) == is_positive
        return sum(
            Fraction(int(is_correct[mask].sum()), max(int(mask.sum()), 1))
            for mask in (is_positive, ~is_positive)
        )

    best_threshold = max(np.linspace(0.01, 0.95, 2000), key=score_threshold)
    return best_threshold if score_threshold(best_threshold) > 0 else 0.5


def group_connected_pairs(pairs) -> list[list]:
    """Group pairs by brute force, adding each to the first group it overlaps or starting a new group."""
    groups = []
    for pair in map(set, pairs):
        overlapping_groups = [group for group in groups if group & pair]
        if overlapping_groups:
            overlapping_groups[0] |= pair
        else:
            groups.append(pair)
    return [sorted(group) for group in groups]


def fail_on_evaluation(df: DataFrame) -> DataFrame:
    """Add a filter that raises an error in any job that evaluates the DataFrame's rows."""
    return df.where("rand() < 0 OR raise_error('stopped for the test') IS NULL")
