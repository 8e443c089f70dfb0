"""Build a copy of the sample tables with edge cases injected. All data corruption here is synthetic."""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgercast.schemas import INPUT_TABLES

PLACEHOLDER_STRINGS = ("", " ", "Missing", "Other", "null")
EDGE_CASE_STRINGS = (
    *PLACEHOLDER_STRINGS,
    'say "hi", then\nleave',
    "a\r\nb",
    "back\\",
    "#1",
    "\u5546",
    "\U0001f600",
)

EDGE_CASE_VALUES = {
    "net_revenue": tuple(
        map(Decimal, ("0.00", "0.50", "0.51", "-0.50", "2.50", "10000.00", "250000.00"))
    ),
    "invoice_date": (date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)),
    "client_number": ("missing_client", *EDGE_CASE_STRINGS),
    "company_number": ("CN00000000", *EDGE_CASE_STRINGS),
    "basis_code": (
        "\u2003FEE for services\u3000",
        "fee  for services",
        *EDGE_CASE_STRINGS,
    ),
    "billing_type": ("\u0085Re-Instatement\n", "reinstatement", *EDGE_CASE_STRINGS),
    "recurring": ("tRUE", " true", "true\n", "1"),
    "prediction_probability": (
        "0.01",
        "0.95",
        "0.9500001",
        "0.0000005",
        "-3",
        "12345678.5",
        "1e-3",
        ".5",
        "5.",
    ),
    "py_renewal_month": ("-3.9", "007", "99999999999", "3\n", "\u0663"),
    "planning_year": ("FY25\n", "FY2", "fy25", "FY99"),
    "industry": ("Missing", "Others", ""),
    "market_segment": ("Missing", "Other", ""),
}

NON_NULL_COLUMNS = ("load_order", "ledger_year", "ledger_month", "prediction_year")
TABLES_TO_CORRUPT = (
    "revenue_ledger",
    "plan_extract",
    "company_map",
    "stored_predictions",
    "zone_overrides",
)


def write_edge_case_dataset(source: Path, target: Path) -> str:
    """Write shuffled copies of the tables, injecting nulls and edge-case values into every column that allows them."""
    rng = random.Random(7)
    for table_name, columns in INPUT_TABLES.items():
        source_table = pq.read_table(source / f"{table_name}.parquet")
        rows = source_table.to_pylist()
        if table_name in TABLES_TO_CORRUPT:
            for column, sql_type in columns.items():
                choices = EDGE_CASE_VALUES.get(
                    column, EDGE_CASE_STRINGS if sql_type == "string" else ()
                )
                for row in (
                    []
                    if column in NON_NULL_COLUMNS
                    else rng.sample(rows, len(rows) // 100 + 1)
                ):
                    row[column] = rng.choice((None, *choices))
        rows += _make_edge_case_rows(table_name, rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target / f"{table_name}.parquet",
        )
    return str(target)


def _make_edge_case_rows(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    """Return extra rows for a table: old ledger lines, predictions for another year, duplicates, or a CRLF file."""
    if table_name == "revenue_ledger":
        sampled_rows = enumerate(rng.sample(rows, 60), 1)
        return [
            {**row, "load_order": -index, "ledger_year": 2017}
            for index, row in sampled_rows
        ]
    if table_name == "stored_predictions":
        return [
            {**row, "prediction_year": "2024"} for row in rng.sample(rows, 200)
        ] + rng.sample(rows, 50)
    if table_name == "ledger_exports":
        unquoted_records = [
            record
            for record in rows[0]["file_text"].split("\n")
            if record.count(",") == 32 and '"' not in record
        ]
        return [
            {
                **rows[0],
                "file_id": -1,
                "file_text": "\r\n".join([*unquoted_records, "", " ", ",", ""]),
            }
        ]
    return rng.sample(rows, 20) if table_name == "forecast_history" else []
