"""Readers for the jobs' input tables.

Each table is read from ``<name>.parquet`` in the input folder. If that is missing, manually maintained tables
fall back to their source files: ``<name>.csv`` for a lookup table, and the ``plan_sheets`` folder for the plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.operators.frames import (
    normalize_column_names,
    conform_to_schema,
    require_columns,
)
from ledgercast.schemas import INPUT_TABLES, LOOKUP_HEADERS
from ledgercast.sources.folders import Location, read_in_small_splits
from ledgercast.sources.formats import CSV_QUOTE_OPTIONS
from ledgercast.sources.ledger_store import LedgerStore
from ledgercast.sources.plan_files import read_plan_folder

LEDGER_STORE = "ledger_store"
PLAN_SHEETS = "plan_sheets"


def table_location(folder: Location, name: str) -> Location:
    return folder / f"{name}.parquet"


def union_sources(location: Location) -> DataFrame:
    """Read Parquet sources into one DataFrame, merging their schemas by column name.

    Sources may be files, subfolders, or partition folders such as ``ledger_year=2025``.
    """
    is_partitioned = bool(location.names("[^_.]*=*", last=1))
    options = {"mergeSchema": True, "recursiveFileLookup": not is_partitioned}
    return read_in_small_splits(
        location.spark, lambda spark: spark.read.parquet(location.uri, **options)
    )


def read_table(folder: Location, name: str) -> DataFrame:
    """Read a table from one file or a folder of yearly sources, and conform it to its declared schema.

    A column missing from some sources is null in their rows. A column missing from all sources raises an error.
    """
    schema = INPUT_TABLES[name]
    parquet_path = table_location(folder, name)
    csv_path = folder / f"{name}.csv"
    if name in LOOKUP_HEADERS and not parquet_path.exists() and csv_path.exists():
        raw_df = normalize_column_names(
            _read_in_file_order(csv_path), LOOKUP_HEADERS[name]
        )
    else:
        raw_df = union_sources(parquet_path)
    return conform_to_schema(require_columns(raw_df, schema, name), schema)


def find_ledger_store(folder: Location) -> LedgerStore | None:
    """Return the ledger store that the load job maintains in ``folder``, or None if there is none."""
    store = LedgerStore(folder / LEDGER_STORE)
    return store if store.table.exists() else None


def read_ledger(folder: Location) -> DataFrame:
    """Read the active years from the ledger store, falling back to the ``revenue_ledger`` table."""
    store = find_ledger_store(folder)
    return store.ordered_lines() if store else read_table(folder, "revenue_ledger")


def read_plan(folder: Location, quarantine: Location | None = None) -> DataFrame:
    """Read the plan rows for all years from ``plan_extract``, falling back to the planners' sheets."""
    if (
        not table_location(folder, "plan_extract").exists()
        and (folder / PLAN_SHEETS).exists()
    ):
        plan_df = read_plan_folder(folder.spark, (folder / PLAN_SHEETS).uri, quarantine)
        return conform_to_schema(plan_df, INPUT_TABLES["plan_extract"])
    return read_table(folder, "plan_extract")


def _read_in_file_order(csv_path: Location) -> DataFrame:
    """Read one CSV file as string columns. ``multiLine`` prevents splitting, so row IDs increase in file order."""
    df = csv_path.spark.read.options(**CSV_QUOTE_OPTIONS).csv(
        csv_path.uri, header=True, multiLine=True
    )
    return df.withColumn("load_order", F.monotonically_increasing_id())
