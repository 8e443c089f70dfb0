"""Read ledger exports: CSV files of revenue lines with the source system's headers.

Exports are parsed into *records*: one row per CSV record with the typed ledger columns, the rejection
reason (if any), and counts of values that failed to parse.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.errors import MissingColumnsError
from ledgercast.functions.numeric import total
from ledgercast.functions.text import coalesce_false
from ledgercast.operators.frames import (
    normalize_column_names,
    coerce_types,
    select_columns,
)
from ledgercast.schemas import (
    EXPORT_HEADERS,
    INPUT_TABLES,
    LINE_DATES,
    REVENUE_LINE,
    to_ddl,
)
from ledgercast.sources import delimited
from ledgercast.sources.delimited import CORRUPT_RECORD_COLUMN

BAD_PERIOD = "bad_period"

_RAW_RECORD_COLUMN = "record_as_written"


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all export files in a folder into records with their ``file_name``. Files may be of any size."""
    return parse_export_lines(
        delimited.read_lines(spark.read.option("recursiveFileLookup", True), folder)
    )


def stream_export_folder(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the lines of export files for ``parse_export_lines``, processing each file once."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return delimited.read_lines(reader, folder)


def stream_export_table(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream an append-only Parquet table of export files for ``parse_export_files``.

    Thousands of small exports are much faster to read when packed into Parquet than as individual files.
    """
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES["ledger_exports"]))
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).parquet(folder)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines of complete export files into records with their ``file_name``."""
    header = _read_first_header(lines.filter("split = 0"), "value")
    return _to_typed_records(
        _fields(delimited.records_from_lines(lines, "file_name"), header, "file_name"),
        header,
        "file_name",
    )


def parse_export_files(files: DataFrame) -> DataFrame:
    """Parse export files stored as table rows into records with their ``file_id``."""
    header = _read_first_header(files, "file_text")
    records = delimited.records_from_texts(files, "file_text", "file_id")
    return _to_typed_records(_fields(records, header, "file_id"), header, "file_id")


def accepted_lines(records: DataFrame) -> DataFrame:
    """Return the valid records as revenue lines."""
    return select_columns(records.filter("rejection IS NULL"), list(REVENUE_LINE))


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their source file, rejection reason and raw text."""
    return records.filter(F.col("rejection").isNotNull()).drop(
        *REVENUE_LINE, "bad_amounts", "bad_dates"
    )


def audit_export_files(files: DataFrame) -> DataFrame:
    """Compute per-file counts of accepted records, rejected records and unparseable values, plus a control total.

    A record with an unclosed quote has no valid field count, so it is counted under ``wrong_width``.
    """
    rejection = F.col("rejection")
    is_accepted = rejection.isNull()
    counts_df = (
        parse_export_files(files)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(rejection != BAD_PERIOD).alias("wrong_width"),
            F.count_if(rejection == BAD_PERIOD).alias("bad_period"),
            F.count_if(is_accepted).alias("accepted"),
            F.sum(F.when(is_accepted, F.col("bad_amounts"))).alias("bad_amounts"),
            F.sum(F.when(is_accepted, F.col("bad_dates"))).alias("bad_dates"),
            total("net_revenue", is_accepted).alias("net_revenue"),
        )
    )
    return files.select("file_id").join(counts_df, "file_id", "left").fillna(0)


def _read_first_header(df: DataFrame, text_col: str) -> list[str]:
    """Read the header of one file to determine the field order."""
    first_line = F.regexp_extract(text_col, r"[^\r\n]+", 0)
    (header,) = df.filter(first_line != "").select(
        _parse_header_names(first_line)
    ).first() or [list(EXPORT_HEADERS)]
    return header


def _parse_header_names(line: Column) -> Column:
    """Extract quoted or unquoted column names from a header line, ignoring any byte order mark."""
    return F.regexp_extract_all(
        line, F.lit(r'(?:^\x{FEFF}?|,)"?((?<=")(?:[^"]|"")*+|[^,]*+)')
    )


def _fields(records: DataFrame, header: Sequence[str], file_key: str) -> DataFrame:
    """Parse data records into string columns, failing if any file's header differs from ``header``."""
    header_matches = F.array_join(
        _parse_header_names(F.col("record")), ","
    ) == ",".join(header)
    error_message = F.format_string(
        "export file %s has another header than the first", file_key
    )
    is_data = (
        F.when(~F.col("is_header"), True)
        .when(header_matches, False)
        .otherwise(F.raise_error(error_message))
    )
    fields = delimited.expand_fields(delimited.parse_fields(F.col("record"), header))
    return records.filter(is_data).select(
        file_key, F.col("record").alias(_RAW_RECORD_COLUMN), "unclosed", fields
    )


def _to_typed_records(
    raw_df: DataFrame, header: Sequence[str], file_key: str
) -> DataFrame:
    """Rename and cast the export's string columns to the ledger schema, and add validation columns."""
    normalized_df = normalize_column_names(
        select_columns(
            raw_df,
            [file_key, _RAW_RECORD_COLUMN, "unclosed", CORRUPT_RECORD_COLUMN, *header],
        ),
        EXPORT_HEADERS,
    )
    fields = normalized_df.columns[-len(header) :]
    missing_headers = [
        name for name, column in EXPORT_HEADERS.items() if column not in fields
    ]
    if missing_headers:
        raise MissingColumnsError(
            f"the ledger export lacks the headers: {', '.join(missing_headers)}"
        )

    def count_cast_failures(*columns: str) -> Column:
        return F.expr(
            " + ".join(
                f"int(delivered.{name} IS NOT NULL AND {name} IS NULL)"
                for name in columns
            )
        )

    is_valid_period = coalesce_false(
        F.expr("ledger_year BETWEEN 1000 AND 9999 AND ledger_month BETWEEN 1 AND 12")
    )
    rejection = delimited.malformed_reason().when(~is_valid_period, BAD_PERIOD)
    raw_values_expr = f"struct(net_revenue, {', '.join(LINE_DATES)}) AS delivered"
    validation_cols = {
        "rejection": rejection,
        "rejected_record": F.when(rejection.isNotNull(), F.col(_RAW_RECORD_COLUMN)),
        "bad_amounts": count_cast_failures("net_revenue"),
        "bad_dates": count_cast_failures(*LINE_DATES),
    }
    typed_df = coerce_types(
        normalized_df.selectExpr("*", raw_values_expr), REVENUE_LINE
    )
    return select_columns(
        typed_df.withColumns(validation_cols),
        [file_key, *REVENUE_LINE, *validation_cols],
    )
