"""Read and write the prediction report and its monthly snapshots."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.operators.frames import coerce_types, conform_to_schema
from ledgercast.schemas import INPUT_TABLES, PREDICTION_REPORT, to_ddl
from ledgercast.sources.folders import Location
from ledgercast.sources.formats import CSV
from ledgercast.sources.published import PublishedTable, publish_csv


def cast_report_types(raw_df: DataFrame) -> DataFrame:
    """Cast an all-string report to its declared types. The report is edited manually, so invalid values become null."""
    return coerce_types(raw_df, PREDICTION_REPORT)


def read_report(folder: Location) -> DataFrame:
    """Read the report from a folder of CSV files or from the renewal job's published output."""
    PublishedTable(folder, CSV).complete()
    return cast_report_types(
        CSV.reader(folder.spark, to_ddl(INPUT_TABLES["stored_predictions"])).load(
            folder.uri
        )
    )


def publish_report(report_df: DataFrame, folder: Location) -> PublishedTable:
    """Publish the report in the format that ``read_report`` expects."""
    return publish_csv(expand_scientific_notation(report_df), folder)


def expand_scientific_notation(report_df: DataFrame) -> DataFrame:
    """Format doubles as plain decimal strings where Spark would use scientific notation, such as 5.0E-4."""

    def format_decimal(name: str) -> Column:
        text = F.col(name).cast("string")
        decimal_places = 17 - F.least(
            F.regexp_extract(text, r"E(-?[0-9]+)", 1).try_cast("int"), F.lit(0)
        )
        fixed_point = F.printf(
            F.concat(F.lit("%."), decimal_places.cast("string"), F.lit("f")),
            F.col(name),
        )
        return F.when(
            text.contains("E"), F.regexp_replace(fixed_point, r"\.?0+\z", "")
        ).otherwise(text)

    double_cols = [
        name for name, sql_type in PREDICTION_REPORT.items() if sql_type == "double"
    ]
    return report_df.withColumns({name: format_decimal(name) for name in double_cols})


class ReportSnapshotStore:
    """Report snapshots stored as CSV and partitioned by year and month. Each partition is overwritten independently."""

    DATE = {"snapshot_year": "int", "snapshot_month": "int"}

    def __init__(self, folder: Location):
        self.table = PublishedTable(folder, CSV, tuple(self.DATE))

    def replace(
        self, snapshots_df: DataFrame, dates: Iterable[tuple[int, int]]
    ) -> None:
        """Overwrite the snapshots for ``dates`` with the given report rows, which must include the ``DATE`` columns."""
        self.table.replace_partitions(
            expand_scientific_notation(snapshots_df), clear=dates
        )

    def read_all(self) -> DataFrame:
        return conform_to_schema(self.table.read(), {**PREDICTION_REPORT, **self.DATE})

    def read(self, year: int, month: int) -> DataFrame:
        partition_filter = (F.col("snapshot_year") == year) & (
            F.col("snapshot_month") == month
        )
        return self.read_all().filter(partition_filter).drop(*self.DATE)
