"""The Parquet and CSV output formats, with options for a lossless round trip."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting: a quote is escaped by doubling it, and a backslash is a literal character.
CSV_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}
NO_TRIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with its read and write options."""

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: StructType | str) -> DataFrameReader:
        return spark.read.format(self.name).options(**self.read_options).schema(schema)

    def write(self, df: DataFrame, uri: str, partition_by: Sequence[str] = ()) -> None:
        """Write the DataFrame to ``uri``, which must not already exist."""
        df.write.format(self.name).options(**self.write_options).partitionBy(
            *partition_by
        ).save(uri)


PARQUET = FileFormat("parquet")

# Multiline CSV files are not splittable, so this limits how much a single task has to read.
CSV_RECORDS_PER_FILE = 200_000

# UTF-8 with a header in every file. Null is written as an empty field, and an empty string as a pair of quotes.
CSV = FileFormat(
    "csv",
    read_options={
        **CSV_QUOTE_OPTIONS,
        "header": "true",
        "multiLine": "true",
        # Fail if a file's header does not match the schema, instead of silently misaligning columns.
        "enforceSchema": "false",
        # By default Spark also reads quoted empty strings as null. A Unicode noncharacter sentinel keeps them distinct.
        "nullValue": "\ufdd0null\ufdd0",
    },
    write_options={
        **CSV_QUOTE_OPTIONS,
        **NO_TRIM_OPTIONS,
        "header": "true",
        "lineSep": "\n",
        "maxRecordsPerFile": str(CSV_RECORDS_PER_FILE),
    },
)
