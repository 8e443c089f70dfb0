"""Read the raw planning sheets submitted by planners.

A ``.txt`` sheet has a banner line followed by tab-separated text. All other sheets have a fixed-length preamble
followed by comma-separated text. Both formats then have a header and 17 fields per record.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.operators.frames import coerce_types
from ledgercast.schemas import PLAN_LINE
from ledgercast.sources import delimited
from ledgercast.sources.folders import Location, materialize
from ledgercast.sources.published import publish_parquet

log = logging.getLogger(__name__)

PREAMBLE_LENGTH = 15
_WHOLE_LINE = 2**31 - 1
_FIELDS = (*PLAN_LINE, "plan_zone")


def read_plan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all sheets in a folder, regardless of year, size or format.

    Each record has its ``file_name``, its typed fields and, if malformed, a ``rejection`` reason and the raw
    ``rejected_record``. Sheets without their original file names may be in partition folders such as ``extension=csv``.
    """
    lines_df = delimited.read_lines(spark.read, folder)
    if "extension" in lines_df.columns:
        lines_df = lines_df.withColumn(
            "file_name", F.concat_ws(".", "file_name", "extension")
        )
    is_tsv = F.col("file_name").endswith(".txt")
    separator = F.when(is_tsv, "\t").otherwise(",")
    preamble_length = F.when(is_tsv, _WHOLE_LINE).otherwise(PREAMBLE_LENGTH)
    tsv_fields, csv_fields = (
        delimited.parse_fields(F.col("record"), _FIELDS, sep) for sep in "\t,"
    )
    records_df = (
        delimited.records_from_lines(lines_df, "file_name", separator, preamble_length)
        .filter("NOT is_header")
        .select(
            "*",
            delimited.expand_fields(F.when(is_tsv, tsv_fields).otherwise(csv_fields)),
        )
        .withColumn("rejection", delimited.malformed_reason())
        .selectExpr(
            "file_name",
            *PLAN_LINE,
            "rejection",
            "if(rejection IS NULL, NULL, record) AS rejected_record",
        )
    )
    return coerce_types(records_df, PLAN_LINE)


def read_plan_folder(
    spark: SparkSession, folder: str, quarantine: Location | None = None
) -> DataFrame:
    """Read the valid, typed rows of all sheets in a folder.

    Malformed records, such as a sheet's trailing total row with too few fields, are dropped. Their counts are logged
    as a warning, and the records are published to ``quarantine`` if provided.
    """
    records_df = materialize(read_plan_records(spark, folder), "plan-records")
    rejected_df = records_df.filter("rejection IS NOT NULL").drop(*PLAN_LINE)
    if rejection_counts := dict(rejected_df.groupBy("rejection").count().collect()):
        log.warning("plan records in %s were set aside: %s", folder, rejection_counts)
    if quarantine is not None:
        publish_parquet(rejected_df, quarantine)
    return records_df.filter("rejection IS NULL").select(*PLAN_LINE)


def with_extension(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("extension", F.substring_index("file_name", ".", -1))
