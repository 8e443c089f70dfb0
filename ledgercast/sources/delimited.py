"""Parse delimited files into records and fields in parallel, so that no single task has to parse a large file.

A quote opens a quoted field only as the field's first character; elsewhere, as in ``12" Pipe``, it is a literal.
A quoted field may contain separators, line breaks and escaped (doubled) quotes.

A record with an unclosed quote, or one that exceeds ``spark.ledgercast.maxRecordBytes``, is assumed to contain a
stray opening quote. Each of its lines is then treated as a separate record, so valid lines are still read, and lines
with an open quote are flagged ``unclosed``. These rules produce the same records regardless of how a file is split.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from ledgercast.operators.frames import union_by_name, use_all_cores
from ledgercast.schemas import to_ddl
from ledgercast.sources import quoting
from ledgercast.sources.folders import Location, materialize
from ledgercast.sources.formats import CSV_QUOTE_OPTIONS

# Holds the raw text of a record with too few or too many fields; null for all other records.
CORRUPT_RECORD_COLUMN = "malformed_record"
PERMISSIVE_CSV_OPTIONS = {
    **CSV_QUOTE_OPTIONS,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    # If unset, the parser drops a NUL before a quote. Use a Unicode noncharacter, which does not occur in text.
    "charToEscapeQuoteEscaping": "\ufdd0",
}

# Rejection reasons for malformed records.
WRONG_WIDTH = "wrong_width"
UNCLOSED_QUOTE = "unclosed_quote"

RECORD_BYTES_SETTING = "spark.ledgercast.maxRecordBytes"
_RECORD_BYTES = 2**24


def records_from_texts(
    files_df: DataFrame, text_col: str, source_col: str
) -> DataFrame:
    """Extract comma-separated records from a DataFrame with one row per file.

    The result has the file's ``source_col``, the raw text in ``record``, ``is_header`` for the file's first record,
    and ``unclosed``. Records are repartitioned evenly, because an input row cannot be split and may hold a large file.
    """
    lines_df = files_df.withColumns(
        {"file": F.monotonically_increasing_id(), "split": F.lit(0).cast("long")}
    )
    lines_df = _add_split_metadata(
        lines_df.withColumn("value", F.explode(F.split(text_col, "\n"))), source_col
    )
    records_df = lines_df.mapInArrow(
        partial(quoting.cut_records, entries={}, limit=_max_record_bytes(files_df)),
        quoting.RECORD_SCHEMA,
    )
    return _finalize_records(
        records_df.repartition("source", "record"),
        source_col,
        dict(files_df.dtypes)[source_col],
    )


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read a folder's files as LF-delimited lines, in splits of any size, for ``records_from_lines``."""
    metadata_exprs = (
        "_metadata.file_name",
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
    )
    return reader.text(folder, lineSep="\n").selectExpr("*", *metadata_exprs)


def records_from_lines(
    lines_df: DataFrame,
    source_col: str,
    separator: Column | str = ",",
    preamble_length: Column | int = 0,
) -> DataFrame:
    """Extract records from ``read_lines`` output, with the same columns as ``records_from_texts``.

    Skips ``preamble_length`` characters of each file's first line.

    Spark reads a multiline CSV file in a single task, because a split could start inside a quoted field. Here the
    first pass computes each split's final quote state for both possible start states, and a prefix scan over those
    transitions resolves the actual start state. The second pass extracts records within each split. Only fragments
    of records that cross a split boundary are shuffled.
    """
    lines_df, max_bytes = _with_fixed_splits(
        _add_split_metadata(lines_df, source_col, separator, preamble_length)
    ), _max_record_bytes(lines_df)
    summary_df = lines_df.mapInArrow(
        partial(quoting.survey, limit=max_bytes),
        from_arrow_schema(quoting.SPLIT_SUMMARY_SCHEMA),
    )
    summary_df = materialize(summary_df, "split-survey")
    entry_overrides = {}
    merged_dfs = []
    if not summary_df.isEmpty():
        fragments_df = _select_matching_fragments(
            _resolve_split_start_states(summary_df.drop("texts"))
        )
        entry_overrides = _collect_split_entry_overrides(fragments_df)
        merged_dfs = [_merge_record_fragments(fragments_df, summary_df)]
    records_df = lines_df.mapInArrow(
        partial(quoting.cut_records, entries=entry_overrides, limit=max_bytes),
        quoting.RECORD_SCHEMA,
    )
    return _finalize_records(
        union_by_name([records_df, *merged_dfs]), source_col, "string"
    )


def malformed_reason() -> Column:
    """Return the rejection reason for a record expanded into fields, or null if it is well formed."""
    return F.when(F.col("unclosed"), UNCLOSED_QUOTE).when(
        F.col(CORRUPT_RECORD_COLUMN).isNotNull(), WRONG_WIDTH
    )


def text_schema(fields: Sequence[str]) -> str:
    """Build a DDL schema with all ``fields`` as strings, plus the corrupt record column."""
    return to_ddl(dict.fromkeys([*fields, CORRUPT_RECORD_COLUMN], "string"))


def parse_fields(record: Column, fields: Sequence[str], separator: str = ",") -> Column:
    """Parse a record into a struct matching ``text_schema``. Empty fields become null."""
    return F.from_csv(
        record, text_schema(fields), {**PERMISSIVE_CSV_OPTIONS, "sep": separator}
    )


def expand_fields(parsed_record: Column) -> Column:
    """Expand a parsed record into columns.

    With a plain projection, Catalyst would inline the parser into every filter above it. Filters are not pushed
    below a generator, so each record is parsed only once.
    """
    return F.inline(F.array(parsed_record))


def unpack_files(
    files_df: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write each row's ``file_text`` to a separate file in a new folder."""
    writer = (
        use_all_cores(files_df, "file_id")
        .select("file_text", *partition_by)
        .write.partitionBy(*partition_by)
    )
    writer.option("maxRecordsPerFile", 1).text(folder.uri)


def _max_record_bytes(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(RECORD_BYTES_SETTING, str(_RECORD_BYTES)))


def _add_split_metadata(
    lines_df: DataFrame,
    source_col: str,
    separator: Column | str = ",",
    preamble_length: Column | int = 0,
) -> DataFrame:
    """Select each line's ``value`` along with its ``quoting.SplitMetadata`` fields."""
    format_cols = (
        F.lit(separator).alias("separator"),
        F.lit(preamble_length).alias("preamble"),
    )
    return lines_df.select(
        "value",
        F.col(source_col).cast("string").alias("source"),
        "file",
        "split",
        *format_cols,
    )


def _with_fixed_splits(lines_df: DataFrame) -> DataFrame:
    """Pin the scan's input splits. Otherwise each action recomputes them from the cores available at the time."""
    spark = lines_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            lines_df._jdf.rdd(), lines_df._jdf.schema()
        ),
        spark,
    )


def _resolve_split_start_states(summary_df: DataFrame) -> DataFrame:
    """Flag whether each split starts ``inside`` quotes and whether its file's header is still pending.

    A transition resets the quote state to a fixed value, toggles it or preserves it. A split's start state is
    therefore the end state of the last preceding reset, inverted once for each toggle since.
    """
    running_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    is_toggle = F.expr("from_outside AND NOT from_inside")
    reset_offset = F.expr(
        "if(from_outside = from_inside, int(from_outside) + swaps, NULL)"
    )
    parity_sum = F.coalesce(
        F.last(reset_offset, ignorenulls=True).over(preceding_window), F.lit(0)
    ) + F.count_if(is_toggle).over(preceding_window)
    header_pending = (F.min("split").over(running_window) == 0) & (
        F.count_if("filled").over(preceding_window) == 0
    )
    toggle_counts_df = summary_df.withColumn(
        "swaps", F.count_if(is_toggle).over(running_window)
    )
    return toggle_counts_df.withColumns(
        {"inside": parity_sum % 2 == 1, "header_due": header_pending}
    )


def _select_matching_fragments(splits_df: DataFrame) -> DataFrame:
    """Select fragments matching each split's start state, adding a ``record`` number and validity flag (``sound``)."""
    matching_fragments = F.expr(
        "filter(fragments, fragment -> fragment.begins_inside = inside)"
    )
    running_window = Window.partitionBy("file").orderBy("split", "opens")
    record_window = Window.partitionBy("file", "record")
    return (
        splits_df.select("*", F.inline_outer(matching_fragments))
        .withColumn("record", F.count_if("opens").over(running_window))
        .withColumn(
            "sound",
            F.bool_or("closes").over(record_window)
            & (F.sum("size").over(record_window) <= _max_record_bytes(splits_df)),
        )
    )


def _collect_split_entry_overrides(
    fragments_df: DataFrame,
) -> dict[tuple[int, int], quoting.Entry]:
    """Collect the start states that splits cannot infer locally: only four flags each, for a subset of scan tasks."""
    merge_flag_exprs = (
        f"count_if(sound AND {condition}) > 0" for condition in ("NOT opens", "opens")
    )
    entries_df = fragments_df.groupBy("file", "split", "header_due", "inside").agg(
        *map(F.expr, merge_flag_exprs)
    )
    overrides_df = entries_df.toDF("file", "split", *quoting.Entry._fields).where(
        "header_due OR inside OR tail_rejoined"
    )
    return {
        (file, split): quoting.Entry(*flags)
        for file, split, *flags in overrides_df.collect()
    }


def _merge_record_fragments(
    fragments_df: DataFrame, summary_df: DataFrame
) -> DataFrame:
    """Reassemble valid records that cross split boundaries."""
    texts_df = summary_df.selectExpr(
        "file", "split", "inline(arrays_zip(fragments, texts))"
    )
    join_keys = ["file", "split", "begins_inside", "opens"]
    return (
        fragments_df.where("sound")
        .join(
            texts_df.select("*", "fragments.*").select(*join_keys, "texts"), join_keys
        )
        .groupBy("source", "file", F.col("record").alias("number"))
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("split", "texts")))["texts"], "\n"
            ).alias("record"),
            F.expr("bool_or(header_due AND leads) AS is_header"),
            F.lit(False).alias("unclosed"),
        )
        .drop("file", "number")
    )


def _finalize_records(
    records_df: DataFrame, source_col: str, source_type: str
) -> DataFrame:
    """Strip the trailing carriage return, drop empty records and restore the source column's name and type."""
    text = F.col("record")
    record = (
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("record")
    )
    typed_source = F.col("source").cast(source_type).alias(source_col)
    return records_df.where(~text.isin("", "\r")).select(
        typed_source, record, "is_header", "unclosed"
    )
