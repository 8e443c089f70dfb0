"""Read WACZ files without extracting them: load their indexes, then fetch only the required byte ranges.

The index is a DataFrame. Filter it by URL, type or date before ``read_records`` to fetch only matching records.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgercast.llm.archives.records import parse_record, sha1_base32
from ledgercast.llm.archives.zip_directory import (
    STORED,
    ArchiveError,
    data_offset,
    open_archive,
    read_lines,
    read_members,
)
from ledgercast.llm.rows import salted_join
from ledgercast.sources.folders import materialize

# Records in the same split go to one task, which coalesces their reads unless the gap exceeds MAX_GAP_BYTES.
SPLIT_BYTES = 2**22
MAX_GAP_BYTES = 2**14
BATCH_BYTES = 2**23

_INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        **dict.fromkeys(["url", "timestamp", "mime", "digest"], pa.string()),
    }
)
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
}
_PAYLOAD_FIELDS = {
    "payload": pa.binary(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        **_PAYLOAD_FIELDS,
    }
).append(pa.field("error", pa.string()))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CDXJ indexes of the ``.wacz`` files in a folder, returning one row per indexed record.

    ``archive``, ``offset`` and ``length`` locate the record within the ZIP file itself; ``url``, ``timestamp``,
    ``mime`` and ``digest`` come from the index. Returns an empty DataFrame if there are no archives. Raises
    ``ArchiveError`` if a file lacks a central directory or index, or if its WARC members are ZIP-compressed.
    """
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files_df.select("path").mapInArrow(
        _list_records, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_records(
    index_df: DataFrame, strict: bool = True, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the record for each index row, returning its main headers, ``payload``, payload size and SHA-1 digest.

    Large archives are read in parallel in splits of ``split_bytes``. Revisit records have no payload until
    ``resolve_revisits`` is applied. A corrupt record or digest mismatch raises ``ArchiveError`` when ``strict``
    is set, and otherwise produces a row with the record's location and the ``error``.
    """
    # Index rows are much smaller than the records they point to, so AQE must not coalesce their partitions.
    num_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    locations_df = index_df.select("archive", "offset", "length")
    splits_df = locations_df.repartition(
        num_partitions, "archive", F.expr(f"offset div {split_bytes}")
    )
    read_partition = partial(_read_ranges, strict=strict, split_bytes=split_bytes)
    return splits_df.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill revisit records' payload columns from their originals, and add the original page ID as ``refers_to``.

    Drop ``payload`` first if only sizes and digests are needed. These columns remain null for revisits whose
    original record is not in the input.
    """
    records_df = materialize(records_df, "records")
    payload_columns = [name for name in _PAYLOAD_FIELDS if name in records_df.columns]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits_df = records_df.where(~is_revisit)
    originals_df = non_revisits_df.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_columns
    )
    originals_df = originals_df.dropDuplicates(["refers_to_record"])
    revisits_df = salted_join(
        records_df.where(is_revisit).drop(*payload_columns),
        originals_df,
        ["refers_to_record"],
        "offset",
        "left",
    )
    return non_revisits_df.unionByName(revisits_df, allowMissingColumns=True)


def _list_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            with open_archive(archive) as file:
                yield from _to_record_batches(
                    (
                        {"archive": archive, **entry}
                        for entry in _read_index_entries(file)
                    ),
                    _INDEX_SCHEMA,
                )
        except (ValueError, zlib.error) as error:
            raise ArchiveError(f"{archive}: {error}") from error


def _read_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    members = read_members(file)
    indexes = [
        member
        for member in members
        if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if not indexes:
        raise ArchiveError("it has no CDXJ index")
    stored_members = (
        member
        for member in members
        if member.name.startswith("archive/") and member.method == STORED
    )
    member_offsets = {
        member.name.removeprefix("archive/"): data_offset(file, member)
        for member in stored_members
    }
    for line in (line for index in indexes for line in read_lines(file, index)):
        if line.strip() and not line.startswith(b"!"):
            _, timestamp, entry_json = line.decode().split(" ", 2)
            entry = json.loads(entry_json)
            if entry.get("filename") not in member_offsets:
                raise ArchiveError(
                    f"its index names {entry.get('filename')}, which is absent or compressed"
                )
            offset = member_offsets[entry["filename"]] + int(entry["offset"])
            yield {
                **entry,
                "timestamp": timestamp,
                "offset": offset,
                "length": int(entry["length"]),
            }


def _read_ranges(
    batches: Iterator[pa.RecordBatch], strict: bool, split_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        locations = (
            location
            for batch in batches
            for location in zip(*batch.to_pydict().values())
        )
        for archive, group in groupby(locations, itemgetter(0)):
            with open_archive(archive) as file:
                for offset, data in _fetch_byte_ranges(
                    file, (location[1:] for location in group), split_bytes
                ):
                    yield {
                        "archive": archive,
                        "offset": offset,
                        **_fields(data, f"{archive} at {offset}", strict),
                    }

    return _to_record_batches(iter_rows(), _RECORD_SCHEMA)


def _fetch_byte_ranges(
    file: pa.NativeFile, ranges: Iterable[tuple[int, int]], max_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, data)`` for ranges sorted by offset, coalescing nearby ranges into a single read."""

    def read_group(group: list[tuple[int, int]]) -> Iterator[tuple[int, bytes]]:
        start = min(group[0][0], file.size())
        data = file.read_at(min(max(map(sum, group)), file.size()) - start, start)
        return (
            (offset, data[offset - start : offset - start + length])
            for offset, length in group
        )

    group = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > MAX_GAP_BYTES
            or offset + length - group[0][0] > max_bytes
        ):
            yield from read_group(group)
            group = []
        group.append((offset, length))
    yield from read_group(group)


def _fields(data: bytes, location: str, strict: bool) -> dict:
    try:
        record = parse_record(data)
        fields = {
            column: record.headers.get(header)
            for column, header in _HEADER_COLUMNS.items()
        }
        if fields["record_type"] == "revisit":
            return fields
        payload = record.payload()
        digest = sha1_base32(payload)
        algorithm, _, expected = record.headers.get(
            "warc-payload-digest", ""
        ).partition(":")
        if (
            algorithm == "sha1"
            and len(expected) == 32
            and expected != digest
            and expected != sha1_base32(record.body)
        ):
            raise ArchiveError(
                "the payload does not have the digest that its record declares"
            )
        return {
            **fields,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    except (ValueError, zlib.error) as error:
        if strict:
            raise ArchiveError(f"{location}: {error}") from error
        return {"error": str(error)}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, estimated_bytes = [], 0
    for row in rows:
        batch.append(row)
        estimated_bytes += 1024 + row.get("payload_bytes", 0)
        if estimated_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
