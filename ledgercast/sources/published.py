"""Publish tables to a fixed folder in which readers see only the latest version.

Spark's overwrite mode deletes the old files before the new ones exist, so a job that fails in between loses the
output. Instead, each version is staged, committed, and then swapped in by renaming. Readers skip names that begin
with an underscore, and ``_SUCCESS`` is absent during the swap::

    ledger/ledger_year=2025/part-...parquet                           current data, visible to readers
    ledger/_editions/00000002/replaced/ledger_year=2025/part-...      files replaced by version 2
    ledger/_editions/00000002.json                                    commit record for version 2

An interrupted swap is completed the next time the table is accessed. Files are never deleted. Concurrent writes to
a table are not supported.
"""

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgercast.sources.folders import Location, read_in_small_splits
from ledgercast.sources.formats import CSV, PARQUET, FileFormat

log = logging.getLogger(__name__)

Partition = tuple[int, ...]

_EDITIONS = "_editions"
_STAGED = "staged"
_REPLACED = "replaced"
_COMPLETE = "_SUCCESS"
_VERSION_GLOB = "[0-9]" * 8


@dataclass(frozen=True)
class PublishedTable:
    """A Parquet or CSV output table that supports full and per-partition overwrites.

    Partition columns must hold integers, such as years. *Properties* are small metadata values that are committed
    with the data and carried over to later versions. Jobs use them to detect work that is already done.
    """

    folder: Location
    file_format: FileFormat = PARQUET
    partition_by: Sequence[str] = ()

    def complete(self) -> None:
        """Complete an interrupted file swap, if there is one."""
        self._record()

    def exists(self) -> bool:
        return bool(self._record())

    def properties(self) -> dict[str, Any]:
        return self._record().get("properties", {})

    def partitions(self) -> list[Partition]:
        return (
            sorted(_list_partitions(self.folder, self.partition_by))
            if self.exists()
            else []
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders that hold replaced files and incomplete writes, for cleanup."""
        self.complete()
        versions_dir = self.folder / _EDITIONS
        return [(versions_dir / name).uri for name in versions_dir.names(_VERSION_GLOB)]

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame is valid until the partitions it reads are overwritten."""
        commit = self._record()
        if not commit:
            raise FileNotFoundError(f"nothing is published at {self.folder.uri}")
        schema = StructType.fromJson(commit["schema"])
        reader = self.file_format.reader
        uri = self.folder.uri
        df = read_in_small_splits(
            self.folder.spark, lambda spark: reader(spark, schema).load(uri)
        )
        return (
            df.selectExpr(*(f"`{name}`" for name in schema.names))
            if self.partition_by
            else df
        )

    def replace(self, rows: DataFrame, **properties: Any) -> "PublishedTable":
        """Overwrite the entire table with ``rows``."""
        return self.replace_partitions(rows, self.partitions(), **properties)

    def replace_partitions(
        self,
        rows: DataFrame,
        clear: Iterable[Partition] = (),
        describe: (
            Callable[[DataFrame, Sequence[Partition]], dict[str, Any]] | None
        ) = None,
        **properties: Any,
    ) -> "PublishedTable":
        """Overwrite the partitions present in ``rows`` or listed in ``clear``, leaving the others unchanged.

        ``describe`` receives the staged rows and their partitions, and returns extra properties to commit with them.
        """
        properties = self.properties() | properties
        version_dir = self._next_edition()
        staging_dir = version_dir / _STAGED
        self.file_format.write(rows, staging_dir.uri, self.partition_by)
        if not (staging_dir / _COMPLETE).exists():
            (staging_dir / _COMPLETE).create_text("")

        staged_partitions = _list_partitions(staging_dir, self.partition_by)
        if describe is not None:
            properties |= describe(
                self.file_format.reader(staging_dir.spark, rows.schema).load(
                    staging_dir.uri
                ),
                staged_partitions,
            )
        paths_to_replace = [
            _COMPLETE,
            *self._entries(self.folder, {*staged_partitions, *clear}),
        ]
        commit = {
            "schema": rows.schema.jsonValue(),
            "properties": properties,
            "outgoing": [
                path for path in paths_to_replace if (self.folder / path).exists()
            ],
            "incoming": [*self._entries(staging_dir, staged_partitions), _COMPLETE],
        }
        Location(version_dir.spark, f"{version_dir.uri}.json").create_text(
            json.dumps(commit)
        )
        self._swap_in(version_dir, commit)
        log.info("published %s", self.folder.uri)
        return self

    def _next_edition(self) -> Location:
        """Return the next version's folder. Uncommitted versions count too, so a failed write is never reused."""
        versions_dir = self.folder / _EDITIONS
        existing_versions = [
            int(name[:8]) for name in versions_dir.names(f"{_VERSION_GLOB}*", last=1)
        ]
        return versions_dir / f"{max(existing_versions, default=0) + 1:08d}"

    def _record(self) -> dict[str, Any]:
        """Return the latest commit record, first completing its swap if it is still pending."""
        versions_dir = self.folder / _EDITIONS
        for name in versions_dir.names(f"{_VERSION_GLOB}.json", last=1):
            commit = json.loads((versions_dir / name).read_text())
            version_dir = versions_dir / name.removesuffix(".json")
            if (version_dir / _STAGED / _COMPLETE).exists():
                self._swap_in(version_dir, commit)
            return commit
        return {}

    def _swap_in(self, version_dir: Location, commit: Mapping[str, Any]) -> None:
        _move_pending_entries(commit["outgoing"], self.folder, version_dir / _REPLACED)
        _move_pending_entries(commit["incoming"], version_dir / _STAGED, self.folder)

    def _entries(self, folder: Location, partitions: Iterable[Partition]) -> list[str]:
        """Return the partitions' relative paths, or all visible files if the table is unpartitioned."""
        if not self.partition_by:
            return folder.names("[^_.]*")
        return [
            "/".join(map("{}={}".format, self.partition_by, partition))
            for partition in sorted(partitions)
        ]


def _move_pending_entries(
    entries: Sequence[str], source: Location, target: Location
) -> None:
    """Move the entries in order, skipping any that already exist in ``target``."""
    for parent in {entry.rpartition("/")[0] for entry in entries}:
        (target / parent).make_folder()
    for entry in entries:
        if not (target / entry).exists():
            (source / entry).move_to(target / entry)


def _list_partitions(folder: Location, columns: Sequence[str]) -> list[Partition]:
    if not columns:
        return [()]
    return [
        (int(name.partition("=")[2]), *subpartition)
        for name in folder.names(f"{columns[0]}=*")
        for subpartition in _list_partitions(folder / name, columns[1:])
    ]


def publish_csv(report: DataFrame, folder: Location) -> PublishedTable:
    """Publish a report as CSV with a header, replacing the previous version."""
    return PublishedTable(folder, CSV).replace(report)


def publish_parquet(rows: DataFrame, folder: Location) -> PublishedTable:
    """Publish a table as Parquet, replacing the previous version."""
    return PublishedTable(folder).replace(rows)
