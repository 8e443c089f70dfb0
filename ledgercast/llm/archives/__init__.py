"""Web archives packaged as ZIP files (WACZ): WARC records and their index, accessed with byte-range reads."""

from ledgercast.llm.archives.reader import read_index, read_records, resolve_revisits
from ledgercast.llm.archives.writer import write_archives
from ledgercast.llm.archives.zip_directory import ArchiveError

__all__ = [
    "ArchiveError",
    "read_index",
    "read_records",
    "resolve_revisits",
    "write_archives",
]
