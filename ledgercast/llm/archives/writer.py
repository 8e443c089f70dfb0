"""Write web pages to WACZ files, one per task, storing duplicate payloads only once."""

import base64
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.archives.records import format_record, sha1_base32
from ledgercast.llm.archives.zip_directory import resolve_filesystem
from ledgercast.llm.arrays import slice_texts_by_bytes
from ledgercast.llm.rows import apply_dedup_decisions, row_key, salted_join
from ledgercast.sources.folders import Location, materialize

NO_URL = "about:blank"
WARC_NAME = "data.warc.gz"
MAX_BATCH_TEXT_BYTES = 2**22
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``, and return the record count.

    Pages with identical html of at least ``min_revisit_bytes`` in UTF-8 are deduplicated: the smallest id gets a
    response record and the rest get revisit records. Null ids sort last, and duplicate rows yield only one response.
    Null html becomes an empty payload, and a missing URL is written as ``about:blank``. Empty input writes no files.
    Pages are never truncated, and extra columns are ignored regardless of their names.

    The folder must not already contain archives and must be accessible to tasks through an Arrow filesystem. Each
    file is renamed to its final path only once complete, and a retried task overwrites its own output.
    """
    target = Location(pages.sparkSession, folder)
    if target.names("*.wacz", last=1):
        raise FileExistsError(f"{folder} already holds archives")
    target.make_folder()
    pages = pages.select(
        "page_id",
        F.col("url").cast("string"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    key = row_key("page_id", "url", "html").alias("row_key")

    duplicates = _find_duplicate_payloads(pages.select("*", key), min_revisit_bytes)
    eligible = F.octet_length("html") >= min_revisit_bytes
    responses = apply_dedup_decisions(
        pages.filter(eligible), duplicates, "page_id", "url", "html"
    )
    if min_revisit_bytes > 0:
        responses = responses.union(pages.filter(~eligible))
    revisits = duplicates.filter(~F.col("kept")).drop("kept")
    records = responses.select("*", key).unionByName(revisits, allowMissingColumns=True)

    moment = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write = partial(
        _write_partition,
        folder=target.qualified(),
        moment=moment,
        min_revisit_bytes=min_revisit_bytes,
    )
    return (
        records.mapInArrow(write, "records long").agg(F.sum("records")).first()[0] or 0
    )


def _find_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return metadata for pages that share a payload, each with the ``original`` page that stores it."""
    metadata = pages.selectExpr(
        "page_id",
        "url",
        "row_key",
        "unhex(sha1(html)) AS sha1",
        "octet_length(html) AS size",
        "xxhash64(html) AS hash",
    )
    metadata = metadata.filter(F.col("size") >= min_bytes).withColumn(
        "row", F.monotonically_increasing_id()
    )
    metadata = materialize(metadata, "payloads")
    # SHA-1 collisions can be crafted, so require a second hash to match as well.
    keys = ["sha1", "hash"]
    first = F.min(
        F.struct(
            F.isnull("page_id").alias("unnamed"), "page_id", "row_key", "url", "row"
        )
    )
    groups = (
        metadata.groupBy(keys)
        .agg(first.alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = salted_join(metadata, groups, keys, spread_by="row").withColumn(
        "kept", F.expr("row = original.row")
    )
    return materialize(
        duplicates.select(
            "page_id", "url", "row_key", "sha1", "size", "original", "kept"
        ),
        "copies",
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    moment: datetime,
    min_revisit_bytes: int,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[span]
        for batch in batches
        for span in slice_texts_by_bytes(batch["html"], MAX_BATCH_TEXT_BYTES)
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    first_page = next(pages, None)
    if first_page is None:
        return
    date = moment.strftime("%Y-%m-%dT%H:%M:%SZ")
    records = (
        _build_page_record(page, date, min_revisit_bytes)
        for page in chain([first_page], pages)
    )
    file_system, path = resolve_filesystem(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        record_count = _write_package(stream, records, date)
    file_system.move(
        temp_path, f"{path}/pages-{TaskContext.get().partitionId():07d}.wacz"
    )
    yield pa.record_batch({"records": [record_count]})


def _build_page_record(
    page: dict, date: str, min_revisit_bytes: int
) -> tuple[bytes, dict]:
    """Build the WARC record and index entry for a page."""
    original = page["original"]
    url = _sanitize_url(page["url"])
    payload = (page["html"] or "").encode()
    digest = "sha1:" + (
        base64.b32encode(page["sha1"]).decode() if original else sha1_base32(payload)
    )
    may_be_revisited = not original and len(payload) >= min_revisit_bytes
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": (
            _record_id(page["row_key"], date)
            if may_be_revisited
            else f"<{uuid.uuid4().urn}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["row_key"], date),
            "WARC-Refers-To-Target-URI": _sanitize_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    block = _HTTP_HEAD % (page["size"] if original else len(payload)) + payload
    entry = {
        "url": url,
        "mime": "warc/revisit" if original else "text/html",
        "status": 200,
        "digest": digest,
    }
    return format_record(headers, block), entry


def _write_package(
    stream: pa.NativeFile, records: Iterable[tuple[bytes, dict]], date: str
) -> int:
    """Stream records into a WACZ package and return their count. Only the index and page list are buffered."""
    index, resources = [], []
    page_list = [
        _json_line({"format": "json-pages-1.0", "id": "pages", "title": "All pages"})
    ]

    def index_records() -> Iterator[bytes]:
        offset, timestamp = 0, re.sub(r"\D", "", date)
        for record, entry in records:
            location = {"offset": offset, "length": len(record), "filename": WARC_NAME}
            index.append(
                f"{_surt_key(entry['url'])} {timestamp} ".encode()
                + _json_line(entry | location)
            )
            page_list.append(_json_line({"url": entry["url"], "ts": date}))
            offset += len(record)
            yield record

    with zipfile.ZipFile(stream, "w") as package:

        def write_member(path: str, chunks: Iterable[bytes]) -> None:
            digest = hashlib.sha256()
            with package.open(path, "w", force_zip64=True) as member:
                for chunk in chunks:
                    member.write(chunk)
                    digest.update(chunk)
            name = path.rpartition("/")[2]
            size = package.getinfo(path).file_size
            resources.append(
                {
                    "name": name,
                    "path": path,
                    "hash": f"sha256:{digest.hexdigest()}",
                    "bytes": size,
                }
            )

        write_member(f"archive/{WARC_NAME}", index_records())
        write_member("indexes/index.cdx", sorted(index))
        write_member("pages/pages.jsonl", page_list)
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        write_member("datapackage.json", [_json_line(manifest)])
    return len(index)


def _json_line(value: dict) -> bytes:
    return json.dumps(value).encode() + b"\n"


def _record_id(key: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {key}').urn}>"


def _sanitize_url(url: str | None) -> str:
    """Percent-encode whitespace and control characters that could break a header or an index line."""
    return re.sub(r"[\s\x00-\x1f]", lambda match: quote(match[0]), url or NO_URL)


def _surt_key(url: str) -> str:
    """Return the URL's SURT index sort key, with the host labels reversed: ``com,example)/page``."""
    host, rest = re.match(
        r"(?:[a-z]+://)?(?:www\.)?([^/?#]*)([^#]*)", url.lower()
    ).groups()
    return f"{','.join(reversed(host.split('.')))}){rest or '/'}"
