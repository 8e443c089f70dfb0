"""All archives in these tests, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import random
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgercast.llm import archives, queries
from ledgercast.llm.archives import reader, zip_directory
from tests.llm.support import sort_nulls_first, create_pages_df, generate_text
from tests.support import collect_sorted_tuples


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(
    url: str, body: bytes, http_headers: str = "", declared: bytes | None = None
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n".encode() + body
    header = (
        f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n {url}\r\n"
        f"WARC-Payload-Digest: sha1:{digest(declared or body)}\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def make_wacz_archive(
    members: dict[str, list[bytes]], compression: int = zipfile.ZIP_STORED
) -> bytes:
    """Build a third-party-style WACZ file with multiple WARC members, a double-compressed index and a ZIP comment."""
    stream = io.BytesIO()
    index = [b'!meta 0 {"format": "cdxj"}\n']
    with zipfile.ZipFile(stream, "w") as archive:
        archive.comment = (
            b"a comment with PK\x05\x06 in it, and enough bytes after that"
        )
        for name, records in members.items():
            archive.writestr(f"archive/{name}", b"".join(records), compression)
            for i, data in enumerate(records):
                location = {
                    "offset": str(sum(map(len, records[:i]))),
                    "length": str(len(data)),
                    "filename": name,
                }
                index.append(
                    f"key 2024 {json.dumps({'url': f'{name}/{i}', **location})}\n".encode()
                )
        archive.writestr(
            "indexes/index.cdx.gz",
            b"".join(map(gzip.compress, index)),
            zipfile.ZIP_DEFLATED,
        )
    return stream.getvalue()


class CountingFile:
    def __init__(self, data: bytes):
        self.data, self.reads = data, []

    def size(self) -> int:
        return len(self.data)

    def read_at(self, size: int, offset: int) -> bytes:
        self.reads.append(size)
        return self.data[offset : offset + size]


@pytest.mark.parametrize("zip64", [False, True])
def test_zip_directory_locates_all_members(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    data = make_wacz_archive({"a.warc": [b"x" * 50], "é.warc": [b"y" * 5, b"z" * 3]})
    assert (b"PK\x06\x06" in data) == zip64
    # zipfile mistakes the signature in the comment for the end-of-central-directory record.
    file = pa.BufferReader(data)
    reference = zipfile.ZipFile(io.BytesIO(data.replace(b"with PK", b"with pk")))
    members = zip_directory.read_members(file)
    assert members == [
        (m.filename, m.compress_type, m.header_offset, m.compress_size)
        for m in reference.infolist()
    ]
    assert file.read_at(8, zip_directory.data_offset(file, members[1])) == b"yyyyyzzz"


def test_reads_member_count_above_zip32_limit():
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w") as archive:
        for i in range(66_000):
            archive.writestr(zipfile.ZipInfo(str(i)), b"")
    assert len(zip_directory.read_members(pa.BufferReader(stream.getvalue()))) == 66_000


def test_reads_only_requested_ranges_and_coalesces_adjacent_reads():
    records = [make_warc_record(f"u{i}", bytes(20_000)) for i in range(200)]
    file = CountingFile(make_wacz_archive({"a.warc": records}))
    entries = list(reader._read_index_entries(file))
    assert sum(file.reads) < 100_000
    file.reads.clear()
    ranges = [(entries[i]["offset"], entries[i]["length"]) for i in (7, 8, 150)]
    assert [data for _, data in reader._fetch_byte_ranges(file, ranges, 2**20)] == [
        records[7],
        records[8],
        records[150],
    ]
    assert file.reads == [len(records[7] + records[8]), len(records[150])]


@pytest.mark.parametrize(
    ("data", "complaint"),
    [
        (b"", "no ZIP directory"),
        (make_wacz_archive({"a.warc": [b"x"]})[:-5], "no ZIP directory"),
        (
            make_wacz_archive({"a.warc": [b"x"]}).replace(b"PK\x01\x02", b"PK\x01\x00"),
            "damaged",
        ),
        (
            make_wacz_archive({"a.warc": [b"x"]}, zipfile.ZIP_DEFLATED),
            "absent or compressed",
        ),
        (make_wacz_archive({}).replace(b".cdx.gz", b".txt.gz"), "no CDXJ index"),
    ],
    ids=["empty", "cut short", "bad entry", "compressed", "no index"],
)
def test_invalid_archive_raises_descriptive_error(data, complaint):
    with pytest.raises(archives.ArchiveError, match=complaint):
        list(reader._read_index_entries(pa.BufferReader(data)))


def test_reads_third_party_archive_with_encoded_and_corrupt_records(spark, tmp_path):
    gzipped = gzip.compress(b"unzipped")
    chunked = b"3;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:3],
        len(gzipped) - 3,
        gzipped[3:],
    )
    encoded = make_warc_record(
        "c", chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n"
    )
    members = {
        "plain.warc": [
            make_warc_record("a", b"one\r\n\r\ntwo"),
            make_warc_record("b", b"changed", declared=b"original"),
        ],
        "zipped.warc.gz": [gzip.compress(encoded), gzip.compress(encoded)[:-9]],
    }
    (tmp_path / "crawl 100%.wacz").write_bytes(make_wacz_archive(members))
    index_df = archives.read_index(spark, str(tmp_path))
    result_df = archives.read_records(index_df, strict=False).selectExpr(
        "url", "payload", "error IS NOT NULL"
    )
    assert collect_sorted_tuples(result_df) == [
        *[(None, None, True)] * 2,
        ("a", b"one\r\n\r\ntwo", False),
        ("c", b"unzipped", False),
    ]
    assert archives.read_records(index_df.filter("url LIKE '%/0'")).count() == 2
    with pytest.raises(Exception, match="digest that its record declares"):
        archives.read_records(index_df.filter("url = 'plain.warc/1'")).collect()


LONG_TEXT = generate_text(0, 300_000)
EDGE_CASE_PAGES = [
    (
        3,
        "https://a.example/x y\r\nWARC-Type: forged",
        "é\r\n\r\nWARC/1.1\x00",
        "response",
        None,
    ),
    (5, None, "é\r\n\r\nWARC/1.1\x00", "revisit", 3),
    (None, "", "é\r\n\r\nWARC/1.1\x00", "revisit", 3),
    (2, "u", None, "revisit", 1),
    (1, "u", "", "response", None),
    (7, "u", LONG_TEXT, "response", None),
    (7, "u", LONG_TEXT, "revisit", 7),
    (5, "u", "same id, other page", "response", None),
    (None, None, "nameless", "response", None),
]


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    pages_df = create_pages_df(spark, [page[:3] for page in EDGE_CASE_PAGES])
    assert archives.write_archives(pages_df, str(tmp_path), min_revisit_bytes) == len(
        EDGE_CASE_PAGES
    )
    records_df = archives.read_records(
        archives.read_index(spark, str(tmp_path)), split_bytes=500
    )
    result_df = archives.resolve_revisits(records_df).selectExpr(
        "int(page_id)", "payload", "record_type", "int(refers_to)"
    )
    assert collect_sorted_tuples(result_df) == sort_nulls_first(
        (
            page_id,
            (html or "").encode(),
            *(expected_fields if html or not min_revisit_bytes else ("response", None)),
        )
        for page_id, _, html, *expected_fields in EDGE_CASE_PAGES
    )
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as archive:
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == "sha256:"
                    + hashlib.sha256(archive.read(resource["path"])).hexdigest()
                )
            assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
    with pytest.raises(FileExistsError):
        archives.write_archives(pages_df, str(tmp_path))


def test_empty_input_writes_no_archive_and_reads_no_rows(spark, tmp_path):
    assert archives.write_archives(create_pages_df(spark, []), str(tmp_path)) == 0
    assert archives.resolve_revisits(
        archives.read_records(archives.read_index(spark, str(tmp_path)))
    ).isEmpty()


def test_query_round_trips_all_pages(spark, small_book):
    pages = pq.read_table(f"{small_book}/pages.parquet").to_pylist()
    payloads = {page["page_id"]: page["html"].encode() for page in pages}
    actual = collect_sorted_tuples(
        queries.archived_pages(spark, small_book).drop("url")
    )
    assert actual == [
        (page_id, len(data), digest(data), "response", None)
        for page_id, data in sorted(payloads.items())
    ]


def test_query_revisits_match_pairwise_comparison(spark, tmp_path):
    rng = random.Random(4)
    bodies = [None, "", " ", *(f"<p>{generate_text(i, 5, 'east')}" for i in range(60))]
    rows = [
        (page_id, f"u{page_id % 7}", rng.choice(bodies))
        for page_id in rng.sample(range(-99, 999), 200)
    ]
    create_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    expected = []
    for page_id, data in sorted(payloads.items()):
        canonical_id = min(
            other_id for other_id in payloads if payloads[other_id] == data
        )
        expected_fields = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(data), digest(data), *expected_fields))
    assert (
        collect_sorted_tuples(queries.archived_pages(spark, str(tmp_path)).drop("url"))
        == expected
    )
