"""Tests for WARC archives and the capture index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import random
import re
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from chaintape.llm import capture_index, warc
from chaintape.llm.gzip_files import MemberWriter, scan_members
from tests.compare import assert_same_rows, to_sorted_rows

COPY, SHORT = "é" * 50, "x" * 99
PAGES = [
    (5, "http://a.example/copy", COPY),
    (3, "https://www.A.example/first#top", COPY),
    (3, "https://www.A.example/first#top", COPY),
    (None, "http://a.example/no-id", COPY),
    (6, "http://b.a.example/short", SHORT),
    (7, "http://b.a.example/short", SHORT),
    (8, None, None),
    (9, "", ""),
    (10, "http://c.example/ä b\r\nWARC-Type: other", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    (11, "http://ab.example/long", "<p>long</p>" * 300_000),
    *((100 + n, "http://hot.example/", f"version {n}") for n in range(60)),
    *((200 + n, f"http://site{n}.example/", f"site {n}") for n in range(60)),
]


@pytest.fixture(scope="module")
def pages(spark):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    return df.withColumns(
        {name: lit(1) for name in ("digest", "payload", "original", "low")}
    )


@pytest.fixture(scope="module")
def folder(spark, pages, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("crawl") / "with space")
    warc.write_archives(pages, path, datetime(2024, 3, 5, tzinfo=UTC), file_bytes=4000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    capture_index.build_index(session, path, block_lines=7)
    return path


def test_all_pages_round_trip_through_index(pages, folder):
    records_df = warc.fetch_records(capture_index.lookup_urls(pages, folder), folder)
    expected = [
        (
            n,
            *(("revisit", 3) if n in (5, None) else ("response", None)),
            (html or "").encode(),
        )
        for n, _, html in PAGES
    ]
    assert_same_rows(records_df.drop("url"), expected)


def test_archives_are_standard_gzip_with_one_payload_per_response(spark, folder):
    archives = sorted(Path(folder, "archives").iterdir())
    content = b"".join(gzip.decompress(archive.read_bytes()) for archive in archives)
    record_types = re.findall(rb"\r\nWARC-Type: (\w+)", content)
    assert len(record_types) == len(PAGES) + len(archives)
    assert record_types.count(b"warcinfo") == len(archives) > 4
    assert content.count(COPY.encode()) == 2
    (original_id,) = set(re.findall(rb"WARC-Refers-To: (\S+)", content))
    assert b"WARC-Type: response\r\nWARC-Record-ID: " + original_id in content
    expected = [
        (n, b"" if n in (5, None) else (html or "").encode()) for n, _, html in PAGES
    ]
    assert_same_rows(
        warc.scan_archives(spark, folder).select("page_id", "payload"), expected
    )


def test_lookups_return_each_matching_capture_once(spark, folder):
    def lookup_page_ids(lookup, column, *values):
        keys_df = spark.createDataFrame(
            [(value,) for value in values], f"{column} string"
        )
        return [
            page_id for (page_id,) in to_sorted_rows(lookup(keys_df, folder), "page_id")
        ]

    urls = (
        "HTTPS://hot.example",
        "http://hot.example:80/",
        "http://aaa.test",
        "http://zz.aa",
    )
    assert lookup_page_ids(capture_index.lookup_urls, "url", *urls) == list(
        range(100, 160)
    )
    prefixes = "example,a)", "example,a)/f", "example,a,", None
    assert lookup_page_ids(capture_index.lookup_prefixes, "prefix", *prefixes) == [
        None,
        3,
        3,
        5,
        6,
        7,
    ]
    assert len(list(Path(folder, "index", "blocks").iterdir())) > 1


def test_broad_prefix_lookup_is_distributed_across_partitions(spark, folder):
    captures_df = capture_index.lookup_prefixes(
        spark.sql("SELECT 'example,' AS prefix"), folder
    )
    partition_ids = [
        partition_id
        for (partition_id,) in captures_df.select(spark_partition_id()).collect()
    ]
    assert len(partition_ids) == len(PAGES) - 2 and len(set(partition_ids)) > 1


def test_url_keys_start_with_reversed_host(spark):
    expected_keys = {
        "https://user@www.Shop.example.com/A?b=1#c": "com,example,shop)/a?b=1",
        "http://example.com.:8080?q": "com,example:8080)/?q",
        "example.com:443": "com,example)/",
        "http://example.com/a b": "com,example)/a%20b",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert (
        dict(urls_df.select("url", capture_index.url_key(col("url"))).collect())
        == expected_keys
    )


def test_writes_are_idempotent_and_failed_write_leaves_no_file(tmp_path):
    for _ in range(2):
        with MemberWriter(tmp_path.as_uri(), ".gz") as writer:
            members = [(*writer.add(content), content) for content in (b"one", b"two")]
    with pytest.raises(KeyboardInterrupt), MemberWriter(tmp_path.as_uri(), ".gz"):
        raise KeyboardInterrupt
    assert [file.name for file in tmp_path.iterdir()] == [writer.name]
    assert list(scan_members(tmp_path.as_uri(), writer.name)) == members


def test_rejects_truncated_data_and_overwrites(pages, folder, tmp_path):
    # Deliberately truncate the gzip member.
    (tmp_path / "cut.gz").write_bytes(gzip.compress(b"member")[:-3])
    with pytest.raises(ValueError, match="ends within"):
        list(scan_members(tmp_path.as_uri(), "cut.gz"))
    with pytest.raises(ValueError, match="whole"):
        warc.parse_record(warc.format_record({}, b"block")[:-5])
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, folder)


def test_catalog_rebuilt_from_archives_matches_original(spark, folder, tmp_path):
    shutil.copytree(Path(folder, "archives"), tmp_path / "archives")
    rebuilt_df = warc.catalog_archives(spark, str(tmp_path))
    original_df = warc.read_captures(spark, folder)
    assert_same_rows(rebuilt_df.drop("url"), original_df.drop("url"))


def test_indexes_and_reads_third_party_archives(spark, tmp_path):
    def build_member(record_type: str, url: str, block: bytes, *headers: str) -> bytes:
        lines = [
            "WARC/1.0",
            f"warc-type: {record_type}",
            f"WARC-Target-URI:\r\n <{url}>",
            *headers,
        ]
        header_text = "\r\n".join([*lines, f"Content-Length: {len(block)}"])
        return gzip.compress(b"%s\r\n\r\n%s\r\n\r\n" % (header_text.encode(), block))

    body = random.Random(1).randbytes(200_000)
    status = b"HTTP/1.1 200 OK\r\n\r\n"
    sha1 = f"sha1:{base64.b32encode(hashlib.sha1(body).digest()).decode()}"
    http = "Content-Type: application/http"
    digest = f"WARC-Payload-Digest: {sha1}"
    archives = {
        "day 1.warc.gz": [
            build_member(
                "request", "http://a.example/1", b"GET /1 HTTP/1.1\r\n\r\n", http
            ),
            build_member("response", "http://a.example/1", status + body, http, digest),
            build_member("resource", "http://a.example/2", b"no\r\n\r\nheaders"),
        ],
        "day 2.warc.gz": [
            build_member("revisit", "http://a.example/3", status, http, digest),
            build_member(
                "revisit",
                "http://a.example/4",
                status,
                http,
                "WARC-Payload-Digest: sha1:AA",
            ),
        ],
        "notes.txt": [b"not an archive"],
    }
    (tmp_path / "archives").mkdir()
    for name, members in archives.items():
        (tmp_path / "archives" / name).write_bytes(b"".join(members))
    folder = str(tmp_path)
    captures_df = warc.catalog_archives(spark, folder)
    capture_index.build_index(spark, folder)
    records_df = warc.fetch_records(
        capture_index.lookup_urls(captures_df, folder), folder
    )
    assert to_sorted_rows(records_df, "url", "record_type", "payload") == [
        ("http://a.example/1", "response", body),
        ("http://a.example/2", "resource", b"no\r\n\r\nheaders"),
        ("http://a.example/3", "revisit", body),
        ("http://a.example/4", "revisit", None),
    ]
    assert not warc.matches_digest(body[1:], sha1)
