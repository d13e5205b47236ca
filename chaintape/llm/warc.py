"""Read and write web pages as WARC 1.1 archives, deduplicating payloads with revisit records.

Each record is a separate gzip member, so it can be read given only its offset and length. Archives
written the same way by other crawlers can be catalogued and then read with the same functions.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    octet_length,
    sha2,
    struct,
    substring_index,
    when,
)

from chaintape.llm.batches import map_records, to_valid_utf8
from chaintape.llm.gzip_files import MemberReader, MemberWriter, scan_members
from chaintape.sources import files
from chaintape.sources.scratch import create_scratch_folder, stage

CAPTURE_SCHEMA = (
    "page_id long, url string, record_type string, digest string, "
    "file string, offset long, length long"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_RECORD_TYPES = ("response", "resource", "revisit")
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_RECORDS_PER_FILE = 100_000
_READ_BATCH_SIZE = 4096


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row under ``folder``, which must not exist, and return the captures.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the
    smallest id are written as responses, and the rest as revisit records. Null HTML becomes an
    empty payload, and a null or empty URL becomes ``about:blank``. A row with a null id is never
    the target of a revisit.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    payloads_df = pages.select(
        col(id_col).cast("long").alias("page_id"),
        target_url(url_col).alias("url"),
        to_valid_utf8(html_col).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    digest_groups = payloads_df.filter(
        octet_length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    original_page = F.min(when(col("page_id").isNotNull(), struct("page_id", "url")))
    originals_df = digest_groups.agg(
        original_page.alias("original"), count("*").alias("copies")
    )
    write_partition = partial(
        _write_records,
        folder=_archives_folder(spark, folder),
        date=(captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        file_bytes=file_bytes,
    )
    with create_scratch_folder(spark, "originals") as scratch_folder:
        revisit_targets_df = stage(
            originals_df.filter("copies > 1").drop("copies"), scratch_folder
        )
        captures_df = map_records(
            payloads_df.join(revisit_targets_df, "digest", "left"),
            write_partition,
            CAPTURE_SCHEMA,
        )
        captures_df.write.parquet(f"{folder}/captures")
    return read_captures(spark, folder)


def catalog_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index the pages in the ``.warc.gz`` files under ``folder/archives`` and return the captures.

    Files are streamed on the executors and are not modified. Request and metadata records are
    skipped, pages from other crawlers have a null id, and a corrupt file raises an error.
    """
    files_df = spark.read.load(
        f"{folder}/archives", "binaryFile", pathGlobFilter="*.warc.gz"
    )
    file_names_df = files_df.select(substring_index("path", "/", -1).alias("file"))
    scan_partition = partial(_scan_partition, folder=_archives_folder(spark, folder))
    map_records(file_names_df, scan_partition, CAPTURE_SCHEMA).write.parquet(
        f"{folder}/captures"
    )
    return read_captures(spark, folder)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table of record locations. Files not listed in it are orphans from failed tasks."""
    return spark.read.schema(CAPTURE_SCHEMA).parquet(f"{folder}/captures")


def target_url(url_col: str) -> Column:
    """Return a page's URL as archived: valid UTF-8, or ``about:blank`` if null or empty."""
    return coalesce(nullif(to_valid_utf8(url_col), lit("")), lit(_PLACEHOLDER_URL))


def fetch_records(captures: DataFrame, folder: str) -> DataFrame:
    """Fetch the records matched by a capture index lookup, using a range read for each.

    A revisit resolves to the payload of its original response, or null if that response is not in
    these archives. A payload digest mismatch raises an error.
    """
    archives_folder = _archives_folder(captures.sparkSession, folder)
    return map_records(
        captures, partial(_fetch_partition, folder=archives_folder), RECORD_SCHEMA
    )


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all pages as stored; revisits have no payload. Files are streamed, one per task."""
    file_names_df = read_captures(spark, folder).select("file").distinct()
    scan_partition = partial(_scan_partition, folder=_archives_folder(spark, folder))
    return map_records(
        file_names_df.repartition(max(file_names_df.count(), 1)),
        scan_partition,
        RECORD_SCHEMA,
    )


def format_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}.items()
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into headers, keyed by lowercase name, and content minus HTTP headers."""
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("not one whole WARC record")
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    return headers, (
        body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]
    )


def matches_digest(payload: bytes, expected_digest: str) -> bool:
    """Return whether a payload matches a digest such as ``sha1:...``, encoded as hex or base32."""
    algorithm, _, value = expected_digest.lower().partition(":")
    digest = hashlib.new(algorithm.replace("-", ""), payload).digest()
    encoded_digests = digest.hex(), base64.b32encode(digest).decode().lower().rstrip(
        "="
    )
    return value.rstrip("=") in encoded_digests


def _archives_folder(spark: SparkSession, folder: str) -> str:
    return f"{files.qualify_path(spark, folder)}/archives"


def _write_records(pages: Iterator[dict], folder: str, date: str, file_bytes: int):
    for first_page in pages:
        captures = []
        with MemberWriter(folder, ".warc.gz") as writer:
            writer.add(_build_warcinfo_record(first_page, date))
            for page in chain([first_page], pages):
                record_type, record = _build_page_record(page, date)
                offset, length = writer.add(record)
                metadata = {name: page[name] for name in ("page_id", "url", "digest")}
                captures.append(
                    metadata
                    | dict(record_type=record_type, offset=offset, length=length)
                )
                if offset + length >= file_bytes or len(captures) == _RECORDS_PER_FILE:
                    break
        for capture in captures:
            yield capture | {"file": writer.name}


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _build_warcinfo_record(first_page: dict, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, first_page["page_id"], first_page["digest"]),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        headers, b"software: chaintape\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> tuple[str, bytes]:
    def build_record_id(capture: dict) -> str:
        return _record_id(date, capture["page_id"], capture["url"], page["digest"])

    original = page["original"]
    payload = page["payload"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": quote(original["url"], punctuation),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = (
        http_template % len(payload) + _BLANK_LINE + (b"" if is_revisit else payload)
    )
    return headers["WARC-Type"], format_record(headers, block)


def _record_to_row(headers: dict[str, str], payload: bytes) -> dict:
    page_id = headers.get("page-id")
    refers_to = headers.get("refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        # Some WARC 1.0 writers wrap the URL in angle brackets.
        "url": re.sub(
            r"^<(.*)>$", r"\1", headers.get("warc-target-uri") or _PLACEHOLDER_URL
        ),
        "record_type": headers["warc-type"],
        "digest": headers.get("warc-payload-digest", "").partition(":")[2] or None,
        "refers_to": refers_to and int(refers_to),
        "payload": payload,
    }


def _fetch_partition(captures: Iterator[dict], folder: str):
    get_location = itemgetter("file", "offset", "length")
    with MemberReader(folder) as record_reader, MemberReader(folder) as response_reader:
        for batch in batched(captures, _READ_BATCH_SIZE):
            for capture in sorted(batch, key=get_location):
                headers, payload = parse_record(
                    record_reader.read(*get_location(capture))
                )
                if headers["warc-type"] == "revisit":
                    response = capture["response"]
                    payload = (
                        response
                        and parse_record(response_reader.read(*get_location(response)))[
                            1
                        ]
                    )
                digest = headers.get("warc-payload-digest")
                if (
                    digest
                    and payload is not None
                    and not matches_digest(payload, digest)
                ):
                    raise ValueError(
                        f"the record at {get_location(capture)} fails its digest"
                    )
                yield _record_to_row(headers, payload)


def _scan_partition(names: Iterator[dict], folder: str):
    for file_name in map(itemgetter("file"), names):
        for offset, length, record in scan_members(folder, file_name):
            headers, payload = parse_record(record)
            if headers.get("warc-type") in _PAGE_RECORD_TYPES:
                yield _record_to_row(headers, payload) | dict(
                    file=file_name, offset=offset, length=length
                )
