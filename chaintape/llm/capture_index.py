"""A two-level index from URLs to the records of WARC archives.

Captures are sorted by a key that starts with the reversed host, so a site's pages are contiguous,
and stored as lines in compressed blocks. Each index file ends with a sparse block directory. A
lookup finds files and then blocks by binary search, and reads only those blocks' byte ranges.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched, chain, groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat,
    from_json,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    to_json,
    when,
)

from chaintape.llm.batches import map_records
from chaintape.llm.gzip_files import MemberReader, MemberWriter
from chaintape.llm.warc import CAPTURE_SCHEMA, read_captures, target_url
from chaintape.sources import files
from chaintape.sources.scratch import materialize, create_scratch_folder, stage

INDEX_ENTRY_SCHEMA = (
    f"{CAPTURE_SCHEMA}, response struct<file: string, offset: long, length: long>"
)
MAX_INDEX_FILES = 200_000

_EXTENT_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#]*)([^#]*)"
)
_BLOCKS_PER_FILE, _BLOCKS_PER_TASK = 16_384, 16
_MAX_CHAR = "\U0010ffff"


class Extent(NamedTuple):
    """The key range of a block or index file, and the byte range of the block or file directory."""

    first_key: str
    last_key: str
    file: str
    offset: int
    length: int


def url_key(url: Column) -> Column:
    """Build a SURT-style key: ``https://www.Shop.example.com/a?b#c`` -> ``com,example,shop)/a?b``.

    Case, scheme, user info, ``www.``, ports 80 and 443, and the fragment are ignored.
    """
    normalized = regexp_replace(lower(url), r"[\x00-\x20]", "%20")
    authority, path = (
        regexp_extract(normalized, _URL_PATTERN, group) for group in (1, 2)
    )
    labels = reverse(split(regexp_replace(authority, r"\.?(:\d*)?$", ""), r"\."))
    port = regexp_extract(authority, r":(?!80$|443$)\d+$", 0)
    absolute_path = regexp_replace(path, "^/?", "/")
    return concat(array_join(labels, ","), port, lit(")"), absolute_path)


def build_index(spark: SparkSession, folder: str, block_lines: int = 1000) -> None:
    """Index the archives that ``write_archives`` wrote to ``folder``.

    Revisit entries include the location of the original response. The captures of one URL may span
    many blocks and files, so no task has to hold them all.
    """
    captures = read_captures(spark, folder)
    is_response = col("record_type") == "response"
    payloads = captures.groupBy("digest").agg(
        F.min(when(is_response, struct("file", "offset", "length"))).alias("response"),
        bool_or(~is_response).alias("is_revisited"),
    )
    with create_scratch_folder(spark, "responses") as scratch:
        responses = stage(payloads.filter("is_revisited").drop("is_revisited"), scratch)
        entries = captures.join(responses, "digest", "left")
        line = to_json(struct("*")).alias("line")
        keyed = entries.select(url_key(col("url")).alias("key"), "file", "offset", line)
        sort_cols = ["key", "file", "offset"]
        lines = (
            keyed.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .select("key", "line")
        )
        write = partial(
            _write_index_files,
            folder=_blocks_folder(spark, folder),
            block_lines=block_lines,
        )
        map_records(lines, write, _EXTENT_SCHEMA).write.parquet(f"{folder}/index/files")


def lookup_urls(urls: DataFrame, folder: str, url_col: str = "url") -> DataFrame:
    """Return the distinct captures whose key matches one of ``urls``, for ``fetch_records``.

    A null or empty URL matches pages archived without a URL. Unknown URLs match nothing.
    """
    key = url_key(target_url(url_col))
    return _lookup_key_ranges(urls.select(key.alias("low"), key.alias("high")), folder)


def lookup_prefixes(
    prefixes: DataFrame, folder: str, prefix_col: str = "prefix"
) -> DataFrame:
    """Return the distinct captures whose key starts with one of ``prefixes``, ignoring nulls.

    ``com,example)`` matches a host's pages, and ``com,example,`` matches those of its subdomains.
    """
    low = col(prefix_col)
    key_ranges = prefixes.select(
        low.alias("low"), concat(low, lit(_MAX_CHAR)).alias("high")
    )
    return _lookup_key_ranges(key_ranges.dropna(), folder)


def _lookup_key_ranges(key_ranges: DataFrame, folder: str) -> DataFrame:
    """Return the entries in ``key_ranges``, partitioning reads so that each block is read once."""
    spark = key_ranges.sparkSession
    file_rows = (
        spark.read.schema(_EXTENT_SCHEMA)
        .parquet(f"{folder}/index/files")
        .take(MAX_INDEX_FILES + 1)
    )
    if len(file_rows) > MAX_INDEX_FILES:
        raise ValueError(
            f"build the index with at most {MAX_INDEX_FILES} shuffle partitions"
        )
    index_files = spark.sparkContext.broadcast(
        sorted(Extent(*row) for row in file_rows)
    )
    blocks_path = _blocks_folder(spark, folder)
    sorted_ranges = (
        key_ranges.distinct().repartitionByRange("low").sortWithinPartitions("low")
    )
    route = partial(
        _route_ranges_to_blocks, folder=blocks_path, index_files=index_files
    )
    schema = "file string, offset long, length long, low string, high string"
    reads = _repartition_by_block(
        materialize(map_records(sorted_ranges, route, schema, batch_rows=4096))
    )
    lines = map_records(
        reads, partial(_read_blocks, folder=blocks_path), "line string", batch_rows=4096
    )
    return lines.select(from_json("line", INDEX_ENTRY_SCHEMA).alias("entry")).select(
        "entry.*"
    )


def _repartition_by_block(reads: DataFrame) -> DataFrame:
    """Repartition by block, or Spark would coalesce these tiny rows and fetch pages in one task."""
    num_blocks = reads.select("file", "offset").distinct().count()
    num_tasks = max(
        reads.sparkSession.sparkContext.defaultParallelism,
        num_blocks // _BLOCKS_PER_TASK,
    )
    return reads.repartition(num_tasks, "file", "offset").sortWithinPartitions(
        "file", "offset", "low"
    )


def _blocks_folder(spark: SparkSession, folder: str) -> str:
    return f"{files.qualify_path(spark, folder)}/index/blocks"


def _write_index_files(lines: Iterator[dict], folder: str, block_lines: int):
    blocks = batched(lines, block_lines)
    for first_block in blocks:
        directory = []
        with MemberWriter(folder, ".cdxj.gz") as writer:
            for block in chain([first_block], islice(blocks, _BLOCKS_PER_FILE - 1)):
                text = "".join(f"{entry['key']} {entry['line']}\n" for entry in block)
                directory.append(
                    (block[0]["key"], block[-1]["key"], *writer.add(text.encode()))
                )
            location = writer.add(json.dumps(directory).encode())
        yield Extent(
            directory[0][0], directory[-1][1], writer.name, *location
        )._asdict()


def _find_overlapping_extents(
    extents: list[Extent], low: str, high: str
) -> list[Extent]:
    start = bisect_left(extents, low, key=attrgetter("last_key"))
    return extents[
        start : bisect_right(extents, high, start, key=attrgetter("first_key"))
    ]


def _route_ranges_to_blocks(
    key_ranges: Iterator[dict], folder: str, index_files: Broadcast
):
    with MemberReader(folder) as reader:

        @lru_cache(maxsize=2)
        def read_directory(extent: Extent) -> list[Extent]:
            entries = json.loads(reader.read(extent.file, extent.offset, extent.length))
            return [
                Extent(first, last, extent.file, *location)
                for first, last, *location in entries
            ]

        for key_range in key_ranges:
            for index_file in _find_overlapping_extents(index_files.value, **key_range):
                for block in _find_overlapping_extents(
                    read_directory(index_file), **key_range
                ):
                    yield dict(
                        file=block.file,
                        offset=block.offset,
                        length=block.length,
                        **key_range,
                    )


def _read_blocks(reads: Iterator[dict], folder: str):
    with MemberReader(folder) as reader:
        for location, key_ranges in groupby(
            reads, itemgetter("file", "offset", "length")
        ):
            text = reader.read(*location).decode().removesuffix("\n")
            keys, lines = zip(
                *(line.split(" ", 1) for line in text.split("\n")), strict=True
            )
            stop = 0
            for key_range in key_ranges:
                start = bisect_left(keys, key_range["low"], stop)
                stop = bisect_right(keys, key_range["high"], start)
                yield from ({"line": line} for line in lines[start:stop])
