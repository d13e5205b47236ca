"""Format end-of-day CSV exports, parse them by header and reconcile snapshots against them."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_format,
    expr,
    lag,
    lit,
    replace,
    row_number,
    struct,
    when,
)

from chaintape.functions import clock, csv_text
from chaintape.functions.expressions import evaluate_once
from chaintape.operators.chains import type_quote_cells
from chaintape.operators.joins import lookup
from chaintape.operators.numbering import assign_chunks
from chaintape.operators.quotes import deduplicate_by_key
from chaintape.schemas import (
    CHAIN_ROW,
    CONTRACT_DAY_KEY,
    EXPORT_HEADERS,
    SYMBOL_DAY_KEY,
)
from chaintape.sources.files import OwnFolder
from chaintape.sources.scratch import materialize, stage
from chaintape.sources.tables import collect_partition_values

LINE_KEY = ["file_name", "line_no"]

# Target number of rows for each task to sort and index.
ROWS_PER_CHUNK = 250_000

_DOWNLOAD_ORDER = ["download_ts", "symbol", "quote_id"]

_STATUS_EXPR = """CASE WHEN line_text = '' THEN 'blank'
                  WHEN line_text = header_text THEN 'header'
                  WHEN is_whole IS NOT TRUE THEN 'malformed'
                  WHEN symbol IS NULL OR contract_name IS NULL THEN 'no_key'
                  WHEN download_ts IS NULL THEN 'bad_time'
                  ELSE 'ok' END"""


def to_download_format(
    quotes: DataFrame, chunk_size: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Deduplicate quotes and apply the export's columns and date formats, sorted by ``row_index``.

    ``row_index`` is zero-based and ordered by pull time, symbol and quote ID.
    """
    indexed_quotes = _deduplicate_and_index(quotes, chunk_size)
    formatted_cols = {
        "expiration_date": date_format("expiration_date", "MMMM d, yyyy"),
        "download_ts": concat_ws(
            " ",
            col("download_ts").cast("date").cast("string"),
            replace(clock.format_time_of_day("download_ts"), lit(".000000")),
        ),
    }
    return indexed_quotes.withColumns(formatted_cols).select(
        "row_index", *CHAIN_ROW.names
    )


def _deduplicate_and_index(quotes: DataFrame, chunk_size: int) -> DataFrame:
    """Deduplicate, sort and add ``row_index`` in one shuffle, as sorted duplicates are adjacent."""
    chunked_quotes, num_chunks = assign_chunks(quotes, [], _DOWNLOAD_ORDER, chunk_size)
    distinct_keys = chunked_quotes.select("stretch", *_DOWNLOAD_ORDER).distinct()
    chunk_counts = dict(distinct_keys.groupBy("stretch").count().collect())
    if sum(chunk_counts.values()) > quotes.select("quote_id").distinct().count():
        # A quote ID appears in multiple pulls, so sorting will not make its duplicates adjacent.
        return _deduplicate_and_index(
            materialize(deduplicate_by_key(quotes)), chunk_size
        )
    offsets = accumulate(
        (chunk_counts.get(chunk_id, 0) for chunk_id in range(num_chunks)), initial=0
    )
    chunk_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[stretch]"
    )
    chunk_window = Window.partitionBy("stretch").orderBy(*_DOWNLOAD_ORDER)
    sort_key = struct(*_DOWNLOAD_ORDER)
    return (
        chunked_quotes.repartitionById(num_chunks, "stretch")
        .withColumn("_is_copy", sort_key.eqNullSafe(lag(sort_key).over(chunk_window)))
        .filter("NOT _is_copy")
        .withColumn("row_index", chunk_offset + row_number().over(chunk_window) - 1)
        .sortWithinPartitions("stretch", *_DOWNLOAD_ORDER)
    )


def parse_export_lines(lines: DataFrame, folder: OwnFolder) -> DataFrame:
    """Parse every line after a file's header into quote columns and a ``status``.

    The quote columns are valid only where the status is ``ok``. File headers are staged in
    ``folder``, which the returned DataFrame reads from.
    """
    is_balanced = csv_text.has_balanced_quotes("line_text")
    fields = csv_text.parse_fields("line_text")
    headers = lines.filter("line_no = 1").select(
        "file_name",
        col("line_text").alias("header_text"),
        when(is_balanced, fields).alias("headers"),
    )
    return (
        lines.filter("line_no > 1")
        .transform(lookup, stage(headers, folder), ["file_name"], "left")
        .withColumn("cells", evaluate_once(fields))
        .withColumn("is_whole", is_balanced & expr("size(cells) = size(headers)"))
        .transform(type_quote_cells, EXPORT_HEADERS)
        .withColumns(
            {
                "status": expr(_STATUS_EXPR),
                "download_date": col("download_ts").cast("date"),
                "download_time": clock.format_time_of_day("download_ts"),
            }
        )
        .drop("header_text", "is_whole")
    )


def extract_valid_readings(lines: DataFrame, folder: OwnFolder) -> DataFrame:
    """Return the valid lines as quote rows, with their ``file_name`` and ``line_no``."""
    return (
        parse_export_lines(lines, folder)
        .filter("status = 'ok'")
        .drop("status", "line_text")
    )


def reconcile_with_exports(snapshots: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare each contract's summed volume increments with its total in the end-of-day export.

    Only (symbol, day) pairs present in both inputs are compared.
    """
    eod_totals = readings.groupBy(*CONTRACT_DAY_KEY).agg(
        F.max("cum_volume").alias("eod_volume")
    )
    exported = materialize(eod_totals)
    stored = materialize(
        snapshots.filter(col("download_date").isin(collect_partition_values(exported)))
        .groupBy(*CONTRACT_DAY_KEY)
        .agg(F.sum("volume").alias("stored_volume"))
    )
    symbol_days = [df.select(*SYMBOL_DAY_KEY).distinct() for df in (exported, stored)]
    common_symbol_days = symbol_days[0].join(symbol_days[1], SYMBOL_DAY_KEY)
    return (
        exported.join(stored, CONTRACT_DAY_KEY, "full")
        .transform(lookup, common_symbol_days, SYMBOL_DAY_KEY, "left_semi")
        .selectExpr(
            *CONTRACT_DAY_KEY,
            "eod_volume",
            "stored_volume",
            """CASE WHEN stored_volume = eod_volume THEN 'match'
                    WHEN stored_volume < eod_volume THEN 'under'
                    WHEN stored_volume > eod_volume THEN 'over'
                    ELSE 'unknown' END AS status""",
        )
    )
