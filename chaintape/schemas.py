"""Table schemas and grouping keys.

A *pull* is one fetch of a symbol at a given ``download_ts``. A *contract* is identified by symbol
and contract name. A *reading* is one contract in one pull. All timestamps are local time without
a time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
PRICE = DecimalType(18, 4)
TEXT = StringType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()

SYMBOL_DAY_KEY = ["download_date", "symbol"]
DATED_PULL_KEY = ["download_date", "symbol", "download_ts"]
CONTRACT_KEY = ["symbol", "contract_name"]
CONTRACT_DAY_KEY = ["download_date", "symbol", "contract_name"]
QUOTE_KEY = ["quote_id"]
READING_KEY = ["symbol", "contract_name", "download_ts"]


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``, deduplicated by name."""
    field_types = {
        field.name: field.dataType for base in bases for field in base
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


class SchemaMismatchError(ValueError):
    """Raised when column names or types do not match the expected schema."""


def validate_schema(actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaMismatchError`` if column names or types differ, ignoring column order."""
    actual_fields, expected_fields = (
        {field.simpleString() for field in struct} for struct in (actual, expected)
    )
    if actual_fields != expected_fields:
        raise SchemaMismatchError(
            f"missing {sorted(expected_fields - actual_fields)}, unexpected {sorted(actual_fields - expected_fields)}"
        )


CHAIN_ROW = schema(
    contract_name=TEXT,
    strike=PRICE,
    last_price=PRICE,
    bid=PRICE,
    ask=PRICE,
    price_change=PRICE,
    pct_change=DOUBLE,
    cum_volume=LONG,
    open_interest=LONG,
    implied_volatility=DOUBLE,
    expiration_date=DATE,
    download_time=TEXT,
    download_date=DATE,
    download_ts=LOCAL_TIME,
    source_name=TEXT,
    underlying_price=PRICE,
    source_time=TEXT,
    symbol=TEXT,
    source_symbol=TEXT,
    option_type=TEXT,
)
QUOTES = schema(schema(quote_id=LONG, batch_id=LONG, landed_ts=LOCAL_TIME), CHAIN_ROW)
SNAPSHOTS = schema(
    schema(row_id=LONG),
    StructType([field for field in CHAIN_ROW if field.name != "cum_volume"]),
    volume=LONG,
)

# Rows appended by this library also retain the raw reading, its origin and the worker's shard.
HISTORY = schema(SNAPSHOTS, QUOTES, origin=TEXT, shard=LONG)

PAGE_LOADS = schema(
    load_id=LONG,
    symbol=TEXT,
    download_ts=LOCAL_TIME,
    kind=TEXT,
    expiry_idx=INT,
    attempt=INT,
    requested_url=TEXT,
    final_url=TEXT,
    html=TEXT,
)
CRAWL_TIMINGS = schema(
    timing_id=LONG, symbol=TEXT, download_ts=LOCAL_TIME, stage=TEXT, elapsed_s=DOUBLE
)
SYMBOL_LISTS = schema(entry_id=LONG, symbol=TEXT, list_date=DATE)
LISTING_PAGES = schema(listing_id=LONG, fetched_ts=LOCAL_TIME, page_url=TEXT, html=TEXT)
SYMBOL_LOOKUPS = schema(
    lookup_id=LONG, symbol=TEXT, lookup_ts=LOCAL_TIME, result_url=TEXT
)
EXPORT_LINES = schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

# Maps the ten chain table headers, in page order, to column names.
CHAIN_HEADERS = {
    "Contract Name": "contract_name",
    "Strike": "strike",
    "Last Price": "last_price",
    "Bid": "bid",
    "Ask": "ask",
    "Change": "price_change",
    "% Change": "pct_change",
    "Volume": "cum_volume",
    "Open Interest": "open_interest",
    "Implied Volatility": "implied_volatility",
}

# Maps the headers of an end-of-day CSV download to column names.
EXPORT_HEADERS = CHAIN_HEADERS | {
    "Expiration Date": "expiration_date",
    "Download DateTime": "download_ts",
    "Download Source": "source_name",
    "Price @ DL Time": "underlying_price",
    "Source Time": "source_time",
    "Symbol": "symbol",
    "Source Symbol": "source_symbol",
    "Option Type": "option_type",
}

# All download headers in ``CHAIN_ROW`` order. Two are redundant with Download DateTime.
_HEADER_BY_COLUMN = {column: header for header, column in EXPORT_HEADERS.items()} | {
    "download_time": "Download Time",
    "download_date": "Download Date",
}
DOWNLOAD_HEADERS = [_HEADER_BY_COLUMN[column] for column in CHAIN_ROW.names]
