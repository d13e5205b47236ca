"""Output table definitions. Each is a ``Table`` factory, e.g. ``history(spark, path)``."""

from functools import partial

from pyspark.sql.types import ArrayType, BinaryType

from chaintape import schemas
from chaintape.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LOCAL_TIME,
    LONG,
    PRICE,
    TEXT,
    schema,
)
from chaintape.sources.tables import Table

# Including row_id in the sort key allows a single very large pull to be split across files.
history = partial(Table, schema=schemas.HISTORY, sort_by=("download_ts", "row_id"))

compacted_history = partial(
    Table, schema=schema(schemas.HISTORY, last_seen_ts=LOCAL_TIME, row_count=LONG)
)

symbol_lists = partial(Table, schema=schemas.SYMBOL_LISTS, partition_by="list_date")

quotes = partial(Table, schema=schemas.QUOTES)

listed_quotes = partial(Table, schema=schema(schemas.QUOTES, list_date=DATE))

rejected_quotes = partial(Table, schema=schema(schemas.QUOTES, reasons=ArrayType(TEXT)))

# Partitioned by hour so that upserting a batch does not rewrite the whole day.
current_quotes = partial(
    Table,
    schema=schema(schemas.QUOTES, versions=LONG, download_hour=LONG),
    partition_by="download_hour",
)

scraped_quotes = partial(
    Table, schema=schema(schemas.CHAIN_ROW, expiry_idx=INT, table_idx=INT, row_idx=INT)
)

imported_quotes = partial(
    Table, schema=schema(schemas.CHAIN_ROW, file_name=TEXT, line_no=LONG)
)

rejected_lines = partial(
    Table, schema=schema(schemas.EXPORT_LINES, status=TEXT), partition_by="status"
)

contract_sketches = partial(
    Table, schema=schema(download_date=DATE, quoted=BinaryType(), traded=BinaryType())
)

# Contract tables are partitioned by expiration month so updates do not rewrite expired partitions.
contracts = partial(
    Table,
    schema=schema(
        symbol=TEXT,
        contract_name=TEXT,
        name_root=TEXT,
        option_type=TEXT,
        strike=PRICE,
        expiration_date=DATE,
        first_seen_ts=LOCAL_TIME,
        last_seen_ts=LOCAL_TIME,
        is_new=BOOLEAN,
        expiration_month=INT,
    ),
    partition_by="expiration_month",
)

board = partial(
    Table,
    schema=schema(
        symbol=TEXT,
        contract_name=TEXT,
        quote_id=LONG,
        download_ts=LOCAL_TIME,
        bid=PRICE,
        ask=PRICE,
        last_price=PRICE,
        underlying_price=PRICE,
        day_volume=LONG,
        download_date=DATE,
        landed_ts=LOCAL_TIME,
        expiration_month=INT,
    ),
    partition_by="expiration_month",
)

increments = partial(
    Table,
    schema=schema(
        quote_id=LONG,
        download_date=DATE,
        symbol=TEXT,
        contract_name=TEXT,
        download_ts=LOCAL_TIME,
        cum_volume=LONG,
        volume=LONG,
    ),
)

bucket_totals = partial(
    Table,
    schema=schema(
        download_date=DATE, symbol=TEXT, bucket_start=TEXT, volume=LONG, row_count=LONG
    ),
)

failure_rates = partial(
    Table,
    schema=schema(
        period_start=LOCAL_TIME,
        kind=TEXT,
        loads=LONG,
        failed_loads=LONG,
        failure_rate=DOUBLE,
        period_date=DATE,
    ),
    partition_by="period_date",
)

pull_ledger = partial(
    Table,
    schema=schema(
        symbol=TEXT,
        download_ts=LOCAL_TIME,
        loads=LONG,
        failed_loads=LONG,
        total_s=DOUBLE,
        finished=BOOLEAN,
        download_date=DATE,
    ),
)

silence_watch = partial(
    Table,
    schema=schema(
        download_date=DATE,
        symbol=TEXT,
        first_pull_ts=LOCAL_TIME,
        last_pull_ts=LOCAL_TIME,
        resumed_ts=LOCAL_TIME,
        silent_s=DOUBLE,
        due_ts=LOCAL_TIME,
        is_raised=BOOLEAN,
        version=LONG,
    ),
)
