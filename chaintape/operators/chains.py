"""Parse a pull's option chain pages into typed quote rows with page metadata."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, size, struct

from chaintape.functions import clock, contracts, markup, urls, values
from chaintape.operators import pages
from chaintape.schemas import CHAIN_HEADERS, CHAIN_ROW, PRICE
from chaintape.settings import SITE, Site

# A row's position on the source site. Distinguishes duplicate rows within a page.
ROW_POSITION_COLS = ["expiry_idx", "table_idx", "row_idx"]

_EXPIRATION_KEY = ["symbol", "download_ts", "expiry_idx"]


def build_chain_quotes(loads: DataFrame, site: Site = SITE) -> DataFrame:
    """Build quotes from all usable pages. A failed page truncates only its own pull."""
    return extract_quotes(resolve_expirations(loads, site, with_tables=True), site)


def extract_quotes(expirations: DataFrame, site: Site = SITE) -> DataFrame:
    """Extract contract rows from expirations resolved with ``with_tables=True``."""
    return (
        truncate_failed_pulls(expirations)
        .transform(skip_empty_expirations)
        .transform(stamp_quotes, site)
        .transform(pages.explode_tables)
        .transform(select_chain_tables)
        .transform(pages.explode_rows)
        .transform(type_quote_cells)
        .filter("contract_name IS NOT NULL")
        .transform(classify_option_type)
        .selectExpr(*CHAIN_ROW.names, *ROW_POSITION_COLS)
    )


def resolve_expirations(
    loads: DataFrame, site: Site = SITE, with_tables: bool = False
) -> DataFrame:
    """Return one row per pull and expiration, from its first valid load within the retry budget.

    ``fault`` is ``not_found`` without a valid load, or ``no_data`` if price or source time is null.
    """
    return with_fault_reason(
        select_first_valid_pages(parse_chain_pages(loads, site, with_tables))
    )


def page_validation_columns(site: Site = SITE) -> dict[str, Column]:
    """Return the column expressions used to validate a chain ``page``."""
    has_calls = markup.has_row_after_menu("page", site.menu_id)
    return pages.header_columns(site) | {"has_calls": has_calls}


def parse_chain_pages(
    loads: DataFrame, site: Site = SITE, with_tables: bool = False
) -> DataFrame:
    """Parse each chain load into ``content`` and a ``precedence`` that is null if it is invalid."""
    content_cols = page_validation_columns(site)
    if with_tables:
        content_cols["tables"] = markup.tables("page")
    return (
        loads.filter("kind = 'chain' AND expiry_idx IS NOT NULL")
        .withColumn("is_good", expr(pages.IS_LOADED) & site.within_budget())
        .transform(pages.with_page, "is_good")
        .withColumns(content_cols)
        .select(
            *_EXPIRATION_KEY,
            expr("if(is_good, struct(attempt, load_id), NULL) AS precedence"),
            struct("requested_url", *content_cols).alias("content"),
        )
    )


def repartition_page_loads(loads: DataFrame) -> DataFrame:
    """Repartition loads evenly across cores for parsing, co-locating all attempts for a page."""
    return loads.repartition(
        2 * loads.sparkSession.sparkContext.defaultParallelism, *_EXPIRATION_KEY
    )


def select_first_valid_pages(parsed_pages: DataFrame) -> DataFrame:
    """Keep the first valid page per pull and expiration. Safe to reapply to its own output."""
    return parsed_pages.groupBy(*_EXPIRATION_KEY).agg(
        F.min("precedence").alias("precedence"),
        min_by("content", "precedence").alias("content"),
    )


def with_fault_reason(selected_pages: DataFrame) -> DataFrame:
    """Flatten the ``content`` struct of the selected pages and add a ``fault`` column."""
    fault_sql = """CASE WHEN requested_url IS NULL THEN 'not_found'
                    WHEN price_text IS NULL OR source_time IS NULL THEN 'no_data' END"""
    return (
        selected_pages.select("*", "content.*")
        .drop("content")
        .withColumn("fault", expr(fault_sql))
    )


def mark_reached(expirations: DataFrame) -> DataFrame:
    """Add ``is_reached``: true if the pull has no fault up to and including this expiration."""
    running_window = Window.partitionBy("symbol", "download_ts").orderBy("expiry_idx")
    return expirations.withColumn(
        "is_reached", count("fault").over(running_window) == 0
    )


def truncate_failed_pulls(expirations: DataFrame) -> DataFrame:
    """Keep only the expirations before each pull's first fault."""
    return mark_reached(expirations).filter("is_reached").drop("is_reached", "fault")


def skip_empty_expirations(expirations: DataFrame) -> DataFrame:
    """Drop pages with no calls, even if they have puts: an empty first table means a partial render."""
    return expirations.filter("has_calls").drop("has_calls")


def stamp_quotes(expirations: DataFrame, site: Site = SITE) -> DataFrame:
    """Add page-level metadata: expiration, download date and time, source and underlying price."""
    return expirations.withColumns(
        {
            "expiration_date": urls.expiration_date("requested_url"),
            "download_date": col("download_ts").cast("date"),
            "download_time": clock.format_time_of_day("download_ts"),
            "source_name": lit(site.name),
            "source_symbol": urls.extract_query_param("requested_url", "p"),
            "underlying_price": values.number("price_text", PRICE),
        }
    )


def select_chain_tables(
    tables: DataFrame, width: int = len(CHAIN_HEADERS)
) -> DataFrame:
    """Keep the tables whose column count matches an option chain's."""
    return tables.filter(size("headers") == width)


def type_quote_cells(
    rows: DataFrame, columns: dict[str, str] = CHAIN_HEADERS
) -> DataFrame:
    """Replace ``headers`` and ``cells`` with typed columns, matched by header, not by position."""
    typed_cols = {
        column: values.typed(values.under_header(header), CHAIN_ROW[column].dataType)
        for header, column in columns.items()
    }
    return rows.withColumns(typed_cols).drop("headers", "cells")


def classify_option_type(rows: DataFrame) -> DataFrame:
    """Derive ``option_type`` from each row's contract name."""
    return rows.withColumn("option_type", contracts.option_type())
