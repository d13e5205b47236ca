"""Extract tables, the expiration menu, the price and the market notice from individual pages.

Extraction runs before any grouping, so raw HTML is shuffled only when a scan is too small to use
all cores. Page loads that were delivered more than once are deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, size, sort_array, when

from chaintape.functions import markup, values
from chaintape.schemas import CHAIN_HEADERS, PRICE
from chaintape.settings import SITE, Site

# A page loaded successfully if the final URL matches the requested URL.
IS_LOADED = "(final_url <=> requested_url)"


def classify_pages(loads: DataFrame) -> DataFrame:
    """Add ``status``: ``ok``, ``lookup`` for a redirect to the symbol search, or ``not_found``."""
    status_expr = f"""CASE WHEN {IS_LOADED} THEN 'ok'
                      WHEN contains(final_url, 'lookup') THEN 'lookup'
                      ELSE 'not_found' END"""
    return loads.withColumn("status", expr(status_expr))


def with_page(loads: DataFrame, wanted: str = "true") -> DataFrame:
    """Add ``page``, the visible markup. Rows not matching ``wanted`` get null and skip parsing."""
    return loads.withColumn(
        "page", when(expr(wanted), markup.strip_hidden_markup("html"))
    )


def with_expiration_options(loads: DataFrame, site: Site = SITE) -> DataFrame:
    """Add the expiration menu ``options`` of each loaded index page and a ``has_options`` flag."""
    pages = with_page(loads, f"kind = 'index' AND {IS_LOADED}")
    menus = pages.withColumn(
        "options", markup.extract_menu_options("page", site.menu_id)
    )
    return menus.withColumn("has_options", expr("(size(options) > 0) IS TRUE"))


def header_columns(site: Site = SITE) -> dict[str, Column]:
    """Return columns extracting ``price_text`` and ``source_time`` from ``page``; null if absent."""
    return {
        "price_text": markup.extract_text_at_path(
            "page", site.header_id, site.price_path
        ),
        "source_time": markup.extract_descendant_text("page", site.notice_id, "span"),
    }


def extract_html_tables(pages: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return ``headers`` and ``cells`` for each data row of every table in ``html``."""
    parsed = with_page(pages).select(*key_cols, markup.tables("page").alias("tables"))
    table_rows = explode_rows(explode_tables(parsed.dropDuplicates(key_cols)))
    return table_rows.select(*key_cols, "table_idx", "row_idx", "headers", "cells")


def explode_tables(pages: DataFrame) -> DataFrame:
    """Explode ``tables`` into one row per table, with ``table_idx``, ``headers`` and ``rows``."""
    exploded = pages.selectExpr(
        "* EXCEPT (tables)", "posexplode(tables) AS (table_idx, parsed)"
    )
    return exploded.selectExpr("* EXCEPT (parsed)", "parsed.*")


def explode_rows(tables: DataFrame) -> DataFrame:
    """Explode ``rows`` into one row per data row, with ``row_idx`` and ``cells``."""
    return tables.selectExpr("* EXCEPT (rows)", "posexplode(rows) AS (row_idx, cells)")


def extract_expirations(loads: DataFrame, site: Site = SITE) -> DataFrame:
    """Extract the expiration dates listed on each loaded index page, indexed in page order."""
    menus = with_expiration_options(
        loads.filter(f"kind = 'index' AND {IS_LOADED}"), site
    )
    return (
        menus.select("load_id", "symbol", "download_ts", "options")
        .distinct()
        .selectExpr("*", "posexplode(options) AS (expiry_idx, option)")
        .selectExpr(
            "load_id",
            "expiry_idx",
            "symbol",
            "download_ts",
            "option.url_value",
            "option.label AS expiry_label",
        )
        .withColumn("expiration_date", values.long_date("expiry_label"))
    )


def extract_quote_headers(loads: DataFrame, site: Site = SITE) -> DataFrame:
    """Extract the underlying price and the market notice from each loaded chain page."""
    page_cols = ["load_id", "symbol", "download_ts", "expiry_idx", "price_text"]
    return (
        with_page(loads.filter(f"kind = 'chain' AND {IS_LOADED}"))
        .withColumns(header_columns(site))
        .select(*page_cols, "source_time")
        .distinct()
        .select(
            *page_cols,
            values.number("price_text", PRICE).alias("underlying_price"),
            "source_time",
        )
    )


def detect_layout_drift(loads: DataFrame) -> DataFrame:
    """Compare each day's contract table headers with the ten expected headers.

    A ``wrong_width`` table is dropped by the scraper, and a ``changed`` one leaves columns null.
    """
    table_shapes = (
        with_page(loads.filter(f"kind = 'chain' AND {IS_LOADED}"))
        .select(
            "load_id",
            "download_ts",
            markup.extract_table_shapes("page").alias("shapes"),
        )
        .distinct()
        .selectExpr(
            "download_ts",
            "CAST(download_ts AS DATE) AS download_date",
            "inline(shapes)",
        )
        .filter("array_contains(headers, 'Contract Name')")
    )
    expected_headers = lit(list(CHAIN_HEADERS))
    layout = (
        when(col("headers") == expected_headers, "expected")
        .when(sort_array("headers") == sort_array(expected_headers), "reordered")
        .when(size("headers") == len(CHAIN_HEADERS), "changed")
        .otherwise("wrong_width")
    )
    return table_shapes.groupBy("download_date", "headers").agg(
        layout.alias("layout"),
        count("*").alias("table_count"),
        F.sum("row_count").alias("data_rows"),
        F.min("download_ts").alias("first_seen_ts"),
    )
