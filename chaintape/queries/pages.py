"""Queries over raw page loads and crawl timings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chaintape.operators import chains, crawl, pages, sketches
from chaintape.plans import collect, daily
from chaintape.schemas import CHAIN_HEADERS
from chaintape.sources.dataset import Dataset
from chaintape.sources.scratch import new_scratch_path


def scrape_chains_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the contract rows of all usable chain pages and store them as typed quotes."""
    loads_path = Dataset(spark, sf_dir).path("page_loads")
    table = collect.scrape_chains(spark, loads_path, new_scratch_path(spark, "quotes"))
    metadata_cols = [
        "expiration_date",
        "underlying_price",
        "source_time",
        "source_symbol",
        "option_type",
    ]
    return table.read().select(
        "symbol", "download_ts", *CHAIN_HEADERS.values(), *metadata_cols
    )


def extract_html_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract all HTML table rows from the page loads and index constituent pages."""
    dataset = Dataset(spark, sf_dir)
    loads = dataset.pages.selectExpr(
        "'page_loads' AS origin", "load_id AS page_id", "html"
    )
    listings = dataset.listings.selectExpr(
        "'listing_pages' AS origin", "listing_id AS page_id", "html"
    )
    return pages.extract_html_tables(loads.unionByName(listings), ["origin", "page_id"])


def extract_expirations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the available expirations from each loaded index page."""
    return pages.extract_expirations(Dataset(spark, sf_dir).pages)


def extract_quote_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the underlying price and market notice from each loaded chain page."""
    return pages.extract_quote_headers(Dataset(spark, sf_dir).pages)


def classify_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page load by destination: the requested page, symbol search or other."""
    loads = pages.classify_pages(Dataset(spark, sf_dir).loads)
    return loads.select(
        "load_id", "symbol", "download_ts", "kind", "attempt", "status"
    ).distinct()


def type_quote_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse all ten-column tables into typed rows, including those from discarded attempts."""
    table_rows = pages.extract_html_tables(Dataset(spark, sf_dir).pages, ["load_id"])
    return chains.classify_option_type(
        chains.type_quote_cells(chains.select_chain_tables(table_rows))
    )


def chain_page_fates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the outcome per pull and expiration: kept, skipped, failed or cut off by a failure."""
    expirations = chains.mark_reached(
        chains.resolve_expirations(Dataset(spark, sf_dir).pages)
    )
    outcome = expr(
        "if(is_reached, if(has_calls, 'kept', 'skipped'), coalesce(fault, 'cut_off'))"
    )
    return expirations.select(
        "symbol", "download_ts", "expiry_idx", outcome.alias("fate")
    )


def settle_page_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the attempt treated as final for each page request."""
    return crawl.select_final_attempts(Dataset(spark, sf_dir).pages)


def build_request_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the URLs for the next crawl."""
    dataset = Dataset(spark, sf_dir)
    return daily.plan_requests(
        dataset.lists, dataset.pages, new_scratch_path(spark, "requests")
    )


def pull_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the outcome of each pull."""
    return crawl.pull_outcomes(Dataset(spark, sf_dir).pages)


def refetch_work_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find available expirations that have no usable page yet."""
    return crawl.find_pages_to_refetch(Dataset(spark, sf_dir).pages)


def page_layout_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the table layouts the site served each day to detect layout drift."""
    return pages.detect_layout_drift(Dataset(spark, sf_dir).pages)


def retry_yield(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the marginal yield of each additional page load attempt."""
    return crawl.compute_retry_yield(Dataset(spark, sf_dir).loads)


def stage_timings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize crawl time by day and stage."""
    return crawl.summarize_stage_timings(Dataset(spark, sf_dir).timings)


def approx_stage_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate latency percentiles in seconds per crawl stage and hour."""
    return sketches.stage_percentiles(Dataset(spark, sf_dir).timings)
