"""Report crawl outcomes and plan the next requests. This module performs no network I/O."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    min_by,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    when,
)

from chaintape.functions import markup, urls
from chaintape.functions.expressions import evaluate_once
from chaintape.operators import chains, pages, symbol_lists
from chaintape.operators.pages import IS_LOADED
from chaintape.settings import SITE, Site

PULL_KEY = ["symbol", "download_ts"]
REQUEST_KEY = [*PULL_KEY, "kind", "requested_url"]

# Symbol lookups do not count as requests because they are expected to redirect.
IS_REQUEST = "kind IN ('index', 'chain')"

# Matches the timer that covers an entire pull.
IS_PULL_TIMER = "stage = 'Total Time'"


def select_final_attempts(loads: DataFrame, site: Site = SITE) -> DataFrame:
    """Select each request's first valid load within the retry budget, falling back to its last.

    An index page is valid only if it lists at least one expiration.
    """
    eligible_loads = pages.classify_pages(
        loads.filter(IS_REQUEST).filter(site.within_budget())
    )
    validated_loads = pages.with_expiration_options(eligible_loads, site).withColumn(
        "is_good", expr("status = 'ok' AND (kind = 'chain' OR has_options)")
    )
    load_struct = "struct(attempt, load_id, status, is_good)"
    final_attempts = validated_loads.groupBy(*REQUEST_KEY).agg(
        expr(
            f"coalesce(min(if(is_good, {load_struct}, NULL)), max({load_struct})) AS load"
        )
    )
    return final_attempts.select(
        *REQUEST_KEY, "load.load_id", "load.attempt", "load.status", "load.is_good"
    )


def pull_outcomes(loads: DataFrame, site: Site = SITE) -> DataFrame:
    """Return each pull's outcome (``ok``, ``not_found``, ``no_data``) and kept/skipped page counts."""
    is_eligible = expr(IS_LOADED) & site.within_budget()
    is_index = is_eligible & expr("kind = 'index'")
    is_chain = expr("kind = 'chain' AND expiry_idx IS NOT NULL")
    content = struct(
        "requested_url",
        *(v.alias(k) for k, v in chains.page_validation_columns(site).items()),
    )
    options = markup.extract_menu_options("page", site.menu_id)
    parsed_loads = loads.withColumn(
        "page", evaluate_once(when(is_eligible, markup.strip_hidden_markup("html")))
    ).select(
        *PULL_KEY,
        when(is_chain, col("expiry_idx")).alias("expiry_idx"),
        when(is_chain & is_eligible, struct("attempt", "load_id")).alias("precedence"),
        when(is_chain & is_eligible, content).alias("content"),
        when(is_index, size(options) > 0).alias("is_offered"),
        is_index.alias("has_index"),
        expr("kind = 'lookup' AND contains(final_url, 'quote') AS is_renamed"),
    )
    flag_aggs = [
        bool_or(name).alias(name) for name in ("is_offered", "has_index", "is_renamed")
    ]
    # A pull's remaining loads form one group with a null expiry_idx, which never has a fault.
    selected_pages = parsed_loads.groupBy(*PULL_KEY, "expiry_idx").agg(
        min_by("content", "precedence").alias("content"), *flag_aggs
    )
    pulls = (
        chains.with_fault_reason(selected_pages)
        .withColumn("fault", expr("if(expiry_idx IS NULL, NULL, fault)"))
        .transform(chains.mark_reached)
        .groupBy(*PULL_KEY)
        .agg(
            expr("min_by(fault, if(fault IS NULL, NULL, expiry_idx)) AS fault"),
            expr("count_if(is_reached AND has_calls) AS kept"),
            expr("count_if(is_reached AND NOT has_calls) AS skipped"),
            *flag_aggs,
        )
    )
    return pulls.selectExpr(
        *PULL_KEY,
        """CASE WHEN is_offered THEN coalesce(fault, 'ok')
                WHEN has_index AND is_renamed THEN 'no_data'
                ELSE 'not_found' END AS outcome""",
        "if(is_offered, kept, 0) AS pages_ok",
        "if(is_offered, skipped, 0) AS pages_skipped",
    )


def find_pages_to_refetch(loads: DataFrame, site: Site = SITE) -> DataFrame:
    """Find each pull's listed expirations that have no usable page, with the reason and URL."""
    expected_pages = (
        pages.with_expiration_options(
            loads.filter(f"kind = 'index' AND {IS_LOADED}"), site
        )
        .withColumn("rank", expr("if(has_options, struct(attempt, load_id), NULL)"))
        .groupBy(*PULL_KEY)
        .agg(expr("min_by(struct(requested_url, options), rank) AS menu"))
        .selectExpr("*", "posexplode(menu.options) AS (expiry_idx, option)")
    )
    expiration_key = [*PULL_KEY, "expiry_idx"]
    fetched_pages = (
        pages.with_page(loads.filter("kind = 'chain'"), IS_LOADED)
        .withColumns(pages.header_columns(site))
        .groupBy(*expiration_key)
        .agg(
            expr(f"bool_or({IS_LOADED}) AS is_loaded"),
            expr(
                "bool_or(price_text IS NOT NULL AND source_time IS NOT NULL) AS is_complete"
            ),
        )
    )
    reason_sql = """CASE WHEN is_loaded IS NULL THEN 'never_requested'
                     WHEN is_loaded THEN 'incomplete'
                     ELSE 'never_loaded' END AS reason"""
    url = urls.chain_url("menu.requested_url", "option.url_value").alias("url")
    missing_pages = expected_pages.join(fetched_pages, expiration_key, "left").filter(
        "is_complete IS NOT TRUE"
    )
    return missing_pages.select(*expiration_key, expr(reason_sql), url)


def build_request_urls(
    lists: DataFrame, loads: DataFrame, site: Site = SITE
) -> DataFrame:
    """Build the next crawl's URLs: each listed symbol's index, then its last known expirations.

    Chain URLs derive from the latest valid index page, so a renamed symbol uses its new ticker.
    """
    recency_key = "if(has_options, struct(download_ts, load_id), NULL)"
    latest_menus = (
        pages.with_expiration_options(
            loads.filter(f"kind = 'index' AND {IS_LOADED}"), site
        )
        .groupBy("symbol")
        .agg(expr(f"max_by(struct(requested_url, options), {recency_key}) AS menu"))
    )
    chain_urls = transform(
        "menu.options",
        lambda option: urls.chain_url("menu.requested_url", option.url_value),
    )
    request_urls = concat(
        array(urls.index_url(site.base_url)), coalesce(chain_urls, array())
    )
    listed_symbols = (
        symbol_lists.get_latest_list(lists)
        .select("symbol")
        .join(latest_menus, "symbol", "left")
    )
    return listed_symbols.select(
        "symbol", posexplode(request_urls).alias("seq_no", "url")
    )


def compute_retry_yield(loads: DataFrame) -> DataFrame:
    """Compute the cumulative success rate by page kind and attempt, ignoring the retry budget."""
    attempts = (
        loads.filter(IS_REQUEST)
        .groupBy(*REQUEST_KEY, "attempt")
        .agg(expr(f"bool_or({IS_LOADED}) AS is_loaded"))
    )
    request_window = Window.partitionBy(*REQUEST_KEY).orderBy("attempt")
    per_attempt = (
        attempts.withColumns(
            {
                "place": row_number().over(request_window),
                "successes": count_if("is_loaded").over(request_window),
            }
        )
        .groupBy("kind", "attempt")
        .agg(
            count("*").alias("tried"),
            expr("count_if(is_loaded AND successes = 1) AS first_successes"),
            expr("count_if(place = 1) AS requests"),
        )
    )
    kind_window = Window.partitionBy("kind")
    cumulative_successes = F.sum("first_successes").over(kind_window.orderBy("attempt"))
    success_share = cumulative_successes / F.sum("requests").over(kind_window)
    return per_attempt.withColumn("success_share", success_share).drop("requests")


def summarize_stage_timings(timings: DataFrame) -> DataFrame:
    """Compute the daily count, total, mean and maximum of each crawl stage's timings."""
    download_date = col("download_ts").cast("date").alias("download_date")
    return timings.groupBy(download_date, "stage").agg(
        count("*").alias("timings"),
        F.sum("elapsed_s").alias("total_s"),
        avg("elapsed_s").alias("mean_s"),
        F.max("elapsed_s").alias("max_s"),
    )
