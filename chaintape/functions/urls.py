"""Build and parse the quote site's URLs.

Tickers such as ``^ABC`` are neither URL-encoded nor decoded, which also rules out ``parse_url``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_extract,
    when,
)


def index_url(base_url: str, symbol_col: str = "symbol") -> Column:
    """Build the URL of the page that lists a symbol's expirations."""
    return concat(
        lit(f"{base_url.rstrip('/')}/quote/"),
        symbol_col,
        lit("/options?p="),
        symbol_col,
    )


def chain_url(index_url_col: str, expiration_col: str) -> Column:
    """Build the URL of the option-chain page for one expiration."""
    return concat(index_url_col, lit("&date="), coalesce(expiration_col, lit("")))


def extract_query_param(url: str, name: str) -> Column:
    """Extract the first value of a query parameter, or null if it is missing or empty."""
    return expr(f"nullif(regexp_extract({url}, '[?&]{name}=([^&#]*)'), '')")


def expiration_date(url: str) -> Column:
    """Convert the epoch seconds in a chain URL's ``date`` parameter to a UTC date."""
    epoch_seconds = regexp_extract(
        extract_query_param(url, "date"), r"^([+-]?[0-9]{1,11})\z", 1
    ).try_cast("long")
    return date_from_unix_date(floor(epoch_seconds / 86400).cast("int"))


def extract_lookup_ticker(url: str) -> Column:
    """Extract the ticker from a symbol lookup's final URL, or null if it is not a quote page."""
    return when(col(url).contains("quote"), extract_query_param(url, "p"))
