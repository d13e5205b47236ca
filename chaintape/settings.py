"""Settings that affect results: trading hours, time buckets, the quote site and shard size."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, weekday

from chaintape.functions import clock

SHARD_SIZE = 15

# Index ETFs collected in addition to the index constituents.
EXTRA_SYMBOLS = ("SPY", "QQQ")


@dataclass(frozen=True)
class TradingSession:
    """The daily collection window. The defaults assume quotes are delayed by 15 minutes.

    Both bounds are exclusive, Monday is weekday 0, and there is no holiday calendar.
    """

    start: time = time(9, 45, 30)
    end: time = time(16, 15)
    weekdays: tuple[int, ...] = (0, 1, 2, 3, 4)

    def __post_init__(self):
        if self.start >= self.end:
            raise ValueError("a session must start before it ends")

    def within_hours(self, ts_col: str = "download_ts") -> Column:
        """Check whether the time of day is within session hours, ignoring the weekday."""
        return clock.time_is_between(ts_col, self.start, self.end)

    def contains(self, ts_col: str = "download_ts") -> Column:
        """Check whether the timestamp is within session hours on a trading weekday."""
        return weekday(ts_col).isin(list(self.weekdays)) & self.within_hours(ts_col)


@dataclass(frozen=True)
class BucketGrid:
    """Fixed-width time buckets ``(lower, lower + width]``, starting from ``first`` to ``last``.

    Buckets are right-closed because a pull reports the volume traded *before* it.
    """

    first: time = time(9, 45)
    last: time = time(16, 0)
    width: timedelta = timedelta(minutes=15)

    def __post_init__(self):
        if self.first > self.last or self.width < timedelta(seconds=1):
            raise ValueError(
                "a grid needs first <= last and a width of at least a second"
            )

    @property
    def size(self) -> int:
        """The number of buckets."""
        return (
            clock.to_micros(self.last) - clock.to_micros(self.first)
        ) // clock.to_micros(self.width) + 1

    @property
    def starts(self) -> list[time]:
        """The lower bound of each bucket."""
        origin = datetime.combine(date.min, self.first)
        return [(origin + i * self.width).time() for i in range(self.size)]

    @property
    def column_names(self) -> list[str]:
        """One column name per bucket, such as ``b0945``."""
        name_format = (
            "b%H%M%S" if any(start.second for start in self.starts) else "b%H%M"
        )
        return [start.strftime(name_format) for start in self.starts]

    def offset(self, ts_col: str = "download_ts") -> Column:
        """Return the offset in microseconds from the start of the day's first bucket."""
        return clock.micros_since_midnight(ts_col) - clock.to_micros(self.first)

    def index(self, ts_col: str = "download_ts") -> Column:
        """Return the 0-based bucket index: negative before the grid, at least ``size`` after it."""
        return floor((self.offset(ts_col) - 1) / clock.to_micros(self.width)).cast(
            "int"
        )

    def label(self, index_col: str = "bucket") -> Column:
        """Map a bucket index to its lower bound, formatted as ``HH:MM:SS``."""
        labels = ", ".join(start.strftime("'%H:%M:%S'") for start in self.starts)
        return expr(f"get(array({labels}), {index_col})")

    def every_index(self) -> Column:
        """Return an ``explode`` expression that generates one row per bucket index."""
        return expr(f"explode(sequence(0, {self.size - 1}))")


@dataclass(frozen=True)
class Site:
    """Quote site configuration: base URL, HTML element selectors and retry limit."""

    name: str = "Example Quotes"
    base_url: str = "http://quotes.example"
    max_tries: int = 3
    # HTML element IDs for the expiration menu, the market notice and the price header.
    menu_id: str = "main-0-Quote-Proxy"
    notice_id: str = "quote-market-notice"
    header_id: str = "quote-header-info"
    # DOM path from the header to the price, as (tag, position among same-tag siblings) steps.
    price_path: tuple[tuple[str, int | None], ...] = (
        ("div", 2),
        ("div", 1),
        ("div", None),
        ("span", 1),
    )

    def __post_init__(self):
        if self.max_tries < 1:
            raise ValueError("max_tries must be at least 1")

    def within_budget(self) -> Column:
        """Check whether a page load is within the retry budget.

        Chain pages get an initial attempt plus ``max_tries`` retries. Other pages get
        ``max_tries`` attempts in total.
        """
        return expr(f"attempt <= {self.max_tries} + if(kind = 'chain', 1, 0)")


SESSION = TradingSession()
GRID = BucketGrid()
SITE = Site()
