"""The collector's input tables, stored in a single directory as ``<name>.parquet``."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chaintape import schemas
from chaintape.functions import clock
from chaintape.sources import catalog, files
from chaintape.sources.scans import scan_page_loads, ensure_min_parallelism
from chaintape.sources.scratch import new_scratch_path

TABLES = {
    "option_snapshots": schemas.SNAPSHOTS,
    "option_quotes": schemas.QUOTES,
    "page_loads": schemas.PAGE_LOADS,
    "crawl_timings": schemas.CRAWL_TIMINGS,
    "symbol_lists": schemas.SYMBOL_LISTS,
    "listing_pages": schemas.LISTING_PAGES,
    "symbol_lookups": schemas.SYMBOL_LOOKUPS,
    "export_lines": schemas.EXPORT_LINES,
}


@dataclass(frozen=True)
class Dataset:
    """Reads each input table with an explicit schema to avoid the cost of schema inference."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of the given table."""
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table using its schema from ``TABLES``."""
        return self.spark.read.schema(TABLES[table_name]).parquet(self.path(table_name))

    @property
    def snapshots(self) -> DataFrame:
        """The stored history: one row per reading, with incremental volume since earlier pulls."""
        return self.read("option_snapshots")

    @property
    def quotes(self) -> DataFrame:
        """The quote feed pending ingestion, with cumulative daily volume."""
        return self.read("option_quotes")

    @property
    def loads(self) -> DataFrame:
        """All page loads, for jobs that do not parse the HTML."""
        return self.read("page_loads")

    @property
    def pages(self) -> DataFrame:
        """All page loads, partitioned for parallel parsing."""
        return scan_page_loads(self.spark, self.path("page_loads"))

    @property
    def timings(self) -> DataFrame:
        """The crawler's per-stage timings."""
        return self.read("crawl_timings")

    @property
    def lists(self) -> DataFrame:
        """The dated symbol lists; empty until the first one has been stored."""
        return catalog.symbol_lists(self.spark, self.path("symbol_lists")).read()

    @property
    def listings(self) -> DataFrame:
        """The fetched index constituent pages."""
        return self.read("listing_pages")

    @property
    def lookups(self) -> DataFrame:
        """Symbol lookups for tickers the site no longer recognized."""
        return self.read("symbol_lookups")

    @property
    def export_lines(self) -> DataFrame:
        """Raw lines of the end-of-day CSV downloads, partitioned for parallel parsing."""
        return ensure_min_parallelism(self.read("export_lines"))

    def copy_of_day(self, day: date, folder: str) -> None:
        """Copy the dataset to ``folder``, keeping only the pulls made on ``day``.

        Tables without a ``download_ts`` column are copied in full.
        """
        for table_name in TABLES:
            if files.exists(self.spark, self.path(table_name)):
                df = self.read(table_name)
                if "download_ts" in df.columns:
                    df = df.filter(clock.is_on_date("download_ts", day))
                df.write.parquet(Dataset(self.spark, folder).path(table_name))

    def copy_of_history(self, path: str | None = None, sort: bool = False) -> str:
        """Copy the snapshots to a new history table (in scratch by default) and return its path.

        Rows keep their stored order unless ``sort`` is set, which range-partitions them by time
        and requires a shuffle.
        """
        target = catalog.history(
            self.spark, path or new_scratch_path(self.spark, "history")
        )
        (target if sort else target.unsorted()).write(self.snapshots, if_exists="fail")
        return target.path

    def copy_of_lists(self, path: str | None = None) -> str:
        """Copy the symbol lists to a new table (in scratch by default) and return its path."""
        target = catalog.symbol_lists(
            self.spark, path or new_scratch_path(self.spark, "lists")
        )
        target.write(self.lists, if_exists="fail")
        return target.path
