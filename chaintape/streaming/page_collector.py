"""Streaming ingestion of quotes from page loads.

Nothing marks the last page of a pull, and a failed load may still succeed on retry. Pages are
therefore parsed once and stored, and a pull is finalized once event time has advanced past it by
``pull_timeout``.
"""

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from chaintape import schemas
from chaintape.functions import clock
from chaintape.operators import chains, quotes
from chaintape.operators.increments import PULL_ORDER
from chaintape.plans.collect import PAGES
from chaintape.settings import SESSION, SITE, Site, TradingSession
from chaintape.sources.scratch import create_scratch_folder, stage
from chaintape.sources.tables import PullSpan, Table, create_empty_df
from chaintape.streaming.collector import Collector
from chaintape.streaming.runtime import StreamRun

PULL_TIMEOUT = timedelta(minutes=10)


class PageCollector:
    """Appends the volume deltas of finalized pulls to the history table.

    Parsed pages are stored in a date-partitioned table at ``parsed_path``, which is required for
    restarts. If a page arrives for a finalized pull, the pull is reprocessed to add missing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        lists_path: str,
        history_path: str,
        parsed_path: str,
        session: TradingSession = SESSION,
        site: Site = SITE,
        pull_timeout: timedelta = PULL_TIMEOUT,
    ):
        self._spark = spark
        self._session = session
        self._site = site
        self._patience = pull_timeout
        self._collector = Collector(spark, lists_path, history_path, PAGES, PULL_ORDER)
        parsed_schema = self._parse(create_empty_df(spark, schemas.PAGE_LOADS)).schema
        self._parsed = Table(spark, parsed_path, parsed_schema)

    def start(self, loads: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start ingesting a stream of page loads. The latest pulls remain open when it stops."""
        return run.each_batch(
            quotes.filter_trading_session(loads, self._session), self._take_in
        )

    def finish(self) -> None:
        """Flush the open pulls to the history table. Call once all their pages have arrived."""
        self._collect(self._parsed.read_span(self._open))

    @cached_property
    def _newest(self) -> datetime | None:
        self._parsed.recover()
        latest_day_pages = self._parsed.read(self._parsed.partitions()[-1:])
        return latest_day_pages.agg(F.max("download_ts")).first()[0]

    @property
    def _open(self) -> PullSpan:
        return PullSpan(
            [(self._newest - self._patience, self._newest)] if self._newest else []
        )

    def _take_in(self, loads: DataFrame) -> None:
        with create_scratch_folder(self._spark, "pages") as scratch_dir:
            # Repartition to avoid skew: HTML compresses so well that a few files can dominate.
            new_pages = stage(
                self._parse(chains.repartition_page_loads(loads)), scratch_dir
            )
            batch_span = PullSpan.of(new_pages)
            if not batch_span.days:
                return
            latest_pull_ts = max(batch_span.last, self._newest or datetime.min)
            existing_pages = self._parsed.read_span(batch_span | self._open)
            is_finished = col("download_ts") < clock.local_literal(
                latest_pull_ts - self._patience
            )
            self._collect(existing_pages.unionByName(new_pages).filter(is_finished))
            # Stored pages advance the watermark, so write them only after the pulls they finalize.
            self._parsed.write(new_pages)
            self._newest = latest_pull_ts

    def _parse(self, loads: DataFrame) -> DataFrame:
        pages = chains.select_first_valid_pages(
            chains.parse_chain_pages(loads, self._site, True)
        )
        return pages.withColumn("download_date", col("download_ts").cast("date"))

    def _collect(self, parsed_pages: DataFrame) -> None:
        expirations = chains.with_fault_reason(
            chains.select_first_valid_pages(parsed_pages)
        )
        quotes_df = chains.extract_quotes(expirations, self._site)
        with create_scratch_folder(self._spark, "readings") as scratch_dir:
            self._collector.collect(
                stage(
                    quotes.get_max_volume_readings(quotes_df, chains.ROW_POSITION_COLS),
                    scratch_dir,
                )
            )
