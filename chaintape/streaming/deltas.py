"""Compute volume deltas in pull-time order from an out-of-order quote stream.

A contract's *steps* are the readings that raise its cumulative volume high-water mark. A new
quote's delta is computed against those steps and written immediately. If a late quote precedes a
step and reduces its delta, a correction is appended. Deltas never increase, so a quote's minimum
volume is the correct one. When a day closes, its corrections are compacted to one row per quote.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from chaintape.functions import clock
from chaintape.operators.increments import volume_deltas
from chaintape.operators.quotes import deduplicate_by_key, top_row_per_key
from chaintape.schemas import CONTRACT_DAY_KEY, QUOTE_KEY, READING_KEY
from chaintape.sources import catalog
from chaintape.sources.scratch import create_scratch_folder, stage
from chaintape.sources.tables import PullSpan
from chaintape.streaming.journal import MergeOnReadTable, StateCache
from chaintape.streaming.routing import ALLOWED_LATENESS, is_late
from chaintape.streaming.runtime import StreamRun

_QUOTE_VERSION_KEY = ["quote_id", "download_date", *READING_KEY, "cum_volume"]


def start_volume_deltas(
    feed: DataFrame,
    table_path: str,
    run: StreamRun,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Write volume deltas for quotes that landed within ``lateness`` of their pull time.

    The deltas of those quotes are complete and correct regardless of file processing order.
    """
    tracker = IncrementTracker(feed.sparkSession, table_path, lateness)
    return run.each_batch(
        feed.filter(~is_late(lateness)).select(*_QUOTE_VERSION_KEY), tracker.add
    )


def read_volume_deltas(spark: SparkSession, table_path: str) -> DataFrame:
    """Return one row per stored quote with its current volume delta."""
    return _journal(spark, table_path).read()


class IncrementTracker:
    """Maintains volume deltas using a cache of each contract's recent steps.

    For open days, the cache holds the steps within the allowed lateness and the one preceding them.
    If a batch contains older quotes, the steps for its days are reloaded from the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        self._spark, self._lateness = spark, lateness
        self._journal = _journal(spark, table_path)
        self.steps = StateCache(self._steps_to_keep)
        self._days: set[date] = set()
        self._horizon = self._newest = datetime.min

    def add(self, quotes: DataFrame) -> None:
        """Write one batch of on-time quotes idempotently."""
        span = PullSpan.of(quotes)
        table = self._journal.table
        if not span.days:
            return
        table.recover()
        self._load_steps(span)
        new_quotes = deduplicate_by_key(quotes).join(
            table.read_span(span), QUOTE_KEY, "left_anti"
        )
        contract_keys = quotes.select(*CONTRACT_DAY_KEY).distinct()
        affected_steps = self.steps.rows.join(
            contract_keys, CONTRACT_DAY_KEY, "left_semi"
        )
        existing_steps = _get_latest_versions(affected_steps).withColumnRenamed(
            "volume", "stored"
        )
        deltas = volume_deltas(
            new_quotes.unionByName(existing_steps, allowMissingColumns=True)
        )
        with create_scratch_folder(self._spark, "batch") as scratch_dir:
            upserts = stage(
                deltas.filter("stored IS NULL OR volume < stored"), scratch_dir
            )
            if upserts.filter("stored IS NOT NULL").count():
                self._journal.add(upserts.drop("stored"))
            else:
                table.write(upserts.drop("stored"))
            self.steps.add(
                upserts.filter("volume > 0 OR stored IS NOT NULL").drop("stored")
            )
        self._close_days(span.last)

    def _load_steps(self, span: PullSpan) -> None:
        cached_days = self._days if span.first >= self._horizon else set()
        self._horizon = min(self._horizon, span.first)
        if missing_days := set(span.days) - cached_days:
            self._days |= missing_days
            self.steps.add(self._journal.table.read(missing_days).filter("volume > 0"))

    def _close_days(self, latest_pull_ts: datetime) -> None:
        """Advance the watermark and compact earlier days, which can get no more on-time quotes."""
        self._newest = max(self._newest, latest_pull_ts)
        self._horizon = self._newest - self._lateness
        watermark_date = self._horizon.date()
        self._journal.fold(
            [day for day in self._journal.unfolded if day < watermark_date.isoformat()]
        )
        if min(self._days) < watermark_date:
            self._days = {day for day in self._days if day >= watermark_date}
            self.steps.fold()

    def _steps_to_keep(self, steps: DataFrame) -> DataFrame:
        current_steps = _get_latest_versions(
            steps.filter(col("download_date").isin(list(self._days)))
        )
        is_recent = col("download_ts") >= clock.local_literal(self._horizon)
        keyed_steps = current_steps.filter("volume > 0").withColumn(
            "slot", when(is_recent, col("quote_id"))
        )
        return top_row_per_key(
            keyed_steps, [*CONTRACT_DAY_KEY, "slot"], ["cum_volume"]
        ).drop("slot")


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_QUOTE_VERSION_KEY).agg(F.min("volume").alias("volume"))


def _journal(spark: SparkSession, path: str) -> MergeOnReadTable:
    return MergeOnReadTable(catalog.increments(spark, path), _get_latest_versions)
