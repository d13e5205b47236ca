"""Live collector: filter quotes by trading session and symbol list, then append volume deltas."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from chaintape.operators import quotes, symbol_lists
from chaintape.operators.increments import (
    ARRIVAL_ORDER,
    raised_marks,
    stored_marks,
    volume_deltas,
)
from chaintape.operators.joins import broadcast_if_small, lookup
from chaintape.plans import collect
from chaintape.schemas import CONTRACT_DAY_KEY, SYMBOL_DAY_KEY
from chaintape.settings import SESSION, TradingSession
from chaintape.sources import catalog
from chaintape.sources.scratch import materialize, create_scratch_folder, stage
from chaintape.sources.tables import PullSpan
from chaintape.streaming.journal import StateCache
from chaintape.streaming.runtime import StreamRun


def start_collector(
    feed: DataFrame,
    lists_path: str,
    history_path: str,
    run: StreamRun,
    session: TradingSession = SESSION,
) -> StreamingQuery:
    """Append a quote stream's volume deltas to the history table, in arrival order.

    Each quote is written once, even if it is late or redelivered, and is skipped if the history
    already has its reading from another source. A new symbol list applies from the next batch.
    """
    collector = Collector(
        feed.sparkSession, lists_path, history_path, collect.LIVE, ARRIVAL_ORDER
    )
    return run.each_batch(
        quotes.filter_trading_session(feed, session), collector.collect
    )


class Collector:
    """Appends volume deltas, caching each contract's high-water mark to avoid re-summing the day.

    The history table is the source of truth. A day's marks are loaded from it when a run first sees
    that day, so they need no recovery and, unlike streaming state, impose no lateness limit. Each
    batch caches only the marks it raised. No other writer may append the same symbols concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        lists_path: str,
        history_path: str,
        origin: collect.Origin,
        order: Sequence[str],
    ):
        self._spark = spark
        self._origin = origin
        self._order = order
        self._lists = catalog.symbol_lists(spark, lists_path)
        self._history = catalog.history(spark, history_path)
        self._marks = StateCache(self._marks_to_keep)
        self._marked_days: set[date] = set()
        self._roster = self._roster_source = None

    def collect(self, readings: DataFrame) -> None:
        """Write one batch idempotently. A replay or a retry writes only the missing rows."""
        span = PullSpan.of(readings)
        if not span.days:
            return
        self._history.recover(span.days)
        self._load_marks(span.days)
        tagged_readings = self._origin.stamp(readings)
        tracked_readings = lookup(
            tagged_readings, self._roster_of(span), SYMBOL_DAY_KEY, "left_semi"
        )
        with create_scratch_folder(self._spark, "batch") as scratch_dir:
            new_readings = stage(
                self._origin.unstored(tracked_readings, self._history.read_span(span)),
                scratch_dir,
            )
            contract_keys = new_readings.select(*CONTRACT_DAY_KEY).distinct()
            high_water_marks = _get_high_water_marks(
                self._marks.rows.join(contract_keys, CONTRACT_DAY_KEY, "left_semi")
            )
            key_cols = self._origin.identity
            deltas = volume_deltas(
                new_readings,
                high_water_marks,
                self._order,
                key_cols,
                self._history.order,
            )
            self._history.unsorted().write(deltas)
            self._marks.add(
                raised_marks(new_readings.dropna(subset=key_cols), high_water_marks)
            )

    def _load_marks(self, days: list[date]) -> None:
        if new_days := set(days) - self._marked_days:
            # On day rollover, marks for days outside this batch are evicted at the next compaction.
            is_day_rollover = max(days) > max(self._marked_days, default=date.max)
            self._marked_days = (
                set(days) if is_day_rollover else self._marked_days | new_days
            )
            self._marks.add(stored_marks(self._history.read(new_days)))

    def _marks_to_keep(self, marks: DataFrame) -> DataFrame:
        return _get_high_water_marks(
            marks.filter(col("download_date").isin(list(self._marked_days)))
        )

    def _roster_of(self, span: PullSpan) -> DataFrame:
        symbol_lists_df = self._lists.read()
        if (
            cache_key := (span.days, sorted(symbol_lists_df.inputFiles()))
        ) != self._roster_source:
            daily_symbols = symbol_lists.get_daily_symbols(
                span.calendar(self._spark), symbol_lists_df
            )
            self._roster, self._roster_source = (
                broadcast_if_small(materialize(daily_symbols)),
                cache_key,
            )
        return self._roster


def _get_high_water_marks(marks: DataFrame) -> DataFrame:
    return marks.groupBy(*CONTRACT_DAY_KEY).agg(F.max("mark").alias("mark"))
