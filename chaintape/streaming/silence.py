"""Gap detection: alert when a previously active symbol goes silent during the trading session.

The table stores each symbol's activity intervals (runs of pulls with no gap above the threshold),
a few per day. Each row also describes the gap after its interval. A late pull extends or merges
intervals, which shortens or retracts an alert, with no limit on lateness. Each micro-batch appends
a new ``version`` of the rows only for symbols that have new pulls or a newly raised alert.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    expr,
    lead,
    lit,
    rank,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from chaintape.functions import clock
from chaintape.operators.quotes import filter_trading_session
from chaintape.schemas import SYMBOL_DAY_KEY
from chaintape.settings import SESSION, TradingSession
from chaintape.sources import catalog
from chaintape.sources.scratch import materialize
from chaintape.streaming.journal import MergeOnReadTable
from chaintape.streaming.runtime import StreamRun

SILENCE_THRESHOLD = timedelta(minutes=45)


def start_silence_watch(
    feed: DataFrame,
    table_path: str,
    run: StreamRun,
    session: TradingSession = SESSION,
    threshold: timedelta = SILENCE_THRESHOLD,
) -> StreamingQuery:
    """Update alerts incrementally, using the latest arrival across all symbols as the current time."""
    state_table = _journal(feed.sparkSession, table_path)
    last_checked_date = date.min

    def update_alerts(batch_df: DataFrame) -> None:
        nonlocal last_checked_date
        now, days = batch_df.agg(
            F.max("landed_ts"), collect_set("download_date")
        ).first()
        if not days:
            return
        state_table.table.recover()
        is_recent = expr(f"download_date >= DATE '{last_checked_date}'")
        state_df = _newest(
            state_table.table.read().filter(is_recent | col("download_date").isin(days))
        )
        overdue_df = state_df.filter(~col("is_raised") & _is_due(now))
        new_df = _build_slot_intervals(
            filter_trading_session(batch_df, session), threshold
        )
        affected_keys_df = new_df.select(*SYMBOL_DAY_KEY).union(
            overdue_df.select(*SYMBOL_DAY_KEY)
        )
        existing_df = state_df.join(affected_keys_df, SYMBOL_DAY_KEY, "left_semi")
        intervals_df = _merge_intervals(
            existing_df.unionByName(new_df, allowMissingColumns=True), threshold
        )
        version = (
            coalesce(F.max("version").over(Window.partitionBy(*SYMBOL_DAY_KEY)), lit(0))
            + 1
        )
        updates_df = _with_silences(intervals_df, now, session, threshold).withColumn(
            "version", version
        )
        state_table.add(materialize(updates_df))
        last_checked_date = now.date()

    return run.each_batch(
        feed.select(*SYMBOL_DAY_KEY, "download_ts", "landed_ts"), update_alerts
    )


def read_alerts(
    spark: SparkSession, table_path: str, as_of: datetime | None = None
) -> DataFrame:
    """Return raised alerts, plus those due before ``as_of`` if no more data arrives.

    Pass the wall-clock time to detect a stalled feed, or ``datetime.max`` for a feed that has
    ended. An ongoing gap has a null ``resumed_ts`` and is measured to the session close.
    """
    is_alert = col("is_raised") if as_of is None else col("is_raised") | _is_due(as_of)
    alerts_df = _journal(spark, table_path).read().filter(is_alert)
    return alerts_df.select(*SYMBOL_DAY_KEY, "last_pull_ts", "resumed_ts", "silent_s")


def _journal(spark: SparkSession, path: str) -> MergeOnReadTable:
    return MergeOnReadTable(catalog.silence_watch(spark, path), _newest)


def _newest(versions: DataFrame) -> DataFrame:
    version_rank = rank().over(
        Window.partitionBy(*SYMBOL_DAY_KEY).orderBy(desc("version"))
    )
    return versions.withColumn("age", version_rank).filter("age = 1").drop("age")


def _is_due(now: datetime) -> Column:
    return col("due_ts") < clock.local_literal(now)


def _build_slot_intervals(pulls_df: DataFrame, threshold: timedelta) -> DataFrame:
    """Build one interval per ``threshold``-sized time bucket, which cannot contain a longer gap."""
    buckets = pulls_df.groupBy(
        *SYMBOL_DAY_KEY, clock.time_bucket_index("download_ts", threshold).alias("slot")
    )
    return buckets.agg(
        F.min("download_ts").alias("first_pull_ts"),
        F.max("download_ts").alias("last_pull_ts"),
    )


def _merge_intervals(intervals_df: DataFrame, threshold: timedelta) -> DataFrame:
    """Merge intervals that overlap or are at most ``threshold`` apart."""
    window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("first_pull_ts")
    prev_max_end = F.max("last_pull_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_interval = clock.micros_between(
        "reached", "first_pull_ts"
    ) > clock.to_micros(threshold)
    return (
        intervals_df.withColumn("reached", prev_max_end)
        .withColumn("stretch", count_if(starts_interval).over(window))
        .groupBy(*SYMBOL_DAY_KEY, "stretch")
        .agg(
            F.min("first_pull_ts").alias("first_pull_ts"),
            F.max("last_pull_ts").alias("last_pull_ts"),
            expr("max(struct(last_pull_ts, is_raised)).is_raised AS was_raised"),
            F.max("version").alias("version"),
        )
    )


def _with_silences(
    intervals_df: DataFrame,
    now: datetime,
    session: TradingSession,
    threshold: timedelta,
) -> DataFrame:
    """Add columns for the gap after each interval. ``due_ts`` is null for gaps within ``threshold``."""
    window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("first_pull_ts")
    exceeds_threshold = col("silent_s") > threshold.total_seconds()
    is_raised = col("resumed_ts").isNotNull() | col("was_raised") | _is_due(now)
    return (
        intervals_df.withColumn("resumed_ts", lead("first_pull_ts").over(window))
        .withColumn(
            "end_ts",
            coalesce("resumed_ts", clock.timestamp_at("download_date", session.end)),
        )
        .withColumn("silent_s", clock.seconds_between("last_pull_ts", "end_ts"))
        .withColumn("due_ts", when(exceeds_threshold, col("last_pull_ts") + threshold))
        .withColumn("is_raised", coalesce(is_raised, lit(False)))
        .drop("stretch", "end_ts", "was_raised")
    )
