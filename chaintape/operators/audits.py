"""Data quality audits of stored snapshots.

Covers feed delay, stale feeds, incomplete pulls, mismatched contract terms and overcounted volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    flatten,
    lag,
    lit,
    median,
    min_by,
    sort_array,
)

from chaintape.functions import clock, contracts
from chaintape.functions.expressions import sql_string_literal
from chaintape.operators.joins import lookup
from chaintape.schemas import CONTRACT_DAY_KEY, DATED_PULL_KEY, SYMBOL_DAY_KEY
from chaintape.settings import GRID, BucketGrid
from chaintape.sources.scratch import materialize, create_scratch_folder, stage

_MARKET_OPEN_PATTERN = sql_string_literal(
    r"^Priced at (1[0-2]|[1-9]):([0-5][0-9]) ([AP])M, market open\z"
)

# Cap on one contract's evidence for or against a pull being cumulative, in log odds.
_CONTRACT_EVIDENCE = 3

# Fraction of contracts that must repeat their prior volume; the rest may have been revised down.
_MIN_REPEAT_RATIO = 0.7


def get_pull_notices(snapshots: DataFrame) -> DataFrame:
    """Return each pull's market notice: the ``source_time`` of its first stored row."""
    # min_by on a string needs a sort, so deduplicate the notices with a hash aggregate first.
    notices = snapshots.groupBy(*DATED_PULL_KEY, "source_time").agg(
        F.min("row_id").alias("row_id")
    )
    return notices.groupBy(*DATED_PULL_KEY).agg(
        min_by("source_time", "row_id").alias("source_time")
    )


def measure_feed_delay(snapshots: DataFrame) -> DataFrame:
    """Measure how many minutes open-market notices lag the pull time, per symbol and day."""
    hour, minute, am_pm = (
        f"regexp_extract(source_time, {_MARKET_OPEN_PATTERN}, {n})" for n in (1, 2, 3)
    )
    notice_hour = f"try_cast({hour} AS INT) % 12 + if({am_pm} = 'P', 12, 0)"
    delay = f"""(hour(download_ts) - ({notice_hour})) * 60
                + minute(download_ts) - try_cast({minute} AS INT) AS delay"""
    delays = get_pull_notices(snapshots).selectExpr(*SYMBOL_DAY_KEY, delay)
    return delays.groupBy(*SYMBOL_DAY_KEY).agg(
        F.count("*").alias("pulls"),
        F.count("delay").alias("timed_pulls"),
        expr("count_if(delay = 15) AS delay_15_pulls"),
        F.min("delay").alias("min_delay"),
        median("delay").alias("median_delay"),
        F.max("delay").alias("max_delay"),
    )


def find_stale_feed_periods(
    snapshots: DataFrame, tolerance: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Find open-market periods where ``source_time`` is unchanged for longer than ``tolerance``."""
    window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("download_ts")
    has_changed = ~col("source_time").eqNullSafe(lag("source_time").over(window))
    return (
        get_pull_notices(snapshots)
        .withColumn("has_changed", has_changed)
        .withColumn("spell", count_if("has_changed").over(window))
        .filter("endswith(source_time, 'market open')")
        .groupBy(*SYMBOL_DAY_KEY, "spell", "source_time")
        .agg(
            F.min("download_ts").alias("start_ts"),
            F.max("download_ts").alias("end_ts"),
            F.count("*").alias("pulls"),
        )
        .filter(clock.micros_between("start_ts", "end_ts") > clock.to_micros(tolerance))
        .select(*SYMBOL_DAY_KEY, "start_ts", "end_ts", "pulls", "source_time")
    )


def find_incomplete_pulls(snapshots: DataFrame) -> DataFrame:
    """Find pulls missing expirations that appear in other pulls for the same symbol and day.

    ``is_truncated`` means only trailing expirations are missing, as when a pull is interrupted.
    """
    pulls = snapshots.groupBy(*DATED_PULL_KEY).agg(
        collect_set("expiration_date").alias("held")
    )
    day_window = Window.partitionBy(*SYMBOL_DAY_KEY)
    expected = array_distinct(flatten(collect_set(sort_array("held")).over(day_window)))
    return (
        pulls.withColumn("expected", expected)
        .withColumn("missing_dates", sort_array(array_except("expected", "held")))
        .filter("size(held) < size(expected)")
        .selectExpr(
            *DATED_PULL_KEY,
            "size(expected) AS expected_count",
            "missing_dates",
            "(missing_dates[0] > array_max(held)) IS NOT FALSE AS is_truncated",
        )
    )


def audit_contract_names(snapshots: DataFrame) -> DataFrame:
    """Count rows whose terms do not match their contract name, per symbol and day."""
    # Contract terms repeat in every pull, so validate each distinct combination only once.
    terms = snapshots.groupBy(
        *CONTRACT_DAY_KEY, "option_type", "strike", "expiration_date"
    ).count()
    parsed = terms.withColumns(
        {
            "named_type": contracts.option_type(),
            "named_strike": contracts.strike(),
            "named_digits": contracts.expiration_digits(),
        }
    )
    expiration_digits = """pmod(year(expiration_date), 100) * 10000
                + month(expiration_date) * 100 + day(expiration_date)"""
    metric_conditions = {
        "row_count": "true",
        "bad_names": "named_type IS NULL",
        "wrong_types": "named_type != coalesce(option_type, '')",
        "wrong_strikes": "named_strike != coalesce(strike, -1)",
        "wrong_expirations": f"named_digits != coalesce({expiration_digits}, -1)",
    }
    return parsed.groupBy(*SYMBOL_DAY_KEY).agg(
        *(
            expr(f"sum(if({condition}, count, 0)) AS {name}")
            for name, condition in metric_conditions.items()
        )
    )


def find_overcounted_pulls(
    snapshots: DataFrame, min_evidence: float = 6.0, grid: BucketGrid = GRID
) -> DataFrame:
    """Find pulls stored with cumulative instead of incremental volume, and report their excess.

    Such a pull double-counts all prior volume for nearly every contract that has already traded.
    ``evidence`` approximates the log odds of an overcount versus real trading. An overcount
    inflates the running totals used to score later pulls, so the few affected days are rescanned,
    with totals reset at each detected pull, until no new overcounts are found.
    """

    def detect_overcounts(readings: DataFrame) -> DataFrame:
        pulls = _score_overcount_evidence(_with_prior_volume(readings), grid)
        is_overcounted = f"repeating >= {_MIN_REPEAT_RATIO} * traded_before AND evidence >= {min_evidence}"
        return stage(
            pulls.filter(f"is_total OR {is_overcounted}").drop("is_total"), scratch_dir
        )

    with create_scratch_folder(snapshots.sparkSession, "suspects") as scratch_dir:
        flagged = detect_overcounts(
            _deduplicate_readings(snapshots).withColumn("is_total", lit(False))
        )
        affected_snapshots = lookup(
            snapshots,
            flagged.select(*SYMBOL_DAY_KEY).distinct(),
            SYMBOL_DAY_KEY,
            "left_semi",
        )
        affected_readings, previous_count = (
            stage(_deduplicate_readings(affected_snapshots), scratch_dir),
            0,
        )
        while (count := flagged.count()) > previous_count:
            cumulative_pulls = flagged.selectExpr(*DATED_PULL_KEY, "true AS is_total")
            flagged, previous_count = (
                detect_overcounts(
                    lookup(affected_readings, cumulative_pulls, DATED_PULL_KEY, "left")
                ),
                count,
            )
        return materialize(flagged)


def _deduplicate_readings(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy(*CONTRACT_DAY_KEY, "download_ts").agg(
        F.max("volume").alias("volume")
    )


def _with_prior_volume(readings: DataFrame) -> DataFrame:
    """Add each contract's previous pull timestamp and prior running volume (``earlier``).

    The running total restarts at the most recent preceding ``is_total`` row.
    """
    window = Window.partitionBy(*CONTRACT_DAY_KEY).orderBy("download_ts")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    double_counted = expr("last(if(is_total, stored_sum, NULL), true)").over(
        preceding_window
    )
    return (
        readings.withColumn("stored_sum", F.sum("volume").over(preceding_window))
        .withColumn("earlier", col("stored_sum") - coalesce(double_counted, lit(0)))
        .withColumn("previous_ts", lag("download_ts").over(window))
    )


def _score_overcount_evidence(readings: DataFrame, grid: BucketGrid) -> DataFrame:
    """Score the evidence that each pull double-counts its contracts' ``earlier`` volume.

    Repeated volume is compared with the growth expected from the elapsed time or the pull's
    remaining volume, assuming geometrically distributed trades per contract. Exact repeats get
    extra weight. Repeats add no evidence when the pull spans at least as much time as all prior
    pulls combined, such as just after the open or an outage.
    """
    pulls = (
        readings.filter("earlier > 0 AND volume IS NOT NULL")
        .groupBy(*DATED_PULL_KEY)
        .agg(
            F.count("*").alias("traded_before"),
            expr("count_if(volume >= earlier) AS repeating"),
            expr("sum(if(volume = earlier, log1p(earlier), 0)) AS exactness"),
            expr("sum(greatest(least(volume, earlier), 0)) AS excess_volume"),
            expr("sum(greatest(volume - earlier, 0)) / sum(earlier) AS other_growth"),
            avg("earlier").alias("typical"),
            F.max("previous_ts").alias("previous_ts"),
            bool_or("is_total").alias("is_total"),
        )
        .withColumns(
            {"offset": grid.offset(), "previous_offset": grid.offset("previous_ts")}
        )
    )
    elapsed_ratio = "(offset - previous_offset) / greatest(previous_offset, 1)"
    expected_growth = f"greatest({elapsed_ratio}, other_growth)"
    surprisal = f"least(typical * log1p(1 / (typical * {expected_growth} + 0.2)), {_CONTRACT_EVIDENCE})"
    evidence_for = (
        f"(repeating * {surprisal} + exactness) * greatest(1 - {elapsed_ratio}, 0)"
    )
    evidence_against = f"(traded_before - repeating) * {_CONTRACT_EVIDENCE}"
    return pulls.selectExpr(
        *DATED_PULL_KEY,
        "is_total",
        "traded_before",
        "repeating",
        "excess_volume",
        f"{evidence_for} - {evidence_against} AS evidence",
    )
