"""Quote ingestion: validation, upserts of amended quotes, and CSV import and export."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, size

from chaintape import schemas
from chaintape.functions import clock
from chaintape.operators import exports, quotes
from chaintape.operators.joins import lookup
from chaintape.plans import collect
from chaintape.schemas import QUOTE_KEY, SYMBOL_DAY_KEY
from chaintape.settings import SITE, Site
from chaintape.sources import catalog, csv_files
from chaintape.sources.scratch import create_scratch_folder, stage
from chaintape.sources.tables import PullSpan, Table, collect_partition_values


def validate_quotes(
    feed: DataFrame, accepted_path: str, rejected_path: str
) -> tuple[Table, Table]:
    """Store valid quotes and quarantine invalid ones with rejection reasons, skipping duplicates.

    A feed that does not match the declared schema fails before anything is written.
    """
    schemas.validate_schema(feed.schema, schemas.QUOTES)
    accepted_table = catalog.quotes(feed.sparkSession, accepted_path)
    rejected_table = catalog.rejected_quotes(feed.sparkSession, rejected_path)
    checked = quotes.with_rejection_reasons(feed)
    is_valid = size("reasons") == 0
    span = PullSpan.of(feed)
    accepted_table.append_new(
        quotes.deduplicate_by_key(checked.filter(is_valid).drop("reasons")),
        QUOTE_KEY,
        span,
    )
    rejected_table.append_new(
        quotes.deduplicate_by_key(checked.filter(~is_valid)), QUOTE_KEY, span
    )
    return accepted_table, rejected_table


def upsert_quotes(batch: DataFrame, current_path: str, versions_path: str) -> Table:
    """Upsert quotes into a table with one current row per reading; amendments replace older rows.

    Every version is first appended to a log, and the affected hourly partitions are rebuilt from
    it. Batches can therefore arrive out of order or twice, and an interrupted run is safe to retry.
    """
    versions_table = catalog.quotes(batch.sparkSession, versions_path)
    current_table = catalog.current_quotes(batch.sparkSession, current_path)
    span = PullSpan.of(batch, margin=timedelta(hours=1))
    versions_table.append_new(quotes.deduplicate_by_key(batch), QUOTE_KEY, span)
    partition_cols = {current_table.partition_by: clock.date_hour_key("download_ts")}
    affected_hours = collect_partition_values(
        batch.withColumns(partition_cols), current_table.partition_by
    )
    versions = versions_table.read_span(span).withColumns(partition_cols)
    affected_versions = versions.filter(
        col(current_table.partition_by).isin(affected_hours)
    )
    current_table.replace_partitions(quotes.get_latest_readings(affected_versions))
    return current_table


def export_closing_chains(feed: DataFrame, csv_path: str) -> DataFrame:
    """Export each symbol's last chain of each day as CSV, then read back and return the export."""
    csv_files.export_csv(
        quotes.get_closing_chains(feed).selectExpr(*schemas.CHAIN_ROW.names), csv_path
    )
    return csv_files.read_csv(feed.sparkSession, csv_path, schemas.CHAIN_ROW)


def export_all_quotes(feed: DataFrame, csv_path: str) -> DataFrame:
    """Export all quotes in the CSV download format, then read back and return the export.

    The first column is an unnamed row index. Any existing export at ``csv_path`` is overwritten.
    """
    formatted = exports.to_download_format(feed)
    with_headers = formatted.toDF("", *schemas.DOWNLOAD_HEADERS)
    csv_files.export_csv(with_headers, csv_path)
    return csv_files.read_csv(feed.sparkSession, csv_path, with_headers.schema).toDF(
        *formatted.columns
    )


def import_exports(
    lines: DataFrame, table_path: str, rejected_path: str
) -> tuple[Table, Table]:
    """Load CSV downloads into a typed table and quarantine invalid lines, storing each line once."""
    imported_table = catalog.imported_quotes(lines.sparkSession, table_path)
    rejected_table = catalog.rejected_lines(lines.sparkSession, rejected_path)
    with create_scratch_folder(lines.sparkSession, "lines") as scratch_dir:
        parsed = exports.parse_export_lines(lines, scratch_dir)
        text_if_rejected = expr("if(status = 'ok', NULL, line_text)")
        parsed = stage(parsed.withColumn("line_text", text_if_rejected), scratch_dir)
        valid_rows = parsed.filter("status = 'ok'").select(*imported_table.schema.names)
        invalid_rows = parsed.filter("status != 'ok'").select(
            *rejected_table.schema.names
        )
        imported_table.append_new(
            valid_rows,
            exports.LINE_KEY,
            PullSpan.of(valid_rows) if imported_table.exists() else None,
        )
        rejected_table.append_new(invalid_rows, exports.LINE_KEY)
    return imported_table, rejected_table


def backfill_from_exports(
    lines: DataFrame, history_path: str, site: Site = SITE
) -> Table:
    """Backfill the history from CSV downloads for symbol-days with no collected data."""
    defaults = {
        "source_name": coalesce("source_name", lit(site.name)),
        "source_symbol": coalesce("source_symbol", "symbol"),
    }
    history_table = catalog.history(lines.sparkSession, history_path)
    with create_scratch_folder(lines.sparkSession, "readings") as scratch_dir:
        readings = quotes.get_max_volume_readings(
            exports.extract_valid_readings(lines, scratch_dir), exports.LINE_KEY
        )
        readings = stage(readings.withColumns(defaults), scratch_dir)
        days = collect_partition_values(readings)
        history_table.recover(days)
        existing = history_table.read(days)
        collected = existing.filter(~col("origin").eqNullSafe(collect.EXPORTS.name))
        collected_keys = stage(
            collected.select(*SYMBOL_DAY_KEY).distinct(), scratch_dir
        )
        missing_readings = lookup(readings, collected_keys, SYMBOL_DAY_KEY, "left_anti")
        return collect.append_increments(
            missing_readings, history_path, collect.EXPORTS
        )
