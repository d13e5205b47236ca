"""Resolve ticker renames from the site's symbol lookup results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from chaintape.functions import urls
from chaintape.sources.scratch import materialize


def resolve_symbols(symbols: DataFrame, lookups: DataFrame) -> DataFrame:
    """Map each symbol to the ticker to request from the site, using its latest lookup (one hop).

    A symbol with no lookup maps to itself. A symbol whose latest lookup failed maps to null.
    """
    latest_targets = _get_latest_targets(_with_lookup_target(lookups)).withColumn(
        "looked_up", lit(True)
    )
    return (
        symbols.select("symbol")
        .dropna()
        .distinct()
        .join(latest_targets, "symbol", "left")
        .selectExpr(
            "symbol",
            "looked_up IS TRUE AS looked_up",
            "if(looked_up, target, symbol) AS source_symbol",
        )
    )


def symbol_lineage(lookups: DataFrame) -> DataFrame:
    """Follow successful renames from each looked-up symbol to its current ticker.

    Uses pointer jumping: each iteration extends a path by its target's path, doubling its reach,
    so a chain of n renames takes about log2(n) joins. Once an iteration resolves no new paths,
    every unresolved path must lead into a cycle.
    """
    edges = _get_latest_targets(_with_lookup_target(lookups).dropna()).filter(
        "target != symbol"
    )
    paths = materialize(edges.selectExpr("*", "1L AS hops", "false AS has_ended"))
    previous_count = None
    unresolved_count = paths.count()
    while unresolved_count and unresolved_count != previous_count:
        paths = materialize(_extend_paths(paths))
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT has_ended").count()
    return (
        lookups.select("symbol")
        .distinct()
        .join(paths, "symbol", "left")
        .selectExpr(
            "symbol",
            "if(has_ended IS FALSE, NULL, coalesce(target, symbol)) AS current_symbol",
            "if(has_ended IS FALSE, NULL, coalesce(hops, 0)) AS hops",
            "has_ended IS FALSE AS is_circular",
        )
    )


def _with_lookup_target(lookups: DataFrame) -> DataFrame:
    return lookups.withColumn("target", urls.extract_lookup_ticker("result_url"))


def _get_latest_targets(targets: DataFrame) -> DataFrame:
    latest_target = max_by("target", struct("lookup_ts", "lookup_id"))
    return targets.groupBy("symbol").agg(latest_target.alias("target"))


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend unresolved paths. AQE handles the join skew when many symbols share a target."""
    next_paths = paths.toDF("target", "next_target", "next_hops", "next_has_ended")
    extended = (
        paths.filter("NOT has_ended")
        .join(next_paths, "target", "left")
        .selectExpr(
            "symbol",
            "coalesce(next_target, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "next_has_ended IS NOT FALSE AS has_ended",
        )
    )
    return extended.unionByName(paths.filter("has_ended"))
