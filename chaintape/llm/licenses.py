"""Licence notice detection with MinHash LSH over sliding windows, using only Spark built-ins.

Words are lowercased runs of letters and digits, and a shingle is a word bigram. Templates are split
into segments short enough that every occurrence fits entirely within some window of the text. A
window that collides with a segment in an LSH band and passes a containment check yields a candidate
span, which is then verified exactly against the full template.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    broadcast,
    ceil,
    col,
    concat_ws,
    desc,
    element_at,
    explode,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from chaintape.functions.expressions import evaluate_once
from chaintape.llm.license_notices import NOTICES

WINDOW, SEGMENT = 8, 4
STRIDE = WINDOW - SEGMENT + 1
MAX_TEMPLATE_CHARACTERS = 500_000

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``license``, ``containment``, ``start_word`` and ``stop_word`` of each notice.

    ``templates`` are (licence, text) pairs. A notice is a span, at most 25% longer than a template,
    that contains at least ``threshold`` of the template's distinct shingles. Among overlapping
    notices, the highest containment wins; ties go to the longer template, then the earlier one.
    Word positions are zero-based and ``stop_word`` is exclusive. Null and empty texts produce no
    rows, rows with the same id and text are deduplicated, and null ids are preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    catalog = _build_template_catalog(docs.sparkSession, templates)
    shortest = catalog.agg(F.min("length")).first()[0]
    if not shortest:
        raise ValueError("there must be templates, and each needs at least two words")
    num_bands = compute_num_bands(shortest, threshold, miss_rate)
    text = col(text_col).cast("string")
    tokenized = docs.select(
        col(id_col).alias("id"),
        xxhash64(text).alias("content"),
        _split_words(text).alias("words"),
    )
    candidates = _find_candidate_spans(tokenized, catalog, num_bands, threshold)
    # The end of one notice and the start of the next can together match the first template again.
    # Resolving overlaps per template drops that false match before it displaces the second notice.
    matches = _resolve_overlaps(
        _verify_candidates(candidates, catalog, threshold), "template"
    )
    notices = _resolve_overlaps(matches)
    return notices.select(
        col("id").alias(id_col), "license", "containment", "start_word", "stop_word"
    )


def compute_num_bands(shortest: int, threshold: float, miss_rate: float) -> int:
    """Return how many single-hash LSH bands keep the false negative rate within ``miss_rate``.

    At least one segment retains ``threshold`` of its shingles, which gives a lower bound on its
    Jaccard similarity with the enclosing window. Windows are too short to benefit from multi-hash
    bands.
    """

    def jaccard_lower_bound(segment_size: int) -> float:
        overlap = math.ceil(segment_size * threshold)
        return overlap / (WINDOW + segment_size - overlap)

    min_similarity = min(
        map(jaccard_lower_bound, range(min(shortest, SEGMENT // 2), SEGMENT + 1))
    )
    return math.ceil(math.log(miss_rate) / math.log1p(-min_similarity))


def _split_words(text: Column) -> Column:
    return array_remove(split(lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column) -> Column:
    count = greatest(size(words) - 1, lit(0))
    left_words = F.slice(words, 1, count)
    right_words = F.slice(words, 2, count)
    return zip_with(
        left_words, right_words, lambda left, right: concat_ws(" ", left, right)
    )


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build the template DataFrame from literals, with a size limit because it is broadcast."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARACTERS} characters at a time"
        )
    entries = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    df = spark.range(1, numPartitions=1).select(
        posexplode(entries).alias("template", "entry")
    )
    words = _split_words(col("entry")[1])
    length = size(_shingles(words))
    return df.select(
        "template",
        col("entry")[0].alias("license"),
        words.alias("words"),
        _shingles(words).alias("shingles"),
        length.alias("length"),
        floor(length * 1.25).cast("int").alias("reach"),
    )


def _compute_minhashes(spans: DataFrame, width: int, num_bands: int) -> DataFrame:
    """Return a row per span and band, keyed by the MinHash of ``size`` shingles from word ``at``.

    Each band uses a different salt, so join keys do not match across bands.
    """

    def hash_shingle(offset: int) -> Column:
        pos = col("at") + least(lit(offset), col("size") - 1)
        return xxhash64(get("words", pos), get("words", pos + 1))

    hashed = spans.withColumn(
        "hashes", array([hash_shingle(offset) for offset in range(width)])
    )
    salts = array(
        [lit((band + 1) * _GOLDEN_RATIO % 2**63) for band in range(num_bands)]
    )
    # Referencing the hashes here makes codegen evaluate them before its loop over the bands.
    banded = hashed.withColumn("salt", explode(when(size("hashes") > 0, salts)))
    salted = (get("hashes", offset).bitwiseXOR(col("salt")) for offset in range(width))
    return banded.withColumn("key", least(*map(xxhash64, salted)))


def _find_candidate_spans(
    tokenized: DataFrame, catalog: DataFrame, num_bands: int, threshold: float
) -> DataFrame:
    """Return the context of each window that collides with a segment and shares enough shingles.

    Only these spans are shuffled. They are aligned to a grid, so the windows of one notice
    deduplicate to a few candidates.
    """
    num_segments = ceil(col("length") / SEGMENT).cast("int")
    start, stop = (
        ((col("part") + n) * col("length") / num_segments).cast("int") for n in (0, 1)
    )
    segments = catalog.withColumn("part", explode(sequence(lit(0), num_segments - 1)))
    segments = segments.withColumns({"at": start, "size": stop - start})
    # A shingle repeated within a template is required only in the first segment that contains it.
    segment_shingles = F.slice("shingles", col("at") + 1, col("size"))
    new_shingles = array_except(segment_shingles, F.slice("shingles", 1, col("at")))
    segments = segments.withColumn("needed", size(new_shingles) * threshold).filter(
        "needed > 0"
    )
    index = _compute_minhashes(segments, SEGMENT, num_bands).select(
        "key", "template", "reach", "needed", col("hashes").alias("segment")
    )

    last_pos = size("words") - 2
    window_starts = when(last_pos >= 0, sequence(lit(0), last_pos, lit(STRIDE)))
    windows = tokenized.withColumn("at", explode(window_starts))
    windows = windows.withColumn("size", least(lit(WINDOW), last_pos + 1 - col("at")))
    collisions = _compute_minhashes(windows, WINDOW, num_bands).join(
        broadcast(index), "key"
    )
    overlap = sum(
        array_contains("segment", get("hashes", n)).cast("int") for n in range(WINDOW)
    )
    max_span = col("reach")
    context_start = greatest(col("at") - col("at") % max_span - max_span, lit(0))
    context = array_join(
        F.slice("words", context_start + 1, 3 * max_span + WINDOW), " "
    )
    hits = collisions.filter(overlap >= col("needed"))
    return hits.select(
        "id",
        "content",
        "template",
        context_start.alias("origin"),
        context.alias("around"),
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, catalog: DataFrame, threshold: float
) -> DataFrame:
    """Return the spans that start with a template shingle and meet the containment threshold."""
    template_shingles = array_distinct("shingles").alias("wanted")
    templates = broadcast(
        catalog.select("template", "license", "length", "reach", template_shingles)
    )
    shingled = candidates.join(templates, "template").withColumn(
        "near", _shingles(split("around", " "))
    )

    def slice_span(pos: Column) -> Column:
        return F.slice("near", pos + 1, col("reach"))

    def compute_containment(first_shingle: Column, pos: Column) -> Column:
        containment = size(array_intersect(slice_span(pos), "wanted")) / size("wanted")
        return when(array_contains("wanted", first_shingle), containment)

    scored = shingled.withColumn(
        "shares", evaluate_once(transform("near", compute_containment))
    )
    pos = col("at")
    spans = scored.select("*", posexplode("shares").alias("at", "containment"))
    min_containment = greatest(get("shares", pos - 1), lit(threshold))
    last_new_shingle = element_at(array_intersect(slice_span(pos), "wanted"), -1)
    start = col("origin") + pos
    return spans.filter(col("containment") >= min_containment).select(
        *("id", "content", "template", "license", "length", "containment"),
        start.alias("start_word"),
        (start + array_position(slice_span(pos), last_new_shingle) + 1)
        .cast("int")
        .alias("stop_word"),
    )


def _resolve_overlaps(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Keep the spans that rank first at every word they cover, per document and ``group_cols``."""
    start = col("start_word")
    stop = col("stop_word")
    span_words = spans.distinct().withColumn("word", explode(sequence(start, stop - 1)))
    sort_keys = [desc("containment"), desc("length"), stop - start, "template", start]
    window_spec = Window.partitionBy("id", "content", "word", *group_cols).orderBy(
        *sort_keys
    )
    top_ranked = span_words.withColumn("place", row_number().over(window_spec)).filter(
        "place = 1"
    )
    word_counts = top_ranked.groupBy(spans.columns).count()
    return word_counts.filter(col("count") == stop - start).drop("count")
