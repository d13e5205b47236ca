"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. The three
filters preserve any input schema and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from chaintape.llm import language, quality, simhash
from chaintape.llm.queries import pack_documents, read_table
from chaintape.sources.scans import ensure_min_parallelism
from chaintape.sources.scratch import create_scratch_folder, stage

MIN_LANGUAGE_SCORE = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words and those rejected by a classifier trained on ``labels``.

    With no usable labels, every document containing a word is kept. Duplicates get the same result.
    """
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return (
        quality.score_quality(_nest_source_row(docs), model)
        .filter("predicted = 1")
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a language ID score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on non-null ``lang`` values. With none, any document with a letter is kept.
    """
    model = language.fit_language_model(docs)
    if not model.samples:
        return docs.filter(language.has_letter("text"))
    scored_df = language.identify_languages(_nest_source_row(docs), model)
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster, also removing exact duplicates."""
    return simhash.drop_near_duplicates(
        ensure_min_parallelism(docs), shingle_words=3, max_distance=3
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null or empty text produces a chunk containing only the end-of-text token.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with create_scratch_folder(spark, "corpus") as folder:
        for _, filter_stage in filter_stages:
            docs = stage(filter_stage(spark, docs, sf_dir), folder)
        return stage(final_stage(spark, docs, sf_dir))


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the row as a struct, so prediction columns cannot overwrite input columns."""
    return ensure_min_parallelism(docs).select("text", struct("*").alias("row"))
