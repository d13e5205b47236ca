"""Predefined queries, each applying one operator to a full table in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from chaintape.llm import (
    capture_index,
    cover_trees,
    encoding,
    language,
    licenses,
    packing,
    quality,
    simhash,
    token_counts,
    vantage_trees,
    warc,
)
from chaintape.llm.tokenizer import LibraryEncoder, Tokenizer, tokenizer_path
from chaintape.sources.scans import ensure_min_parallelism
from chaintape.sources.scratch import new_scratch_path

END_ID = 2


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{str(sf_dir).rstrip('/')}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def pack_documents(docs: DataFrame, digest: bool = False) -> DataFrame:
    """Pack documents into 1,024-token sequences. ``digest`` keeps only a checksum of the tokens."""
    encoder = LibraryEncoder(tokenizer_path("byte_bpe_50k.json"))
    pieces = packing.encode_and_chunk(
        ensure_min_parallelism(docs.select("doc_id", "text")), encoder, END_ID
    )
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    num_shards = packing.compute_num_shards(docs.count())
    return packing.pack_pieces(pieces.drop("ids") if digest else pieces, num_shards)


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of them and holding out the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(4, 2).alias("held_out")
    model = language.fit_language_model(docs.filter(~held_out))
    predictions = language.identify_languages(_texts(spark, sf_dir), model)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "entropy")


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's minimum id (Hamming distance <= 3)."""
    groups = simhash.group_near_duplicates(_texts(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def count_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and the bytes that fit within 2,048 tokens."""
    tokenizer = Tokenizer.from_json(tokenizer_path("word_bpe_49k.json"))
    counts = token_counts.count_tokens(_texts(spark, sf_dir), tokenizer, limit=2048)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit", "fit_bytes")


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the placement of each document piece in sequences of at most 1,024 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), digest=True)


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, training on 80% of the labels and holding out the rest."""
    held_out = in_fold(5, 0).alias("held_out")
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    model = quality.fit_quality(read_table(spark, sf_dir, "documents"), labels)
    scored = quality.score_quality(_texts(spark, sf_dir), model)
    return scored.select("doc_id", held_out, "score", "predicted")


def find_nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    index = vantage_trees.build_index(vectors)
    return vantage_trees.nearest_neighbours(
        index, vectors.filter("vec_id % 20 = 0"), k=20
    )


def encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    tokenizer = Tokenizer.from_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    ids_csv = array_join(col("ids").cast("array<string>"), ",")
    return encoding.round_trip(_texts(spark, sf_dir), tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find notices of common licences in the documents, along with their word offsets."""
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive and index all pages, then look up every URL and summarize the fetched records."""
    pages = read_table(spark, sf_dir, "pages")
    folder = new_scratch_path(spark, "crawl")
    warc.write_archives(pages, folder)
    capture_index.build_index(spark, folder)
    return warc.fetch_records(capture_index.lookup_urls(pages, folder), folder).select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def find_top_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact top 5 by inner product for each embedding whose id is divisible by 50.

    Embeddings are quantized in steps of 1/256.
    """
    quantized = cover_trees.quantize(col("embedding"), 256).alias("embedding")
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", quantized)
    return cover_trees.exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
