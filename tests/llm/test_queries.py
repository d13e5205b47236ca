"""Tests for the built-in corpus queries and pipeline on a sample dataset and on empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from chaintape.llm import queries, sql
from chaintape.llm.license_notices import NOTICES
from chaintape.sources.scratch import stage
from tests import rows
from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm import plain
from tests.llm.samples import (
    BYTE_BPE,
    RANKED_BPE,
    WORD_BPE,
    junk,
    library_encoder,
    prose,
)

QUERIES = [
    queries.predict_languages,
    queries.group_near_duplicates,
    queries.count_tokens,
    queries.pack_sequences,
    queries.score_quality,
    queries.find_nearest_neighbours,
    queries.encode_and_decode,
    queries.scan_licenses,
    queries.archive_pages,
    queries.find_top_scores,
    corpus_pipeline.run,
]


def run_all(spark, folder) -> dict:
    def run_query(query):
        result_df = query(spark, str(folder))
        return result_df.dtypes, to_sorted_rows(result_df)

    with ThreadPoolExecutor(3) as pool:
        return dict(zip(QUERIES, pool.map(run_query, QUERIES), strict=True))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def results(spark, data_root):
    return run_all(spark, data_root / "sf0.001")


@pytest.fixture(scope="module")
def column(data_root):
    """Return a function that reads a column into a dict keyed by the table's first (ID) column."""

    def read_column(table, name):
        records = rows.read(data_root / "sf0.001", table)
        return dict(sorted((next(iter(row.values())), row[name]) for row in records))

    return read_column


def test_empty_tables_return_empty_results_with_same_schema(
    spark, data_root, tmp_path, results
):
    for name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert run_all(spark, tmp_path) == {
        query: (types, []) for query, (types, _) in results.items()
    }


def test_language_accuracy_on_held_out_fold(results, column):
    actual = results[queries.predict_languages][1]
    labels = column("documents", "lang")
    assert [row[:2] for row in actual] == [(n, fold(n, 4) == 2) for n in labels]
    assert (
        np.mean([pred == labels[n] for n, held_out, pred, *_ in actual if held_out])
        >= 0.97
    )


def test_quality_accuracy_on_held_out_fold(results, column):
    actual = results[queries.score_quality][1]
    labels = column("labels", "quality")
    assert [row[:2] for row in actual] == [
        (n, fold(n, 5) == 0) for n in column("documents", "text")
    ]
    is_correct = [
        pred == labels[n] for n, held_out, _, pred in actual if held_out and n in labels
    ]
    assert np.mean(is_correct) >= 0.9


def test_near_duplicate_groups(results, column):
    texts = column("documents", "text")
    fingerprints = list(map(plain.fingerprint, texts.values()))
    hex_fingerprints = [f"{value % 2**64:016x}" for value in fingerprints]
    expected = zip(
        texts,
        hex_fingerprints,
        plain.label_connected_components(list(texts), fingerprints),
        strict=True,
    )
    assert results[queries.group_near_duplicates][1] == list(expected)


def test_token_counts_and_digests(results, column):
    texts = column("documents", "text").items()
    counts = [
        (n, len(text.encode()), len(library_encoder(WORD_BPE)(text)))
        for n, text in texts
    ]
    assert [row[:3] for row in results[queries.count_tokens][1]] == counts
    encoded = [(n, library_encoder(RANKED_BPE)(text), text) for n, text in texts]
    assert results[queries.encode_and_decode][1] == [
        (n, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for n, ids, text in encoded
    ]


def test_packing_preserves_all_token_ids_and_is_near_optimal(results, column):
    encode = library_encoder(BYTE_BPE)
    chunks = results[queries.pack_sequences][1]
    texts = column("documents", "text").items()
    ids = {n: np.array([*encode(text), 2], "<u4") for n, text in texts}
    assert all(
        zlib.crc32(ids[n][start : start + size]) == crc
        for n, _, start, size, crc, *_ in chunks
    )
    total_tokens = sum(chunk[3] for chunk in chunks)
    assert total_tokens == sum(map(len, ids.values()))
    assert len({chunk[5] for chunk in chunks}) <= 1.03 * total_tokens / 1024


def test_nearest_neighbour_recall(results, column):
    vectors = column("embeddings", "embedding")
    exact = plain.brute_force_top_k(vectors, [n for n in vectors if n % 20 == 0], 20)
    actual = {(row[0], *row[2:]) for row in results[queries.find_nearest_neighbours][1]}
    assert np.mean([(row[0], *row[2:]) in actual for row in exact]) >= 0.9
    assert len(actual) == len(exact)


def test_reports_every_license_notice(results, column):
    texts = column("documents", "text").items()
    notices = [
        (n, name)
        for n, text in texts
        for name, line in NOTICES
        for _ in range(text.count(line))
    ]
    assert_same_rows([row[:2] for row in results[queries.scan_licenses][1]], notices)


@pytest.mark.parametrize(
    ("query", "statement", "table", "key"),
    [
        (queries.archive_pages, sql.ARCHIVED_PAGES, "pages", "page_id"),
        (queries.find_top_scores, sql.TOP_INTEGER_SCORES, "embeddings", "vec_id"),
    ],
    ids=["archive_pages", "find_top_scores"],
)
def test_results_match_reference_sql(
    spark, data_root, tmp_path, query, statement, table, key
):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_root}/sf0.001/{table}.parquet").create_view("given")
    duplicates_sql = (
        f"SELECT * REPLACE (-{key} - 1 AS {key}) FROM given WHERE {key} % 3 = 0"
    )
    nulls_sql = f"SELECT unnest([9000, 9001]) AS {key}"
    extended = conn.sql(
        f"FROM given UNION ALL {duplicates_sql} UNION ALL BY NAME {nulls_sql}"
    )
    extended.create_view(table).write_parquet(f"{tmp_path}/{table}.parquet")
    actual = query(spark, str(tmp_path))
    expected = conn.sql(statement)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def test_language_filter_without_labels_keeps_texts_with_letters(spark, odd_docs):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, odd_docs.withColumn("lang", lit(None)), ""
    )
    assert filtered_df.count() == odd_docs.count() - 4


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    clean = [(n, prose(n, 300, name), name) for n, name in enumerate(["aa", "bb"] * 20)]
    clean += [(None, prose(50, 300), None), (51, prose(51, 30_000), "aa")]
    low_quality = [(100 + n, junk(n), "aa") for n in range(40)] + [
        (150, None, "aa"),
        (151, "", None),
    ]
    unknown_lang = [(200, prose(60, 300, "cc"), None)]
    duplicates = [
        clean[1],
        (300, clean[2][1], "aa"),
        (301, f"{clean[-1][1]} more", "aa"),
    ]
    labels = [(n, int(n < 100)) for n in [*range(30), *range(100, 130)]]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    all_rows = clean + low_quality + unknown_lang + duplicates
    docs = spark.createDataFrame(all_rows, "doc_id long, text string, lang string")
    docs = docs.withColumns(
        {name: lit("x") for name in ("score", "predicted", "row", "id")}
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, apply_filter), extra_rows in zip(
        filters, [unknown_lang + duplicates, duplicates, []], strict=True
    ):
        docs = stage(apply_filter(spark, docs, str(tmp_path)))
        assert_same_rows(docs, [(*row, *"xxxx") for row in clean + extra_rows])
    token_counts_df = pack(spark, docs, str(tmp_path)).groupBy("doc_id").sum("length")
    assert_same_rows(
        token_counts_df,
        [(n, len(library_encoder(BYTE_BPE)(text)) + 1) for n, text, _ in clean],
    )


def test_pipeline_outputs_deduplicated_high_quality_documents(results, column):
    output_ids = {row[0] for row in results[corpus_pipeline.run][1]}
    texts = column("documents", "text")
    output_texts = {texts[n] for n in output_ids}
    is_correct = [
        (texts[n] in output_texts) == label
        for n, label in column("labels", "quality").items()
    ]
    assert len(output_texts) == len(output_ids) and np.mean(is_correct) >= 0.95
