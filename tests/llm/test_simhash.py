import random
from itertools import pairwise

import pytest

from chaintape.llm import simhash
from chaintape.llm.components import EDGE_SCHEMA, connected_components
from chaintape.sources.scratch import create_scratch_folder
from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm import plain
from tests.llm.samples import documents, prose


@pytest.fixture
def folder(spark):
    with create_scratch_folder(spark, "test") as scratch_folder:
        yield scratch_folder


def test_near_duplicate_groups_match_all_pairs_comparison(spark):
    texts = [prose(n % 12, 400) + " more" * (n % 7) + f" {n % 40}" for n in range(200)]
    fingerprints = list(map(plain.fingerprint, texts))
    components = plain.label_connected_components(list(range(200)), fingerprints)
    assert 12 <= len(set(components)) < len(set(fingerprints))
    groups_df = simhash.group_near_duplicates(documents(spark, texts))
    assert to_sorted_rows(groups_df) == list(
        zip(range(200), fingerprints, components, strict=True)
    )


def test_edge_case_rows_are_grouped_and_deduplicated(odd_docs):
    docs = odd_docs.collect()
    group_ids = {0: 0, 1: 0, 2: 0, 7: 6}
    expected = [
        (n, plain.fingerprint(text), group_ids.get(n, n)) for n, text, *_ in docs
    ]
    assert_same_rows(simhash.group_near_duplicates(odd_docs), expected)
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduplicated_df, {doc for doc in docs if doc.doc_id not in (1, 2, 7)}
    )


def test_splitting_skewed_buckets_preserves_connectivity(spark, folder):
    rng = random.Random(1)
    flip_masks = [1 << bit for bit in rng.sample(range(63), 30)]
    dense_cluster = {
        -12345 ^ sum(rng.sample(flip_masks, rng.randint(4, 7))) for _ in range(900)
    }
    fingerprints = sorted(dense_cluster | {rng.getrandbits(63) for _ in range(300)})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges_df = simhash.link_fingerprints(fingerprints_df, folder, bucket_size=40)
    pairs = zip(
        fingerprints,
        plain.label_connected_components(fingerprints, fingerprints),
        strict=True,
    )
    expected = [(node, root) for node, root in pairs if node != root]
    assert 100 < len(expected) < len(dense_cluster) - 100
    assert to_sorted_rows(connected_components(edges_df, folder)) == expected


def test_components_are_merged_across_tasks(spark, folder):
    path = random.Random(1).sample(range(40), 40)
    edges = [*pairwise(path), *((300, n) for n in range(100, 130)), (7, 7), (500, 500)]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, EDGE_SCHEMA), folder, edges_per_task=30
    )
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 130), 300]
    ]
    assert to_sorted_rows(components_df) == expected
