import numpy as np
import pyarrow as pa
import pytest

from chaintape.llm import quality
from tests.llm.samples import documents, junk, prose


def make_mixed_quality_texts(start: int, count: int) -> list[str]:
    return [prose(n) if n % 3 else junk(n) for n in range(start, start + count)]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(400)])
    return quality.fit_quality(
        documents(spark, make_mixed_quality_texts(0, 300)), labels_df, sample_size=200
    )


def test_classifies_unseen_texts_with_bounded_training_sample(spark, model):
    scored = quality.score_quality(
        documents(spark, make_mixed_quality_texts(900, 300)), model
    ).collect()
    assert [row.predicted for row in scored] == [0, 1, 1] * 100
    assert model.voters.shape == (200, 64)


def test_score_is_weighted_vote_of_nearest_neighbours(spark, model):
    texts = [f"{prose(n, 5 + n)} {junk(n)}" for n in range(270)]
    scored = quality.score_quality(documents(spark, texts).coalesce(1), model).collect()
    for row in scored:
        latent = quality.term_vectors(pa.array([row.text]))[0] @ model.axes
        cosines = model.voters @ latent / np.linalg.norm(latent)
        nearest = np.argsort(-cosines)[: model.neighbours]
        expected = np.average(
            model.labels[nearest], weights=cosines[nearest] ** model.sharpness
        )
        assert row.score == pytest.approx(expected, abs=1e-6)
        assert row.predicted == (row.score >= 0.3)
    assert any(0.1 < row.score < 0.9 for row in scored)


def test_fit_and_score_handle_edge_case_rows(spark, odd_docs):
    labels = [
        (0, 1),
        (1, 1),
        (3, None),
        (None, 0),
        (4, 1),
        (4, 1),
        (5, 7),
        (6, 0),
        (7, 1),
        (99, 0),
    ]
    fitted_model = quality.fit_quality(
        odd_docs, create_labels_df(spark, labels), neighbours=1
    )
    scored = quality.score_quality(odd_docs, fitted_model).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == odd_docs.count() and list(fitted_model.labels) == [1, 0, 1]
    assert [scores[n] for n in (0, 1, 2, 4, 6, 7)] == [0, 0, 0, 1, 0.5, 0.5]
    assert all(0 <= row.score <= 1 for row in scored)


def test_model_without_labels_accepts_all_non_blank_texts(spark, odd_docs):
    fitted_model = quality.fit_quality(odd_docs, create_labels_df(spark, []))
    for row in quality.score_quality(odd_docs, fitted_model).collect():
        assert (row.score, row.predicted) == (
            (0.5, 1) if (row.text or "").strip() else (0, 0)
        )


def test_tune_sharpness_minimizes_leave_one_out_error():
    rng = np.random.default_rng(1)
    angles = np.concatenate([rng.uniform(0, 0.8, 300), [1.0, 1.01, 1.02]])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    imbalanced_labels = (angles < 1).astype(float)
    assert quality.tune_sharpness(vectors, imbalanced_labels, neighbours=9) == max(
        quality.SHARPNESS_CANDIDATES
    )

    vectors = rng.random((300, 12))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    noisy_labels = (vectors[:, 0] + rng.normal(0, 0.1, 300) > 0.25).astype(float)

    def leave_one_out_error(power):
        total = 0
        for i, cosines in enumerate(vectors @ vectors.T):
            nearest = np.argsort(-cosines)[1:10]
            total += (
                np.average(noisy_labels[nearest], weights=cosines[nearest] ** power)
                - noisy_labels[i]
            ) ** 2
        return total

    best = min(quality.SHARPNESS_CANDIDATES, key=leave_one_out_error)
    assert (
        quality.tune_sharpness(vectors, noisy_labels, neighbours=9)
        == best
        < max(quality.SHARPNESS_CANDIDATES)
    )
