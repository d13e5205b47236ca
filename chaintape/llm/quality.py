"""A k-nearest-neighbours text quality classifier in a latent semantic space.

The features are hashed words, character-class trigrams and word-bigram recurrence distances.
Weights are square roots of relative frequencies, so they need no corpus statistics.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from chaintape.llm.batches import (
    array_from_bytes,
    flatten_to_bytes,
    to_valid_utf8,
    with_computed_columns,
)

# Unlisted ASCII bytes are symbols; non-ASCII bytes count as lowercase letters.
_CHARACTER_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\v\f\r",
    b".,",
    b"!?;:'\"()-",
]
_BYTE_TO_CLASS = sum(
    class_id * np.isin(range(256), list(class_bytes))
    for class_id, class_bytes in enumerate(_CHARACTER_CLASSES, start=1)
).astype(np.uint16)
_SHAPE_TERMS = 512
_WORD_TERMS = 480
_RECURRENCE_TERMS = 32
NUM_TERMS = _SHAPE_TERMS + _WORD_TERMS + _RECURRENCE_TERMS

SHARPNESS_CANDIDATES = (1, 2, 4, 8, 16, 32, 64, 128)

_BLOCK_ROWS = 256
# Coordinates are rounded to multiples of this step, so cosine similarities are exact regardless of
# summation order and identical texts tie exactly.
_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: latent axes, unit vectors of the training examples (``voters``) and labels.

    Each neighbour is weighted by its cosine similarity raised to ``sharpness``. Similarities
    between texts are all close to 1, so without the exponent common text types would outweigh
    rare ones.
    """

    axes: np.ndarray
    voters: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the quality score of each text. Texts must not be null."""
        blocks = (
            texts[start : start + _BLOCK_ROWS]
            for start in range(0, len(texts), _BLOCK_ROWS)
        )
        return [np.concatenate([self._vote(term_vectors(block)) for block in blocks])]

    def _vote(self, terms: np.ndarray) -> np.ndarray:
        similarities = project_to_latent_space(terms, self.axes) @ self.voters.T
        scores = _NeighbourLabels(similarities, self.labels, self.neighbours).scores(
            self.sharpness
        )
        return np.where(terms.any(axis=1), scores, 0.0)


class _NeighbourLabels:
    """Labels of each text's nearest neighbours, limited to those with positive similarity."""

    def __init__(self, similarities: np.ndarray, labels: np.ndarray, neighbours: int):
        cutoff = _QUANTIZATION_STEP
        if len(labels) > neighbours:
            cutoff = np.partition(similarities, -neighbours, axis=1)[
                :, [-neighbours]
            ].clip(_QUANTIZATION_STEP)
        self._texts, (self._text, neighbour_indices) = len(similarities), np.nonzero(
            similarities >= cutoff
        )
        self._labels = labels[neighbour_indices]
        # Normalize by the row maximum so that large exponents cannot underflow every weight to 0.
        self._nearness = (
            similarities[self._text, neighbour_indices]
            / similarities.max(axis=1, initial=0)[self._text]
        )

    def scores(self, sharpness: float) -> np.ndarray:
        weights = self._nearness**sharpness
        total = np.bincount(self._text, weights, self._texts)
        weighted_sum = np.bincount(self._text, weights * self._labels, self._texts)
        return np.divide(
            weighted_sum, total, out=np.full(self._texts, 0.5), where=total > 0
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 8192,
    dimensions: int = 64,
    neighbours: int = 9,
    powers: Sequence[float] = SHARPNESS_CANDIDATES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the latent space and the classifier on at most ``sample_size`` labelled documents.

    Documents are sampled by id hash, and the sample bounds both training cost and broadcast size.
    Labels other than 0 and 1, null ids and texts with no words are ignored. Duplicate ids are
    merged into one example with the mean label and the minimum text. The sharpness is tuned over
    ``powers`` on the same sample.
    """
    valid_labels = labels.filter(col(label_col).cast("double").isin(0, 1))
    mean_labels = valid_labels.groupBy(col(id_col).alias("id")).agg(
        avg(col(label_col).cast("double")).alias("label")
    )
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    matched_labels = mean_labels.join(texts.select("id").distinct(), "id", "left_semi")
    sampled_labels = broadcast(
        matched_labels.orderBy(xxhash64("id"), "id").limit(sample_size)
    )
    sample = (
        texts.join(sampled_labels, "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    vectorized = with_computed_columns(
        sample, to_valid_utf8("text"), _serialize_term_vectors, None, "terms binary"
    )
    table = vectorized.select("id", "label", "terms").toArrow().sort_by("id")
    terms = (
        flatten_to_bytes(table["terms"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, NUM_TERMS)
    )
    has_words = terms.any(axis=1)
    terms = terms[has_words]
    eigenvalues, axes = np.linalg.eigh((terms.T @ terms).astype(np.float64))
    axes = np.ascontiguousarray(
        axes[:, eigenvalues > 1e-6 * eigenvalues[-1]][:, -dimensions:]
    )
    train_vectors = project_to_latent_space(terms, axes)
    train_labels = table["label"].to_numpy()[has_words]
    sharpness = tune_sharpness(train_vectors, train_labels, neighbours, powers)
    return QualityModel(axes, train_vectors, train_labels, neighbours, sharpness)


def tune_sharpness(
    vectors: np.ndarray,
    labels: np.ndarray,
    neighbours: int,
    powers: Sequence[float] = SHARPNESS_CANDIDATES,
) -> float:
    """Return the exponent with the lowest squared error under leave-one-out cross-validation.

    Ties go to the largest exponent, which best protects text types with only one training example.
    """
    powers, errors = sorted(powers, reverse=True), np.zeros(len(powers))
    for start in range(0, len(vectors), _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        similarities = vectors[block] @ vectors.T
        np.fill_diagonal(similarities[:, block], 0)
        nearest = _NeighbourLabels(similarities, labels, neighbours)
        errors += [
            np.square(nearest.scores(power) - labels[block]).sum() for power in powers
        ]
    return powers[errors.argmin()]


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the weighted mean label of the nearest neighbours, and ``predicted``.

    Every text is compared with every training example, and all ties for the k-th neighbour are
    included. Texts that are null or have no words score 0; texts with no similar example score 0.5.
    Rows are scored independently, with no shuffle. Existing columns with the output names are
    overwritten.
    """
    scored = with_computed_columns(
        docs, to_valid_utf8(text_col), QualityModel.predict, model, "score double"
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return term weights per text. Words are downweighted because they mostly reflect language."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    words = tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    word_ids = words.indices.to_numpy().astype(np.int64)
    hashes = np.fromiter(map(zlib.crc32, words.dictionary.to_numpy(False)), np.int64)
    feature_groups = [
        _normalize_rows(_shape_counts(texts)),
        _normalize_rows(
            _counts(
                text_indices, (hashes % _WORD_TERMS)[word_ids], len(texts), _WORD_TERMS
            )
        )
        / 4,
        _normalize_rows(
            _counts(
                text_indices,
                _bigram_recurrence_buckets(text_indices, word_ids),
                len(texts),
                _RECURRENCE_TERMS,
            )
        ),
    ]
    has_words = feature_groups[-1].any(axis=1, keepdims=True)
    return np.sqrt(np.hstack(feature_groups) * has_words).astype(np.float32)


def project_to_latent_space(terms: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project term vectors to unit vectors in the latent space, or to zero if orthogonal to it."""
    latent = terms @ axes
    norms = np.linalg.norm(latent, axis=1, keepdims=True)
    return (
        np.round(latent / np.maximum(norms, 1e-9) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    )


def _shape_counts(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(texts)
    classes = _BYTE_TO_CLASS[data]
    trigrams = classes[:-2] << 6 | classes[1:-1] << 3 | classes[2:]
    trigrams_by_text = (
        trigrams[start : max(start, stop - 2)] for start, stop in pairwise(offsets)
    )
    return np.array(
        [np.bincount(codes, minlength=_SHAPE_TERMS) for codes in trigrams_by_text]
    )


def _bigram_recurrence_buckets(
    text_indices: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Bucket the bigram ending at each word by the distance to its previous occurrence.

    The bucket is the bit length of that distance, or 0 for the first occurrence in a text.
    """
    prev_word_ids = np.where(
        np.diff(text_indices, prepend=-1) == 0, np.roll(word_ids, 1), -1
    )
    bigrams = prev_word_ids << 32 | word_ids
    order = np.argsort(bigrams, kind="stable")
    earlier, later = order[:-1], order[1:]
    is_repeat = (bigrams[earlier] == bigrams[later]) & (
        text_indices[earlier] == text_indices[later]
    )
    distances = np.zeros(len(word_ids))
    distances[later[is_repeat]] = (later - earlier)[is_repeat]
    return np.frexp(distances)[1]


def _counts(
    text_indices: np.ndarray, term_ids: np.ndarray, num_texts: int, num_terms: int
) -> np.ndarray:
    return np.bincount(
        text_indices * num_terms + term_ids, minlength=num_texts * num_terms
    ).reshape(num_texts, num_terms)


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _serialize_term_vectors(_, texts: pa.Array) -> list[pa.Array]:
    data = term_vectors(texts).ravel().view(np.uint8)
    return [
        array_from_bytes(
            data, np.arange(len(texts) + 1) * NUM_TERMS * 4, pa.large_binary()
        )
    ]
