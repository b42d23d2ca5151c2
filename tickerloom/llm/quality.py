"""Document quality scoring with weighted k-nearest neighbours in a latent semantic space.

Features are words, word shapes (case, digits, symbols and length), and word repetition. Shape and
repetition are included because low-quality text often has the same vocabulary as good text.
TF-IDF vectors are projected onto their leading singular vectors. The labelled embeddings are
broadcast, and each document is compared with all of them by matrix products, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tickerloom.llm import arrays, term_counts
from tickerloom.llm.columns import sanitize_text, with_arrow_columns
from tickerloom.llm.term_counts import TermCounts

# Start offset and weight (L2 norm) of each feature group in a document vector. Words get a lower
# weight because they indicate topic more than quality.
_FEATURE_GROUP_OFFSETS = _WORDS, _SHAPES, _REPETITION, _N_TERMS = 0, 768, 1024, 1040
_FEATURE_GROUP_WEIGHTS = 0.5, 1.0, 1.0
_REPEATED_WORD_TERM = _N_TERMS - 1

_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, ".,;:", "!?", "'\"()-")
_SYMBOL_BIT = 1 << len(_CHAR_CLASSES)
# One bit per ASCII character class. Non-ASCII bytes are treated as lower-case letters.
_CLASS_BIT_BY_CHAR = {
    ord(char): 1 << i
    for i, char_class in enumerate(_CHAR_CLASSES)
    for char in char_class
}
_CLASS_BIT_BY_BYTE = np.array(
    [_CLASS_BIT_BY_CHAR.get(byte, _SYMBOL_BIT) for byte in range(128)] + [1] * 128,
    np.uint8,
)
_TIE_TOLERANCE = 1e-9


def _compute_word_terms(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed word term and shape term of each distinct word."""
    data, offsets = arrays.to_bytes_and_offsets(words)
    class_bits = _CLASS_BIT_BY_BYTE[data]
    starts = offsets[:-1]
    shape = np.frexp(np.diff(offsets))[1].astype(np.uint64)
    for class_mask in (
        np.bitwise_or.reduceat(class_bits, starts),
        class_bits[starts],
        class_bits[offsets[1:] - 1],
    ):
        shape = shape << 8 | class_mask
    word_buckets = arrays.hash_words(pc.ascii_lower(words)) % (_SHAPES - _WORDS)
    shape_buckets = arrays.splitmix64(shape) % (_REPETITION - _SHAPES)
    return _WORDS + word_buckets.astype(np.int64), _SHAPES + shape_buckets.astype(
        np.int64
    )


def count_terms(texts: pa.Array) -> TermCounts:
    """Count terms in a batch of a few hundred texts. A text without words gets an empty row."""
    words, word_ids, offsets = arrays.split_words(texts)
    n_words = np.diff(offsets)
    row_word_keys = arrays.segment_ids(n_words) << 32 | word_ids
    adjacent_repeat_rows = (
        row_word_keys[1:][row_word_keys[1:] == row_word_keys[:-1]] >> 32
    )
    unique_keys, word_counts = arrays.count_unique_keys(row_word_keys)
    row_idx = unique_keys >> 32
    word_idx = unique_keys.astype(np.int32)

    # Bucket 0 holds words that occur once; bucket n holds those making up about 2**-n of the text.
    freq_bucket = np.minimum(
        np.frexp(n_words[row_idx] / word_counts)[1],
        _REPEATED_WORD_TERM - _REPETITION - 1,
    )
    word_terms, shape_terms = _compute_word_terms(words)
    flat_counts = np.bincount(
        adjacent_repeat_rows * _N_TERMS + _REPEATED_WORD_TERM,
        minlength=len(texts) * _N_TERMS,
    )
    for terms in (
        word_terms[word_idx],
        shape_terms[word_idx],
        _REPETITION + freq_bucket * (word_counts > 1),
    ):
        np.add.at(flat_counts, row_idx * _N_TERMS + terms, word_counts)
    nonzero_idx = np.flatnonzero(flat_counts)
    row_idx, terms = np.divmod(nonzero_idx, _N_TERMS)
    return TermCounts(
        np.bincount(row_idx, minlength=len(texts)), terms, flat_counts[nonzero_idx]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return np.divide(vectors, norms, out=vectors, where=norms > 0)


def _tf_idf(counts: TermCounts, idf: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(counts.lengths), _N_TERMS))
    matrix[arrays.segment_ids(counts.lengths), counts.terms] = (
        np.sqrt(counts.values) * idf[counts.terms]
    )
    for (start, stop), weight in zip(
        pairwise(_FEATURE_GROUP_OFFSETS), _FEATURE_GROUP_WEIGHTS
    ):
        feature_group = _l2_normalize(matrix[:, start:stop])
        feature_group *= weight
    return matrix


@dataclass(frozen=True)
class QualityModel:
    """A latent semantic projection and the unit-length embeddings of the labelled documents."""

    idf: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def embed(self, counts: TermCounts) -> np.ndarray:
        """Project texts to unit vectors in the latent space. Zero projections stay zero."""
        return _l2_normalize(_tf_idf(counts, self.idf) @ self.axes)

    def vote(self, counts: TermCounts, n_neighbours: int) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by similarity."""
        scores = np.full(
            len(counts.lengths), self.labels.mean() if len(self.labels) else 0.5
        )
        if k := min(n_neighbours, len(self.labels)):
            cosines = self.embed(counts) @ self.examples.T
            thresholds = np.maximum(
                np.partition(cosines, -k)[:, -k] - _TIE_TOLERANCE, _TIE_TOLERANCE
            )
            row_idx, example_idx = np.nonzero(cosines >= thresholds[:, None])
            # Use the squared odds of the cosine so a few close examples outweigh many distant ones.
            weights = (
                cosines[row_idx, example_idx] / (1.001 - cosines[row_idx, example_idx])
            ) ** 2
            total_weight = np.bincount(row_idx, weights, len(scores))
            positive_weight = np.bincount(
                row_idx, weights * self.labels[example_idx], len(scores)
            )
            np.divide(positive_weight, total_weight, out=scores, where=total_weight > 0)
        return scores * (counts.lengths > 0)


def _fit_quality_model(
    idf: np.ndarray, dimensions: int, counts: TermCounts, labels: np.ndarray
) -> dict:
    matrix = _tf_idf(counts, idf)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    axes = eigenvectors[:, np.flatnonzero(eigenvalues > _TIE_TOLERANCE)[-dimensions:]]
    return vars(QualityModel(idf, axes, _l2_normalize(matrix @ axes), labels))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    max_examples: int = 4_096,
    dimensions: int = 64,
) -> QualityModel:
    """Fit the latent space on at most ``max_examples`` labelled documents, sampled by id hash.

    That limit also bounds the broadcast size. Document frequencies come from all of ``docs``.
    Labels other than 0 and 1, or with no matching document, are ignored. Multiple labels for the
    same document are averaged.
    """
    texts = docs.select(col(doc_id).alias("doc_id"), sanitize_text(text).alias("text"))
    sampled_labels = (
        labels.select(col(doc_id).alias("doc_id"), col(label).alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .withColumn("priority", xxhash64("doc_id"))
        .orderBy("priority")
        .limit(max_examples)
    )
    idf = term_counts.inverse_document_frequencies(texts, count_terms, _N_TERMS)
    labelled_docs = texts.join(broadcast(sampled_labels), "doc_id")
    fit = partial(_fit_quality_model, idf, dimensions)
    return QualityModel(
        **term_counts.fit_on_sample(labelled_docs, count_terms, max_examples, fit)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", n_neighbours: int = 7
) -> DataFrame:
    """Add or replace ``quality_score`` (0 to 1), computed independently from each full text.

    All examples tied with the k-th neighbour are included. A text that is null or has no words
    scores 0. A text with no similar example gets the mean label, or 0.5 if the model has no
    examples. All rows and other columns are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = QualityModel(**broadcast_model.value)
        for texts in batches:
            for counts in term_counts.count_in_slices(texts, count_terms):
                scores = local_model.vote(counts, n_neighbours)
                yield pa.StructArray.from_arrays([scores], ["quality_score"])

    return with_arrow_columns(
        docs, sanitize_text(text), score_batches, "quality_score double"
    )
