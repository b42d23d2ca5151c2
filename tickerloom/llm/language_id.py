"""Language identification using logistic regression on TF-IDF character n-grams.

Each letter yields three n-grams: its unigram, the bigram ending at it, and the trigram centred on
it. Letters are lowercased, and anything other than a letter or combining mark counts as a space.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    xxhash64,
)

from tickerloom.llm import arrays, term_counts
from tickerloom.llm.columns import sanitize_text, with_arrow_columns
from tickerloom.llm.ftrl import FtrlTrainer, fit_temperature, log_softmax
from tickerloom.llm.term_counts import TermCounts

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_TERM_BITS = 18
_N_TERMS = 1 << _TERM_BITS
_CHARACTERS_AT_ONCE = 1 << 20
_CALIBRATE_EVERY = 5
# Odd hash multipliers for the current letter, the previous character and the next character.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def _normalize_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points (0 for those treated as spaces) and a letter mask."""
    unique_codes = np.flatnonzero(np.bincount(code_points))
    lower = np.zeros(unique_codes[-1] + 1, np.uint32)
    is_letter = np.zeros(unique_codes[-1] + 1, bool)
    for code in unique_codes.tolist():
        category = unicodedata.category(chr(code))[0]
        lower[code], is_letter[code] = (
            ord(chr(code).lower()[0]) * (category in "LM"),
            category == "L",
        )
    return lower.take(code_points), is_letter.take(code_points)


def count_ngrams(texts: pa.Array) -> TermCounts:
    """Count hashed n-grams in a batch of a few hundred texts. Texts without letters have none."""
    joined = " ".join(["", *texts.to_pylist(), ""])
    n_characters = pc.utf8_length(texts).to_numpy() + 1
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _TERM_BITS, n_characters
    )
    keys = np.empty(0, np.uint32)
    counts = np.empty(0, np.int64)
    for start in range(0, len(joined), _CHARACTERS_AT_ONCE):
        chunk = joined[start : start + _CHARACTERS_AT_ONCE + 2].encode("utf-32-le")
        codes, is_letter = _normalize_code_points(np.frombuffer(chunk, "<u4"))
        letter_indices = np.flatnonzero(is_letter[1:-1])
        rows = row_bits[start:].take(letter_indices)
        hashes = np.uint32(0)
        ngram_keys = []
        for shifted_codes, multiplier in zip(
            (codes[1:], codes, codes[2:]), _MULTIPLIERS
        ):
            hashes = (
                (hashes ^ hashes >> 15) + shifted_codes.take(letter_indices)
            ) * multiplier
            ngram_keys.append(rows | hashes >> 32 - _TERM_BITS)
        chunk_counts = arrays.count_unique_keys(np.concatenate(ngram_keys))
        if start:
            keys, inverse = np.unique(
                np.concatenate([keys, chunk_counts[0]]), return_inverse=True
            )
            counts = np.bincount(inverse, np.concatenate([counts, chunk_counts[1]]))
        else:
            keys, counts = chunk_counts
    lengths = np.diff(np.searchsorted(keys >> _TERM_BITS, np.arange(len(texts) + 1)))
    return TermCounts(lengths, (keys & _N_TERMS - 1).astype(np.int64), counts)


def _tf_idf(counts: TermCounts, idf: np.ndarray) -> TermCounts:
    """Compute TF-IDF with sublinear term frequency, L2-normalized per text."""
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.terms]
    norms = np.sqrt(counts.row_sums(values**2), dtype=np.float32)
    return counts._replace(values=values / np.repeat(norms, counts.lengths))


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. Terms zeroed out by regularization share the all-zero weight row 0."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: TermCounts) -> np.ndarray:
        """Return the uncalibrated logits for each text and language."""
        rows = self.weight_rows[features.terms]
        class_logits = [
            features.row_sums(column[rows] * features.values)
            for column in self.weights.T
        ]
        return np.column_stack(class_logits)

    def predict(self, counts: TermCounts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its calibrated probability."""
        if not self.languages:
            return np.full(len(counts.lengths), UNDETERMINED), np.zeros(
                len(counts.lengths)
            )
        probs = np.exp(
            log_softmax(self.logits(_tf_idf(counts, self.idf)) / self.temperature)
        )
        predictions = np.array(self.languages)[probs.argmax(axis=1)]
        has_letter = counts.lengths > 0
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            probs.max(axis=1) * has_letter,
        )


def _sample_balanced(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Add a hash-based priority that interleaves languages, and keep the rows within the quota."""
    distinct_counts = labelled.groupBy("label").agg(approx_count_distinct("text"))
    class_sizes = dict(distinct_counts.take(MAX_LANGUAGES + 1))
    if len(class_sizes) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    quota, remaining_rows = 0.0, max_rows
    for n_allocated, size in enumerate(sorted(class_sizes.values())):
        quota = remaining_rows / (len(class_sizes) - n_allocated)
        remaining_rows -= min(size, quota)
    size_by_label = map_from_arrays(
        lit(list(class_sizes)).cast("array<string>"),
        lit(list(class_sizes.values())).cast("array<long>"),
    )
    priority = (xxhash64("text") / 2.0**64 + 0.5) * size_by_label[col("label")]
    return labelled.withColumn("priority", priority).filter(col("priority") <= quota)


def _fit_language_model(
    idf: np.ndarray, trainer: FtrlTrainer, counts: TermCounts, names: np.ndarray
) -> dict:
    languages, labels = np.unique(names, return_inverse=True)
    features = _tf_idf(counts, idf)

    held_out = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        held_out[
            np.flatnonzero(labels == label)[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]
        ] = True
    weights = trainer.fit(
        features, labels, np.flatnonzero(~held_out), (_N_TERMS, len(languages))
    )
    is_nonzero = weights.any(axis=1)
    compact_weights = np.asfortranarray(
        np.vstack([np.zeros_like(weights[:1]), weights[is_nonzero]])
    )
    model = LanguageModel(
        tuple(languages),
        idf,
        np.cumsum(is_nonzero, dtype=np.int32) * is_nonzero,
        compact_weights,
    )
    if not held_out.any():
        return vars(model)
    temperature = fit_temperature(model.logits(features)[held_out], labels[held_out])
    return vars(replace(model, temperature=temperature))


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_rows: int = 4_000,
    trainer: FtrlTrainer = FtrlTrainer(),
) -> LanguageModel:
    """Train a language classifier on the rows with a non-null language label.

    Document frequencies use all labelled rows. The weights are fitted on at most ``max_rows``
    distinct, untruncated texts, sampled by hash and balanced across languages. Every fifth text per
    language is held out for temperature scaling. Without labelled rows, the model has no languages.
    """
    labelled = docs.select(
        sanitize_text(text).alias("text"), col(lang).alias("label")
    ).dropna()
    idf = term_counts.inverse_document_frequencies(labelled, count_ngrams, _N_TERMS)
    sample = _sample_balanced(labelled, max_rows).distinct()
    fit = partial(_fit_language_model, idf, trainer)
    return LanguageModel(
        **term_counts.fit_on_sample(sample, count_ngrams, max_rows, fit)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``lang_score``, classifying each full text independently.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. All rows and other columns are preserved.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for counts in term_counts.count_in_slices(texts, count_ngrams):
                yield pa.StructArray.from_arrays(
                    model.predict(counts), ["lang_pred", "lang_score"]
                )

    return with_arrow_columns(
        docs, sanitize_text(text), predict, "lang_pred string, lang_score double"
    )
