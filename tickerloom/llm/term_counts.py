"""Sparse hashed term counts, with the IDF and model fitting helpers shared by both classifiers."""

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import arrays
from tickerloom.operators.task_memory import use_small_batches, releasing_memory

TEXT_BYTES_AT_ONCE, TEXTS_AT_ONCE = 1 << 19, 512


class TermCounts(NamedTuple):
    """A sparse document-term matrix, stored as row lengths and flat arrays of terms and values."""

    lengths: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries`` by row. It must have one item per stored matrix entry."""
        sums = np.zeros((len(self.lengths), *entries.shape[1:]))
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(
            entries, arrays.lengths_to_offsets(self.lengths)[:-1][is_nonempty]
        )
        return sums


TermCounter = Callable[[pa.Array], TermCounts]
# Takes the term counts and the labels of a sample, and returns the fields of a model.
FitFunction = Callable[[TermCounts, np.ndarray], dict]


def count_in_slices(texts: pa.Array, counter: TermCounter) -> Iterator[TermCounts]:
    """Yield term counts for each size-bounded slice of a batch."""
    for batch_slice in arrays.iter_bounded_slices(
        texts, TEXT_BYTES_AT_ONCE, TEXTS_AT_ONCE
    ):
        yield counter(texts[batch_slice])


def inverse_document_frequencies(
    texts: DataFrame, counter: TermCounter, n_terms: int
) -> np.ndarray:
    """Compute each term's smoothed IDF over the ``text`` column. Tasks emit one row per term."""

    @releasing_memory
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(n_terms + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for counts in count_in_slices(batch["text"], counter):
                np.add.at(doc_freqs, counts.terms, 1)
        seen_terms = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"term": seen_terms, "n_texts": doc_freqs[seen_terms]})

    partial_counts = (
        use_small_batches(texts)
        .select("text")
        .mapInArrow(count_doc_freqs, "term long, n_texts long")
    )
    totals = (
        partial_counts.groupBy("term").agg(F.sum("n_texts").alias("n_texts")).toArrow()
    )
    doc_freqs = np.zeros(n_terms + 1)
    doc_freqs[totals["term"].to_numpy()] = totals["n_texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def fit_on_sample(
    df: DataFrame, counter: TermCounter, max_rows: int, fit: FitFunction
) -> dict:
    """Apply ``fit`` to the ``max_rows`` labelled texts with the lowest ``priority``.

    Terms are counted map-side over the full texts. Only the counts, whose size is bounded by
    feature hashing, are shuffled to the single fitting task, and only the model's fields are
    collected to the driver.
    """

    @releasing_memory
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in arrays.iter_bounded_slices(
                batch["text"], TEXT_BYTES_AT_ONCE, TEXTS_AT_ONCE
            ):
                counts = counter(batch["text"][batch_slice])
                entries = np.column_stack([counts.terms, counts.values]).astype(
                    np.int32
                )
                packed = arrays.to_binary_array(
                    entries, 2 * arrays.lengths_to_offsets(counts.lengths)
                )
                label_batch = batch[batch_slice].drop_columns("text")
                yield label_batch.append_column("entries", packed.cast(pa.binary()))

    @releasing_memory
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            sample = pa.Table.from_batches(all_batches)
            data, offsets = arrays.to_bytes_and_offsets(
                sample["entries"].combine_chunks()
            )
            counts = TermCounts(
                np.diff(offsets) // 8, *data.view(np.int32).reshape(-1, 2).T
            )
            fields = fit(counts, sample["label"].to_numpy())
            yield pa.record_batch({"fields": [pickle.dumps(fields)]})

    df = df.select("priority", "label", "text")
    counts_df = df.mapInArrow(
        count_batches, df.drop("text").schema.add("entries", "binary")
    )
    sample_df = (
        counts_df.orderBy("priority", "label", "entries").limit(max_rows).coalesce(1)
    )
    if model_rows := sample_df.mapInArrow(fit_partition, "fields binary").collect():
        return pickle.loads(model_rows[0].fields)
    return fit(TermCounts(*np.empty((3, 0), np.int32)), np.empty(0))
