"""Tests for the language and quality classifiers. The sample prose and spam are synthetic."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.compare import assert_tables_equal, rows_of
from tickerloom.llm import jobs, language_id, quality
from tickerloom.llm.ftrl import FtrlTrainer, fit_temperature, log_softmax
from tickerloom.llm.term_counts import TermCounts

LABELLED_SCHEMA = "doc_id long, text string, lang string"
PROSE_TEXT = (
    "The river rose all night, and by morning the lower fields were under water."
)
SPAM_TEXT = "BUY!! NOW!! $$$ BUY!! NOW!! $$$ BUY!! NOW!! $$$"


def test_l1_penalty_zeroes_weight_of_uninformative_term():
    labels = np.arange(60) % 3
    terms = np.column_stack([labels, np.full(60, 3)]).ravel()
    features = TermCounts(np.full(60, 2), terms, np.tile([1.0, 0.1], 60))
    weights = FtrlTrainer(l1=1.0).fit(features, labels, np.arange(60), (4, 3))
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(5_000, 3))
    labels = rng.multinomial(1, np.exp(log_softmax(logits))).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_ngram_counts_are_independent_of_batching_and_chunk_size(monkeypatch):
    single_counts = language_id.count_ngrams(pa.array([PROSE_TEXT]))
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 7)
    batch_counts = language_id.count_ngrams(
        pa.array(["ß\U0001d400", "", "12", PROSE_TEXT.upper()])
    )
    assert batch_counts.lengths.tolist() == [6, 0, 0, single_counts.lengths[0]]
    assert (batch_counts.terms[6:] == single_counts.terms).all() and (
        batch_counts.values[6:] == single_counts.values
    ).all()


def test_held_out_language_predictions_are_accurate_without_label_leakage(
    spark, data_dir, documents, tmp_path
):
    predicted = jobs.predict_languages(spark, data_dir).toArrow()
    held_out = predicted.to_pandas().merge(documents).query("held_out")
    accuracy = (held_out.lang_pred == held_out.lang).mean()
    assert (
        len(held_out) > 300
        and accuracy > 0.99
        and abs(held_out.score.mean() - accuracy) < 0.03
    )

    corrupted_lang = when(jobs.in_fold(1, 3), "xx").otherwise(col("lang"))
    docs = jobs.read_table(spark, data_dir, "documents").withColumn(
        "lang", corrupted_lang
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_tables_equal(jobs.predict_languages(spark, str(tmp_path)), predicted)


def test_language_id_handles_edge_case_texts(table):
    english_rows = [(i, f"{PROSE_TEXT} {i}", "en") for i in range(300)]
    other_rows = [
        (None, "Река поднималась всю ночь.", "ru"),
        (1, None, "en"),
        (2, "oui", None),
    ]
    model = language_id.train_language_model(
        table(english_rows + other_rows * 2, LABELLED_SCHEMA), max_rows=8
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 \u0301 !"),
        *[(4, "the RIVER")] * 2,
        (None, "ночь"),
    ]
    rows.append((5, "the river " * 2_000 + "всю ночь " * 200_000))
    docs = table(rows).withColumn("lang_pred", lit(1))
    result = language_id.identify_languages(docs, model)
    assert model.languages == ("en", "ru")
    assert rows_of(result, "doc_id", "lang_pred", col("lang_score") > 0.5, "score") == [
        (None, "ru", True, "extra"),
        *[(doc_id, "und", False, "extra") for doc_id in (1, 2, 3)],
        *[(4, "en", True, "extra")] * 2,
        (5, "ru", True, "extra"),
    ]
    assert rows_of(language_id.identify_languages(table([]), model), "lang_pred") == []


def test_language_is_undetermined_without_labels(table):
    model = language_id.train_language_model(table([], LABELLED_SCHEMA))
    result = language_id.identify_languages(table([(1, PROSE_TEXT)]), model)
    assert rows_of(result, "lang_pred", "lang_score") == [("und", 0.0)]


def test_held_out_quality_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    predicted = jobs.predict_quality(spark, data_dir).toArrow()
    labels = pd.read_parquet(f"{data_dir}/labels.parquet").merge(predicted.to_pandas())
    held_out = labels.query("held_out")
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9

    labels.loc[labels.held_out, "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_tables_equal(jobs.predict_quality(spark, str(tmp_path)), predicted)


def test_knn_votes_match_brute_force_cosine_ranking(spark, data_dir, documents):
    tables = [
        jobs.read_table(spark, data_dir, name) for name in ("documents", "labels")
    ]
    model = quality.train_quality_model(*tables, max_examples=60, dimensions=16)
    assert model.examples.shape == (60, 16)
    counts = quality.count_terms(pa.array(documents.text[:200]))
    for vector, score in zip(model.embed(counts), model.vote(counts, 5)):
        cosines = model.examples @ vector
        neighbour_mask = cosines >= sorted(cosines)[-5] - 1e-9
        weights = (cosines / (1.001 - cosines))[neighbour_mask] ** 2
        assert score == pytest.approx(
            np.average(model.labels[neighbour_mask], weights=weights)
        )


def test_quality_scoring_handles_edge_case_texts_and_labels(table):
    rows = [
        (1, PROSE_TEXT),
        (2, SPAM_TEXT),
        (3, "tie"),
        (4, "tie"),
        (5, None),
        (6, " "),
        (6, " "),
    ]
    rows += [(None, PROSE_TEXT), (7, f"{PROSE_TEXT} " + f"{SPAM_TEXT} " * 50_000)]
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 0),
        (5, 1),
        (7, None),
        (8, 1),
        (None, 0),
    ]
    model = quality.train_quality_model(
        table(rows), table(labels, "doc_id long, quality int")
    )
    scored = quality.score_quality(table(rows), model, n_neighbours=1)
    assert rows_of(
        scored.where("label = 'extra'"), "doc_id", F.round("quality_score", 6)
    ) == [
        *[(None, 1), (1, 1), (2, 0), (3, 0.5), (4, 0.5)],
        *[(5, 0), (6, 0), (6, 0), (7, 0)],
    ]
    assert rows_of(quality.score_quality(table([]), model), "quality_score") == []


def test_quality_score_is_neutral_without_labels(table):
    model = quality.train_quality_model(
        table([]), table([], "doc_id long, quality int")
    )
    assert rows_of(
        quality.score_quality(table([(1, PROSE_TEXT)]), model), "quality_score"
    ) == [(0.5,)]
