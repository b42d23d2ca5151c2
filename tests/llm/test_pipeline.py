import pandas as pd
import pytest

import corpus_pipeline
from tests.compare import rows_of
from tests.llm import brute_force
from tickerloom.cli import main
from tickerloom.llm import jobs
from tickerloom.llm.__main__ import JOBS
from tickerloom.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def pairs(docs: pd.DataFrame) -> list[tuple]:
    return sorted(zip(docs.doc_id.tolist(), docs.text))


def test_each_stage_processes_previous_stage_output(spark, data_dir, documents):
    docs = jobs.read_table(spark, data_dir, "documents")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        results.append(docs.toPandas())
    quality_filtered, lang_filtered, line_deduped, near_deduped, packed = results
    assert all(
        list(result.columns) == list(documents.columns) for result in results[:-1]
    )

    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    retention_rate = (
        labels.doc_id.isin(quality_filtered.doc_id).groupby(labels.quality).mean()
    )
    assert retention_rate[0] < 0.05 and retention_rate[1] > 0.99
    assert len(lang_filtered) > 0.99 * len(quality_filtered)

    expected = brute_force.remove_repeated_lines(pairs(lang_filtered), 2, 50)
    assert pairs(line_deduped) == [
        (doc_id, text) for doc_id, text, _ in expected if text.strip()
    ]
    assert (line_deduped.n_chars == line_deduped.text.str.len()).all()
    clusters = brute_force.near_duplicates(pairs(line_deduped), 5)
    assert sorted(near_deduped.doc_id) == [
        doc_id for doc_id, _, _, is_kept in clusters if is_kept
    ]
    assert set(packed.doc_id) == set(near_deduped.doc_id)


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, table, tmp_path, is_empty):
    # Synthetic test sentences.
    long_text = " ".join(f"The river rose {i} feet that night." for i in range(20_000))
    texts = [long_text, f"{long_text} Again.", None, "", "12 34", "Short."]
    rows = [(doc_id, text, "en", None, None) for doc_id, text in enumerate(texts)]
    rows += [rows[-1], (None, "No id at all.", None, None, None)]
    docs = table([] if is_empty else rows, DOCUMENTS_SCHEMA)
    docs.withColumn("quality_score", docs.lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table([(0, 1)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed = rows_of(
        corpus_pipeline.run(spark, str(tmp_path)).where("start = 0"), "doc_id"
    )
    assert packed == ([] if is_empty else [(None,), (0,), (5,)])


@pytest.mark.parametrize(
    "name", ["quality_classifier", "language_id", "near_dedup", "packing"]
)
def test_stage_limits_batch_size_and_releases_memory(
    spark, table, tmp_path, first_python_step, name
):
    # Synthetic test documents.
    docs = spark.sql(
        "SELECT id doc_id, repeat('word ', 2000) text, 'en' lang FROM range(600)"
    )
    table([(0, 1)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    n_rows, batch_bytes, releases = first_python_step(
        stage, spark, docs.coalesce(1), str(tmp_path)
    )
    assert n_rows == 600 and batch_bytes < 1_100_000 and releases


def test_job_runs_from_cli(spark, tiny_dir, output_dir):
    main(["pack_documents", tiny_dir, "--with-ids", "true", "--save", output_dir], JOBS)
    packed = pd.read_parquet(output_dir)
    assert (
        packed.doc_id.nunique() == 200
        and (packed.token_ids.map(len) == 4 * packed.length).all()
    )
