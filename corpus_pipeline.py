"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All
stages except the last return documents with the same columns as their input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tickerloom.llm import jobs, language_id, line_dedup, near_dedup, quality
from tickerloom.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def _nest_as_doc_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct so that operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("doc"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have a low nearest-neighbour quality score or contain no words."""
    model = quality.train_quality_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    scored = quality.score_quality(_nest_as_doc_struct(docs), model)
    return scored.filter(col("quality_score") >= jobs.MIN_QUALITY_SCORE).select("doc.*")


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently classified as one of the corpus's languages.

    If no document has a language label, there is no training data and all documents are kept.
    """
    model = language_id.train_language_model(docs)
    if not model.languages:
        return docs
    identified = language_id.identify_languages(_nest_as_doc_struct(docs), model)
    return identified.filter(col("lang_score") >= MIN_LANGUAGE_SCORE).select("doc.*")


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated lines and drop documents left blank as a result."""
    was_edited = col("lines_removed") > 0
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(was_edited, length("text")).otherwise(col("doc.n_chars"))
        doc = doc.withField("n_chars", n_chars)
    return (
        line_dedup.remove_repeated_lines(_nest_as_doc_struct(docs))
        .filter(~was_edited | col("text").rlike(r"\S"))
        .withColumn("doc", doc)
        .select("doc.*")
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return near_dedup.drop_near_duplicates(docs, shingle_size=5, similarity_pct=80)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its token ids.

    Use ``packing.assemble_sequences`` to turn these rows into padded sequences.
    """
    return jobs.packed_pieces(docs, with_ids=True)


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
