"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``NAME.parquet`` for ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
quality), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url) and ``conversations``
(conv_id, turn, role, text).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, sha2

from tickerloom.llm import (
    bpe,
    chat_format,
    exact_dedup,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    quality,
    url_filter,
    vector_search,
)
from tickerloom.llm.tokenizer import load_tokenizer

END_OF_DOCUMENT_ID = 1
MIN_QUALITY_SCORE = 0.3

# Each rule is (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document is in the given fold, using the CRC-32 of its id as a string."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = language_id.train_language_model(docs.filter(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def predict_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    score = col("quality_score")
    return quality.score_quality(
        docs, quality.train_quality_model(docs, train_labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def strip_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines across all documents, keeping the first occurrence."""
    docs = read_table(spark, data_dir, "documents")
    return line_dedup.remove_repeated_lines(docs.select("doc_id", "text"))


def find_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_size: int = 2, similarity_pct: int = 80
) -> DataFrame:
    """Cluster near duplicates into connected components, marking the smallest id as kept."""
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.near_duplicates(docs, shingle_size, similarity_pct)


def packed_pieces(
    docs: DataFrame, with_ids: bool, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each piece with its packed position, token id checksum and, optionally, token ids."""
    pieces = packing.split_into_pieces(
        docs, load_tokenizer(tokenizer_file), END_OF_DOCUMENT_ID
    )
    columns = [
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return packing.pack_pieces(
        pieces.select(*columns, *(["token_ids"] if with_ids else []))
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    with_ids: bool = False,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, returning one row per piece."""
    return packed_pieces(
        read_table(spark, data_dir, "documents"), with_ids, tokenizer_file
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical documents, ignoring ASCII case, and mark the largest id as kept."""
    groups = exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("sha256"))).drop("sha256")


def search_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    factor: float = 2.0,
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % query_every == 0)
    index = vector_search.build_index(embeddings)
    return vector_search.nearest_neighbours(index, queries, k, factor)


def format_text_turns(turns: DataFrame) -> DataFrame:
    """Format conversations whose turns are plain text."""
    parts = chat_format.text_to_parts(col("text"))
    return chat_format.format_chats(turns.withColumn("parts", parts))


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text with a loss mask."""
    return format_text_turns(read_table(spark, data_dir, "conversations"))


def judge_page_urls(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Classify each page as allowed or blocked by its URL. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages, url_filter.create_rules_df(spark, rules)
    ).drop("url")


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, load_tokenizer(tokenizer_file)).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
