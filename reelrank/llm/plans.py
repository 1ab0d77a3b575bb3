"""Apply each operator, with its production settings, to a full table in an input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from reelrank.llm.chat import build_speaker_examples
from reelrank.llm.columns import sanitized_text
from reelrank.llm.embedding_dedup import find_embedding_duplicates
from reelrank.llm.language_id import identify_languages, learn_languages
from reelrank.llm.language_model import score_documents, train_language_model
from reelrank.llm.line_dedup import dedup_lines
from reelrank.llm.mixing import cyclic_weights, plan_mixture
from reelrank.llm.near_dedup import near_duplicate_classes
from reelrank.llm.packing import pack_documents
from reelrank.llm.quality import assess_quality
from reelrank.llm.url_filter import ALLOW, BLOCK, classify_urls, train_url_model

# Manually curated allow/block rules that override the URL model.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0)
    predictions = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_filter(spark: SparkSession, data_dir: str, examples: DataFrame) -> DataFrame:
    """Classify pages by ``URL_RULES``, falling back to a model trained on labelled ``examples``."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, train_url_model(examples), URL_RULES)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per row (``taken``), with source weights cycling through 3, 1, 2."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mixture = plan_mixture(docs, cyclic_weights(docs))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixture.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's match count (cosine similarity >= 0.95), component and kept flag."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate lines dropped from each document and hash its remaining text."""
    deduplicated = dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(sanitized_text(), 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-word sequences and return the placement of each piece."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is the class representative."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and quality filter result.

    ``base_failed`` flags rejection by the two basic checks, ``too_short`` and ``repeated_words``.
    """
    assessed = assess_quality(read_corpus_table(spark, data_dir, "documents"))
    base_failed = coalesce(
        col("reason").isin("too_short", "repeated_words"), lit(False)
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    remaining_cols = [
        name for name in assessed.columns if name not in (*leading_cols, "kept")
    ]
    return assessed.select(
        *leading_cols, base_failed.alias("base_failed"), "kept", *remaining_cols
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as text, tokens and a loss mask, once per participant."""
    return build_speaker_examples(read_corpus_table(spark, data_dir, "conversations"))


def _in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold out of five. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(fold)
