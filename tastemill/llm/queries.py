"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.context_mixing import score_texts
from tastemill.llm.decontamination import find_contamination
from tastemill.llm.extraction import extract_main_text
from tastemill.llm.language import LanguageProfiles, fit_language_profiles
from tastemill.llm.minhash import find_near_duplicates
from tastemill.llm.multi_index import find_near_duplicate_vectors
from tastemill.llm.packing import tokenize_and_chunk, pack_sequences
from tastemill.llm.quality import QualityModel, fit_quality_model
from tastemill.llm.token_counts import count_tokens

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing and unigram models, with 1/7 held out."""
    return score_texts(read_table(spark, data_dir, "documents"), _is_held_out(7, 2))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, with 1/5 of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    return _with_prediction(
        train_quality_model(docs, read_table(spark, data_dir, "labels")).score(docs),
        QUALITY_THRESHOLD,
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and byte-level BPE tokens, and whether it exceeds ``TOKEN_LIMIT``."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), _tokenizer_path("byte_bpe_50k.json")
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains. Uncontaminated documents are omitted."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 1/4 of the documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return (
        train_language_profiles(docs)
        .identify(docs)
        .select("doc_id", _is_held_out(4, 2), "lang_pred", "score")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at 80% Jaccard similarity on four-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"), width=4).drop(
        "digest"
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, using documents labelled high quality outside the held-out fold as positives."""
    return fit_quality_model(
        docs, labels.filter((F.col("quality") == 1) & ~_is_held_out(5, 0))
    )


def train_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train language profiles on the documents outside the held-out fold."""
    return fit_language_profiles(docs.filter(~_is_held_out(4, 2)))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences, replacing each chunk's token ids with a checksum to avoid shuffling them."""
    chunks_df = tokenize_and_chunk(
        docs, _tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pack_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _with_prediction(scores_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", _is_held_out(5, 0), "score", predicted, *scores_df.columns[2:]
    )


def _tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
