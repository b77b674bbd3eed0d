"""Ready-to-run corpus jobs: ``job(spark, data_dir)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoslab.llm import digests, fertility, jaccard, languages, lines, mixing, mixture, packing, passages, quality, token_counts
from geoslab.sources.tables import table_path

RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
WORD_PARTS = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus mixed so that each source weighs as the square root of its size."""
    documents = read_documents(spark, data_dir)
    return mixing.mix_sources(documents, mixing.natural_weights(documents), repetition="repetition")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts: the earlier half of the documents is the history that the later half is held against."""
    documents = read_documents(spark, data_dir)
    middle = documents.agg(F.expr("percentile_approx(doc_id, 0.5)")).first()[0]
    early = F.col("doc_id") <= F.lit(middle)
    return digests.exact_duplicates(documents.where(early), documents.where(~F.coalesce(early, F.lit(False))))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard.near_duplicates(read_documents(spark, data_dir))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_documents(spark, data_dir), vocabulary(RANKS))


def _fold(parts: int):
    """Remainder of the CRC-32 of doc_id as text: a fold that doesn't change as the corpus grows."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that several documents share."""
    return passages.repeated_passages(read_documents(spark, data_dir))


def fuzzy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with near-equals anywhere in the corpus, and which of each group stays."""
    return lines.repeated_lines(read_documents(spark, data_dir))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    documents = read_documents(spark, data_dir)
    held_out = _fold(4) == 2
    model = languages.fit_languages(documents.where(~held_out))
    return languages.identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document by how public vocabularies tokenise it."""
    return fertility.token_quality(read_documents(spark, data_dir), vocabulary(RANKS), vocabulary(PIECES))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of them is held out from learning."""
    documents = read_documents(spark, data_dir)
    held_out = _fold(3) == 1
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = quality.fit_quality(documents.where(~held_out), labels)
    return quality.score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out from learning."""
    documents = read_documents(spark, data_dir)
    held_out = _fold(7) == 2
    scores = mixture.score_texts(documents, documents.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and which documents exceed 2048."""
    return token_counts.count_tokens(read_documents(spark, data_dir), vocabulary(WORD_PARTS))
