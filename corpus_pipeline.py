"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and all but the last return the same
columns.  ``run`` writes each stage's result to the shared checkpoint folder, so that a lost executor
costs a stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoslab.llm import jaccard, lines, mixing, packing, quality
from geoslab.llm.jobs import RANKS, read_documents, vocabulary
from geoslab.session import materialize
from geoslab.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels table, accepts."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return quality.keep_good(docs, quality.fit_quality(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one; headings and other lines under 20 characters stay."""
    return lines.drop_repeated_lines(docs, least_characters=20)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near duplicates."""
    copies = jaccard.near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that each source weighs as the square root of its size, in random order."""
    return mixing.mix_sources(docs, mixing.natural_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary(RANKS))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the result is the last stage's."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
