"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, tables folder) and returns the documents it
keeps, which are written as Parquet and read again for the next one. The last
stage adds ``taken``, the words that the mix takes of a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.llm.decontamination import documents_without_benchmark
from panelkit.llm.exact import distinct_documents
from panelkit.llm.language import documents_with_language
from panelkit.llm.mixing import mixed_documents
from panelkit.llm.near import documents_without_near_copies
from panelkit.operators.positions import materialize


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return documents_with_language(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of equal texts."""
    return distinct_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return documents_without_near_copies(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return documents_without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mixed_documents(docs)


STAGES = [
    ("known_language", known_language),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("benchmark_leaks", benchmark_leaks),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the folder's documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
