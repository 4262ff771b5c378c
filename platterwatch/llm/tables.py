"""Readers for the corpus tables, each a Parquet file or directory under a common root folder."""

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read binary (0/1) labels for a subset of the documents: ``doc_id, quality, toxic``."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read evaluation items that must be excluded from the training data: ``item_id, text``."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the embeddings table: ``vec_id, embedding, label``."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw web pages: ``page_id, url, html``."""
    return spark.read.parquet(f"{folder}/pages.parquet")


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the conversations table: ``conv_id, turn, role, text``."""
    return spark.read.parquet(f"{folder}/conversations.parquet")
