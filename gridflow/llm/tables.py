"""Loaders for the corpus tables, each stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels table (doc_id, quality, toxic), which has 0/1 labels for a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the embeddings table (vec_id, embedding)."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pages table (page_id, url, html)."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark table (item_id, text)."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def load_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the conversations table (conv_id, turn, role, text)."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")
