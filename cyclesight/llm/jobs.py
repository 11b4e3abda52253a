"""Named corpus jobs: each applies one operator to its whole table.

A job takes a session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclesight.llm.clusters import cluster_vectors
from cyclesight.llm.decontaminate import benchmark_passages
from cyclesight.llm.language import document_languages, held_out
from cyclesight.llm.licenses import scan_licenses
from cyclesight.llm.lines import remove_repeated_lines
from cyclesight.llm.mixture import mixed_occurrences
from cyclesight.llm.neighbours import nearest_neighbours
from cyclesight.llm.packing import pack_documents
from cyclesight.llm.pages import extract_pages
from cyclesight.llm.sharding import shard_documents
from cyclesight.llm.simhash import near_duplicates
from cyclesight.llm.tables import documents
from cyclesight.llm.toxicity import toxic_documents
from cyclesight.session import read_table


def simhash_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates(documents(spark, tables))


def language_mixtures(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document with the shares of all languages in it."""
    return document_languages(documents(spark, tables))


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(documents(spark, tables))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Test items whose text, edited or not, stands in a document."""
    return benchmark_passages(documents(spark, tables), read_table(spark, tables, "benchmark"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Every use of a document in the training mixture, with its place in the order."""
    return mixed_occurrences(documents(spark, tables))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, and its shard once there is one more."""
    return shard_documents(documents(spark, tables))


def line_deduplication(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the line runs that an earlier one has."""
    return remove_repeated_lines(documents(spark, tables))


def packed_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of all documents, packed into rows of 2,048."""
    return pack_documents(documents(spark, tables))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, searched among all vectors."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, tables, "pages"))


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector of 64 components with its cluster among 40, after five rounds."""
    return cluster_vectors(read_table(spark, tables, "embeddings"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document with the offending spans, learned from the labels that aren't held out."""
    labels = read_table(spark, tables, "labels").where(~held_out())
    docs = documents(spark, tables).select("doc_id", held_out().alias("held_out"), "text")
    return toxic_documents(docs, labels)
