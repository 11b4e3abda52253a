"""From raw documents to packed token ids, stage by stage.

Every stage takes a session, the documents that the stage before it kept, and the
folder of the Parquet tables. All but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclesight.llm.decontaminate import without_benchmark_passages
from cyclesight.llm.language import with_known_language
from cyclesight.llm.mixture import mixed_documents
from cyclesight.llm.packing import pack_documents
from cyclesight.llm.simhash import one_per_group
from cyclesight.llm.tables import documents, in_stored_order, stored
from cyclesight.session import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return with_known_language(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a test item."""
    return without_benchmark_passages(docs, read_table(spark, tables, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat documents until the sources have their weights, and put them in mixed order."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids in rows of equal length; each task packs a stretch of the mixed order."""
    return pack_documents(in_stored_order(docs))


STAGES = [
    ("language", known_languages),
    ("near-duplicates", near_copies),
    ("decontamination", clean_of_benchmarks),
    ("mixture", mixed),
    ("token-ids", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is stored before the next begins."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"stage-{name}")
    return docs
