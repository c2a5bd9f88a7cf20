"""From raw documents to token files for training, in five stages.

Each stage takes (spark, docs, folder), works on all that the stage before it kept, and
returns documents again; the last one returns the index of the token files. ``run`` writes
every stage's result to the session's shared folder and reads it back, so a lost executor
costs one stage's work at most.

Null texts leave in the first stage. Rows without a document id pass all filters, since
none can name them. Empty tables pass through all stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language_id, queries, shingle_join, source_mixing
from tidemark.llm.id_joins import join_ids
from tidemark.session import run_dir
from tidemark.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's language to the predicted one; texts of no known language go."""
    model = language_id.learn_languages(docs)
    found = docs.withColumn("_found", language_id.language(F.col("text"), model, spark))
    known = found.filter((F.col("_found.lang") != language_id.UNKNOWN) & (F.col("_found.bits_per_byte") <= language_id.FOREIGN_BITS))
    return known.withColumn("lang", F.col("_found.lang")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return join_ids(docs, shingle_join.near_duplicates(docs).filter("doc_id != group_id"), "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    path = run_dir(spark, "leaks")
    decontamination.contaminated(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct().write.parquet(path)
    return join_ids(docs, spark.read.parquet(path), "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights; a document may be taken twice."""
    return source_mixing.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and return their index."""
    return queries.encoded(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = run_dir(spark, "corpus_stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
