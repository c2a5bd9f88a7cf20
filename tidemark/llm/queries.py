"""Corpus jobs over landed tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontamination, filter_audit, language_id, quality_model, repeated_bytes, secret_scan, shingle_join, source_mixing, token_files,
    url_filter, word_runs,
)
from tidemark.llm.url_filter import Rule
from tidemark.session import run_dir
from tidemark.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
#: Hosts with all their subdomains, and where their paths begin.
URL_RULES = [
    Rule("net", "/", url_filter.BLOCK), Rule("example.net", "/en/", url_filter.ALLOW),
    Rule("example.com", "/de/", url_filter.BLOCK), Rule("org", "/fr/", url_filter.ALLOW),
]


def _text_of(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoded(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` to token files and list them as read back.

    doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of the ids as
    little-endian 32-bit integers). The end id is part of its document.
    """
    tokenizer = _text_of(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    path = run_dir(docs.sparkSession, "token_files")
    token_files.write_token_files(docs, path, tokenizer, END_ID)
    return token_files.read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the token files written from all documents."""
    return encoded(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document: doc_id, size, source_size, target, taken."""
    docs = read_table(spark, folder, "documents")
    path = run_dir(spark, "document_sizes")
    docs.select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size")).write.parquet(path)
    sizes = spark.read.parquet(path)
    return source_mixing.with_copies(sizes, source_mixing.mixing_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the three plain kinds, a digest of their spans, and all spans."""
    docs = read_table(spark, folder, "documents")
    scanned = docs.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = secret_scan.KINDS[:3]
    return scanned.select(
        "doc_id", *[count(k) for k in plain],
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(*plain))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter of them, by id, is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.learn_languages(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), model, spark).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage: doc_id, item_id, passages, matched."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity under a model of the documents labelled good and not toxic, and whether to keep it."""
    labels = read_table(spark, folder, "labels")
    return quality_model.judged(read_table(spark, folder, "documents"), labels.filter("quality = 1 and toxic = 0"),
                                distrusted_ids=labels.filter("quality = 0 or toxic = 1"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of near copies: doc_id, group_id, links, copies."""
    return shingle_join.near_duplicates(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is long repeated passages, and a digest of what is left."""
    return repeated_bytes.without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes at each step of every order, for each source."""
    return filter_audit.audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to block by their address: page_id, host, path, rule, verdict, score.

    Addresses that a rule decides are the labels from which the others are judged.
    """
    pages = read_table(spark, folder, "pages")
    return url_filter.judged(pages, URL_RULES, url_filter.learn(url_filter.labelled_by_rules(pages, URL_RULES)))


def run_report(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in each of ``docs``: their number, the one with most repetitions, and digests.

    doc_id, n_runs, start, length, period, exponent_milli (of that run), runs_sha256 (of all runs), collapsed_sha256.
    """
    more = lambda a, x: a.isNull() | (x["length"] * a["period"] > a["length"] * x["period"])
    most = F.aggregate("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), lambda a, x: F.when(more(a, x), x).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return word_runs.collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
