"""Corpus jobs over a folder of Parquet tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isospark.llm import alignment, exact_duplicates, fertility, mixing, near_duplicates, near_vectors, packing, quality
from isospark.llm import repeats, sharding, url_filter, warc
from isospark.sources.tables import read_table

SHARDS = 24

# Allowed and blocked sites: host, path prefix, verdict.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def tokenizer_dir() -> str:
    """The folder of public vocabularies."""
    return os.environ["TOKENIZER_DIR"]


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard_rows(docs, SHARDS).withColumns(
        {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def rated_quality(labels: DataFrame) -> DataFrame:
    """Grades from two labels: a point for good text and a point for text that is not toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document with a model fitted on the rated ones, and mark those to keep."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, rated_quality(read_table(spark, data_dir, "labels")), top_grade=2)
    return quality.grade_documents(docs, model, wanted_grade=2).select(
        "doc_id", "expected_grade", "tail_probability", "kept")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to read how often, and in what order, so that sources reach their tempered weights."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs).select("doc_id", "source", "pass", "mix_position")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back."""
    index, folder = warc.write_archives(read_table(spark, data_dir, "pages"))
    return warc.read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by the site rules."""
    rules = spark.sql("SELECT * FROM VALUES " + ", ".join(map(str, SITE_RULES)) + " AS t(host, path, verdict)")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir())


def align_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two vocabularies' tokens in every document and measure how far the links agree with all documents."""
    return alignment.measure_alignment(read_table(spark, data_dir, "documents"), tokenizer_dir())


def check_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and keep those whose tokens fit their language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return fertility.apply_rules(docs, tokenizer_dir()).drop("text", "lang")


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose texts differ in white space at most and mark the one to keep of each group."""
    return exact_duplicates.exact_duplicates(read_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that are nearly the same and mark the one to keep of each group."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all embeddings that nearly coincide within a label and mark the one to keep of each group."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already occurred from all documents and report what is left of each."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.cut_repeats(docs).drop("text", "kept_text")
