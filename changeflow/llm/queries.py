"""The corpus operators applied to whole tables, each as ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import (
    bpe,
    chat_format,
    decontamination,
    license_scan,
    line_quality,
    secret_scan,
    simhash,
    site_tree,
    token_counts,
    url_reputation,
    warc,
)
from changeflow.session import run_folder

VOCABULARY = "byte_bpe_50k.json"

#: Urls that are always or never taken, whatever the reputation of their host.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def vocabulary() -> str:
    """The content of the vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts of the known shapes, their digest, and all spans."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS],
        F.sha2(secret_scan.span_list(of(*secret_scan.BASE_KINDS)), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the length of the passage."""
    documents, benchmark = (_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return decontamination.find_benchmark_passages(documents, benchmark)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of all documents and of the text decoded from them."""
    return bpe.round_trip(_table(spark, data_dir, "documents"), vocabulary())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to take by url; pages labelled toxic or of low quality count against their host."""
    labels = _table(spark, data_dir, "labels")
    bad = labels.select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int").alias("bad"))
    return url_reputation.filter_urls(_table(spark, data_dir, "pages"), bad, URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), vocabulary())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every document, and whether it is kept."""
    verdicts = line_quality.judge_texts(_table(spark, data_dir, "documents"))
    return verdicts.withColumn("n_removed_lines", F.size("removed_lines")).drop("removed_lines")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, written to WARC archives and read back."""
    path = f"{run_folder(spark, 'archive')}/pages"
    warc.write_archive(_table(spark, data_dir, "pages"), path, segment_bytes=1 << 15)

    def page_id(record: str) -> Column:
        return F.regexp_extract(record, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")

    return warc.read_pages(spark, path).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"), "valid",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text, once for each of its speakers."""
    return chat_format.rotate_perspectives(_table(spark, data_dir, "conversations"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return site_tree.extract_text(_table(spark, data_dir, "pages"))
