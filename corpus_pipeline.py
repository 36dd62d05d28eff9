"""Turn a table of documents into token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the
columns of ``docs``; the last one returns their token ids.

Decisions are joined to the documents by a merge join at any size. Lists of ids grow with
the corpus, so a broadcast would only work on small ones, and the costs measured there
would not carry over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm import bpe, decontamination, line_quality, secret_scan, simhash
from changeflow.llm.queries import vocabulary
from changeflow.session import run_folder


KEY = "__row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """Add the key by which documents are judged: their id or, for those without one, a hash of their text above all ids."""
    of_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.withColumn(KEY, F.coalesce(F.col("doc_id"), of_text))


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose key is not in ``dropped``."""
    return keyed.join(dropped.select(KEY).distinct().hint("merge"), KEY, "left_anti")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rejected documents, and boilerplate lines from the others.

    A document without id is judged by its text. Repeated rows are judged alike.
    """
    keyed = _keyed(docs)
    verdicts = line_quality.judge_texts(keyed, id_col=KEY).where(~F.col("kept") | (F.size("removed_lines") > 0))
    changes = verdicts.select(KEY, "kept", "removed_lines").dropDuplicates([KEY])
    judged = keyed.join(changes.hint("merge"), KEY, "left").where(F.coalesce("kept", F.lit(True)))
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(
        line_quality.without_lines(F.col("text"), F.col("removed_lines"))
    )
    return judged.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group: the one with the smallest id, once if its row is repeated.

    Documents without id stay only where their whole group has none.
    """
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, id_col=KEY)
    kept = _without(keyed, groups.where(F.col(KEY) != F.col("component_id")))
    first = Window.partitionBy(KEY).orderBy(KEY)
    return kept.withColumn("__copy", F.row_number().over(first)).where("__copy = 1").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; those without id are judged by their text."""
    keyed = _keyed(docs)
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = decontamination.find_benchmark_passages(keyed, benchmark, id_col=KEY)
    return _without(keyed, leaks).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode_texts(docs, vocabulary())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
