"""From raw documents to packed training sequences in five stages.

Each stage takes ``(spark, docs, root)`` and works on all documents that the
one before it kept.  ``run`` writes every stage's result to the cluster's
shared checkpoint folder and reads it again, so a lost executor costs at most
the stage that was running.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import jobs
from cadenza.llm.decontamination import find_passages
from cadenza.llm.line_dedup import deduplicate_lines
from cadenza.llm.near_duplicates import group_near_duplicates
from cadenza.llm.packing import pack_documents
from cadenza.llm.quality_classifier import fit_quality, score_quality
from cadenza.session import shared_dir
from cadenza.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones."""
    model = fit_quality(docs, read_table(spark, root, "labels"))
    rejected = score_quality(docs, model).where(F.col("score") < jobs.GOOD_FROM).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that came before; those with nothing else go."""
    found = deduplicate_lines(docs)
    found = found.where((F.size("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", F.when(F.size("removed_lines") > 0, length).otherwise(F.col("n_chars")))
    return found.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, from a similarity of 0.8."""
    others = group_near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    leaked = find_passages(docs, read_table(spark, root, "benchmark")).where("n_hit > 0").select("doc_id")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of all documents and their places in sequences of 2,048."""
    return pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
