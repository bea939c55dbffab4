"""The operators of this package applied to the tables of a folder.

Each job takes ``(spark, root)`` and runs over the whole table it names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.decontamination import find_passages
from cadenza.llm.expressions import fold
from cadenza.llm.host_reputation import judge_urls, page_is_good
from cadenza.llm.language_id import fit_languages, identify_languages
from cadenza.llm.line_dedup import deduplicate_lines as remove_repeated_lines
from cadenza.llm.near_duplicates import group_near_duplicates
from cadenza.llm.packing import pack_documents
from cadenza.llm.personal_data import PATTERNS, remove_personal_data
from cadenza.llm.quality_classifier import fit_quality, score_quality
from cadenza.llm.quality_rules import judge_quality
from cadenza.llm.sentence_pieces import decode_ids, encode_texts
from cadenza.llm.token_alignment import add_link_counts, align_tokens
from cadenza.llm.token_counts import token_totals
from cadenza.sources.tables import read_table

GOOD_FROM = 0.3


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = token_totals(read_table(spark, root, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether it stays within the limits of its language and source."""
    return judge_quality(read_table(spark, root, "documents"))


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out fifth."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit_quality(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    scored = score_quality(docs, model)
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """A verdict on every page's URL from explicit rules and its host's reputation."""
    return judge_urls(read_table(spark, root, "pages"), good=page_is_good(F.col("html")))


def detect_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of those whose language is known."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(fold(F.col("doc_id"), 3) != 1))
    found = identify_languages(docs, model)
    return found.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 2,048 tokens."""
    packed = pack_documents(read_table(spark, root, "documents"), tokenizer_path())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and the one of each that stays."""
    return group_near_duplicates(read_table(spark, root, "documents"))


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that came before, and which ones these were."""
    return remove_repeated_lines(read_table(spark, root, "documents")).select("doc_id", "text", "removed_lines")


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def redact_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document by kind, with the terms that would give it away."""
    found = remove_personal_data(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def encode_sentence_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the SentencePiece ids of every document and of the text they decode to."""
    model = tokenizer_path("piece_bpe_32k.model")
    tokens = decode_ids(encode_texts(read_table(spark, root, "documents"), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual these matches are in all of them."""
    aligned = align_tokens(read_table(spark, root, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = add_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
