"""Corpus jobs: each reads the tables below ``root`` and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.llm.alignment import align_tokenizers
from budgetlens.llm.common import fold
from budgetlens.llm.context_tree import language_model_scores
from budgetlens.llm.exact_dedup import exact_groups
from budgetlens.llm.fingerprints import edited_versions
from budgetlens.llm.line_dedup import drop_repeated_lines
from budgetlens.llm.mixing import mixing_rates
from budgetlens.llm.near_dedup import near_groups
from budgetlens.llm.packing import pack_documents
from budgetlens.llm.pieces import encode_pieces
from budgetlens.llm.span_dedup import drop_repeated_passages
from budgetlens.llm.token_files import read_token_files, write_token_files
from budgetlens.llm.toxicity import toxicity


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents as token files, read them back and digest each document's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(table(spark, root, "documents"), tokenizer, end_id=2)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of equal texts and the one that stays."""
    return exact_groups(table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near duplicates and the one that stays."""
    return near_groups(table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the passages that stand elsewhere first."""
    return drop_repeated_passages(table(spark, root, "documents"))


def toxic_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; every fifth is held out of the learning."""
    labels = table(spark, root, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return toxicity(table(spark, root, "documents"), labels).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted",
        "abuse", "misspelled", "quoted")


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; every tenth is held out of the learning."""
    held_out = fold(F.col("doc_id"), 10) == 0
    return language_model_scores(table(spark, root, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def version_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited version, and compare them."""
    return edited_versions(table(spark, root, "documents"))


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that repeat an earlier one."""
    return drop_repeated_lines(table(spark, root, "documents"))


#: Shares of words that good and poor writing should have in a mixture.
QUALITY_SHARES = {"good": 0.95, "poor": 0.05}


def quality_domains(spark: SparkSession, root: str) -> DataFrame:
    """Labelled documents by the quality of their writing."""
    return table(spark, root, "labels").select(
        "doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))


def quality_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often to read each document so that good and poor writing get their shares."""
    return mixing_rates(table(spark, root, "documents"), quality_domains(spark, root), QUALITY_SHARES)


def sentence_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode it again."""
    return encode_pieces(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens and digest each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, root, "documents"), tokenizer, end_id=0).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """Align the byte-level and the SentencePiece ids of every document and digest the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                             os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
