"""Prepare training text: filter, de-duplicate, mix and encode the documents.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before it kept, and the folder of the tables, and returns documents with
the same columns; the last returns token ids. ``run`` applies them to the
``documents`` table and writes what each returns to the shared checkpoint folder,
where the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.llm.jobs import QUALITY_SHARES, quality_domains, table
from budgetlens.llm.line_dedup import replace_repeated_lines
from budgetlens.llm.mixing import mix
from budgetlens.llm.near_dedup import drop_near_copies
from budgetlens.llm.pieces import encode_pieces
from budgetlens.llm.toxicity import drop_toxic
from budgetlens.session import materialize


def without_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is toxic, learning from the labelled ones."""
    return drop_toxic(docs, table(spark, sf_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier one; every document stays, if only with what is its own."""
    cut = replace_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_copies(docs)


def mixed_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until good and poor writing have their shares of the words."""
    return mix(docs, quality_domains(spark, sf_dir), QUALITY_SHARES)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents into SentencePiece ids."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", without_toxic_texts),
    ("line dedup", without_repeated_lines),
    ("near dedup", without_near_copies),
    ("source mixing", mixed_by_quality),
    ("sentencepiece", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
