"""Exact de-duplication, with an extendible-hash index of the texts on shared files.

Texts are compared after every run of white space became one space. Rows are
grouped by their 64-bit hash and the text itself, so a hash collision never
joins two different texts. The index stores the groups found. It has
one entry per distinct text; its directory starts at the shallowest depth that
could hold the entries and doubles while a bucket is overfull, splitting that
bucket alone. A bucket is a contiguous range of hashes in a folder of its own.
"""

from __future__ import annotations

import math
import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.common import SPACE, materialize, texts_of
from budgetlens.session import checkpoint_dir

#: Entries (distinct texts) that a bucket of the index holds before it splits.
BUCKET_ENTRIES = 100_000


def _slot(hashed: Column, depth: int) -> Column:
    """Directory slot of a hash: its ``depth`` leading bits."""
    return F.shiftrightunsigned(hashed, 64 - depth) if depth else F.lit(0).cast("long")


def split_buckets(entries: DataFrame, capacity: int = BUCKET_ENTRIES) -> tuple[int, list[tuple[int, int]]]:
    """Directory depth and ``(slot, bucket)`` pairs for entries with a ``hash``.

    A bucket keeps the depth at which it first fits, so that deeper slots
    below it share it. The directory has one slot per fraction of
    ``capacity`` entries, never one per document.
    """
    depth = max(0, math.floor(math.log2(max(1, entries.count() / capacity))))
    fits: list[tuple[int, int]] = []
    open_slots: set[int] | None = None
    while True:
        counts = entries.groupBy(_slot(F.col("hash"), depth).alias("slot")).count().collect()
        held = [c for c in counts if open_slots is None or c["slot"] >> 1 in open_slots]
        fits += [(depth, c["slot"]) for c in held if c["count"] <= capacity]
        open_slots = {c["slot"] for c in held if c["count"] > capacity}
        if not open_slots or depth == 62:
            fits += [(depth, slot) for slot in open_slots]
            break
        depth += 1
    fits.sort(key=lambda b: b[1] << (depth - b[0]))
    return depth, [((slot << (depth - d)) + i, bucket)
                   for bucket, (d, slot) in enumerate(fits) for i in range(1 << (depth - d))]


def build_index(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of ``docs(doc_id, text)`` and return it.

    Columns: ``hash``, ``text_sha256`` of the normalised text, ``keep_id``
    (smallest id that has the text), ``group_size`` (rows that have it) and
    ``bucket``. Copies collapse before the shuffle.
    """
    spark = docs.sparkSession
    text = F.regexp_replace("text", SPACE + "+", " ")
    chains = materialize(
        docs.select("doc_id", text.alias("text")).withColumn("hash", F.xxhash64("text"))
        .groupBy("hash", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "chains")
    depth, slots = split_buckets(chains, capacity)
    directory = spark.createDataFrame(slots or [(0, 0)], "slot long, bucket int")
    path = os.path.join(checkpoint_dir(spark), "stages", f"text-index-{uuid.uuid4().hex}")
    (chains.withColumn("slot", _slot(F.col("hash"), depth)).join(directory, "slot").drop("slot")
     .repartition("bucket").sortWithinPartitions("bucket", "hash")
     .write.partitionBy("bucket").parquet(path))
    return spark.read.schema(
        "hash long, text_sha256 string, keep_id long, group_size long, bucket int").parquet(path)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts
    the smallest id stays. A null text counts as empty. Rows that repeat both
    id and text are one document: they give one row and all count in
    ``group_size``. A document without an id stays only if no equal text has
    one. An empty table gives an empty result; other columns are ignored.
    """
    docs = texts_of(docs, id_col, text_col)
    index = build_index(docs, capacity)
    text = F.regexp_replace("text", SPACE + "+", " ")
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("text_sha256")).distinct()
    return rows.join(index, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
