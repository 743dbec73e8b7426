"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.session import materialize, ship_package

ship_package()

#: White space between words: the ASCII space, tab and line ends.
SPACE = r"[\x20\x09-\x0D]"


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` alone, a missing text as an empty one."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def portions(batch: pd.DataFrame, characters: int = 1_500_000) -> Iterator[pd.DataFrame]:
    """Split a batch with a ``text`` column into parts of about so many code points."""
    part = np.cumsum(batch["text"].str.len().to_numpy(np.int64)) // characters
    cuts = np.flatnonzero(np.diff(part)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, len(batch)], strict=True):
        if hi > lo:
            yield batch.iloc[lo:hi]


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of each connected component, as ``(node, root)``.

    ``links`` holds undirected edges ``(a, b)``. Each pass points the larger
    neighbours of every node, then the smaller ones, at the node's smallest
    neighbour, until nothing but stars around the roots is left. Neighbour
    lists are never gathered: a pass is a ``min`` per node, which Spark
    combines before the shuffle, and a join.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("lo", "hi")).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(smallest, "u").where("v > u").select(
            F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        edges = materialize(
            large.join(lowest, "hi").where("lo <> m")
            .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .union(lowest).distinct(), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.toDF("node", "root")
        before = state
