"""Pack documents into training sequences by vector best fit.

A piece of a document asks three things of a sequence: room for its tokens, a place
among its documents, and a share of its attention cost (a piece of n tokens costs n²,
as its tokens attend to each other alone). Longest pieces go first, each into the open
sequence whose left-over room, as a weighted norm over the three, is smallest after it.

All three depend on a piece's length alone, and so does the choice. Pieces of one length
are therefore placed together, into runs of sequences with equal contents. The plan needs
only how many pieces there are of each length, and it is at most a few hundred thousand
rows however large the corpus is. Each piece then finds its place by its rank among the
pieces of its length, a prefix sum over the tasks that encoded them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.llm.common import materialize, portions, texts_of
from budgetlens.llm.token_files import worker_encoder

#: Weights of left-over tokens, documents and attention: tokens decide, the others break ties.
WEIGHTS = (1.0, 1e-6, 1e-6)
#: A run of ranks of one length, and the sequences that take them.
PLACES = "length int, first_rank long, end_rank long, first_sequence long, each long, first_offset long"


def plan_sequences(counts: dict[int, int], max_tokens: int, max_documents: int, max_attention: int,
                   weights: tuple[float, float, float] = WEIGHTS) -> list[tuple[int, ...]]:
    """Places for ``counts[length]`` pieces of each length, as rows of ``PLACES``.

    The pieces of ranks ``first_rank`` to ``end_rank - 1`` fill the sequences from
    ``first_sequence`` on, ``each`` of them side by side from ``first_offset``.
    """
    room = np.array([max_tokens, max_documents, max_attention], np.float64)
    # A length opens at most two runs of sequences and splits at most two.
    left = np.zeros((4 * len(counts) + 4, 3))
    first, size = np.zeros((2, len(left)), np.int64)
    runs, sequences, places = 0, 0, []
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], np.float64)
        rank, count = 0, counts[length]
        while rank < count:
            after = left[:runs] - need
            fits = np.flatnonzero((after >= 0).all(axis=1))
            if len(fits):
                run = fits[np.argmin(((after[fits] / room) ** 2) @ np.array(weights))]
            else:  # New sequences for all that are left; a piece above a limit stands alone.
                run, runs = runs, runs + 1
                left[run], first[run], size[run] = np.maximum(room, need), sequences, count - rank
            # The sequence that took a piece has even less left over, so it is chosen again.
            each = min(int((left[run] // need).min()), count - rank)
            taken = min(int(size[run]), (count - rank) // each)
            if len(fits) == 0:
                size[run] = taken
                sequences += taken
            places.append((length, rank, rank + taken * each, int(first[run]), each,
                           int(max_tokens - left[run, 0])))
            if taken < size[run]:
                left[runs], first[runs], size[runs] = left[run], first[run] + taken, size[run] - taken
                runs += 1
            size[run] = taken
            left[run] -= each * need
            rank += taken * each
    return places


def encoded_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int) -> DataFrame:
    """Encode documents and cut the long ones: ``doc_id, piece, start, length, tokens, task, nth``.

    ``tokens`` are little-endian unsigned 32-bit integers. ``nth`` counts the pieces of
    the same length that the same task made before this one.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        from pyspark import TaskContext

        encoder, task = worker_encoder(tokenizer_path, "<u4"), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        seen = np.zeros(max_tokens + 1, np.int64)
        for batch in batches:
            for some in portions(batch, 500_000):
                packed = [ids + end for ids in encoder.encode(some["text"].tolist())]
                size = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
                cuts = -(-size // max_tokens)
                row = np.repeat(np.arange(len(packed)), cuts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                # All pieces but the first are full.
                stop = size[row] - (cuts[row] - 1 - piece) * max_tokens
                start = np.where(piece == 0, 0, stop - max_tokens)
                length = pd.Series(stop - start)
                nth = seen[length] + length.groupby(length).cumcount().to_numpy()
                seen += np.bincount(length, minlength=max_tokens + 1)
                yield pd.DataFrame({
                    "doc_id": some["doc_id"].to_numpy()[row], "piece": piece, "start": start, "length": length,
                    "tokens": [packed[r][4 * a:4 * b] for r, a, b in zip(row, start, stop, strict=True)],
                    "task": task, "nth": nth})

    # As text, ids pass through pandas unchanged, missing ones too.
    texts = texts_of(docs).withColumn("doc_id", F.col("doc_id").cast("string"))
    return texts.mapInPandas(
        encode, "doc_id string, piece int, start long, length int, tokens binary, task int, nth long"
    ).withColumn("doc_id", F.col("doc_id").cast(id_type))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = 2048,
                   max_documents: int | None = None, max_attention: int | None = None,
                   weights: tuple[float, float, float] = WEIGHTS) -> DataFrame:
    """Place every document in sequences of at most ``max_tokens`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, tokens, sequence_id, offset``.
    ``end_id`` follows each document. Only documents of more than ``max_tokens`` tokens are
    cut; their first piece may be short, the others are full. ``start`` counts the document's
    tokens before the piece, ``offset`` the sequence's. Without ``max_documents`` and
    ``max_attention`` (in squared tokens) only the tokens limit a sequence; a piece that
    exceeds ``max_attention`` alone gets a sequence of its own.

    A null text counts as empty and gives the end id alone. Rows with equal or missing ids
    are packed each for itself. An empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = materialize(encoded_pieces(docs, tokenizer_path, end_id, max_tokens), "pieces")
    made = materialize(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    # One row per length: no more than max_tokens.
    counts = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(
        plan_sequences(counts, max_tokens, max_documents or max_tokens, max_attention or max_tokens ** 2, weights),
        PLACES)
    # One row per task and length, summed over the tasks before.
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    made = made.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(made, ["task", "length"]).withColumn("rank", F.col("earlier") + F.col("nth"))
    nth = F.col("rank") - F.col("first_rank")
    # The plan is bounded by max_tokens, not by the corpus.
    return ranked.join(F.broadcast(places), (ranked["length"] == places["length"])
                       & F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1)).select(
        "doc_id", "piece", "start", ranked["length"].cast("long").alias("length"), "tokens",
        (F.col("first_sequence") + F.expr("(rank - first_rank) div each")).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("each") * ranked["length"]).alias("offset"))
