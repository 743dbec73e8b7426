"""Align the tokens of a byte-level tokenizer with those of a SentencePiece model.

Both cut the same bytes. Where two tokens end at the same byte, the text falls into
groups that hold the same bytes in either vocabulary; inside a group, tokens are linked
if their bytes overlap. The shorter list of token ends drives a galloping search into the
longer one: doubling steps find a window for the next ends, a binary search their ranks in
it. Equal ends cut the groups, and the differences between ranks are the ranges of tokens
that overlap.

How often two ids are linked is counted over the corpus. Every block of documents needs
the counts of its own pairs only, so blocks meet their few pairs again, not each link.
"""

from __future__ import annotations

import struct
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.common import materialize, portions, texts_of
from budgetlens.llm.token_files import worker_encoder

#: Code points of the documents whose pairs are counted together.
BLOCK_CHARACTERS = 3_000_000
#: Pieces that a worker remembers, beside the second tokenizer's model.
REMEMBERED = 300_000
#: Token ends that look for their ranks together.
STRIDE = 1024
#: A pair of ids as one number: the first id times this, plus the second.
PAIR = 1 << 32


def byte_level_vocabulary(tokenizer) -> list[bytes]:
    """Bytes of each id of a byte-level vocabulary, whose entries write a byte as a character."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = zip(count(0x100), sorted({*range(0x100)} - {*plain}))
    byte = {chr(b): b for b in plain} | {chr(c): b for c, b in shifted}
    entries = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=False).items()}
    return [bytes(byte[c] for c in entries.get(i, "")) for i in range(max(entries) + 1)]


def piece_vocabulary(model) -> list[bytes]:
    """Bytes of each id of a SentencePiece model."""
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]


def id_type(vocabulary) -> str:
    """The smallest unsigned integers that hold the ids of a vocabulary."""
    return "<u2" if len(vocabulary) <= 1 << 16 else "<u4"


def galloping_ranks(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ``short``, the index of the first value of ``long`` that is not smaller.

    Both are ascending, and ``long`` ends with a value no smaller than any of ``short``.
    """
    ranks, at = np.empty(len(short), np.int64), 0
    for lo in range(0, len(short), STRIDE):
        some = short[lo:lo + STRIDE]
        step = 1
        while at + step < len(long) and long[at + step] < some[-1]:
            step *= 2
        ranks[lo:lo + STRIDE] = at + np.searchsorted(long[at:at + step + 1], some)
        at = int(ranks[min(lo + STRIDE, len(short)) - 1])
    return ranks


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and groups of two token lists over the same bytes, given where each token ends.

    Returns the linked tokens of either list, one entry per link, and the number of
    tokens of either list up to the end of each group.
    """
    if len(a_ends) > len(b_ends):
        b_links, a_links, b_cuts, a_cuts = align(b_ends, a_ends)
        return a_links, b_links, a_cuts, b_cuts
    last = galloping_ranks(a_ends, b_ends)
    common = b_ends[last] == a_ends
    # A token overlaps from where the one before it stopped, or from the next token after a common end.
    first = np.concatenate([[0], (last + common)[:-1]]).astype(np.int64)[:len(last)]
    links = last - first + 1
    a_links = np.repeat(np.arange(len(links)), links)
    b_links = np.arange(len(a_links)) + np.repeat(first - np.cumsum(links) + links, links)
    return a_links, b_links, np.flatnonzero(common) + 1, last[common] + 1


class Aligned:
    """The documents of a batch with tokens ``a`` and ``b``, aligned as one text.

    Both tokenizers end a token where a document ends, so no group spans two of them.
    """

    def __init__(self, batch: pd.DataFrame, a_sizes: np.ndarray, b_sizes: np.ndarray):
        kinds = {"a": np.dtype(id_type(a_sizes)), "b": np.dtype(id_type(b_sizes))}
        self.a, self.b = (np.frombuffer(b"".join(batch[c]), kind).astype(np.int64) for c, kind in kinds.items())
        self.n_a, self.n_b = (batch[c].str.len().to_numpy(np.int64) // kind.itemsize for c, kind in kinds.items())
        self.a_links, self.b_links, self.a_cuts, self.b_cuts = align(
            np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b]))
        self.pairs = self.a[self.a_links] * PAIR + self.b[self.b_links]
        #: Where each document's tokens, links and groups end.
        self.stops = np.cumsum(self.n_a)
        self.link_stops = np.searchsorted(self.a_links, self.stops)
        self.group_stops = np.searchsorted(self.a_cuts, self.stops, "right")

    def groups(self, a_names: np.ndarray, b_names: np.ndarray) -> list[str]:
        """Each document's groups as text: ``a1,a2|b1;a3|b2,b3``."""
        a_sizes, b_sizes = np.diff(self.a_cuts, prepend=0), np.diff(self.b_cuts, prepend=0)
        out = np.empty(len(self.a) + len(self.b), object)
        ends_a, ends_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        ends_a[self.a_cuts - 1] = ends_b[self.b_cuts - 1] = 1
        # A group's tokens of the first list stand behind all earlier ones of the second.
        out[np.arange(len(self.a)) + np.repeat(self.b_cuts - b_sizes, a_sizes)] = a_names[ends_a, self.a]
        out[np.arange(len(self.b)) + np.repeat(self.a_cuts, b_sizes)] = b_names[ends_b, self.b]
        stops = np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(out[lo:hi].tolist())[:-1] for lo, hi in zip([0, *stops[:-1]], stops, strict=True)]


def encode_both(docs: DataFrame, a_path: str, b_path: str, a_bytes: list[bytes], b_bytes: list[bytes]) -> DataFrame:
    """``block, doc_id, a, b``: the ids of either tokenizer as integers of their ``id_type``.

    Texts that either of them does not keep byte for byte have none.
    """
    def encode(batches):
        from pyspark import TaskContext
        from sentencepiece import SentencePieceProcessor

        first = worker_encoder(a_path, id_type(a_bytes), special_tokens=False, remembered=REMEMBERED)
        second = SentencePieceProcessor(model_file=b_path)
        a_kind, b_kind = (np.dtype(id_type(v)).char for v in (a_bytes, b_bytes))
        task, seen = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for some in portions(batch, 500_000):
                texts = some["text"].tolist()
                a, b = first.encode([" " + t for t in texts]), second.encode(texts, num_threads=1)
                for i, text in enumerate(texts):
                    whole = (" " + text).encode()
                    if not text or b"".join(map(b_bytes.__getitem__, b[i])) != whole or \
                            b"".join(map(a_bytes.__getitem__, memoryview(a[i]).cast(a_kind))) != whole:
                        a[i], b[i] = b"", []
                yield pd.DataFrame({"block": task + seen // BLOCK_CHARACTERS, "doc_id": some["doc_id"], "a": a,
                                    "b": [struct.pack(f"<{len(t)}{b_kind}", *t) for t in b]})
                seen += sum(map(len, texts))

    texts = texts_of(docs).withColumn("doc_id", F.col("doc_id").cast("string"))
    return texts.mapInPandas(encode, "block long, doc_id string, a binary, b binary")


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align both tokenizers' ids of every document.

    ``a_path`` is a byte-level tokenizer file, which reads each text with a space before
    it, ``b_path`` a SentencePiece model, which adds that space itself. Returns per document
    ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``. A pair of ids counts
    as often as it is linked in the corpus; ``count_sum`` adds the counts of a document's
    links, and ``n_best`` tells how many of them join the second vocabulary's id to the id
    that it is linked with most often (or one of several). ``groups`` lists the ids of each
    group, as in ``a1,a2|b1;a3|b2,b3``.

    Texts that are missing or empty, or that a tokenizer changes, have no tokens: their
    numbers are 0 and ``groups`` is empty. Rows with equal or missing ids stay apart. An
    empty table gives no rows; other columns are ignored.
    """
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    # The vocabularies are read once and go to the tasks with their code.
    a_bytes = byte_level_vocabulary(Tokenizer.from_file(a_path))
    b_bytes = piece_vocabulary(SentencePieceProcessor(model_file=b_path))
    a_sizes, b_sizes = (np.fromiter(map(len, v), np.int64, len(v)) for v in (a_bytes, b_bytes))

    def count_pairs(batches):
        for batch in batches:
            for block, some in batch.groupby("block"):
                pairs, n = np.unique(Aligned(some, a_sizes, b_sizes).pairs, return_counts=True)
                yield pd.DataFrame({"block": block, "pair": pairs, "n": n})

    def score(docs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        a_names, b_names = (np.array([[f"{i}{end}" for i in range(len(v))] for end in ends], object)
                            for v, ends in ((a_sizes, ",|"), (b_sizes, ",;")))
        found = Aligned(docs, a_sizes, b_sizes)
        counts = counts.sort_values("pair")
        at = np.searchsorted(counts["pair"].to_numpy(), found.pairs)

        def per_document(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[found.link_stops], prepend=0)

        return pd.DataFrame({
            "doc_id": docs["doc_id"], "n_a": found.n_a, "n_b": found.n_b,
            "n_groups": np.diff(found.group_stops, prepend=0), "n_links": np.diff(found.link_stops, prepend=0),
            "n_best": per_document(counts["best"].to_numpy(np.int64)[at]),
            "count_sum": per_document(counts["count"].to_numpy(np.int64)[at]),
            "groups": found.groups(a_names, b_names)})

    encoded = materialize(encode_both(docs, a_path, b_path, a_bytes, b_bytes), "two-tokenizers", "zstd")
    pairs = materialize(encoded.mapInPandas(count_pairs, "block long, pair long, n long"), "linked-ids", "zstd")
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.col("pair") % PAIR)
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = pairs.select("block", "pair").join(counts, "pair")
    # A block holds a bounded part of the corpus and the pairs in it.
    return encoded.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        score, "doc_id string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    ).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
