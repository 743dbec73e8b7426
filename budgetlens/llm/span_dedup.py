"""Removal of passages that repeat, by sliding spans of sentences.

A span starts at every sentence and takes in the following ones until it holds
``SPAN_WORDS`` words; another ends with every sentence and takes in those before it.
So each sentence of a passage of that many words lies in a span inside the passage.
Spans are hashed and joined over all documents. The first place of a span (smallest
document id, then position) stays; the sentences under every other place go. A passage
is found wherever it stands as long as the whole sentences in it hold that many words,
and single common sentences are left alone.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.common import materialize, portions, texts_of

#: Fewest words of a span, and of a passage that is removed.
SPAN_WORDS = 20
#: A sentence with its end marks and the white space after it; a line end also ends one.
SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+(?=\s|$)|[.!?]+|\n|$)\s*")
#: Odd multiplier of the span hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), np.uint64(base))]))[:n]


def spans_of(text: str, span_words: int = SPAN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end (code points) and hash of every span of a text.

    Words are compared in lower case and without regard to white space.
    """
    found = [m.span() for m in SENTENCE.finditer(text) if m.end() > m.start()]
    words = [text[a:b].lower().split() for a, b in found]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    held = np.concatenate([[0], np.cumsum(sizes)])
    # First sentence end that gives a span enough words.
    ends = np.searchsorted(held, held[:-1] + span_words)
    start = np.flatnonzero((ends < len(held)) & (sizes > 0))
    # Last sentence start that does, for the spans that are not the same.
    last = np.flatnonzero((held[1:] >= span_words) & (sizes > 0)) + 1
    begin = np.searchsorted(held, held[last] - span_words, side="right") - 1
    other = ends[begin] != last
    start, last = np.concatenate([start, begin[other]]), np.concatenate([ends[start], last[other]])
    if not len(start):
        return start, start, start
    hashes = np.fromiter((xxhash.xxh64_intdigest(" ".join(w)) if w else 0 for w in words), np.uint64, len(words))
    # Sentences without words count as nothing, wherever they stand.
    place = np.cumsum(sizes > 0) - (sizes > 0)
    total = np.concatenate([[np.uint64(0)], np.cumsum(hashes * _powers(BASE, len(words))[place])])
    span = (total[last] - total[start]) * _powers(INVERSE, len(words))[place[start]]
    edges = np.array(found)
    return edges[start, 0], edges[last - 1, 1], span.view(np.int64)


def repeated_spans(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """Places of repeated spans that are not their first: ``doc_id, tag, start, end, first_id``."""
    def spans(batches):
        for batch in batches:
            for some in portions(batch):
                found = [spans_of(t, span_words) for t in some["text"]]
                times = [len(f[0]) for f in found]
                start, end, span = (np.concatenate([f[i] for f in found]) for i in range(3))
                yield pd.DataFrame({
                    "doc_id": np.repeat(some["doc_id"].astype("Int64").array, times),
                    "tag": np.repeat(some["tag"].to_numpy(), times),
                    "start": start.astype(np.int32), "end": end.astype(np.int32), "span": span.astype(np.int64)})

    places = docs.mapInPandas(spans, "doc_id long, tag long, start int, end int, span long")
    # A missing id sorts after every other.
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "tag", "start")
    firsts = places.groupBy("span").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return places.join(firsts.select("span", "first"), "span").where(order != F.col("first")).select(
        "doc_id", "tag", "start", "end", F.col("first.doc_id").alias("first_id"))


def cut(text, starts, ends):
    """``text`` without the code points between ``starts`` and ``ends`` (sorted, apart from each other)."""
    kept, at = [], 0
    for a, b in zip(starts, ends, strict=True):
        kept.append(text[at:a])
        at = b
    return "".join(kept) + text[at:]


def merged(places: list) -> list[tuple[int, int]]:
    """Stretches covered by places ``(start, end)``."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(places):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           span_words: int = SPAN_WORDS) -> DataFrame:
    """One row per document: ``doc_id, text, removed, first_ids``.

    ``text`` is what stays, ``removed`` the cut stretches as ``(start, end)`` in
    code points of the whole text, and ``first_ids`` the documents where the
    removed passages stand first. Null texts count as empty and are returned so.
    Rows that repeat both id and text are one document, in which a passage stays
    if it stands there first. An empty table gives an empty result; other columns
    are ignored.
    """
    docs = texts_of(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long")) \
        .withColumn("tag", F.xxhash64("text"))
    cuts = materialize(repeated_spans(docs, span_words).groupBy("doc_id", "tag").agg(
        F.collect_set(F.struct("start", "end")).alias("places"), F.collect_set("first_id").alias("first_ids")), "cuts")

    def apply(batches):
        for batch in batches:
            found = [merged([(p["start"], p["end"]) for p in x]) if x is not None else [] for x in batch["places"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "text": [cut(t, [a for a, _ in f], [b for _, b in f]) for t, f in zip(batch["text"], found, strict=True)],
                "removed": [[{"start": a, "end": b} for a, b in f] for f in found],
                "first_ids": [[] if x is None else sorted(x) for x in batch["first_ids"]]})

    both = docs.alias("d").join(cuts.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))
                                & (F.col("d.tag") == F.col("c.tag")), "left")
    return both.select("d.doc_id", "text", "places", "first_ids").mapInPandas(
        apply, "doc_id long, text string, removed array<struct<start: int, end: int>>, first_ids array<long>")
