"""Group spelling variants: words that differ by one letter from a far more frequent one.

Two words one edit apart share all bigrams that the edit leaves alone. Each word keeps the
rarest of its bigrams as its prefix, and two of them that don't overlap as pivots, chosen by
dynamic programming for the lowest total frequency. One edit cannot change both pivots, so
one of them stands in the other word, shifted by one place at most, and also in its prefix
if that reaches as far. Pivots are joined with prefixes by bigram, place and length, and the
pairs that share most letters are verified.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.common import materialize, portions, texts_of

#: Words are runs of Latin letters.
LETTERS = r"A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it hands them over.
COUNTED_WORDS = 500_000
#: Bits for a place and for a length in the number that stands for a bigram in a word.
BITS = 22
#: Shifts of place and length that one edit can cause.
SHIFTS = ((0, 0), (0, 1), (1, 1), (0, -1), (-1, -1))
#: How much more frequent a word's form has to be.
MORE_FREQUENT = 10


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: words of at least ``min_length`` letters that occur ``min_count`` times.

    Only the letters A to Z are lower-cased. Missing texts have no words.
    """
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches):
        counts = Counter()
        for batch in batches:
            for some in portions(batch):
                # Lower-casing bytes leaves letters beyond ASCII alone.
                counts.update(word.findall("\n".join(some["text"]).encode().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    return (texts_of(docs).select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def cheapest_pivots(grams: list[tuple[int, int]], cost: list[int]) -> list[tuple[int, int]]:
    """The two bigrams of ``(place, rank)`` that don't overlap and are rarest together."""
    best, total, before = None, None, None
    grams = sorted(grams)
    done = 0
    for place, rank in grams:
        # ``before`` is the rarest bigram that ends before this one starts.
        while grams[done][0] <= place - 2:
            if before is None or cost[grams[done][1]] < cost[before[1]]:
                before = grams[done]
            done += 1
        if before and (best is None or cost[before[1]] + cost[rank] < total):
            best, total = [before, (place, rank)], cost[before[1]] + cost[rank]
    return best


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart: ``word, near, near_n``.

    ``words`` has distinct words of four letters or more, and ``n``. Each pair comes in both directions.
    """
    # A bigram of these letters is one of about 8,000, so their list has a fixed bound.
    frequent = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substr(word, i, 2))"))
                            .alias("gram")).groupBy("gram").count().orderBy("count", "gram").collect()
    ranks, cost = {r["gram"]: i for i, r in enumerate(frequent)}, [r["count"] for r in frequent]

    def key(rank: int, place: int, length: int) -> int:
        return rank << 2 * BITS | place % (1 << BITS) << BITS | length % (1 << BITS)

    def index(batches):
        for batch in batches:
            rows = []
            for word in batch["word"]:
                length, letters = len(word), 0
                for letter in {*word}:
                    letters |= 1 << ord(letter) % 63
                grams = [(place, ranks[word[place:place + 2]]) for place in range(length - 1)]
                last = sorted(rank for _, rank in grams)[2]
                prefix = [g for g in grams if g[1] <= last]
                rows.append((letters, last, [key(rank, place, length) for place, rank in prefix],
                             [key(rank, place + shift, length + more) for place, rank in cheapest_pivots(prefix, cost)
                              for shift, more in SHIFTS]))
            yield pd.concat([batch.reset_index(drop=True),
                             pd.DataFrame(rows, columns=["letters", "last", "prefix", "pivots"])], axis=1)

    indexed = materialize(words.select("word", "n").mapInPandas(
        index, "word string, n long, letters long, last int, prefix array<long>, pivots array<long>"), "word-bigrams")
    a = indexed.select(F.explode("pivots").alias("key"), *[F.col(c).alias(f"a_{c}") for c in ("word", "n", "letters", "last")])
    b = indexed.select(F.explode("prefix").alias("key"), *[F.col(c).alias(f"b_{c}") for c in ("word", "n", "letters", "last")])
    pairs = a.join(b, (a["key"] == b["key"]) & (F.col("a_last") <= F.col("b_last"))
                   # One edit takes away one letter and brings in another at most.
                   & (F.bit_count(F.col("a_letters").bitwiseXOR(F.col("b_letters"))) <= 2)
                   & (F.levenshtein("a_word", "b_word", 1) == 1))
    both = F.explode(F.array(F.struct(F.col("a_word").alias("word"), F.col("b_word").alias("near"), F.col("b_n").alias("near_n")),
                             F.struct(F.col("b_word").alias("word"), F.col("a_word").alias("near"), F.col("a_n").alias("near_n"))))
    return pairs.select(both.alias("p")).select("p.*").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word of ``word, form`` ends when forms are followed to the last.

    Every pass doubles the steps taken. As a form is ten times as frequent as its word, a few passes do.
    """
    paths = materialize(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if paths.join(further, "root", "left_semi").isEmpty():
            return paths
        paths = materialize(paths.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "word-forms")


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Words of the documents and the words that they are variants of.

    Returns ``word, form, root, n, n_near, form_n`` for every word of ``count_words``. A word's
    form is the most frequent of the words one edit away (of several, the first in code-point
    order), if it occurs at least ten times as often; else there is none. ``root`` is the last
    form on the way from form to form, or the word itself. ``n_near`` counts the words one edit
    away.

    Missing and empty texts have no words, repeated rows count each time, and an empty table
    gives no rows. Other columns are ignored. ``min_length`` has to be 4 or more.
    """
    if min_length < 4:
        raise ValueError("words need at least four letters")
    words = materialize(count_words(docs, min_length, min_count), "words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    is_form = -F.col("top.less") >= MORE_FREQUENT * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("top.less")).alias("form_n")), "word-variants")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
