"""Removal of lines that repeat an earlier line, word for word or nearly.

An exact set-similarity join over the distinct words of lines. Words are ordered
by rarity, so that two lines with a Jaccard similarity of ``SIMILARITY`` must share
one of their first few words; only lines that do are paired. Pairs whose lengths
or whose places of the shared word rule the similarity out are dropped. So are
pairs whose word parities differ in too many bits: 64 counters modulo two of the
words that hash to each, or 128 for long lines, which cannot differ in more places
than the lines have words of their own. For the few pairs left the words are read and
the similarity is computed. Equal lines count once in all of this.

Thousands of versions of one line must not be paired with each other. So lines with a
word that many lines share are first compared with the earliest of these, which settles
nearly all of them; only lines that are left are compared with every earlier line, whether
that one stays or not. In the end a line goes if and only if an earlier one is similar.

Rarity comes from a table of fixed size: the number of words per hash bucket, as a
logarithm. Any order of words finds the same pairs; a rough one costs a few more
candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.common import materialize, texts_of
from budgetlens.session import passing_stages

SIMILARITY = 0.8
#: Bits of a word's hash that name its frequency bucket.
BUCKET_BITS = 18
#: Lines that share a word are compared with the earliest of them first if there are more than this.
CROWD = 256
#: Lines with more distinct words have 128 parities.
LONG = 48


def _words(line: Column) -> Column:
    """Lower-case words of a line whose white space is blanks alone."""
    return F.array_remove(F.split(F.lower(line), " "), "")


def _blanks(text: Column, others: str = "\t\r\v\f") -> Column:
    """``text`` with blanks for ``others``."""
    for other in others:
        text = F.replace(text, F.lit(other), F.lit(" "))
    return text


def _lines(docs: DataFrame) -> DataFrame:
    """``text`` of the lines of ``docs(doc_id, text)`` and their ``place`` in the order of lines."""
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "tag", "line")
    lines = F.split(_blanks(F.col("text")), "\n")
    return docs.select("doc_id", F.xxhash64("text").alias("tag"), F.posexplode(lines).alias("line", "text")) \
        .select(place.alias("place"), "text")


def _frequency_class(n: int) -> int:
    return min(31, int(math.log2(n) * 0.7))


def rarity_table(docs: DataFrame) -> bytearray:
    """Frequency class of each word bucket: 0.7 times the binary logarithm of its count, and at most 31."""
    words = F.split(F.lower(_blanks(F.col("text"), "\n\t\r\v\f")), " ")
    counts = docs.select(F.explode(words).alias("word")).groupBy(
        F.hash("word").bitwiseAND((1 << BUCKET_BITS) - 1).alias("bucket")).count()
    table = bytearray(1 << BUCKET_BITS)
    for bucket, n in counts.toLocalIterator():
        table[bucket] = _frequency_class(n)
    return table


def by_rarity(words: Column, table: bytearray) -> Column:
    """Distinct words as integers, rare ones first: frequency class, then 26 bits of the hash."""
    frequency = F.lit(table)

    def number(word: Column) -> Column:
        h = F.hash(word)
        place = h.bitwiseAND((1 << BUCKET_BITS) - 1) + 1
        return F.shiftleft(F.ascii(F.substring(frequency, place, F.lit(1)).cast("string")), 26).bitwiseOR(
            F.shiftrightunsigned(h, 6))

    return F.sort_array(F.array_distinct(F.transform(words, number)))


def _parities(numbers: Column) -> tuple[Column, Column]:
    """64 bits: whether an odd number of the distinct ``numbers`` falls on each; and the same for half of the numbers.

    Together they hold 128 parities. The second is 0 unless the line is long.
    """
    def bits(one) -> Column:
        return F.aggregate(numbers, F.lit(0).cast("long"),
                           lambda found, x: found.bitwiseXOR(F.call_function("shiftleft", one(x), x.bitwiseAND(63))))

    return (bits(lambda x: F.lit(1).cast("long")),
            F.when(F.size(numbers) > LONG, bits(lambda x: F.shiftright(x, 6).bitwiseAND(1).cast("long")))
            .otherwise(F.lit(0).cast("long")))


def _verified(pairs: DataFrame, distinct: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Keys of the later line of each similar pair of lines ``(a, b)``."""
    pairs = materialize(pairs.distinct(), "line-pairs")
    wanted = distinct.join(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "key", "left_semi")
    read = materialize(
        _lines(docs).join(wanted.select("key", F.col("first").alias("place")), "place").dropDuplicates(["key"])
        .select("key", "place", "text"), "paired-lines")

    def similar(pair: Column) -> Column:
        common = F.size(F.array_intersect(pair["x"], pair["y"]))
        return common * (1 + similarity) >= (F.size(pair["x"]) + F.size(pair["y"])) * similarity - 1e-9

    # Lines travel as text, which is smaller than their words. The array of one pair has them split once.
    words = F.struct(*[F.array_distinct(_words(F.col(c))).alias(c) for c in ("x", "y")])
    return (pairs.join(read.toDF("a", "place_a", "x"), "a").join(read.toDF("b", "place_b", "y"), "b")
            .where(F.exists(F.array(words), similar))
            .select(F.when(F.col("place_a") < F.col("place_b"), F.col("b")).otherwise(F.col("a")).alias("key")).distinct())


def later_matches(distinct: DataFrame, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keys of ``distinct`` lines that go because an earlier one is similar.

    ``distinct`` has a line's ``key``, its ``first`` place in ``docs``, its ``rare``
    words, their number ``n`` in all and their parities ``odd`` and ``half``.
    """
    fields = ["key", "odd", "half", "n", "after"]

    def heads(of: DataFrame, *more: str) -> DataFrame:
        """One row per rare word; ``after`` counts the words from it to the line's end."""
        return of.select("key", "odd", "half", "n", *more, F.posexplode("rare").alias("place", "word")).select(
            "word", "key", "odd", "half", "n", (F.col("n") - F.col("place")).alias("after"), *more)

    def paired(x: DataFrame, y: DataFrame, wanted: Column) -> DataFrame:
        """Lines of ``x`` with those of ``y`` that may be similar.

        Both sides have the same columns, so that a table joined with itself is shuffled once.
        """
        x, y = (side.select("word", *[F.col(c).alias(f"{c}_{i}") for c in side.columns if c != "word"])
                for i, side in enumerate((x, y)))
        words = F.col("n_0") + F.col("n_1")
        overlap = F.ceil(words * (similarity / (1 + similarity)) - 1e-9)
        odd, half = (F.col(f"{c}_0").bitwiseXOR(F.col(f"{c}_1")) for c in ("odd", "half"))
        own = words - 2 * overlap
        return x.join(y, "word").where(
            wanted & (F.bit_count(odd) <= own)
            & (F.least("n_0", "n_1") >= F.greatest("n_0", "n_1") * similarity - 1e-9)
            & (F.least("after_0", "after_1") >= overlap)
            & ((F.least("n_0", "n_1") <= LONG) | (F.bit_count(half) + F.bit_count(odd.bitwiseXOR(half)) <= own))
        ).select(F.col("key_1").alias("a"), F.col("key_0").alias("b"))

    # A word of many lines is frequent, so rare ones need not be counted.
    frequent = heads(distinct, "first").where(F.shiftright("word", 26) >= _frequency_class(CROWD + 1))
    leaders = materialize(
        frequent.groupBy("word").agg(F.min(F.struct("first", *fields)).alias("line"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") > CROWD).select("word", *[f"line.{c}" for c in fields]), "leading-lines")
    settled = materialize(_verified(paired(frequent.drop("first"), leaders, F.col("key_1") != F.col("key_0")),
                                    distinct, docs, similarity), "settled-lines")
    # Settled lines are not compared with each other, but others are still compared with them.
    every = heads(distinct.join(settled.withColumn("settled", F.lit(True)), "key", "left")
                  .withColumn("settled", F.coalesce("settled", F.lit(False))), "settled")
    open_pairs = (F.col("key_1") < F.col("key_0")) & ~(F.col("settled_0") & F.col("settled_1"))
    return settled.union(_verified(paired(every, every, open_pairs), distinct, docs, similarity)).distinct()


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Lines of ``docs(doc_id, text)`` that match an earlier one: ``doc_id, tag, removed``.

    ``tag`` is a hash of the text and ``removed`` holds line numbers from 0.
    Documents that lose nothing are left out.
    """
    with passing_stages(docs.sparkSession):
        return _repeated_lines(docs, similarity)


def _repeated_lines(docs: DataFrame, similarity: float) -> DataFrame:
    lines = _lines(docs)
    table = rarity_table(docs)
    words = lines.select("place", _words(F.col("text")).alias("words"))
    key = F.xxhash64("words").alias("key")
    numbers, n = F.col("numbers"), F.size("numbers")
    odd, half = _parities(numbers)
    shared = n - F.ceil(n * similarity - 1e-9).cast("int") + 1
    distinct = materialize(
        words.select(key, "place", by_rarity(F.col("words"), table).alias("numbers"))
        .select("key", "place", n.alias("n"), F.slice(numbers, F.lit(1), shared).alias("rare"),
                odd.alias("odd"), half.alias("half"))
        .groupBy("key").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"),
                            F.first("rare").alias("rare"), F.first("odd").alias("odd"), F.first("half").alias("half"))
        .where(F.col("n") > 0), "distinct-lines")
    late = later_matches(distinct, docs, similarity).withColumn("late", F.lit(True))

    fates = materialize(distinct.join(late, "key", "left").where("copies > 1 or late").select("key", "first", "late"), "line-fates")
    gone = words.select(key, "place").join(fates, "key").where(F.coalesce("late", F.col("place") > F.col("first"))).groupBy(
        "place.none", "place.doc_id", "place.tag").agg(F.collect_set("place.line").alias("removed"))
    return materialize(gone.drop("none"), "gone-lines")


def without(text: Column, removed: Column) -> Column:
    """``text`` without the lines whose numbers are in ``removed`` (null: none)."""
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(removed, i))
    return F.when(removed.isNull(), text).otherwise(F.array_join(kept, "\n"))


def replace_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, report: str | None = None) -> DataFrame:
    """``docs`` with ``text`` cut by ``drop_repeated_lines`` and all other columns as they are.

    ``report`` names a column to add, with the numbers of the removed lines. Null
    texts become empty ones, repeated rows stay repeated, and an empty table stays empty.
    """
    gone = repeated_lines(texts_of(docs), similarity)
    text = F.coalesce(F.col("d.text"), F.lit(""))
    both = docs.alias("d").join(gone.alias("g"), F.col("d.doc_id").eqNullSafe(F.col("g.doc_id"))
                                & (F.xxhash64(text) == F.col("g.tag")), "left")
    return both.select(*[without(text, F.col("g.removed")).alias("text") if c == "text" else F.col(f"d.`{c}`")
                         for c in docs.columns], *([F.col("g.removed").alias(report)] if report else []))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id, text, removed``.

    ``text`` has the lines that stay, ``removed`` the numbers of the others from 0.
    Lines are compared in lower case and without regard to the order or number
    of words, short ones too; lines without words all stay. Documents come in order of their id, those without one last. A
    document may lose all lines and then has an empty text. Null texts count as
    empty. Rows that repeat both id and text are one document and are treated
    alike. An empty table gives an empty result; other columns are ignored.
    """
    none = F.array().cast("array<int>")
    return replace_repeated_lines(texts_of(docs, id_col, text_col), similarity, "removed").withColumn(
        "removed", F.sort_array(F.coalesce("removed", none)))
