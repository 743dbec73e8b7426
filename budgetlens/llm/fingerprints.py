"""Document fingerprints that tell how much two versions differ.

A text is cut into passages at line ends, and long lines after every 16 words. The digests of its distinct passages go into an invertible Bloom
lookup table: each digest is added to one cell in every third of the table, and a
cell holds the number of its digests, their exclusive or and that of their second
hashes. The cells of a small table, written in a row, are the fingerprint.

Subtracting the cells of two versions cancels the passages they share. The rest is
peeled: a cell left with a single digest reveals it, and taking that digest out of
its other cells opens further ones. Where the small table fails, because more
differs than it can hold, a table that can hold both versions' passages is peeled
instead. Everything is DataFrame operations on exploded cells, and all steps
after the texts met their neighbours keep that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.llm.common import materialize

#: Cells in each third of a fingerprint.
THIRD = 8
#: A passage: up to 16 words of a line.
PASSAGE = r"((?:\S+[ \t]+){0,15}\S+)"
#: Passes over the thirds of a table while peeling.
SWEEPS = 3
#: Versions that a text is compared with.
OTHERS = 2
#: Ids are dealt out in blocks of this many (a power of two), so a block's rows are bounded.
BLOCK_BITS = 7


def digests(text: Column) -> Column:
    """32-bit digests of the distinct passages of a text. An empty text has none."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PASSAGE)), lambda p: F.hash(p)))


def _cell(digest: Column, third: int, size: Column) -> Column:
    return F.pmod(F.hash(digest, F.lit(third)), size) * 3 + third


def _check(digest: Column) -> Column:
    return F.hash(digest, F.lit("check"))


#: What cells are grouped by. A ``load`` is a pair of versions and the cells in each third of its table.
KEYS = ["block", "row", "load"]


def _size() -> Column:
    return F.pmod("load", F.lit(1 << 30))


def _load(version: Column, size: Column) -> Column:
    return version.cast("long") * (1 << 30) + size


def _add(rows: DataFrame) -> DataFrame:
    """Add up cells; those that come to nothing vanish."""
    return rows.groupBy(*KEYS, "cell").agg(
        F.sum("n").cast("int").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check")
    ).where("n <> 0 or digest <> 0 or check <> 0")


def _tables(versions: DataFrame) -> DataFrame:
    """Cells of rows ``(KEYS, n, held)``: the digests ``held``, each counted ``n`` times."""
    held = versions.select(*KEYS, "n", F.explode("held").alias("digest"))
    return _add(held.select(*KEYS, "n", "digest", _check(F.col("digest")).alias("check"),
                            F.explode(F.array(*[_cell(F.col("digest"), i, _size()) for i in range(3)])).alias("cell")))


def _peel(cells: DataFrame) -> DataFrame:
    """Number of digests in each table as ``KEYS, found, left``; ``left`` counts the cells that stayed closed.

    Only one third of the table is searched at a time, as a digest may stand
    alone in several. The cell -1 counts what was found.
    """
    def row(cell, n, digest, check):
        return F.struct(cell.alias("cell"), n.alias("n"), digest.alias("digest"), check.alias("check"))

    zero, digest = F.lit(0), F.col("digest")
    for turn in range(3 * SWEEPS):
        third = turn % 3
        alone = ((F.abs("n") == 1) & (F.col("cell") % 3 == third) & (F.col("check") == _check(digest))
                 & (F.col("cell") == _cell(digest, third, _size())))
        out = F.array(row(F.lit(-1), F.lit(1), zero, zero), *[
            row(_cell(digest, i, _size()), -F.col("n"), digest, F.col("check")) for i in range(3) if i != third])
        stay = F.array(row(*[F.col(c) for c in ("cell", "n", "digest", "check")]))
        cells = _add(cells.select(*KEYS, F.explode(F.when(alone, out).otherwise(stay)).alias("x")).select(*KEYS, "x.*"))
    # Digests that share all their cells with others stay closed in; their number shows in any third.
    closed = F.when(F.col("cell") % 3 == 0, F.greatest(F.abs("n"), F.lit(2) - F.abs("n") % 2))
    return cells.groupBy(*KEYS).agg(
        F.sum(F.when(F.col("cell") < 0, F.col("n")).otherwise(F.coalesce(closed, zero))).alias("found"),
        F.sum((F.col("cell") >= 0).cast("int")).alias("left"))


def _following(keys: DataFrame) -> DataFrame:
    """For distinct integers ``key``, the next smaller one as ``(key, next)``; null for the smallest.

    Keys are compared within groups of a bounded range, and the groups' ends
    in the same way one level up.
    """
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    if low is None or high - low < 4096:
        return keys.withColumn("next", F.lead("key").over(Window.orderBy(F.desc("key"))))
    keys = keys.withColumn("group", F.shiftright("key", 10))
    ends = keys.groupBy("group").agg(F.max("key").alias("top"))
    above = _following(ends.select(F.col("group").alias("key"))).toDF("group", "lower")
    tops = above.join(ends.toDF("lower", "top"), "lower").select("group", "top")
    inside = keys.withColumn("next", F.lead("key").over(Window.partitionBy("group").orderBy(F.desc("key"))))
    return inside.join(tops, "group", "left").select("key", F.coalesce("next", "top").alias("next"))


def with_next(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with the text of the next document in descending id order, the first after the last.

    Rows get a ``row`` number and the ``block`` they are partitioned by. Each
    block also receives the first document of the block that follows it, so
    one shuffle brings every text beside its neighbour. Documents without an
    id come last, equal ids in order of a hash of the text.
    """
    place = F.coalesce("doc_id", F.lit(-(2**62)))
    docs = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"), place.alias("place"),
                       F.shiftright(place, BLOCK_BITS).alias("block"))
    tops = materialize(docs.groupBy("block").agg(F.max("place").alias("top")), "blocks")
    order = _following(tops.select(F.col("block").alias("key")))
    first = tops.agg(F.max("block")).first()[0]
    hosts = materialize(order.select(F.coalesce("next", F.lit(first)).alias("block"), F.col("key").alias("host"))
                        .join(tops, "block"), "block-order")
    seats = F.explode(F.when(F.col("place") == F.col("top"), F.array(
        F.struct(F.col("block").alias("block"), F.lit(False).alias("guest")),
        F.struct(F.col("host").alias("block"), F.lit(True).alias("guest"))))
        .otherwise(F.array(F.struct(F.col("block").alias("block"), F.lit(False).alias("guest")))))
    seated = docs.join(hosts, "block").select("doc_id", "text", "row", seats.alias("seat")).select(
        "doc_id", "text", "row", "seat.block", "seat.guest")
    in_order = Window.partitionBy("block").orderBy("guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"), "row")
    return seated.withColumn("next_text", F.lead("text").over(in_order)).where("not guest").select(
        "block", "row", "doc_id", "text", "next_text")


def version_likeness(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts and their likeness to other versions.

    ``versions`` has ``block, row`` (a unique number), ``text`` and an array
    ``others`` of ``OTHERS`` texts, and is partitioned by ``block``. Returns ``row,
    prints, likeness``: the fingerprints of the text and the others, and the
    likeness of each other to the text, the share of passages that either has
    and both have. It is 1 for texts with the same passages, none included.
    """
    held = versions.select("block", "row", F.concat(
        F.array(digests(F.col("text"))), F.transform("others", digests)).alias("all"))
    one = F.lit(1)
    each = held.select("block", "row", F.posexplode("all").alias("version", "held"))
    small = _tables(each.select("block", "row", _load(F.col("version"), F.lit(THIRD)).alias("load"), one.alias("n"), "held"))
    version = F.floor(F.col("load") / (1 << 30)).cast("int")
    written = F.format_string("%02x.%x.%08x%08x", "cell", "n", "digest", "check")
    prints = small.groupBy(*KEYS).agg(F.concat_ws("-", F.sort_array(F.collect_list(written))).alias("print"))

    # The text's cells less those of each other version.
    others = F.when(version == 0, F.sequence(one, F.lit(OTHERS))).otherwise(F.array(version))
    less = small.select("block", "row", "cell", F.when(version == 0, F.col("n")).otherwise(-F.col("n")).alias("n"),
                        "digest", "check", F.explode(others).alias("version"))
    quick = _peel(_add(less.withColumn("load", _load(F.col("version"), F.lit(THIRD)))))
    # The same from tables that can hold all passages of both.
    both = held.select("block", "row", F.col("all")[0].alias("base"), F.posexplode("all").alias("version", "other")) \
        .where("version > 0")
    sides = F.explode(F.array(F.struct(one.alias("n"), F.col("base").alias("held")),
                              F.struct((-one).alias("n"), F.col("other").alias("held"))))
    whole = _peel(_tables(both.select(
        "block", "row", _load(F.col("version"), F.size("base") + F.size("other") + THIRD).alias("load"),
        sides.alias("x")).select(*KEYS, "x.*")))

    none = F.lit(None)
    parts = prints.select("row", version.alias("version"), "print", none.cast("long").alias("total"),
                          none.cast("long").alias("quick"), none.cast("long").alias("whole")).union(
        quick.where("left = 0").select("row", version, none, none, "found", none)).union(
        whole.select("row", version, none, _size() - THIRD, none, "found"))

    def value(column: str, v: int) -> Column:
        return F.max(F.when(F.col("version") == v, F.col(column)))

    def likeness(v: int) -> Column:
        total = value("total", v)
        differ = F.least(F.coalesce(value("quick", v), value("whole", v)), total)
        return F.coalesce((total - differ) / (total + differ), F.lit(1.0))

    return parts.groupBy("row").agg(
        F.array(*[F.coalesce(value("print", v), F.lit("")) for v in range(OTHERS + 1)]).alias("prints"),
        F.array(*[likeness(v) for v in range(1, OTHERS + 1)]).alias("likeness"))


def edited_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, a version of it with a new ending, and compare it with that and its neighbour.

    The new ending is the start of the next document in descending id order, as
    long as a third of the text. Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``. Null texts count as
    empty; repeated rows are documents of their own. An empty table gives an
    empty result; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    texts = with_next(docs).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third)))
    facts = texts.select("row", "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    known = version_likeness(texts.select("block", "row", "text", F.array("edited", "next_text").alias("others")))
    return facts.join(known, "row", "left").select(
        "doc_id", "n_chars", "edited_sha256", *[
            F.coalesce(F.col("prints")[i], F.lit("")).alias(name) for i, name in enumerate(("fingerprint", "edited_fingerprint"))],
        *[F.coalesce(F.col("likeness")[i], F.lit(1.0)).alias(name) for i, name in enumerate(("near_edited", "near_next"))])
