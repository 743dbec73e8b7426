"""Near-duplicate documents by weighted minwise hashing with darts.

A document is a weighted set: runs of five words, weighted by how often they
occur. Hashed darts are thrown at each element's region (a unit of weight wide,
endless in rank) as a Poisson process seeded by the element alone, so that every
document that holds the element sees the same darts. Each dart names one
coordinate, and the earliest dart per coordinate is the signature. A document
needs only the darts below a rank of (darts wanted / total weight), a number
that does not grow with its length. Two signatures agree in a coordinate with a
probability equal to the weighted Jaccard similarity.

Signatures are cut into bands. In each bucket of equal bands, every set is
checked against a pivot, the set that shares most buckets with others (the
original among its edited copies). Sets unlike the pivot are checked against
four further pivots, then sixteen, as long as that settles many of them. So a group of copies
costs one pair per copy and bucket, and no bucket is capped. Where a bucket then still
holds sets of several classes, those of different classes are compared if they differ from the
first pivot in the same rare elements, as similar sets must, so that no link is missed. Similarity is
computed from the sets themselves, not from signatures. Pairs that cannot reach it
are told first by 512 parities of each set, which differ in no more places than the
sets have elements of their own; only the sets of the other pairs are read.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.llm.common import connected_components, materialize, portions, texts_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bands and coordinates per band: a pair at similarity 0.8 shares a band with probability 0.99999.
BANDS, ROWS = 30, 5
#: Words whose hashes a task remembers.
CACHE_WORDS = 300_000
#: Numbers of 64 parities each that stand for a set before it is read.
PARITIES = 8
#: Comparing with more pivots ends when a round leaves more than this share of the sets.
STILL_OPEN = 0.75


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weighted_elements(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Elements ``(document, hash)`` of word runs, the n-th copy of a run as one of its own.

    ``words`` are the word hashes of all documents in a row, ``sizes`` their
    numbers. A document of fewer words than a run is one short run.
    """
    doc = np.repeat(np.arange(len(sizes)), sizes)
    start = np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.arange(len(words)) - start
    length = np.minimum(sizes, SHINGLE_WORDS)[doc]
    first = np.flatnonzero(place <= sizes[doc] - length)
    run = np.zeros(len(first), np.uint64)
    for i in range(SHINGLE_WORDS):
        inside = i < length[first]
        word = words[np.minimum(first + i, len(words) - 1)]
        run = np.where(inside, mix(run * np.uint64(31) + word + np.uint64(1)), run)
    doc = doc[first]
    order = np.lexsort((run, doc))
    doc, run = doc[order], run[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (doc[1:] != doc[:-1])
    at = np.arange(len(run))
    copy = at - np.maximum.accumulate(np.where(new, at, 0))
    return doc, mix(run + copy.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def dart_signatures(doc: np.ndarray, element: np.ndarray, documents: int, coordinates: int) -> np.ndarray:
    """Signature of each document: 32 bits of the earliest dart per coordinate.

    A document without elements gets a row of ones.
    """
    free = np.uint64(2**64 - 1)
    best = np.full(documents * coordinates, free)
    limit = coordinates * (np.log(coordinates) + 2) / np.maximum(np.bincount(doc, minlength=documents), 1)
    rank, dart = np.zeros(len(element)), element.copy()

    def throw(i: np.ndarray) -> None:
        """Throw the next dart of elements ``i``, an exponential step further in rank."""
        dart[i] = d = mix(dart[i] + np.uint64(0xD1B54A32D192ED03))
        rank[i] -= np.log(((d >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)

    live = np.arange(len(element))
    throw(live)
    while len(live):
        i = live[rank[live] < limit[doc[live]]]
        while len(i):
            name = mix(dart[i])
            early = rank[i].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(best, doc[i] * coordinates + (name % np.uint64(coordinates)).astype(np.int64),
                          early | (name >> np.uint64(32)))
            throw(i)
            i = i[rank[i] < limit[doc[i]]]
        # Documents with an empty coordinate go on with twice the darts.
        open_docs = (best.reshape(documents, coordinates) == free).any(axis=1)
        limit *= 2
        live = live[open_docs[doc[live]]]
    return (best & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32).reshape(documents, coordinates)


def parities(doc: np.ndarray, element: np.ndarray, documents: int) -> np.ndarray:
    """Whether an odd number of a document's elements falls on each bit, in numbers of 64 bits."""
    bits = PARITIES * 64
    odd = np.bincount(doc * bits + element.astype(np.int64) % bits, minlength=documents * bits) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(documents, PARITIES)


def _sets(batches):
    known: dict[str, int] = {}
    for batch in batches:
        for some in portions(batch):
            words = [t.lower().split() for t in some["text"]]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            if len(known) > CACHE_WORDS:
                known.clear()
            for w in {w for found in words for w in found if w not in known}:
                known[w] = xxhash.xxh64_intdigest(w)
            hashes = np.fromiter((known[w] for found in words for w in found), np.uint64)
            doc, element = weighted_elements(hashes, sizes)
            signature = dart_signatures(doc, element, len(some), BANDS * ROWS)
            cuts = np.searchsorted(doc, np.arange(1, len(some)))
            short = np.split((element >> np.uint64(32)).astype(np.uint32).view(np.int32), cuts)
            yield pd.DataFrame({"doc_id": some["doc_id"].astype("Int64").array, "tag": some["tag"].to_numpy(),
                                "signature": list(signature), "elements": short,
                                "parities": list(parities(doc, element >> np.uint64(32), len(some)))})


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Weighted Jaccard similarity of pairs ``(a, b)`` of ``sets(set, elements)``, as ``(a, b, similarity)``."""
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .select("a", "b", (both / (F.size("x") + F.size("y") - both)).alias("similarity")))


def allowed(similarity: float) -> Column:
    """Whether sizes ``n, m`` and parities ``x, y`` of two sets allow the similarity."""
    differ = reduce(add, [F.bit_count(F.col("x")[i].bitwiseXOR(F.col("y")[i])) for i in range(PARITIES)])
    return ((F.least("n", "m") >= F.greatest("n", "m") * similarity - 1e-9)
            & (differ <= (F.col("n") + F.col("m")) * ((1 - similarity) / (1 + similarity)) + 1e-9))


def possible(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of ``sets(set, elements, parities)`` whose parities allow the similarity."""
    marks = sets.select("set", F.size("elements").alias("n"), "parities")
    return pairs.join(marks.toDF("a", "n", "x"), "a").join(marks.toDF("b", "m", "y"), "b").where(
        allowed(similarity)).select("a", "b")


def similar_pairs(pairs: DataFrame, held: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs(a, b)`` that reach the similarity; only their sets are read."""
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), "wanted-sets")
    checked = similar(pairs, held.select("set", "elements").join(wanted, "set", "left_semi"))
    return materialize(checked.where(F.col("similarity") >= similarity).select("a", "b"), "links")


def pairs_between(compared: DataFrame, classes: DataFrame, held: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` that share a bucket, are in different ``classes(node, root)`` and may be similar.

    ``compared`` has each ``bucket, set`` and the ``pivot`` that all sets of the bucket were compared with.
    What sets two sets apart is what only one of them differs from the pivot in. Sets similar to the pivot are in
    one class, so one of the two is not. Such a set has many differences, and the other must share some of them.
    It must share so many that one is among the first of both when the rare ones come first.
    """
    apart = (1 - similarity) / (1 + similarity)
    named = materialize(compared.join(classes, F.col("set") == F.col("node"), "left").select(
        "bucket", "pivot", "set", F.coalesce("root", "set").alias("class")), "classed-members")
    mixed = named.groupBy("bucket").agg(F.min("class").alias("lo"), F.max("class").alias("hi")).where("lo < hi")
    elements = held.select("set", "elements")
    n, m, both = F.size("x"), F.size("y"), F.size(F.array_intersect("x", "y"))
    marked = materialize(
        named.join(mixed.select("bucket"), "bucket").select("pivot", "set", "class").distinct()
        .join(elements.toDF("set", "x"), "set").join(elements.toDF("pivot", "y"), "pivot")
        .select("pivot", "set", "class", n.alias("n"), m.alias("m"), (both / (n + m - both) >= similarity).alias("near"),
                F.concat(F.array_except("x", "y"), F.array_except("y", "x")).alias("differences")), "differences")
    single = marked.select("pivot", "set", "class", "n", "m", "near", F.size("differences").alias("d"),
                           F.explode("differences").alias("element"))
    counts = single.groupBy("pivot", "element").agg(
        F.count(F.lit(1)).alias("sets"), F.min("class").alias("lo"), F.max("class").alias("hi"))
    rare_first = Window.partitionBy("pivot", "set").orderBy("sets", "element")
    # ``after`` counts the differences from this one to the last.
    ranked = single.join(counts, ["pivot", "element"]).withColumn(
        "after", F.col("d") + 1 - F.row_number().over(rare_first)).where("lo < hi")
    # The fewest differences that a set shares with a similar one: near the pivot with one that is not, and the reverse.
    fewest = F.when(F.col("near"), (F.col("d") + (F.col("m") - F.col("n")) * apart) / 2).otherwise(
        F.col("d") - F.col("n") * (1 / similarity - 1))
    places = materialize(ranked.where(F.col("after") >= F.greatest(fewest - 1e-9, F.lit(1))).select(
        "pivot", "element", "set", "class", "n", "d", "after", "near", (F.col("after") > F.col("m") * apart - 1e-9).alias("early")),
        "rare-differences")

    def paired(x: DataFrame, y: DataFrame, wanted: Column) -> DataFrame:
        x, y = (side.select("pivot", "element", *[F.col(c).alias(f"{c}_{i}") for c in ("set", "class", "n", "d", "after")])
                for i, side in enumerate((x, y)))
        shared = (F.col("d_0") + F.col("d_1") - (F.col("n_0") + F.col("n_1")) * apart) / 2
        return x.join(y, ["pivot", "element"]).where(
            wanted & (F.col("class_0") != F.col("class_1")) & (F.least("after_0", "after_1") >= shared - 1e-9)
            & (F.least("n_0", "n_1") >= F.greatest("n_0", "n_1") * similarity - 1e-9)
        ).select(F.least("set_0", "set_1").alias("a"), F.greatest("set_0", "set_1").alias("b"))

    far, early = places.where("not near"), places.where("early and not near")
    pairs = paired(far, places.where("near"), F.lit(True)).union(paired(early, early, F.col("set_0") < F.col("set_1")))
    return possible(pairs.distinct(), held, similarity)


def central(members: DataFrame) -> DataFrame:
    """Members ``(bucket, set)`` of shared buckets, with a ``rank`` that grows with the company a set keeps."""
    crowds = materialize(members.join(
        members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket"), "buckets")
    company = crowds.groupBy("set").agg(F.sum("n").alias("rank"))
    return crowds.drop("n").join(company, "set").select("bucket", "set", "rank")


def classes_of(members: DataFrame, held: DataFrame, similarity: float = SIMILARITY) -> DataFrame | None:
    """Classes ``(node, root)`` that similar sets of shared buckets form, None if no two are similar.

    ``members`` has ``bucket, set, rank`` and ``held`` the ``set, elements, parities`` of each.
    """
    members = materialize(members, "members")
    links, tried, compared, pivots = None, None, None, 1
    left, before = members.count(), None
    # Rounds go on while they settle many sets; the others are compared by their differences.
    while left and (before is None or left <= before * STILL_OPEN):
        chosen = members.groupBy("bucket", F.pmod("set", F.lit(pivots))).agg(
            F.max_by("set", "rank").alias("pivot")).select("bucket", "pivot")
        pairs = materialize(members.join(chosen, "bucket").select(
            "bucket", "set", "rank", "pivot", F.least("set", "pivot").alias("a"), F.greatest("set", "pivot").alias("b")),
            "pairs")
        compared = pairs.select("bucket", "set", "pivot") if compared is None else compared
        open_pairs = materialize(possible(pairs.where("a <> b").select("a", "b").distinct(), held, similarity), "open-pairs")
        good = similar_pairs(open_pairs, held, similarity)
        links = good if links is None else links.union(good)
        tried = open_pairs if tried is None else tried.union(open_pairs)
        settled = pairs.join(good.withColumn("near", F.lit(True)), ["a", "b"], "left").groupBy("bucket", "set", "rank")
        members = materialize(settled.agg(F.max(F.coalesce("near", F.col("a") == F.col("b"))).alias("done")).where("not done")
                              .drop("done"), "members")
        before, left = left, members.count()
        pivots *= 4
    if links is None:
        return None
    classes = connected_components(links)
    more = materialize(pairs_between(compared, classes, held, similarity).join(tried, ["a", "b"], "left_anti"), "open-pairs")
    good = similar_pairs(more, held, similarity)
    if not good.isEmpty():
        return connected_components(links.union(good))
    return None if classes.isEmpty() else classes


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                similarity: float = SIMILARITY) -> DataFrame:
    """One row per document with the class of near duplicates it belongs to.

    Returns ``doc_id, class_id, class_size, kept, tag``: the class is named by its
    smallest id, whose document stays; ``tag`` is a hash of the text. Words are compared in lower case. Null
    and empty texts are copies of each other. Rows that repeat both id and text are
    one document; documents without an id are classed by
    their text and stay only if no document of the class has an id. An empty
    table gives an empty result; other columns are ignored.
    """
    docs = texts_of(docs, id_col, text_col).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("tag"), "text")
    sets = materialize(
        docs.mapInPandas(_sets, "doc_id long, tag long, signature array<int>, elements array<int>, parities array<long>")
        .withColumn("set", F.xxhash64("elements")), "word-sets")
    band = F.explode(F.array(*[F.xxhash64(F.lit(b), F.slice("signature", b * ROWS + 1, ROWS))
                               for b in range(BANDS)]))
    members = central(sets.where(F.size("elements") > 0).select(band.alias("bucket"), "set").distinct())
    # Only sets that share a bucket are compared, so their elements are picked out once.
    held = materialize(sets.join(members.select("set").distinct(), "set", "left_semi").groupBy("set").agg(
        F.first("elements").alias("elements"), F.first("parities").alias("parities")), "shared-sets")
    classes = classes_of(members, held, similarity)
    ids = sets.select("doc_id", "tag", "set").distinct()
    if classes is not None:
        ids = ids.join(classes, F.col("set") == F.col("node"), "left").select(
            "doc_id", "tag", F.coalesce("root", "set").alias("set"))
    # A missing id sorts after every other.
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "tag")
    groups = ids.groupBy("set").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("class_size"))
    return ids.join(groups, "set").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", (first == F.col("first")).alias("kept"), "tag")


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, all columns kept.

    Null texts count as empty, of repeated rows one stays, and an empty table stays empty.
    """
    kept = near_groups(docs, similarity=similarity).where("kept").select("doc_id", "tag")
    tag = F.xxhash64(F.coalesce(F.col("d.text"), F.lit("")))
    once = docs.alias("d").join(kept.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.doc_id"))
                                & (tag == F.col("k.tag")), "left_semi")
    return once.dropDuplicates(["doc_id", "text"])
