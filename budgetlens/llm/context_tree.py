"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions. The context of a decision is the bits of the
byte already known and the last ``DEPTH`` bytes. Every context of every length
up to that keeps its own counts of zeros and ones, estimated by
Krichevsky-Trofimov, and each node of the tree weighs its own estimate against
the product of its longer contexts by how well either codes the training text.
A text's score is the base-10 logarithm of its probability under that mixture.

Texts are dealt into blocks. Blocks count their byte runs of ``DEPTH`` + 1 and
their words; Spark adds the counts up over all blocks, evaluates the tree per
group of contexts, and joins to each block the probabilities of just the runs
that occur in it. So no task holds the model as a whole, and no text's bytes are
shuffled one by one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.common import materialize, portions, texts_of
from budgetlens.session import passing_stages, short_lived_shuffles

#: Bytes of context.
DEPTH = 5
#: Mean code points of text in a block.
BLOCK_CHARACTERS = 15_000_000
#: Context bytes by which the tree is dealt out. Levels above are summed up over all groups.
SHARED = 2
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")
#: Ends each text, and stands before the first.
END = b"\n"


def words_of(text: str) -> list[bytes]:
    """Words in lower case (A-Z only), split at ASCII white space."""
    return [w for w in text.encode("utf-8", "replace").translate(LOWER).split(b" ") if w]


def word_keys(words: list[list[bytes]]) -> np.ndarray:
    """62-bit hashes of all words in a row."""
    return (np.fromiter((xxhash.xxh64_intdigest(w) for found in words for w in found), np.uint64) >> np.uint64(2)).view(np.int64)


def byte_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its context as one integer, nearest context byte first, and the text of each.

    ``texts`` include their end mark. The integer reads c1 c2 .. cn b for the
    byte b after .. c2 c1.
    """
    joined = np.frombuffer(END * DEPTH + b"".join(texts), np.uint8).astype(np.int64)
    n = len(joined) - DEPTH
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    start = np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.arange(n) - start
    run = joined[DEPTH:].copy()
    for i in range(1, DEPTH + 1):
        before = joined[DEPTH - i:DEPTH - i + n]
        # The text before this one is no context.
        run |= np.where(place >= i, before, END[0]) << np.int64(8 * (DEPTH + 1 - i))
    return run, np.repeat(np.arange(len(texts)), sizes)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of a sequence."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, for x >= 0.5."""
    y = x + 7
    below = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6))
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - below


class Level:
    """Nodes of one context length for one bit of the byte, and each run's node."""

    def __init__(self, run: np.ndarray, times: np.ndarray, length: int, bit: int):
        byte = run & 255
        self.key, self.first, self.of = np.unique(
            (run >> (8 * (DEPTH + 1 - length)) << 8) | (1 << bit) | (byte >> (8 - bit)),
            return_index=True, return_inverse=True)
        self.bit = (byte >> (7 - bit)) & 1
        self.ones = np.bincount(self.of, times * self.bit, len(self.key))
        self.zeros = np.bincount(self.of, times, len(self.key)) - self.ones

    def estimate(self) -> np.ndarray:
        """Probability of each run's own bit at its node."""
        mine = np.where(self.bit == 1, self.ones[self.of], self.zeros[self.of])
        return (mine + 0.5) / ((self.zeros + self.ones)[self.of] + 1)

    def seen(self) -> np.ndarray:
        return (self.zeros + self.ones)[self.of] > 0


def weigh(zeros, ones, longer) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of nodes whose longer contexts have ``longer``, and their own estimate's weight."""
    own = log_kt(zeros, ones)
    both = np.logaddexp(own, longer) - math.log(2)
    return both, np.exp(own - math.log(2) - both)


def subtree(run: np.ndarray, times: np.ndarray, top: int) -> tuple[np.ndarray, pd.DataFrame]:
    """Evaluate the contexts of at least ``top`` bytes.

    Returns each run's probability for its eight bits (a row per run) and the
    nodes of length ``top``: ``key, zeros, ones, log``. A context without any
    training text leaves the estimate to the shorter one.
    """
    chance, nodes = np.empty((len(run), 8)), []
    for bit in range(8):
        level = Level(run, times, DEPTH, bit)
        log, p = log_kt(level.zeros, level.ones), level.estimate()
        for length in range(DEPTH - 1, top - 1, -1):
            above = Level(run, times, length, bit)
            longer = np.bincount(above.of[level.first], log, len(above.key))
            log, weight = weigh(above.zeros, above.ones, longer)
            weight = np.where(level.seen(), weight[above.of], 1.0)
            p = weight * above.estimate() + (1 - weight) * p
            level = above
        chance[:, bit] = np.where(level.seen(), p, -1.0)
        nodes.append(pd.DataFrame({"key": level.key, "zeros": level.zeros, "ones": level.ones, "log": log}))
    return chance, pd.concat(nodes)


def _shorter(nodes: pd.DataFrame) -> pd.DataFrame:
    """Sums of nodes over their farthest context byte."""
    key = nodes["key"].to_numpy()
    return nodes.assign(key=(key >> 16 << 8) | (key & 255)).groupby("key", as_index=False)[["zeros", "ones", "log"]].sum()


def _upper_levels(nodes: pd.DataFrame) -> list[dict[str, np.ndarray]]:
    """Nodes of the contexts shorter than ``SHARED``, longest first, from those one longer."""
    levels = []
    for _ in range(SHARED):
        nodes = (_shorter(nodes) if levels else nodes).sort_values("key")
        log, weight = weigh(nodes["zeros"].to_numpy(), nodes["ones"].to_numpy(), nodes["log"].to_numpy())
        levels.append({"key": nodes["key"].to_numpy(), "zeros": nodes["zeros"].to_numpy(),
                       "ones": nodes["ones"].to_numpy(), "weight": weight})
        nodes = nodes.assign(log=log)
    return levels


def _run_scores(run, times, upper) -> np.ndarray:
    """Base-10 log probability of each run's last byte after its context."""
    chance, _ = subtree(run, times, SHARED)
    byte, total = run & 255, np.zeros(len(run))
    for bit in range(8):
        p = chance[:, bit]
        for i, level in enumerate(upper):
            length = SHARED - 1 - i
            key = (run >> (8 * (DEPTH + 1 - length)) << 8) | (1 << bit) | (byte >> (8 - bit))
            at = np.searchsorted(level["key"], key)
            zeros, ones = level["zeros"][at], level["ones"][at]
            own = (np.where((byte >> (7 - bit)) & 1, ones, zeros) + 0.5) / (zeros + ones + 1)
            weight = np.where(p < 0, 1.0, level["weight"][at])
            p = np.where((zeros + ones > 0) | (length == 0), weight * own + (1 - weight) * p, -1.0)
        total += np.log10(p)
    return total


def _add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of ``parts`` in order, and the sums of their numbers."""
    key, of = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return key, np.bincount(of, np.concatenate([p[1] for p in parts]), len(key)).astype(np.int64)


def _count_block(block: pd.DataFrame) -> pd.DataFrame:
    """Distinct byte runs (``kind`` 0) and words (``kind`` 1) of a block with their number in training texts."""
    counts: list[list] = [[], []]
    for some in portions(block):
        words, train = [words_of(t) for t in some["text"]], some["train"].to_numpy().astype(np.int64)
        run, of = byte_runs([b" ".join(w) + END for w in words])
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for kind, key, learn in ((0, run, train[of]), (1, word_keys(words), np.repeat(train, sizes))):
            # One sort counts both kinds of text.
            key, times = np.unique(key << 1 | learn, return_counts=True)
            held = counts[kind]
            held.append((key >> 1, times * (key & 1)))
            # Parts of like size are added up at once, so that no key is held many times over.
            while len(held) > 1 and 2 * len(held[-1][0]) > len(held[-2][0]):
                held[-2:] = [_add_up(held[-2:])]
    sums = [_add_up(held) for held in counts]
    return pd.DataFrame({"kind": np.repeat(np.arange(2, dtype=np.int32), [len(key) for key, _ in sums]),
                         "key": np.concatenate([key for key, _ in sums]),
                         "times": np.concatenate([times for _, times in sums]), "block": block["block"].iloc[0]})


def language_model_scores(docs: DataFrame, train, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text of ``docs``, learning from the rows where ``train`` (a condition) holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    ``score`` is the context tree's log10 probability of the text and its end,
    with A-Z in lower case and each run of white space as one space;
    ``base_score`` is that of its words and end under smoothed word frequencies.
    Words are told apart by a 62-bit hash. Null and empty texts are an end alone.
    Each row is scored by itself, so repeated rows give equal scores, and each
    training row counts. Without training rows all estimates are even. An empty
    table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(train, F.lit(False)).alias("train"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.length("text")), F.sum(F.col("train").cast("long"))).first()
    blocks = max(1, math.ceil((size[0] or 0) / BLOCK_CHARACTERS))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    # Each step's tables and shuffle files go once the next step is written, so they never add up on disk.
    with passing_stages(spark), short_lived_shuffles(spark):
        counts = materialize(rows.groupBy("block").applyInPandas(
            _count_block, "kind int, key long, times long, block int"), "run-counts", "zstd")
        totals = counts.groupBy("kind", "key").agg(F.sum("times").alias("times"))

        # Runs are dealt out by their nearest context bytes, all that share them together.
        near = F.pmod(F.xxhash64(F.shiftright("key", 8 * (DEPTH + 1 - SHARED))), F.lit(max(64, 4 * blocks)))
        runs = materialize(totals.where("kind = 0").withColumn("part", near), "runs", "zstd")

        def nodes(part: pd.DataFrame) -> pd.DataFrame:
            _, top = subtree(part["key"].to_numpy(), part["times"].to_numpy(), SHARED)
            return _shorter(top)

        # At most 256 * 255 nodes have a context of one byte.
        upper = _upper_levels(runs.groupBy("part").applyInPandas(
            nodes, "key long, zeros double, ones double, log double").groupBy("key").agg(
                F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("log").alias("log")).toPandas())

        def scores(part: pd.DataFrame) -> pd.DataFrame:
            key = part["key"].to_numpy()
            return pd.DataFrame({"key": key, "value": _run_scores(key, part["times"].to_numpy(), upper)})

        known = totals.where("kind = 1 and times > 0")
        ends = int(size[1] or 0)
        sums = known.agg(F.count(F.lit(1)), F.sum("times")).first()
        n, v = (sums[1] or 0) + ends, sums[0] + (ends > 0)
        model = materialize(runs.groupBy("part").applyInPandas(scores, "key long, value float").withColumn("kind", F.lit(0)).union(
            known.select("key", F.col("times").cast("float"), "kind")), "run-scores", "zstd")
        needed = materialize(counts.select("block", "kind", "key").join(model, ["kind", "key"]), "block-scores", "zstd")

    def score(texts: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("key")
        tables = [(p["key"].to_numpy(), p["value"].to_numpy()) for p in (part[part["kind"] == k] for k in (0, 1))]
        out = []
        for some in portions(texts):
            words = [words_of(t) for t in some["text"]]
            run, of = byte_runs([b" ".join(w) + END for w in words])
            run, place = np.unique(run, return_inverse=True)
            log = np.bincount(of, tables[0][1][np.searchsorted(tables[0][0], run)][place], len(words))
            name = word_keys(words)
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            keys, times = tables[1]
            at = np.minimum(np.searchsorted(keys, name), max(len(keys) - 1, 0))
            c = np.where(keys[at] == name, times[at], 0.0) if len(keys) else np.zeros(len(name))
            of = np.repeat(np.arange(len(words)), sizes)
            base = np.bincount(of, np.log10((c + 0.1) / (n + 0.1 * (v + 1))), len(words))
            out.append(pd.DataFrame({
                "doc_id": some["doc_id"].astype("Int64").array, "n_tokens": sizes + 1,
                "n_known": np.bincount(of, c > 0, len(words)).astype(np.int64) + (ends > 0), "train_tokens": n,
                "base_score": base + math.log10((ends + 0.1) / (n + 0.1 * (v + 1))), "score": log}))
        return pd.concat(out)

    return rows.select("doc_id", "text", "block").groupBy("block").cogroup(needed.groupBy("block")).applyInPandas(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
