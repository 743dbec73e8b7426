"""Mixing documents so that domains get their target shares of the tokens.

A document is not assigned to one domain. A classifier fitted on labelled
documents gives it a probability for each, and its tokens count towards all
domains in that proportion. Each document gets a rate, how often it should be
read, at least 0 and as near to 1 as the targets allow: a least-squares problem
solved by projected gradient steps. Spark sums up a few numbers per step; the
rates follow from the steps taken and are never collected.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.common import SPACE, materialize, texts_of

#: Labelled documents that the classifier is fitted on, at most (a sample by hash of the id).
TRAINING_DOCUMENTS = 20_000
#: Steps at most, and the error of a share at which they end.
STEPS, TOLERANCE = 40, 1e-4
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def style(text: Column, words: Column) -> list[Column]:
    """Numbers that describe how a text is written: length, case, digits, marks, words and lines."""
    size = F.greatest(F.length(text), F.lit(1))
    shares = [_count(text, c) / size for c in (UPPER, "0123456789", ".,;:", "!?", "#$%&*|<>{}[]=+@", "\n")]
    return [F.lit(1.0), F.log1p(words) / 5, *[F.sqrt(s) * 3 for s in shares], size / F.greatest(words, F.lit(1)) / 10]


def fit_softmax(x: np.ndarray, domain: np.ndarray, domains: int) -> np.ndarray:
    """Weights of a multinomial logistic regression with a small quadratic penalty."""
    w, speed = np.zeros((x.shape[1], domains)), np.zeros((x.shape[1], domains))
    truth = np.eye(domains)[domain]
    for _ in range(2000):
        z = x @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed - 0.3 * (x.T @ (p - truth) / len(x) + 1e-4 * w)
        w = w + speed
    return w


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rate of every document: ``doc_id, tag, n_words, posterior, rate, copies``.

    ``labelled(doc_id, domain)`` names the domain of some documents and
    ``targets`` each domain's share of all words; shares are scaled to 1. The
    ``posterior`` array follows the order of ``targets``. ``copies`` is the rate
    rounded up or down by a hash, so that it is right on average; ``tag`` is a hash
    of the text. Labels with a null or unknown domain are passed over, and
    without any the posteriors are even. Null and empty texts have no words and
    keep a rate by their posterior. Targets that cannot be met raise a warning with
    the error left. Repeated rows get equal rates. An empty table
    gives an empty result; other columns are ignored.
    """
    domains = list(targets)
    wanted = np.array([targets[d] for d in domains], float)
    wanted /= wanted.sum()
    docs = texts_of(docs, id_col, text_col)
    words = F.size(F.filter(F.split("text", SPACE + "+"), lambda w: w != ""))
    described = materialize(docs.select("doc_id", F.xxhash64("text").alias("tag"), "text", words.alias("n_words")).select(
        "doc_id", "tag", "n_words", F.array(*style(F.col("text"), F.col("n_words"))).alias("x")), "styles")

    known = labelled.where(F.col("doc_id").isNotNull() & F.col("domain").isin(domains)).select("doc_id", "domain")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, known.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = described.where(chosen).join(F.broadcast(known.where(chosen)), "doc_id").select("x", "domain").toPandas()
    w = np.zeros((9, len(domains)))
    if len(sample):
        w = fit_softmax(np.array(sample["x"].tolist(), float), sample["domain"].map(domains.index).to_numpy(), len(domains))
    odds = [F.exp(sum(F.col("x")[i] * float(w[i, k]) for i in range(len(w)))) for k in range(len(domains))]
    members = materialize(described.select("doc_id", "tag", "n_words", F.array(*odds).alias("odds")).select(
        "doc_id", "tag", "n_words", F.transform("odds", lambda o: o / F.aggregate(
            "odds", F.lit(0.0), lambda a, b: a + b)).alias("posterior")), "posteriors")

    p = [F.col("posterior")[k] for k in range(len(domains))]
    size = F.col("n_words").cast("double")
    first = members.agg(F.sum(size), *[F.sum(size * a * b) for a in p for b in p]).first()
    total = first[0] or 0.0
    rate = F.lit(1.0)
    if total:
        # Steps are scaled by how the domains overlap, so that a few suffice.
        scale = np.linalg.pinv(np.array(first[1:], float).reshape(len(p), len(p)) / total, rcond=1e-6)
        for _ in range(STEPS):
            held = np.array(members.agg(*[F.sum(size * a * rate) for a in p]).first(), float) / total
            if np.abs(held - wanted).max() < TOLERANCE:
                break
            step = scale @ (held - wanted)
            rate = F.greatest(F.lit(0.0), rate - sum(a * float(s) for a, s in zip(p, step, strict=True)))
        else:
            warnings.warn(f"the mixture misses its targets: a share was off by {np.abs(held - wanted).max():.4f} "
                          f"before the last of {STEPS} steps", stacklevel=2)
    chance = F.pmod(F.xxhash64("doc_id", "tag", F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    return members.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` with each row as often as its mixing rate says, all columns kept.

    Null and empty texts go by their posterior, repeated rows are each repeated or
    dropped alike, and an empty table stays empty.
    """
    rates = mixing_rates(docs, labelled, targets).select("doc_id", "tag", "copies").distinct()
    tag = F.xxhash64(F.coalesce(F.col("d.text"), F.lit("")))
    return docs.alias("d").join(rates.alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (tag == F.col("r.tag"))) \
        .where("r.copies > 0").select(F.struct("d.*").alias("doc"), F.explode(F.sequence(F.lit(1), F.col("r.copies")))).select("doc.*")
