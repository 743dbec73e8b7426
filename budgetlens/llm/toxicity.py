"""Toxicity of texts from a lexicon that tolerates misspelling and inflection.

The lexicon is learned from labelled documents: word stems that stand in toxic
documents and hardly in others. It is held as a trie. Each distinct word runs
through the trie together with a Levenshtein automaton, whose states are the
position in the word and the edits so far, so that a misspelled term is still
found; a term followed by an ending counts as found too.

A hit then is weighed by the words around it: inside quotation marks or after a
verb of reporting it is a quotation, otherwise abuse. A logistic model over the
numbers of hits of each kind gives the score.
"""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.common import materialize, texts_of

#: Labelled documents that lexicon and weights are fitted on, at most (a sample by hash of the id).
TRAINING_DOCUMENTS = 20_000
#: A stem is a term if its words stand in this many toxic documents, in this share of them, and for each at most
#: so many others. The share keeps out the common words of documents that were copied.
TERM_DOCUMENTS, TERM_SHARE, TERM_OTHERS = 3, 0.02, 0.05
STEM_LETTERS = range(4, 13)
#: Terms from this length on are found with one edit.
EDIT_LETTERS = 5
#: Words before and after a hit that decide whether it is quoted.
WINDOW = 8
CACHE_WORDS = 400_000
WORD = re.compile(r"[^\W\d_]+")
#: Verbs that report what somebody else said.
REPORTING = {"said", "says", "called", "calls", "wrote", "writes", "quoted", "quotes", "reported", "word", "term",
             "insult", "slur", "sagte", "nannte", "schrieb", "dit", "appelé", "écrit", "dijo", "llamó", "escribió"}
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
#: Weights before any label is seen: bias, abuse, misspelled abuse, quotation (per log of 1 + hits).
PRIOR = np.array([-3.0, 3.0, 1.0, 0.5])


def build_trie(terms: list[str]) -> dict:
    root: dict = {}
    for term in terms:
        node = root
        for letter in term:
            node = node.setdefault(letter, {})
        node[""] = len(term)
    return root


def match(word: str, trie: dict) -> int:
    """1 if a term starts the word, 2 if the word is a term with one edit, else 0."""
    node = trie
    for letter in word:
        node = node.get(letter)
        if node is None:
            break
        if "" in node:
            return 1
    # States of trie and automaton together: node, letters of the word read, edits made.
    n, states = len(word), [(trie, 0, 0)]
    while states:
        node, i, edits = states.pop()
        if edits and i == n and node.get("", 0) >= EDIT_LETTERS:
            return 2
        if edits:
            # No edit is left: only the letter itself leads on.
            if i < n and (after := node.get(word[i])) is not None:
                states.append((after, i + 1, 1))
            continue
        if i == n - 1 and node.get("", 0) >= EDIT_LETTERS:
            return 2
        if i < n:
            states.append((node, i + 1, 1))
        for letter, after in node.items():
            if letter:
                if i < n:
                    states.append((after, i + 1, int(letter != word[i])))
                states.append((after, i, 1))
    return 0


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether a hit stands between quotation marks or after a verb of reporting."""
    before = text[max(0, start - 12 * WINDOW):start].split("\n")[-1]
    after = text[end:end + 12 * WINDOW].split("\n")[0]
    before, after = " ".join(before.split(" ")[-WINDOW - 1:]), " ".join(after.split(" ")[:WINDOW + 1])
    opened = max(before.rfind(q) for q in OPENING)
    marked = opened >= 0 and any(q in after for q in CLOSING) and \
        sum(before.count(q) for q in '"') % 2 == (before[opened] == '"')
    return marked or any(w in REPORTING for w in WORD.findall(before.lower())[-3:])


class Lexicon:
    """Counts the hits of a text: abuse, misspelled abuse, quotation."""

    def __init__(self, terms: list[str]):
        self.trie, self.known = build_trie(terms), {}
        self.heads, self.cores = {t[:2] for t in terms}, {t[2:5] for t in terms}

    def may_match(self, word: str) -> bool:
        """One edit leaves a term's first two letters or the next three as they are."""
        cores = self.cores
        return word[:2] in self.heads or word[1:4] in cores or word[2:5] in cores or word[3:6] in cores

    def hits(self, text: str) -> tuple[int, int, int]:
        low = text.lower()
        words = set(WORD.findall(low))
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        known = self.known
        for w in [w for w in words if w not in known]:
            known[w] = match(w, self.trie) if len(w) >= STEM_LETTERS[0] and self.may_match(w) else 0
        found = {w for w in words if known[w]}
        count = [0, 0, 0]
        if found:
            for m in WORD.finditer(low):
                if m[0] in found:
                    count[2 if is_quoted(low, *m.span()) else known[m[0]] - 1] += 1
        return tuple(count)


def learn_terms(labelled: DataFrame) -> list[str]:
    """Terms from ``labelled(text, toxic)``, each the longest stem that nearly all words with its start share."""
    least = max(TERM_DOCUMENTS, TERM_SHARE * labelled.where("toxic = 1").count())
    words = labelled.select("toxic", F.explode(
        F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{4,})")))).alias("word")).groupBy("word").agg(
            F.sum("toxic").alias("n"), F.sum(1 - F.col("toxic")).alias("others"))
    stems = F.explode(F.array(*[F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LETTERS]))
    seen = (words.select("n", "others", stems.alias("stem")).where("stem is not null").groupBy("stem").agg(
        F.sum("n").alias("n"), F.sum("others").alias("others"))
        .where((F.col("n") >= least) & (F.col("others") <= TERM_OTHERS * F.col("n"))))
    # Stems of a bounded sample.
    n = {r["stem"]: r["n"] for r in seen.collect()}
    longer: dict[str, int] = {}
    for stem, times in n.items():
        longer[stem[:-1]] = max(times, longer.get(stem[:-1], 0))
    terms: set[str] = set()
    for stem in sorted((s for s in n if longer.get(s, 0) < 0.8 * n[s]), key=len):
        if not any(stem[:i] in terms for i in range(1, len(stem))):
            terms.add(stem)
    return sorted(terms)


def _features(hits: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(hits)), np.log1p(hits)])


def fit_weights(hits: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, held near ``PRIOR``."""
    x, w = _features(hits), PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (times * (p - toxic)) + (w - PRIOR)
        step = np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
        w = w - step * min(1, 2 / max(np.abs(step).max(), 1e-9))
    return w


def hits(text: Column, terms: list[str]) -> Column:
    """Numbers of hits of a text: ``abuse, misspelled, quoted``."""
    @F.pandas_udf("abuse int, misspelled int, quoted int")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(terms)
        for texts in batches:
            found = np.array([lexicon.hits(t) for t in texts], np.int32).reshape(-1, 3)
            yield pd.DataFrame(found, columns=["abuse", "misspelled", "quoted"])

    return count(F.coalesce(text, F.lit("")))


def odds(found: Column, weights: np.ndarray) -> Column:
    """Log odds of being toxic, given the hits."""
    return F.lit(float(weights[0])) + sum(
        F.log1p(found[c]) * float(w) for c, w in zip(("abuse", "misspelled", "quoted"), weights[1:], strict=True))


def learn(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """Lexicon and weights from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Labels that are null or belong to no document are passed over. Without
    toxic documents the lexicon is empty and every score is the prior's.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    # The sample's labels are few enough to go to every task.
    sample = materialize(docs.where(chosen).join(F.broadcast(labels.where(chosen)), "doc_id")
                         .select("text", "toxic"), "labelled")
    terms = learn_terms(sample)
    found = sample.select("toxic", hits(F.col("text"), terms).alias("hits")).select("toxic", "hits.*").groupBy(
        "toxic", "abuse", "misspelled", "quoted").count().toPandas()
    counts = found[["abuse", "misspelled", "quoted"]].to_numpy(float).reshape(-1, 3)
    return terms, fit_weights(counts, found["toxic"].to_numpy(float), found["count"].to_numpy(float))


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: ``doc_id, score, predicted, abuse, misspelled, quoted``.

    ``labels(doc_id, toxic)`` are the rows to learn from. ``score`` is between 0
    and 1, and ``predicted`` is 1 from 0.5 on. Null and empty texts have no hits
    and get the lowest score. Each row is scored by its text alone, so repeated
    rows give repeated, equal scores. An empty table gives an empty result;
    other columns are ignored.
    """
    docs = texts_of(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    terms, weights = learn(docs, labels)
    score = 1 / (1 + F.exp(-odds(F.col("hits"), weights)))
    return docs.select("doc_id", hits(F.col("text"), terms).alias("hits")).select(
        "doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "hits.*")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is toxic, all columns kept.

    Null and empty texts stay, repeated rows stay or go alike, and an empty table stays empty.
    """
    terms, weights = learn(texts_of(docs), labels)
    found = hits(F.col("d.text"), terms)
    return docs.alias("d").where(odds(found, weights) < 0)
