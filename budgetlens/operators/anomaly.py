"""Isolation-forest anomaly scores (Liu, Ting and Zhou, 2008) on Spark.

Trees are grown on bounded random subsamples: each row joins the sample of
tree t with probability ψ ÷ n (a seeded hash, so reruns agree), rows are
grouped by tree and each group — about ψ rows, never the whole table —
grows one tree with NumPy. The trees (at most trees × 2ψ nodes) are then
broadcast and every partition scores its own rows with NumPy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.session import ship_package

EULER = 0.5772156649


def average_path(n: float) -> float:
    """Mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER) - 2.0 * (n - 1.0) / n


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Nodes as parallel lists: feature, split, left, right, size (leaf: feature −1)."""
    feat, split, left, right, size = [], [], [], [], []

    def node(rows: np.ndarray, depth: int) -> int:
        idx = len(feat)
        feat.append(-1); split.append(0.0); left.append(-1); right.append(-1)
        size.append(len(rows))
        if depth >= max_depth or len(rows) <= 1:
            return idx
        lo, hi = x[rows].min(axis=0), x[rows].max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            return idx
        j = int(rng.choice(candidates))
        s = float(rng.uniform(lo[j], hi[j]))
        mask = x[rows, j] < s
        feat[idx], split[idx] = j, s
        left[idx] = node(rows[mask], depth + 1)
        right[idx] = node(rows[~mask], depth + 1)
        return idx

    node(np.arange(len(x)), 0)
    return feat, split, left, right, size


def grow_forest(data: DataFrame, features: list[str], key: list[str], n_trees: int = 100,
                sample_size: int = 256, seed: int = 42):
    """Grow ``n_trees`` isolation trees.

    Returns the node table (at most ``n_trees`` × 2ψ rows, collected) and ψ.
    """
    ship_package()
    n = data.count()
    psi = min(sample_size, n)
    frac = psi / n if n else 0.0
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    trees = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree")
    u = (F.abs(F.xxhash64(*[F.col(c) for c in key], F.col("tree"), F.lit(seed)))
         % F.lit(1_000_000)) / F.lit(1_000_000.0)
    sampled = data.select(*key, *features).select("*", trees).filter(u < frac)

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 100_003 + tree)
        feat, split, left, right, size = _grow(pdf[features].to_numpy(dtype="float64"), rng, max_depth)
        return pd.DataFrame({"tree": tree, "node": np.arange(len(feat)), "feature": feat,
                             "split": split, "left": left, "right": right, "size": size})

    schema = "tree int, node long, feature long, split double, left long, right long, size long"
    nodes = sampled.groupBy("tree").applyInPandas(build, schema).toPandas()
    return nodes, psi


def score(data: DataFrame, features: list[str], nodes: pd.DataFrame, psi: int,
          keep: list[str]) -> DataFrame:
    """Anomaly score 2^(−E[h(x)] ÷ c(ψ)) of every row, scored per partition."""
    spark = data.sparkSession
    bc = spark.sparkContext.broadcast(nodes)
    c_psi = average_path(psi)

    def scorer(batches):
        tab = bc.value
        forest = [g.sort_values("node") for _, g in tab.groupby("tree")]
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64")
            rows = np.arange(len(x))
            total = np.zeros(len(pdf))
            for t in forest:
                feat = t["feature"].to_numpy(); split = t["split"].to_numpy()
                left = t["left"].to_numpy(); right = t["right"].to_numpy()
                leaf_adj = np.array([average_path(v) for v in t["size"].to_numpy()])
                node = np.zeros(len(x), dtype=np.int64)
                depth = np.zeros(len(x))
                active = feat[node] >= 0
                while active.any():
                    f = feat[node[active]]
                    go_left = x[rows[active], f] < split[node[active]]
                    node[active] = np.where(go_left, left[node[active]], right[node[active]])
                    depth[active] += 1
                    active = feat[node] >= 0
                total += depth + leaf_adj[node]
            mean_path = total / max(len(forest), 1)
            out = pdf[keep].copy()
            out["score"] = np.power(2.0, -mean_path / c_psi) if c_psi > 0 else 0.5
            yield out

    schema = data.select(*keep).schema.add("score", "double")
    return data.select(*keep, *[c for c in features if c not in keep]).mapInPandas(scorer, schema)
