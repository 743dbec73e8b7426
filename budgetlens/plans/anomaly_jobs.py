"""Anomaly jobs: isolation-forest scores of panel rows and their roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.operators import anomaly as an
from budgetlens.operators import panel as pn
from budgetlens.operators import profile as pf
from budgetlens.plans.pipeline import Pipeline

# Variables describing a panel row: amounts, rates, lags and indicators.
SCORED_VARIABLES = [*pn.MEASURES, *pn.RATES, "rate_recurrent_lag1", "rate_capital_lag1",
                    *pn.INDICATORS, "election_year"]


def scored_rows(p: Pipeline, contamination: float = 0.1, n_trees: int = 100,
                sample_size: int = 256, seed: int = 42) -> DataFrame:
    """Isolation scores of every panel row and the top-``contamination`` flag.

    Variables are median-imputed and z-scored (population std) first; the
    flag cuts at the (1 − contamination) percentile of the scores.
    """
    df = p.features.select(*pn.PANEL_KEY, *[F.col(c).cast("double").alias(c)
                                            for c in SCORED_VARIABLES])
    stats = df.agg(*[F.percentile(c, 0.5).alias(f"q_{c}") for c in SCORED_VARIABLES]).first()
    df = df.na.fill({c: float(stats[f"q_{c}"]) for c in SCORED_VARIABLES
                     if stats[f"q_{c}"] is not None})
    mom = df.agg(*[F.avg(c).alias(f"m_{c}") for c in SCORED_VARIABLES],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in SCORED_VARIABLES]).first()
    z = {c: (F.coalesce((F.col(c) - mom[f"m_{c}"]) / mom[f"s_{c}"], F.lit(0.0))
             if mom[f"s_{c}"] else F.lit(0.0)) for c in SCORED_VARIABLES}
    data = df.withColumns(z)
    nodes, psi = an.grow_forest(data, SCORED_VARIABLES, pn.PANEL_KEY, n_trees, sample_size, seed)
    scores = an.score(data, SCORED_VARIABLES, nodes, psi, pn.PANEL_KEY)
    cut = scores.agg(F.percentile("score", 1.0 - contamination).alias("c")).first()["c"]
    return scores.withColumn("anomaly", (F.col("score") >= F.lit(cut)).cast("int"))


def isolation_scores(spark: SparkSession, root: str) -> DataFrame:
    """Isolation-forest score and flag of each panel row."""
    return scored_rows(Pipeline(spark, root))


def anomaly_rollup(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Mean score and share flagged of the top-k years and functions."""
    scored = scored_rows(Pipeline(spark, root))
    parts = []
    for dim in ("year", "function"):
        agg = scored.groupBy(dim).agg(
            F.avg("score").alias("mean_score"),
            (100.0 * F.avg("anomaly")).alias("flagged_pct"),
            F.count(F.lit(1)).alias("n_rows"))
        ranked = agg.withColumn("rank", pf.rank_column([F.col("mean_score").desc(), F.col(dim)]))
        parts.append(ranked.filter(F.col("rank") <= k).select(
            F.lit(dim).alias("dimension"), F.col(dim).cast("string").alias("value"),
            "rank", "mean_score", "flagged_pct", "n_rows"))
    return parts[0].unionByName(parts[1])
