"""Forecast how next year's budget will be executed, from what is known before that year."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.operators import models as md
from budgetlens.operators import panel as pn
from budgetlens.session import materialize

ENTITY = ["country_code", "function"]
#: Stands for a missing value; below all real ones, so that a tree can split it off.
MISSING = -1e12
#: Last years of the known ones, on which the probabilities are calibrated.
CALIBRATION_YEARS = 4
#: Recent years that a short mean covers.
RECENT = 3


def years_before(enriched: DataFrame, year: int) -> tuple[DataFrame, list[str]]:
    """Every row up to ``year`` with the history of its country and function before its own year.

    Rows of ``year`` are made anew from the known countries and functions, so that nothing
    of that year or a later one can enter. Returns the rows and the names of the predictors.
    """
    known = enriched.filter(F.col("year") < year)
    following = enriched.select(*ENTITY).distinct().withColumn("year", F.lit(year))
    rated = pn.execution_rates(known).withColumns({
        "rate_pct": pn.clip_upper(100.0 * F.col("rate_recurrent"), 300.0),
        "capital_pct": pn.clip_upper(100.0 * F.col("rate_capital"), 300.0),
        "log_budget": pn.log_amount(F.col("budget_recurrent")),
        "regime": pn.regime(100.0 * F.col("rate_recurrent")),
    }).unionByName(following, allowMissingColumns=True)
    own = Window.partitionBy(*ENTITY).orderBy("year")
    past = own.rowsBetween(Window.unboundedPreceding, -1)
    country = Window.partitionBy("country_code").orderBy("year").rangeBetween(-1, -1)
    history = {
        "last_rate": F.lag("rate_pct").over(own),
        "rate_before": F.lag("rate_pct", 2).over(own),
        "recent_rate": F.avg("rate_pct").over(own.rowsBetween(-RECENT, -1)),
        "usual_rate": F.avg("rate_pct").over(past),
        "spread_of_rates": F.stddev_pop("rate_pct").over(past),
        "share_under": F.avg((F.col("regime") == "under").cast("double")).over(past),
        "share_over": F.avg((F.col("regime") == "over").cast("double")).over(past),
        "last_capital_rate": F.lag("capital_pct").over(own),
        "last_budget": F.lag("log_budget").over(own),
        "budget_growth": F.lag("log_budget").over(own) - F.lag("log_budget", 2).over(own),
        "last_rate_of_country": F.avg("rate_pct").over(country),
    } | {f"last_{i}": F.lag(i).over(own) for i in pn.INDICATORS}
    return rated.select(*pn.PANEL_KEY, "regime", *[F.coalesce(c.cast("double"), F.lit(MISSING)).alias(n)
                                                   for n, c in history.items()]), list(history)


def _probabilities(scored: DataFrame, column: str) -> DataFrame:
    """One column per regime; a regime that the model never met has no chance."""
    p = vector_to_array(F.col(column))
    return scored.withColumns({f"p_{c}": F.coalesce(F.get(p, F.lit(i)), F.lit(0.0)) for i, c in enumerate(md.CLASSES)})


def regime_forecast(enriched: DataFrame, year: int, seed: int = 42) -> DataFrame:
    """Chances that each country and function spends under, within or over its plan in ``year``.

    Returns ``country_code, function, year, p_under, p_normal, p_over, regime, risk_rank``.
    A forest learns from all years before ``year``, each row from the years before its own.
    Its votes are too cautious or too bold, so a logistic regression maps them to shares
    that came true: it is fitted on the last known years, as a forest of the earlier ones
    foresaw them. Without any known regime all three are equally likely.
    """
    rows, predictors = years_before(enriched, year)
    # One row per country, function and year, in a fixed order, so that a forest can be grown again.
    rows = materialize(VectorAssembler(inputCols=predictors, outputCol="features").transform(rows)
                       .withColumn("label", md.class_index(F.col("regime"))).select(*pn.PANEL_KEY, "label", "features")
                       .repartition(8, *ENTITY).sortWithinPartitions(*pn.PANEL_KEY), "histories")
    known, wanted = rows.filter("label IS NOT NULL"), rows.filter(F.col("year") == year)
    forest = RandomForestClassifier(numTrees=100, maxDepth=6, minInstancesPerNode=5, seed=seed)
    first = year - CALIBRATION_YEARS
    earlier, recent = known.filter(F.col("year") < first), known.filter(F.col("year") >= first)
    if known.isEmpty():
        found = wanted.withColumns({f"p_{c}": F.lit(1 / len(md.CLASSES)) for c in md.CLASSES})
    else:
        found = _probabilities(forest.fit(known).transform(wanted), "probability")
        if not (earlier.isEmpty() or recent.isEmpty()):
            votes = VectorAssembler(inputCols=[f"log_{c}" for c in md.CLASSES], outputCol="votes")

            def logs(df: DataFrame) -> DataFrame:
                return votes.transform(df.withColumns({f"log_{c}": F.log(F.col(f"p_{c}") + 0.01) for c in md.CLASSES}))

            foreseen = logs(_probabilities(forest.fit(earlier).transform(recent), "probability"))
            calibration = LogisticRegression(featuresCol="votes", family="multinomial", regParam=0.01, probabilityCol="calibrated",
                                             rawPredictionCol="odds", predictionCol="likeliest").fit(foreseen)
            found = _probabilities(calibration.transform(logs(found)), "calibrated")
    under, normal, over = (F.col(f"p_{c}") for c in md.CLASSES)
    # One row per country and function.
    rank = F.row_number().over(Window.orderBy(under.desc(), *ENTITY))
    return found.select(
        *ENTITY, F.lit(year).alias("year"), under, normal, over,
        F.when((under >= normal) & (under >= over), "under").when(normal >= over, "normal").otherwise("over").alias("regime"),
        rank.alias("risk_rank"))
