"""Placebo tests of an effect: the same estimate under treatments that never took place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.operators.panel import FIRST_YEAR, LAST_YEAR
from budgetlens.session import join_lookup


def shifted_calendars(events: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """``country_code, year, shifts``: under which shifts of its calendar a year has an election.

    Under shift s, a year stands for the one s years later; after ``last`` the calendar
    goes on with ``first``. A year's list is no longer than the calendar.
    """
    span = last - first + 1
    elections = events.filter((F.col("event") == "election") & F.col("year").between(first, last)).select(
        "country_code", F.col("year").alias("election")).distinct()
    return elections.withColumn("year", F.explode(F.sequence(F.lit(first), F.lit(last)))).groupBy("country_code", "year").agg(
        F.collect_list(F.pmod(F.col("election") - F.col("year"), F.lit(span)).cast("int")).alias("shifts"))


def placebo_effects(rows: DataFrame, events: DataFrame, outcome: str, first: int = FIRST_YEAR,
                    last: int = LAST_YEAR) -> DataFrame:
    """The effect of an election on ``outcome`` under every shift of the countries' calendars.

    Returns ``shift, theta, n_treated, p_placebo``; shift 0 is the real calendar. With both
    sides less their country's mean, theta needs only each country's number of rows and sum,
    and the number and sum of its treated rows under each shift. So every row is read once
    and meets only the shifts under which it is treated. ``p_placebo`` is the share of all
    shifts whose theta is at least as large as the real one.
    """
    shifts = last - first + 1
    rows = rows.select("country_code", "year", F.col(outcome).alias("y"))
    countries = rows.groupBy("country_code").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("sum_y"))
    treated = join_lookup(rows, shifted_calendars(events, first, last), ["country_code", "year"], "inner").select(
        "country_code", "y", F.explode("shifts").alias("shift")).groupBy("country_code", "shift").agg(
        F.count(F.lit(1)).alias("m"), F.sum("y").alias("sum_ty"))
    # Σ(t − m/n)(y − ȳ) = Σt·y − m·ȳ, and Σ(t − m/n)² = m·(n − m)/n.
    sums = treated.join(countries, "country_code").groupBy("shift").agg(
        F.sum(F.col("sum_ty") - F.col("m") * F.col("sum_y") / F.col("n")).alias("ty"),
        F.sum(F.col("m") * (F.col("n") - F.col("m")) / F.col("n")).alias("tt"), F.sum("m").alias("n_treated"))
    every = rows.sparkSession.range(shifts).select(F.col("id").cast("int").alias("shift"))
    effects = every.join(sums, "shift", "left").select(
        "shift", F.try_divide("ty", F.nullif("tt", F.lit(0.0))).alias("theta"),
        F.coalesce("n_treated", F.lit(0)).cast("long").alias("n_treated"))
    # One row per shift.
    everywhere = Window.partitionBy()
    real = F.max(F.when(F.col("shift") == 0, F.abs("theta"))).over(everywhere)
    as_large = F.sum((F.abs("theta") >= F.col("real") * (1 - 1e-9)).cast("int")).over(everywhere)
    return effects.withColumn("real", real).select(
        "shift", "theta", "n_treated", (as_large / F.count("theta").over(everywhere)).alias("p_placebo"))
