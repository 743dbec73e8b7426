"""Descriptive statistics over the panel: one aggregation per question.

All statistics are built-in aggregates (exact ``percentile`` with linear
interpolation, ``stddev_samp``, ``regr_*``), so partial aggregation runs on
the executors and only the small results leave them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def to_long(df: DataFrame, ids: list[str], cols: list[str],
            name: str = "variable", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` (cast to double) into ``(name, value)`` rows, nulls kept."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return cast.unpivot(ids, cols, name, value)


def first_non_null(col: str, order: str) -> Column:
    """Value of ``col`` on the row with the smallest ``order`` where it is set."""
    return F.min(F.when(F.col(col).isNotNull(), F.struct(F.col(order), F.col(col))))[col]


def pct_of(num: Column, den: Column) -> Column:
    return F.try_divide(100.0 * num, den)


def describe(long: DataFrame, key: str = "variable") -> DataFrame:
    """Count, mean, sample std, min, quartiles, max, missing % and CV per key."""
    v = F.col("value")
    q = F.percentile(v, [0.25, 0.5, 0.75])
    stats = long.groupBy(key).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("q"),
        F.max(v).alias("max"),
        F.count(F.lit(1)).alias("rows"),
    )
    return stats.select(
        key, "n", "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"),
        "max",
        pct_of(F.col("rows") - F.col("n"), F.col("rows")).alias("missing_pct"),
        F.when((F.col("n") >= 2) & (F.col("mean") != 0),
               100.0 * F.col("std") / F.abs(F.col("mean"))).alias("cv"),
    )


def pearson_pairs(df: DataFrame, variables: list[str]) -> DataFrame:
    """Pearson r and pair count for every ordered pair of ``variables``.

    Each row is projected to one (pair, x, y) entry per unordered pair and
    the entries are grouped by pair: four ``regr_*`` aggregates over the rows
    where both are present. The projection and the partial aggregate stay in
    one code-generated stage and the shuffle carries one buffer per pair and
    task, so the cost is linear in rows × pairs without a wide aggregate whose
    generated code grows with the square of the variable count. r is null
    with fewer than two pairs or a constant side.
    """
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i:]]
    entries = F.array(*[
        F.struct(F.lit(k).alias("pair"), F.col(a).cast("double").alias("x"),
                 F.col(b).cast("double").alias("y"))
        for k, (a, b) in enumerate(pairs)])
    sums = (df.select(F.inline(entries))
            .groupBy("pair")
            .agg(F.regr_count("y", "x").alias("n"), F.regr_sxy("y", "x").alias("sxy"),
                 F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy")))
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.when((F.col("n") >= 2) & (denom > 0), F.col("sxy") / denom)
    r = F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)
    names_a = F.array(*[F.lit(a) for a, _ in pairs])
    names_b = F.array(*[F.lit(b) for _, b in pairs])
    a = F.element_at(names_a, F.col("pair") + 1)
    b = F.element_at(names_b, F.col("pair") + 1)
    both = F.array(F.struct(a.alias("var_a"), b.alias("var_b")),
                   F.struct(b.alias("var_a"), a.alias("var_b")))
    ordered = F.when(a == b, F.slice(both, 1, 1)).otherwise(both)
    return (sums.select(F.explode(ordered).alias("o"), r.alias("r"), F.col("n").alias("n_pairs"))
            .select("o.var_a", "o.var_b", "r", "n_pairs"))


def equal_width_histogram(values: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max; the last bin is closed; empty bins kept.

    The range is one aggregate row; binning is a projection and a count.
    """
    v = F.col(col)
    rng = values.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    spark = values.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n long")
    width = (hi - lo) / bins
    if width > 0:
        raw_bin = F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1
        bin_ = F.when(raw_bin > bins, bins).when(raw_bin < 1, 1).otherwise(raw_bin)
    else:
        bin_ = F.lit(1)
    counts = values.filter(v.isNotNull()).groupBy(bin_.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    skeleton = counts.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return skeleton.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def box_stats(long: DataFrame, key: str, col: str = "value") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per ``key``.

    Quartiles come from one grouped ``percentile``; whiskers and outliers
    from a second pass over the values joined to their group's fences.
    """
    v = F.col(col)
    vals = long.filter(v.isNotNull())
    quart = vals.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.percentile(v, [0.25, 0.5, 0.75]).alias("q")
    ).select(key, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
             F.col("q")[2].alias("q3"))
    fences = quart.select(
        key,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi_fence"),
    )
    whiskers = vals.join(fences, key).groupBy(key).agg(
        F.min(F.when(v >= F.col("lo_fence"), v)).alias("whisker_lo"),
        F.max(F.when(v <= F.col("hi_fence"), v)).alias("whisker_hi"),
        F.count_if((v < F.col("lo_fence")) | (v > F.col("hi_fence"))).alias("n_outliers"),
    )
    return quart.join(whiskers, key)


def rank_column(order_cols, partition=None) -> Column:
    """1-based ``row_number`` over the (small, aggregated) result."""
    w = Window.orderBy(*order_cols) if partition is None else \
        Window.partitionBy(*partition).orderBy(*order_cols)
    return F.row_number().over(w)
