"""Tables for readers: numbered rows, readable amounts, a column per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.operators.panel import MEASURES, PANEL_KEY, RATES, TO_MILLIONS
from budgetlens.session import join_lookup, materialize

#: Bits of ``monotonically_increasing_id`` that count the rows of a partition.
ROW_BITS = 33


def number_rows(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Number all rows from 1 in ascending ``order``; null values come first.

    Rows are dealt to range partitions and sorted there, and each partition starts after
    the rows of those before it. No task sees more than its own range. Rows that tie get
    numbers of their own, in no fixed order.
    """
    ranged = materialize(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_row", ROW_BITS)
    # One row per partition, so the running sum is over a short table.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return join_lookup(ranged.withColumn("_part", part), starts, "_part").withColumn(
        name, F.col("_start") + F.col("_row").bitwiseAND((1 << ROW_BITS) - 1) + 1).drop("_part", "_row", "_start")


def scale_round_fill(df: DataFrame, factors: dict[str, tuple], digits: int = 4, fill: float = 0.0) -> DataFrame:
    """Scale and round columns, then fill their gaps.

    ``factors`` maps each new column to its source column and a factor. ``n_filled``
    counts a row's gaps, so that a filled value can be told from a real one.
    """
    scaled = df.withColumns({new: F.round(F.col(old) * factor, digits) for new, (old, factor) in factors.items()})
    gaps = sum((F.col(new).isNull().cast("int") for new in factors), F.lit(0))
    return scaled.withColumn("n_filled", gaps).na.fill(fill, list(factors))


def readable_panel(rated: DataFrame, countries: DataFrame) -> DataFrame:
    """The rated panel with country names, amounts in millions and rates in percent, in reading order.

    A code that ``countries`` lacks stands for its name, and its amounts, whose scale is
    unknown, count as gaps.
    """
    named = join_lookup(rated, countries.select("country_code", "country_name", "amount_scale")
                        .dropDuplicates(["country_code"]), "country_code")
    to_millions = F.element_at(F.create_map(*[F.lit(v) for pair in TO_MILLIONS.items() for v in pair]), F.col("amount_scale"))
    amounts = {f"{m}_m": (m, to_millions) for m in MEASURES}
    rates = {f"{r}_pct": (r, F.lit(100.0)) for r in RATES}
    filled = scale_round_fill(named, amounts | rates)
    return number_rows(filled, ["function", "year", "country_code"]).select(
        F.col("position").cast("long").alias("position"), F.coalesce("country_name", "country_code").alias("country_name"),
        *PANEL_KEY, *amounts, *rates, "n_filled")


def wide_years(values: DataFrame, by: list[str], first: int, last: int) -> DataFrame:
    """One row per ``by`` with the ``amount`` of each year in a column named for it.

    Years without a value are null columns. Values of other years are left out.
    """
    years = list(range(first, last + 1))
    return (values.where(F.col("year").between(first, last)).groupBy(*by).pivot("year", years)
            .agg(F.max("amount")).select(*by, *[F.col(str(y)).cast("double").alias(str(y)) for y in years]))


def long_years(wide: DataFrame, by: list[str]) -> DataFrame:
    """One row per row of ``wide`` and year column, gaps included."""
    years = [c for c in wide.columns if c not in by]
    return wide.unpivot(by, years, "year", "amount").withColumn("year", F.col("year").cast("int"))
