"""Consolidating overlapping report vintages into one amount per key.

Consecutive annual reports overlap by a year and re-issues of a report
revise earlier figures. Instead of folding pairwise outer joins over the
reports, each report is aggregated once and the newest non-null figure of a
key is picked by one ``max`` over an ordering struct: two hash aggregations,
both with map-side partial aggregation, and no join chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.session import join_lookup

KEY = ["admin_code", "canonical_label", "year", "measure"]
CONSOLIDATED_COLUMNS = [
    "admin_code", "country_code", "canonical_label", "year", "measure",
    "amount", "source_report_id", "n_reports",
]


def report_sums(lines: DataFrame, canonical: DataFrame) -> DataFrame:
    """Per report, the summed amount of each (canonical label, year, measure).

    ``lines`` are distinct, parsed ministry lines; ``canonical`` maps
    ``label_norm`` to ``canonical_label`` (one row per distinct label, so it
    is broadcast after a size check). A sum over only nulls is null.
    """
    labelled = join_lookup(
        lines.select("report_id", "admin_code", "country_code", "label_norm",
                     "year", "measure", "amount"),
        canonical.select("label_norm", "canonical_label"),
        "label_norm",
    )
    return labelled.groupBy(
        "report_id", "admin_code", "country_code", "canonical_label", "year", "measure"
    ).agg(F.sum("amount").alias("amount"))


def report_ranks(reports: DataFrame) -> DataFrame:
    """Rank of each report within its administration, oldest first.

    Order: (vintage, release, received_at, report_id). The window runs per
    administration, a handful of reports each.
    """
    w = Window.partitionBy("admin_code").orderBy("vintage", "release", "received_at", "report_id")
    return reports.select("report_id", "admin_code", "vintage",
                          F.row_number().over(w).cast("long").alias("report_rank"))


def with_report_order(sums: DataFrame, reports: DataFrame) -> DataFrame:
    """Attach the report's rank within its administration (and its vintage)."""
    ranks = report_ranks(reports).drop("admin_code")
    return join_lookup(sums, ranks, "report_id")


# Ranks stay below this bound; a present amount outranks every missing one.
_RANK_SPAN = 1 << 40


def newest_non_null(sums: DataFrame, key: list[str], ranks: DataFrame | None = None) -> DataFrame:
    """Per key, the amount of the greatest report having a non-null amount.

    Reports are ordered by (vintage, release, received_at, report_id). A key
    whose amounts are all null keeps a null amount and its newest report.
    ``n_reports`` counts the reports carrying the key. The choice is one
    hash aggregation over fixed-width values: an order code that puts any
    present amount above every missing one, ``max`` of it, and the amount
    at it (``max_by``). The winning report's id is looked up by rank.
    """
    code = F.when(F.col("amount").isNotNull(), F.lit(_RANK_SPAN)).otherwise(F.lit(0)) \
        + F.col("report_rank")
    best = sums.withColumn("_code", code).groupBy(*key).agg(
        F.max("_code").alias("_best"),
        F.max_by("amount", "_code").alias("amount"),
        F.count(F.lit(1)).alias("n_reports"),
    ).withColumn("report_rank", F.col("_best") % F.lit(_RANK_SPAN))
    if ranks is None:
        ranks = sums.select("admin_code", "report_rank", "report_id").distinct()
    ids = ranks.select("admin_code", "report_rank", F.col("report_id").alias("source_report_id"))
    return join_lookup(best, ids, ["admin_code", "report_rank"]).select(
        *key, "amount", "source_report_id", "n_reports")


def consolidate(lines: DataFrame, canonical: DataFrame, reports: DataFrame) -> DataFrame:
    """Consolidated long table: one amount per (admin, label, year, measure)."""
    sums = with_report_order(report_sums(lines, canonical), reports)
    return newest_non_null(sums, KEY + ["country_code"], report_ranks(reports)).select(
        *CONSOLIDATED_COLUMNS)


def vintage_values(sums: DataFrame, reports: DataFrame) -> DataFrame:
    """What each vintage alone says: the newest non-null sum among its reports.

    ``sums`` holds the sums of one measure with their report's rank and vintage.
    """
    return newest_non_null(sums, ["admin_code", "canonical_label", "year", "vintage"], report_ranks(reports))


def merge_two_vintages(lines: DataFrame, canonical: DataFrame, reports: DataFrame,
                       older: int = 2005, newer: int = 2014,
                       measure: str = "budget_recurrent") -> DataFrame:
    """Full outer merge of two vintages of each administration.

    A vintage's value of a key is the sum of its newest report (by release,
    received_at, report_id) with a non-null sum. The newer vintage wins
    where it has a value, a newer 0 included.
    """
    sums = with_report_order(
        report_sums(lines.filter(F.col("measure") == measure), canonical), reports
    ).filter(F.col("vintage").isin(older, newer))
    per_vintage = vintage_values(sums, reports)
    key = ["admin_code", "canonical_label", "year"]
    is_old = F.col("vintage") == older
    is_new = F.col("vintage") == newer
    return per_vintage.groupBy(*key).agg(
        F.coalesce(
            F.max(F.when(is_new, F.col("amount"))),
            F.max(F.when(is_old, F.col("amount"))),
        ).alias("amount"),
        F.bool_or(is_old).alias("in_old"),
        F.bool_or(is_new).alias("in_new"),
    )
