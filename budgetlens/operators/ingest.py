"""Loading raw execution lines: de-duplication, parsing and label filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.text import is_blank, normalize_label, parse_amount
from budgetlens.session import join_lookup, materialize

INGEST_COLUMNS = [
    "line_id", "report_id", "country_code", "admin_code", "vintage", "sheet_row",
    "ministry_label", "label_norm", "year", "measure", "amount_text", "amount",
    "parse_ok", "loaded_at",
]

# Normalised labels that are placeholders, not ministries.
PLACEHOLDER_LABELS = ["", "NAN", "NONE", "-"]
# Prefixes of totals, sub-totals and source notes.
NON_MINISTRY_PREFIXES = ["TOTAL", "SOUS-TOTAL", "SOURCE"]
# Caption lines contain this word.
CAPTION_WORD = "TABLEAU"
# Headings: one capital letter or a Roman numeral (I, V, X), a dot and a space.
HEADING_PATTERN = "^(?:[A-Z]|[IVX]+)\\.\\s"


# Columns the consolidation needs from a line.
CONSOLIDATION_COLUMNS = ["line_id", "report_id", "admin_code", "country_code",
                         "ministry_label", "year", "measure", "amount_text"]


def distinct_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``line_id``: re-delivered copies are identical, keep one.

    Because copies are identical, a plain ``distinct`` over the wanted
    columns (which include ``line_id``) is the same as de-duplicating by
    ``line_id``; it lets Catalyst prune the other columns at the scan and
    runs as a hash aggregation with map-side de-duplication.
    """
    columns = list(columns or lines.columns)
    if "line_id" not in columns:
        columns = ["line_id", *columns]
    return lines.select(*columns).distinct()


def label_table(lines: DataFrame) -> DataFrame:
    """Distinct printed labels with their normalised form and ministry flag.

    Normalisation and the label filters run once per distinct label (a few
    hundred even for billions of lines) instead of once per line.
    """
    return (
        lines.select("ministry_label").distinct()
        .withColumn("label_norm", normalize_label(F.col("ministry_label")))
        .withColumn("is_ministry", is_ministry_label(F.col("label_norm")))
    )


def label_lookup(lines: DataFrame) -> DataFrame:
    """The distinct-label table, written once so that Spark knows its size when it plans a join."""
    return materialize(label_table(lines), "labels")


def parse_lines(lines: DataFrame, raw: DataFrame | None = None,
                labels: DataFrame | None = None) -> DataFrame:
    """Add ``label_norm``, ``is_ministry``, ``amount`` and ``parse_ok``.

    ``parse_ok`` is false only when some text was printed but is not a
    plain decimal; blank amounts are simply missing. Labels come from the
    distinct-label table (null-safe on the printed label, which may be null). ``labels`` is that table when the
    caller already built it (see ``label_lookup``); otherwise it is built
    from ``raw`` (the lines before de-duplication, same labels), which
    skips the de-duplication shuffle.
    """
    out = lines
    if "ministry_label" in lines.columns:
        if labels is None:
            labels = label_lookup(lines if raw is None else raw)
        out = join_lookup(
            out, labels.withColumnRenamed("ministry_label", "_label"),
            out["ministry_label"].eqNullSafe(F.col("_label")),
        ).drop("_label")
    if "amount_text" in lines.columns:
        amount = parse_amount(F.col("amount_text"))
        out = out.withColumns(
            {
                "amount": amount,
                "parse_ok": amount.isNotNull() | is_blank(F.col("amount_text")),
            }
        )
    return out


def ingest_lines(lines: DataFrame, columns: list[str] | None = None,
                 labels: DataFrame | None = None) -> DataFrame:
    """Distinct, parsed execution lines with ``label_norm``, ``amount``, flags.

    ``columns`` limits the raw columns kept (and read); by default all.
    ``labels`` is a prebuilt ``label_lookup`` of the same lines.
    """
    out = parse_lines(distinct_lines(lines, columns), lines, labels)
    if columns is None:
        return out.select(*INGEST_COLUMNS, "is_ministry")
    return out


def is_ministry_label(norm) -> F.Column:
    """True for a normalised label that names a ministry line.

    False for placeholders, totals, sub-totals, source notes, captions and
    lettered or Roman-numbered headings such as ``II. MINISTERES``.
    """
    starts = None
    for prefix in NON_MINISTRY_PREFIXES:
        cond = norm.startswith(prefix)
        starts = cond if starts is None else starts | cond
    return ~(
        norm.isin(PLACEHOLDER_LABELS)
        | starts
        | norm.contains(CAPTION_WORD)
        | norm.rlike(HEADING_PATTERN)
    )


def ministry_label_norms(labels: DataFrame) -> DataFrame:
    """Distinct normalised labels of ministry lines, from the label table.

    Every printed label of a line is in the label table and re-delivered
    copies are identical, so this is the label set of the distinct ministry
    lines without reading the lines again.
    """
    return labels.filter(F.col("is_ministry")).select("label_norm").distinct()


def ministry_lines(parsed: DataFrame) -> DataFrame:
    """Keep lines whose normalised label names a ministry."""
    return parsed.filter(F.col("is_ministry"))


# Normalised labels of the line that closes a report; sub-totals have others.
GRAND_TOTALS = ["TOTAL", "TOTAL GENERAL"]


def reconcile_totals(parsed: DataFrame) -> DataFrame:
    """Printed grand total and sum of the ministry lines per report, year and measure.

    Of several totals, the lowest on the sheet counts. Both come from one aggregation
    that Spark starts before the shuffle.
    """
    lowest = F.when(F.col("label_norm").isin(GRAND_TOTALS), F.struct("sheet_row", "line_id"))
    amount = F.when(F.col("is_ministry"), F.col("amount"))
    total, found = F.col("printed_total"), F.col("ministry_sum")
    return parsed.groupBy("report_id", "year", "measure").agg(
        F.max_by("amount", lowest).alias("printed_total"), F.sum(amount).alias("ministry_sum"),
        F.count(amount).alias("n_amounts"),
    ).withColumn("coverage_pct", F.try_divide(100.0 * found, F.nullif(total, F.lit(0.0))))
