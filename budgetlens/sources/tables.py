"""Declared schemas of the source tables and a schema-enforcing reader.

Every job reads its inputs through ``read_table`` so that a file missing a
required column fails at once, instead of Spark silently filling it with
nulls. Only the columns a job selects are read from Parquet (column
pruning), and filters on them are pushed into the scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampNTZType(),
)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Years carried by the wide macro table, one DOUBLE column each.
MACRO_YEARS = list(range(1972, 2026))

SCHEMAS: dict[str, T.StructType] = {
    "execution_lines": _schema(
        ("line_id", L),
        ("report_id", S),
        ("country_code", S),
        ("admin_code", S),
        ("vintage", I),
        ("sheet_row", I),
        ("ministry_label", S),
        ("year", I),
        ("measure", S),
        ("amount_text", S),
        ("loaded_at", TS),
    ),
    "report_files": _schema(
        ("report_id", S),
        ("admin_code", S),
        ("country_code", S),
        ("vintage", I),
        ("release", I),
        ("first_year", I),
        ("last_year", I),
        ("file_name", S),
        ("byte_size", L),
        ("pages", I),
        ("received_at", TS),
    ),
    "report_grids": _schema(
        ("report_id", S),
        ("strategy_rank", I),
        ("page", I),
        ("table_idx", I),
        ("row_idx", I),
        ("cells", T.ArrayType(S, True)),
    ),
    "page_texts": _schema(("report_id", S), ("page", I), ("text", S)),
    "countries": _schema(
        ("country_code", S),
        ("country_name", S),
        ("currency_code", S),
        ("amount_scale", S),
        ("fiscal_start_month", I),
    ),
    "macro_series": _schema(
        ("dataset", S),
        ("series_code", S),
        ("country_code", S),
        ("indicator", S),
        ("unit_scale", S),
        ("frequency", S),
        *[(f"y{y}", D) for y in MACRO_YEARS],
    ),
    "event_years": _schema(("country_code", S), ("year", I), ("event", S)),
    "label_rules": _schema(
        ("rule_set", S), ("priority", I), ("pattern", S), ("label", S)
    ),
    "function_groups": _schema(("function", S), ("fgroup", S)),
    "variable_dictionary": _schema(("variable", S), ("vtype", S), ("category", S)),
}


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    The file's own schema (Parquet footers only, no data scan) must contain
    every declared column with the declared type; otherwise the job fails.
    """
    path = table_path(root, name)
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazy accessor for the source tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
