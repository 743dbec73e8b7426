"""Writing result tables as named datasets and as CSV files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_dataset(df: DataFrame, base: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet dataset ``base/datasets/name`` (replacing it)."""
    path = os.path.join(base, "datasets", name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, base: str, name: str) -> str:
    """Write ``df`` as UTF-8 CSV with a header to ``base/csv/name`` (replacing it).

    Nulls are empty fields; text keeps its accents. Nested columns are
    written as JSON text.
    """
    path = os.path.join(base, "csv", name)
    flat = df
    for field in df.schema.fields:
        if field.dataType.typeName() in ("array", "map", "struct"):
            from pyspark.sql import functions as F

            flat = flat.withColumn(field.name, F.to_json(field.name))
    (flat.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("nullValue", "").option("emptyValue", "").csv(path))
    return path
