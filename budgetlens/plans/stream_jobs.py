"""Jobs that keep results current as execution lines keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from budgetlens.session import output_dir
from budgetlens.streaming import revisions


def _state_dir(spark: SparkSession, name: str, root: str) -> str:
    """State folder of one job over one source folder (runs over it resume)."""
    return output_dir(spark, name, root, every_run=False)


def stream_late_revisions(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Consolidated amounts kept current by a stream of execution lines."""
    return revisions.stream_revisions(spark, root, base or _state_dir(spark, "revisions", root))


def refresh_panel_incremental(spark: SparkSession, root: str, base: str | None = None,
                              n_batches: int = 4) -> DataFrame:
    """Budget panel brought up to date with lines loaded since the last run."""
    return revisions.refresh_incremental(
        spark, root, base or _state_dir(spark, "incremental", root), n_batches)
