"""Tables written as numbered versions, which readers see only once they are whole.

A writer fills the folders of a new version and then adds one marker file that names it.
Readers take the highest marker, so a writer that stops halfway leaves them the last whole
version. Several tables under one ``base`` share their markers and change together. Folders
of earlier versions stay, as somebody may be reading them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """Hadoop file system of ``path`` (local, HDFS or object store alike)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def current_version(spark: SparkSession, base: str) -> int | None:
    """The latest committed version: the highest number among the marker files."""
    fs, markers = file_system(spark, os.path.join(base, "commits"))
    if not fs.exists(markers):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(markers)]
    return max((int(n) for n in names if n.isdigit()), default=None)


def commit_version(spark: SparkSession, base: str, version: int) -> None:
    """Add the marker file of ``version``. Earlier markers stay, so a stop leaves one that holds."""
    fs, marker = file_system(spark, os.path.join(base, "commits", str(version)))
    fs.create(marker, True).close()


def version_path(base: str, table: str, version: int) -> str:
    return os.path.join(base, table, f"v{version}")


def publish(spark: SparkSession, base: str, tables: dict[str, DataFrame]) -> None:
    """Write ``tables`` as the next version of all of them and then switch readers over."""
    version = (current_version(spark, base) or 0) + 1
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(version_path(base, name, version))
    commit_version(spark, base, version)


def read_published(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` of the version that was published last."""
    version = current_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"nothing has been published below {base}")
    return spark.read.parquet(version_path(base, name, version))
