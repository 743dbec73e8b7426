"""Spark session settings and small helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import budgetlens

def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "budgetlens", driver_memory: str = "8g") -> SparkSession:
    """Session with adaptive execution, skew-join splitting and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.driver.memory": driver_memory,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_DIRS: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A ``local`` master without the setting gets a temporary folder of its
    own, one per application. On a cluster the executors share no local
    folder, so there the setting is required.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if sc.applicationId not in _LOCAL_DIRS:
        _LOCAL_DIRS[sc.applicationId] = tempfile.mkdtemp(prefix="budgetlens-ckpt-")
        sc.setCheckpointDir(_LOCAL_DIRS[sc.applicationId])
    return _LOCAL_DIRS[sc.applicationId]


def join_lookup(big: DataFrame, lookup: DataFrame, on, how: str = "left") -> DataFrame:
    """Keep every row of ``big`` and add the columns of ``lookup``.

    Spark compares the lookup's bytes with ``spark.sql.autoBroadcastJoinThreshold``
    and broadcasts it below that; else it joins by shuffle and splits skewed keys.
    """
    return big.join(lookup, on, how)


def output_dir(spark: SparkSession, name: str, root: str, every_run: bool = True) -> str:
    """Shared folder for the tables that a job writes from the data below ``root``.

    ``spark.budgetlens.output.dir`` when set, else an ``outputs`` folder in
    the shared checkpoint folder, so written tables survive executor loss.
    Each input has a folder of its own, and so has each run, unless
    ``every_run`` is false and a later run replaces the tables.
    """
    base = spark.conf.get("spark.budgetlens.output.dir", None)
    if not base:
        base = os.path.join(checkpoint_dir(spark), "outputs")
    source = uuid.uuid5(uuid.NAMESPACE_URL, root.rstrip("/")).hex[:12]
    return os.path.join(base, f"{name}-{source}", uuid.uuid4().hex if every_run else "latest")


def ship_package(package=budgetlens) -> None:
    """Pickle the package's functions by value, so that workers need no copy of it."""
    cloudpickle.register_pickle_by_value(package)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let the shuffle files of a query go when it ends.

    Otherwise they stay on the executors' disks until the driver next collects
    its garbage. For queries whose result is written and read from there.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


#: Folders that ``materialize`` has written inside the innermost ``passing_stages`` block.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing_stages", default=None)


@contextmanager
def passing_stages(spark: SparkSession, keep: int = 1) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes inside, all but the last ``keep``.

    For operators whose intermediate tables nobody reads once the last one is written.
    """
    made: list[str] = []
    token = _PASSING.set(made)
    try:
        yield
    finally:
        _PASSING.reset(token)
        kept = made[len(made) - keep:]
        for path in made[:len(made) - len(kept)]:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        outer = _PASSING.get()
        if outer is not None:
            outer.extend(kept)


def materialize(df: DataFrame, label: str = "stage", compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Cuts the lineage (later stages plan against a plain scan and survive
    executor loss) at the cost of one write of a small, bounded table.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), "stages", f"{label}-{uuid.uuid4().hex}")
    with short_lived_shuffles(df.sparkSession):
        df.write.mode("errorifexists").option("compression", compression).parquet(path)
    made = _PASSING.get()
    if made is not None:
        made.append(path)
    return df.sparkSession.read.parquet(path)
