"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import sys
import tempfile

from pyspark.sql import SparkSession

# SQL settings the jobs expect. All are runtime settings, so they can be applied
# to a session that already exists.
JOB_SETTINGS = {
    # Timestamps are UTC microseconds; render and compare them in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Captured JSON may repeat a key; the last value wins, as in most JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def apply_job_settings(spark: SparkSession) -> SparkSession:
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "vitrine",
                  shuffle_partitions: int = 8, driver_memory: str = "6g") -> SparkSession:
    """A session for local runs and tests; clusters bring their own."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    A cluster names it in ``spark.checkpoint.dir``; only where that is unset, as
    in local runs and tests, a fresh folder of our own is created and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="vitrine-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def ship_code_with_udfs() -> None:
    """Pickle this package's functions by value, so executors need not install it."""
    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(package)
    except ValueError:
        pass
