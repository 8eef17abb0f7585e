"""Job outputs and product-table snapshots in a shared folder.

Parquet cannot be overwritten while it is being read, so every write goes to a
new folder; readers take the newest complete one (marked by ``_SUCCESS``).
Writing a result and reading it back also cuts the lineage, so a lost
executor recomputes from the written files instead of from the raw captures.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import shared_dir


def new_output_dir(spark: SparkSession, job: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back from there."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def snapshot_path(root: str, label: str) -> str:
    return f"{root.rstrip('/')}/snapshot={label}"


def snapshots(spark: SparkSession, root: str) -> list[str]:
    """Labels of the complete snapshots under ``root``, oldest first (local or Hadoop file system)."""
    if not path_exists(spark, root):
        return []
    labels = [name.removeprefix("snapshot=") for name in subfolders(spark, root) if name.startswith("snapshot=")]
    return [label for label in labels if path_exists(spark, snapshot_path(root, label) + "/_SUCCESS")]


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
