"""Read one captured table from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.schemas import TABLES
from vitrine.session import apply_job_settings


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``name`` under ``tables_dir`` with its declared schema."""
    apply_job_settings(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
