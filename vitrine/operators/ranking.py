"""0-based positions in a total order, computed without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.plans.snapshots import new_output_dir, write_table


def position_in_group(df: DataFrame, group: str, order: list[str], out: str = "ord",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``group``, by ``order``.

    ``order`` must be unique within a group. A window partitioned by the group
    alone would sort a whole group (every link of a crawl run, say) in one
    task. Here rows are range-partitioned on (group, order), so a large group
    spreads over many tasks; each task numbers its sorted rows, and a prefix
    sum over the per-task counts (one small row per task and group) gives each
    task's offset. The numbered rows are written once: ranges are drawn from a
    sample, and a second run of the shuffle could draw other ones.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order]
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_row"))
    )
    numbered = write_table(numbered, new_output_dir(df.sparkSession, "positions"))
    per_task = numbered.groupBy(group, "_task").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        F.col(group).alias("_group"), F.col("_task").alias("_otask"), "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_otask"))
    return numbered.join(offsets, same).select(
        *df.columns, (F.col("_offset") + F.col("_row") - F.col("_first")).cast("int").alias(out)
    )
