"""Positions within a group match a plain row_number, also for a group holding a third of the rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators.ranking import position_in_group


def test_positions_match_row_number(spark):
    rows = [(1, i % 97, i) for i in range(3000)]  # the hot group: a third of all rows
    rows += [(g, (i * 7) % 13, i) for g in range(2, 300) for i in range(20)]
    rows += [(None, 0, 5), (None, 1, 5)]  # a NULL group, kept as a group of its own
    df = spark.createDataFrame(rows, "g int, a int, b int").repartition(5)
    got = position_in_group(df, "g", ["a", "b"], partitions=7)
    expected = df.withColumn("ord", (F.row_number().over(Window.partitionBy("g").orderBy("a", "b")) - 1).cast("int"))
    assert got.count() == len(rows)
    assert sorted(got.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_written_positions_of_a_large_group_with_more_columns(spark, tmp_path):
    df = spark.range(1_000_000).selectExpr("1 as g", "xxhash64(id) as a", "id as b", "concat('u', id) as url")
    position_in_group(df, "g", ["a", "b"], partitions=16).write.parquet(str(tmp_path / "out"))
    found = spark.read.parquet(str(tmp_path / "out"))
    expected = F.row_number().over(Window.partitionBy("g").orderBy("a", "b")) - 1
    assert found.withColumn("expected", expected).where("ord != expected").count() == 0
    assert found.count() == 1_000_000
