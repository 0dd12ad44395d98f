"""A global 1-based rank computed without moving all rows into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomgraph.session import stage


def global_rank(df: DataFrame, order_cols: Sequence[str], name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ascending ``order_cols`` order.

    The rows are range partitioned on the sort key, so partition ``i`` holds only keys below
    those of partition ``i + 1``.  A rank is the row count of the earlier partitions (a table
    with one row per partition) plus the row number inside its own partition.  The order
    columns must form a unique key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stage(df.repartitionByRange(n, *order_cols)
                   .withColumn("_pid", F.spark_partition_id()), "ranked")
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid").orderBy(*order_cols)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.row_number().over(inside))
            .drop("_pid", "_off"))
