"""Dense numbering of rows in key order without a single-partition window.

New surrogate keys must follow the natural-key order and continue after the largest
stored key.  A global ``row_number`` would pull every row into one task; instead the rows
are range-partitioned by the order, numbered inside each partition, and each partition
is shifted by the row count of the partitions before it (one small aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_number(df: DataFrame, order: list[str], start: int, out_col: str,
                 partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = ``start`` + 1, + 2, ... in ascending ``order`` (ties must not occur).

    The range-partitioned rows are checkpointed so that the partition numbering and the
    per-partition counts come from one materialization.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("__pid", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    local = Window.partitionBy("__pid").orderBy(*order)
    numbered = ranged.withColumn("__local", F.row_number().over(local))
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    # One row per output partition of the range partitioning: its size is the partition count.
    out = numbered.join(F.broadcast(offsets), "__pid")
    return out.withColumn(out_col, (F.lit(int(start)) + F.col("__off") + F.col("__local")).cast("bigint")).drop(
        "__pid", "__local", "__off")
