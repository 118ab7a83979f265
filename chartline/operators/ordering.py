"""Global row numbering without funnelling the table through one task.

``row_number()`` over an unpartitioned window moves every row to a single task. Instead the
rows are range-partitioned and sorted, each row records its partition and position, and the
result is written to the shared work folder. The per-partition counts (one row per
partition, a size bounded by the partition count) give each partition's offset through a
broadcast join. The written table fixes the order, so re-running a lost task cannot
renumber rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PART = "_chartline_part"
_POS = "_chartline_pos"


def number_rows(
    spark: SparkSession, df: DataFrame, order: Sequence[Column], name: str, work_dir: str, range_keys: int = 3
) -> DataFrame:
    """Return ``df`` with ``name`` = 1-based position in ``order`` over the whole table.

    Rows are dealt to partitions by the first ``range_keys`` columns of ``order`` alone, since
    Spark samples those to the driver; each partition is then sorted by all. The input is
    written first, as sampling and sorting both read it and it is usually expensive.
    """
    staged_path = work_dir.rstrip("/") + "/ordered"
    rows_path = work_dir.rstrip("/") + "/rows"
    df.write.mode("overwrite").parquet(rows_path)
    (
        spark.read.schema(df.schema)
        .parquet(rows_path)
        .repartitionByRange(*order[:range_keys])
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .write.mode("overwrite")
        .parquet(staged_path)
    )
    staged = spark.read.parquet(staged_path)
    counts = staged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        staged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop(_PART, _POS, "_offset")
    )
