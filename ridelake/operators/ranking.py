"""Ranking rows by a total order, either the top ``n`` or all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, order: Sequence[Column], n: int | None = None) -> DataFrame:
    """Add ``rank`` (1 = first in ``order``) to the first ``n`` rows, or to all rows when ``n`` is None.

    ``order`` must be a total order (break ties with a key). The top ``n`` is a
    take-ordered limit. Ranking all rows avoids a window over one partition: the rows are
    range-partitioned and sorted, the result is checkpointed so its partitions are fixed,
    each partition's row count is taken (one small row per partition), and a row's rank is
    the number of rows in earlier partitions plus its position in its own.
    """
    if n is not None:
        top = df.orderBy(*order).limit(n)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    ordered = df.orderBy(*order).checkpoint()
    numbered = ordered.withColumns(
        {"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()}
    )
    numbered = numbered.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_before",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_before")
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn("rank", (F.col("_before") + F.col("_pos") + 1).cast("int"))
        .drop("_part", "_mono", "_pos", "_before")
    )
