"""Expanding counted rows back into copies without overloading one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of copies of one row that a single task generates.
COPIES_PER_TASK = 200_000


def emit_copies(df: DataFrame, count_col: str, per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Return each row of ``df`` ``df[count_col]`` times, without ``count_col``.

    Every count is split into chunks of at most ``per_task`` copies, the chunks are spread over
    tasks by hashing, and each task expands its chunks, so a row repeated millions of times is
    generated by many tasks rather than one.
    """
    cols = [F.col(f"`{c}`") for c in df.columns if c != count_col]
    n = F.col(count_col)
    chunks = df.filter(n > 0).select(
        *cols, n.alias("_n"), F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / per_task).cast("long"))).alias("_chunk")
    )
    left = F.least(F.lit(per_task).cast("long"), F.col("_n") - F.col("_chunk") * per_task).cast("int")
    spread = chunks.repartition(F.xxhash64(*cols, F.col("_chunk")))
    return spread.select(*cols, F.explode(F.sequence(F.lit(1), left)).alias("_i")).drop("_i")
