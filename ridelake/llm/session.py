"""Steps that several operators share: fixing results, and joining a side whose size is checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.storage import new_run_folder

#: Rows up to which a table of keys and a few numbers is sent whole to every executor, some 20 MB.
BROADCAST_ROWS = 400_000
#: Numbers up to which the arrays of such a table are sent along, some 30 MB.
BROADCAST_VALUES = 4_000_000
#: Bytes of rows that Python gets at a time. A task holds them several times over, in both processes, so a limit on the
#: number of rows alone would let memory grow with the length of the texts.
BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Settings under which intermediate tables are written: shuffle files go when the query ends, not when the driver next
#: collects garbage, and Python gets small batches.
_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", _BATCH_SETTING: str(BATCH_BYTES)}


def small_batches(spark: SparkSession) -> None:
    """Give Python ``BATCH_BYTES`` at a time in all later queries of the session, unless it has a limit of its own.

    For results that are not computed here but when the caller writes them.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def fixed(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept as a table in the cluster's shared folder.

    A table read back has the size of its files. A checkpointed one keeps the size estimated for its plan, which
    multiplies with every join: after some passes over links, planning alone takes minutes and the driver's memory.
    """
    spark, folder = df.sparkSession, new_run_folder(df.sparkSession, "fixed")
    before = {name: spark.conf.get(name, None) for name in _SETTINGS}
    try:
        for name, value in _SETTINGS.items():
            spark.conf.set(name, value)
        df.write.parquet(f"{folder}/rows")
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


def join_checked(large: DataFrame, small: DataFrame, on: str, how: str = "inner", values: str | None = None) -> DataFrame:
    """Join ``small``, a table of short rows already computed, to ``large``.

    It is broadcast when it has at most ``BROADCAST_ROWS`` rows and, if it has an array column ``values``, at most
    ``BROADCAST_VALUES`` numbers in it. Beyond that both sides are shuffled by the key, and adaptive execution splits keys
    that hold many rows. The result is the same.
    """
    few = small.select(F.lit(1)).limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    if few and values:
        few = (small.agg(F.sum(F.size(values))).first()[0] or 0) <= BROADCAST_VALUES
    return large.join(F.broadcast(small) if few else small, on, how)
