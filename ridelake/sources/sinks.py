"""Writers for the layered tables and the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, by: str | Sequence[str]) -> None:
    """Replace a whole table, partitioned by ``by``.

    Rows are rebalanced on the partition columns first, so each partition directory gets a
    few large files instead of one small file per task, while adaptive execution splits a
    partition value that holds a large share of the rows across several tasks.
    """
    cols = [by] if isinstance(by, str) else list(by)
    df.hint("rebalance", *cols).write.mode("overwrite").partitionBy(*cols).parquet(path)


def write_partitions(df: DataFrame, path: str, by: str | Sequence[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are."""
    cols = [by] if isinstance(by, str) else list(by)
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .format(fmt)
        .save(path)
    )


def row_count(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One-row DataFrame with the row count of the table at ``path``."""
    return spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).alias("row_count"))


class Warehouse:
    """Destination of the star schema: a JDBC database or a folder of Parquet tables.

    ``Warehouse.jdbc(url, properties)`` overwrites database tables with ``DataFrame.write.jdbc``;
    ``Warehouse.folder(path)`` keeps each table as Parquet under ``path``. Tables are
    written one after another, with no transaction across them.
    """

    def __init__(self, kind: str, location: str, properties: Mapping[str, str] | None = None):
        if kind not in ("jdbc", "folder"):
            raise ValueError(f"unknown warehouse kind {kind!r}")
        self.kind = kind
        self.location = location.rstrip("/")
        self.properties = dict(properties or {})

    @classmethod
    def jdbc(cls, url: str, properties: Mapping[str, str]) -> Warehouse:
        return cls("jdbc", url, properties)

    @classmethod
    def folder(cls, path: str) -> Warehouse:
        return cls("folder", path)

    def write(self, df: DataFrame, table: str) -> None:
        """Overwrite one warehouse table."""
        if self.kind == "jdbc":
            df.write.jdbc(self.location, table, mode="overwrite", properties=self.properties)
        else:
            write_parquet(df, f"{self.location}/{table}")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read one warehouse table back."""
        if self.kind == "jdbc":
            return spark.read.jdbc(self.location, table, properties=self.properties)
        return spark.read.parquet(f"{self.location}/{table}")


def write_jdbc(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str]) -> None:
    """Overwrite each named table in a JDBC database, in turn."""
    warehouse = Warehouse.jdbc(url, properties)
    for name, df in tables.items():
        warehouse.write(df, name)
