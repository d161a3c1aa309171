"""Connected components of a link table, by passing the smallest id along links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.session import fixed


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (smallest id reachable) for every id in the links ``a``, ``b``.

    Each pass takes the smallest root among an id and its neighbours, then the root of that
    root, so long chains shorten quickly. All steps are joins and aggregates; nothing but one
    count reaches the driver.
    """
    both = fixed(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    roots = fixed(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("root")))
    while True:
        moved = fixed(_pass(both, _pass(both, roots).select("id", "root")))
        if moved.where("root <> old").isEmpty():
            return moved.select("id", "root")
        roots = moved.select("id", "root")


def _pass(both: DataFrame, roots: DataFrame) -> DataFrame:
    """``roots`` after one pass, with the root before it as ``old``."""
    near = both.join(roots.select(F.col("id").alias("b"), "root"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near"))
    lower = roots.join(near, "id").select("id", F.col("root").alias("old"), F.least("root", "near").alias("root"))
    above = roots.select(F.col("id").alias("root"), F.col("root").alias("top"))
    return lower.join(above, "root", "left").select("id", "old", F.least("root", F.coalesce("top", "root")).alias("root"))
