"""Links between similar sets that share a bucket, without forming all pairs of a large group.

Sets are Arrow binaries of sorted 64-bit elements. Buckets say which sets may be similar: those
with equal keys in a band of their signatures, or those with a rare element in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.components import components
from ridelake.llm.session import fixed, join_checked
from ridelake.llm.words import mix

#: Counters for how often elements occur. Elements that share one only make the order less sharp.
COUNTERS = 1 << 16
#: Rounds in which one set of a bucket is compared with the others.
HUB_ROUNDS = 2
_PREFIX = T.StructType().add("token", T.ArrayType(T.LongType())).add("size", T.IntegerType())


@F.arrow_udf(T.DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of two sets."""
    out = []
    for a, b in zip(left, right):
        both = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b)])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        out.append(shared / max(len(both) - shared, 1))
    return pa.array(out, pa.float64())


def counter_of(element: np.ndarray) -> np.ndarray:
    """The counter of each element."""
    return (mix(element) >> np.uint64(48)).astype(np.int64)


def count_rows(counts: np.ndarray) -> pa.RecordBatch:
    """Counters that are not zero, as rows to be summed over all tasks."""
    used = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def total_counts(rows: DataFrame) -> np.ndarray:
    """How often elements of each counter occur in all rows ``counter``, ``n``; always ``COUNTERS`` numbers."""
    out = np.zeros(COUNTERS, np.int64)
    table = rows.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    out[table["counter"].to_numpy()] = table["n"].to_numpy()
    return out


def prefix_size(size: int | np.ndarray, similarity: float) -> int | np.ndarray:
    """How many of its rarest elements a set must show so that any similar set shares one of them."""
    return size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1


def rare_first(counts: np.ndarray, similarity: float, sets: Column) -> Column:
    """The rarest elements of each set, rarest first, as ``token``, and the ``size`` of the set."""

    @F.arrow_udf(_PREFIX)
    def prefix(column: pa.Array) -> pa.Array:
        tokens, sizes = [], []
        for value in column:
            element = np.frombuffer(value.as_buffer(), np.uint64)
            order = np.lexsort((element, counts[counter_of(element)]))
            sizes.append(len(element))
            tokens.append(element[order[: prefix_size(np.int64(len(element)), similarity)]].view(np.int64))
        return pa.StructArray.from_arrays([pa.array(tokens, pa.list_(pa.int64())), pa.array(sizes, pa.int32())], ["token", "size"])

    return prefix(sets)


def element_counts(sets: DataFrame) -> np.ndarray:
    """``total_counts`` of the elements in column ``runs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for value in batch.column("runs"):
                counts += np.bincount(counter_of(np.frombuffer(value.as_buffer(), np.uint64)), minlength=COUNTERS)
        yield count_rows(counts)

    return total_counts(sets.select("runs").mapInArrow(count, "counter long, n long"))


def shared_buckets(members: DataFrame) -> DataFrame:
    """Rows of ``bucket``, ``id`` and other columns whose bucket holds more than one id, each id once in a bucket.

    The search for shared buckets looks at all columns, none of which is null, so it needs the same rows as the join
    with its result, and one shuffle serves both.
    """
    dealt = members.repartition("bucket")
    others = [F.min(c).alias(c) for c in members.columns if c not in ("bucket", "id")]
    shared = dealt.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"), *others).dropna().where("low < high").select("bucket")
    return dealt.join(shared.hint("shuffle_hash"), "bucket").groupBy("bucket", "id").agg(*others)


def parity_bits(group: np.ndarray, element: np.ndarray) -> np.ndarray:
    """64 bits for each group of elements: a bit is set if an odd number of elements fall on it.

    Two sets whose bits differ in ``n`` places differ in ``n`` elements at least.
    """
    if not len(group):
        return np.zeros(0, np.int64)
    bit = np.uint64(1) << (mix(element + np.uint64(1)) >> np.uint64(58))
    return np.bitwise_xor.reduceat(bit, np.flatnonzero(np.diff(group, prepend=-1))).view(np.int64)


def close_pairs(buckets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of each bucket that length, position and ``bits`` do not rule out; for buckets of few sets."""
    hubs = buckets.select("bucket", *[F.col(c).alias(f"hub_{c}") for c in ("id", "size", "pos", "bits")])
    differ = F.bit_count(F.col("bits").bitwiseXOR(F.col("hub_bits")))
    few = differ <= F.lit((1 - similarity) / (1 + similarity)) * (F.col("size") + F.col("hub_size")) + 1e-9
    pairs = buckets.join(hubs, "bucket").where("id < hub_id").where(few & _may_match(similarity))
    return pairs.select(F.col("id").alias("a"), F.col("hub_id").alias("b")).distinct()


def _may_match(similarity: float) -> Column:
    """Length and positional filter: enough elements are left, from the shared one on, to reach the similarity."""
    needed = F.ceil(F.lit(similarity / (1 + similarity)) * (F.col("size") + F.col("hub_size")) - 1e-9)
    return F.least(F.col("size") - F.col("pos"), F.col("hub_size") - F.col("hub_pos")) >= needed


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` that are similar enough.

    Pairs are short and sets are long, so the pairs go to the sets: only sets that are in a pair are moved.
    """
    pairs = fixed(pairs.select("a", "b"))
    left = join_checked(sets.select(F.col("id").alias("a"), F.col("runs").alias("x")), pairs, "a")
    right = join_checked(sets.select(F.col("id").alias("b"), F.col("runs").alias("y")), pairs, "b")
    return left.join(right, ["a", "b"]).where(jaccard("x", "y") >= similarity).select("a", "b")


def _with_centrality(buckets: DataFrame) -> DataFrame:
    """``buckets`` with how many sets of about its size a set meets in its buckets, as ``central``.

    A text that others were made from by small changes shares more buckets with them than they do with each other.
    """
    sized = buckets.withColumn("about", F.round(F.log("size") * 10))
    members = sized.groupBy("bucket", "about").agg(F.count("*").alias("members"))
    central = sized.join(members, ["bucket", "about"]).groupBy("id").agg(F.sum("members").alias("central"))
    return buckets.join(central, "id")


def hub_links(buckets: DataFrame, sets: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Links found by comparing one set of each bucket, its hub, with the others, and what remains.

    The hub is the most central set of the bucket. A second hub, the most central one outside the first one's
    class, meets the members that the first left apart. What remains are buckets whose members are still in
    several classes (column ``root``).
    """
    links, state = None, _with_centrality(buckets).withColumns({"root": F.col("id"), "used": F.lit(False)})
    for _ in range(HUB_ROUNDS):
        classes = state.groupBy("bucket", "root").agg(F.max("used").alias("met"), F.max(F.struct("central", "id", "size", "pos")).alias("free"))
        hubs = classes.groupBy("bucket").agg(F.max(F.when(~F.col("met"), F.struct("free", "root"))).alias("h"), F.count("*").alias("classes"))
        hubs = hubs.where("classes > 1 and h is not null")
        hubs = fixed(hubs.selectExpr("bucket", "h.free.id hub", "h.free.size hub_size", "h.free.pos hub_pos", "h.root hub_root"))
        met = state.join(hubs, "bucket")
        pairs = met.where(F.col("root") != F.col("hub_root")).where(_may_match(similarity)).selectExpr("hub a", "id b").distinct()
        found = verified(pairs, sets, similarity)
        links = fixed(found if links is None else links.union(found))
        roots = components(links).withColumnRenamed("root", "joined")
        state = fixed(
            met.join(roots, "id", "left").select(
                "bucket", "id", "size", "pos", "central", F.coalesce("joined", "id").alias("root"), (F.col("used") | (F.col("id") == F.col("hub"))).alias("used")
            )
        )
    several = state.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
    return links, state.join(several, "bucket")


def similar_links(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links that connect all similar sets that share a bucket.

    Sets that hubs leave in different classes are compared through their own rarest elements. Those are counted
    anew among these few sets, so that what a large group has in common brings no pairs together. The shorter set
    of a pair needs to show fewer elements than the longer one. The elements shown are
    found once and kept: a plan that finds them for each use starts further Python processes in every task.
    """
    links, rest = hub_links(buckets, sets, similarity)
    apart = fixed(sets.join(rest.select("id", "root").distinct(), "id"))
    counts = element_counts(apart)
    shown = fixed(apart.select("id", "root", rare_first(counts, similarity, F.col("runs")).alias("p")))
    members = shown.select("id", "root", "p.size", F.posexplode("p.token").alias("pos", "bucket"))
    shorter = members.where(F.col("size") - F.col("pos") >= F.ceil(F.lit(2 * similarity / (1 + similarity)) * F.col("size") - 1e-9))
    hubs = shorter.select("bucket", F.col("id").alias("hub"), F.col("size").alias("hub_size"), F.col("pos").alias("hub_pos"), F.col("root").alias("hub_root"))
    ordered = "hub_size < size or (hub_size = size and hub < id)"
    pairs = members.join(hubs, "bucket").where("root <> hub_root").where(ordered).where(_may_match(similarity))
    return fixed(links.union(verified(pairs.selectExpr("id a", "hub b").distinct(), apart, similarity)))
