"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

The elements of a document are its runs of five words, weighted by how often they occur. Every
element is a Poisson process whose rate is its weight: its arrivals fall into the registers of the
signature, and each register keeps the element that arrives first. Two documents keep the same
element with the probability of their probability Jaccard similarity. An element stops once it can
only arrive later than everything kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.components import components
from ridelake.llm.session import fixed, join_checked
from ridelake.llm.set_links import shared_buckets, similar_links
from ridelake.llm.words import group_keys, hash_words, mix, runs, slices

WORDS = 5
SIMILARITY = 0.8
#: 20 bands of 5 registers miss a pair of similarity 0.8 once in about 3,000 times.
BANDS = 20
ROWS = 5
#: Bytes of text taken apart at a time; the arrays for them take some thirty times as much memory.
TEXT_AT_ONCE = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word runs of each text: row, element, and how often it occurs. A shorter text is one run."""
    hashes, _, _, bounds = hash_words(column)
    return runs(hashes, bounds, WORDS, whole_if_short=True)


def signatures(n: int, row: np.ndarray, element: np.ndarray, weight: np.ndarray, registers: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash signatures of ``n`` sets, 32 bits for each register.

    Arrival times stay positive, so their 32-bit float patterns order as the times do; with the
    element's bits below them, one minimum finds both the first arrival and its element.
    """
    kept = np.full(n * registers, np.uint64(0xFFFFFFFFFFFFFFFF))
    time = np.zeros(len(row))
    low = mix(element) & np.uint64(0xFFFFFFFF)
    count = np.uint64(0)
    while len(row):
        count += np.uint64(1)
        random = mix(element * _STEP + count)
        time = time - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weight
        register = (mix(random) % np.uint64(registers)).astype(np.int64)
        packed = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | low
        np.minimum.at(kept, row * registers + register, packed)
        live = np.unique(row)
        last = np.full(n, np.inf)
        bits = (kept.reshape(n, registers)[live].max(1) >> np.uint64(32)).astype(np.uint32)
        last[live] = np.where(bits == 0xFFFFFFFF, np.inf, bits.view(np.float32))
        on = time <= last[row]
        row, element, weight, time, low = row[on], element[on], weight[on], time[on], low[on]
    return (kept & np.uint64(0xFFFFFFFF)).reshape(n, registers)


@F.arrow_udf(T.StructType().add("same", T.LongType()).add("size", T.IntegerType()).add("bands", T.ArrayType(T.LongType())))
def sketch(column: pa.Array) -> pa.Array:
    """``same`` is equal for texts with the same runs and null without words; ``bands`` has a key for each band."""
    same, bands, size = [np.zeros(0, np.int64)], [np.zeros((0, BANDS), np.int64)], [np.zeros(0, np.int64)]
    for part in slices(column, TEXT_AT_ONCE):
        row, element, times = shingles(part)
        n = len(part)
        signature = signatures(n, row, element, 1 + np.log(times))
        key = np.zeros((n, BANDS), np.uint64)
        for k in range(ROWS):
            key = mix(key * _STEP + signature[:, k::ROWS][:, :BANDS] + np.uint64(1))
        same.append(group_keys(n, row, element))
        bands.append(mix(key + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
        size.append(np.bincount(row, minlength=n))
    sizes = np.concatenate(size)
    none = sizes == 0
    offsets = pa.array(np.arange(len(none) + 1, dtype=np.int32) * BANDS)
    lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(bands).ravel()))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(same), mask=none), pa.array(sizes, pa.int32()), lists], ["same", "size", "bands"])


@F.arrow_udf(T.BinaryType())
def run_set(column: pa.Array) -> pa.Array:
    """The distinct runs of each text, as sorted 64-bit numbers."""
    out: list[bytes] = []
    for part in slices(column, TEXT_AT_ONCE):
        row, element, _ = shingles(part)
        at = np.searchsorted(row, np.arange(len(part) + 1))
        out += [element[a:b].tobytes() for a, b in zip(at, at[1:])]
    return pa.array(out, pa.binary())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Class of every document: ``key``, ``class_id`` (smallest key of its class) and ``n_copies``.

    Documents whose sets of five-word runs have a Jaccard similarity of at least ``similarity``
    are linked, and linked documents form a class; ``n_copies`` counts its documents. A document
    without words, or without a key, is alone in its class. Rows that repeat a key are copies of
    one document when their texts agree. Copies with the same runs are reduced to one
    representative before anything is compared, so a large group of copies costs no more than one.
    """
    sketched = fixed(docs.select(F.col(key).alias("id"), sketch(F.col(text)).alias("s")).select("id", "s.same", "s.size", "s.bands"))
    groups = (
        sketched.where("same is not null and id is not null").groupBy("same")
        .agg(F.min_by(F.struct("size", "bands"), "id").alias("s"), F.min("id").alias("id"))
    )
    bands = groups.select("id", "s.size", F.lit(0).alias("pos"), F.explode("s.bands").alias("bucket"))
    buckets = fixed(shared_buckets(bands))
    sets = run_sets(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), buckets)
    roots = components(similar_links(buckets, sets, similarity))
    classes = groups.select("same", "id").join(roots, "id", "left").select("same", F.coalesce("root", "id").alias("class_id"))
    members = sketched.select("id", "same").join(classes, "same", "left").select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"))
    sizes = members.groupBy("class_id").agg(F.count("*").alias("n_copies"))
    return members.join(sizes, "class_id", "left").select(key, "class_id", F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def run_sets(docs: DataFrame, buckets: DataFrame) -> DataFrame:
    """The run sets of the documents in ``buckets``; other texts are not moved."""
    needed = fixed(buckets.select("id").distinct())
    return fixed(join_checked(docs, needed, "id").dropDuplicates(["id"]).select("id", run_set("text").alias("runs")))
