"""Removal of repeated lines by an exact set-similarity join.

The tokens of a line are its runs of five words; a shorter line is one token. They are ordered from rare to common, so two
similar lines must share one of their first few tokens. Lines that do are filtered by length and by
the position of the shared token, then compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.components import components
from ridelake.llm.session import fixed, join_checked
from ridelake.llm.set_links import COUNTERS, close_pairs, count_rows, counter_of, parity_bits, prefix_size, similar_links, total_counts, verified
from ridelake.llm.words import group_keys, hash_words, runs, slices, text_bytes

WORDS = 5
SIMILARITY = 0.8
#: Lines of a bucket up to which they are compared in pairs.
PAIRED_LINES = 32
#: Bytes of text whose lines are taken apart at a time; the arrays for them take some thirty times as much memory.
LINE_TEXT = 1 << 20


def line_runs(column: pa.Array, short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines with words and their tokens; without ``short``, only lines of five or more words.

    Returns each line's row and number in its text, then for every distinct token its line
    (an index into the first two) and the token.
    """
    hashes, starts, _, bounds = hash_words(column)
    raw, rows = text_bytes(column)
    newline = np.flatnonzero(raw == 10)
    row = np.repeat(np.arange(len(column)), np.diff(bounds))
    line = np.searchsorted(newline, starts) + row
    first = np.flatnonzero(np.diff(line, prepend=-1))
    group, token, _ = runs(hashes, np.append(first, len(hashes)), WORDS, whole_if_short=short)
    used = np.unique(group)
    at = first[used]
    number = line[at] - row[at] - np.searchsorted(newline, rows[row[at]])
    return row[at], number, np.searchsorted(used, group), token


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each line with its key; then token counters, as rows without a line."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        ids = batch.column("id")
        at = 0
        for part in slices(batch.column("text"), LINE_TEXT):
            row, number, group, token = line_runs(part)
            counts += np.bincount(counter_of(token), minlength=COUNTERS)
            none = pa.nulls(len(row), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row + at)), pa.array(number.astype(np.int32)), pa.array(group_keys(len(row), group, token)), none], ["id", "line", "key", "n"]
            )
            at += len(part)
    if counts.any():
        counted = count_rows(counts)
        absent = [pa.nulls(len(counts.nonzero()[0]), kind) for kind in (ids.type, pa.int32())]
        yield pa.RecordBatch.from_arrays([*absent, *counted.columns], ["id", "line", "key", "n"])


def rare_order(group: np.ndarray, token: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Order of the tokens of each group from rare to common, given the rank of each counter.

    Tokens come ordered by group and token. Of those with one counter the upper 28 of 44 bits decide, then their order.
    """
    key = rank[counter_of(token)] << np.uint64(28) | token >> np.uint64(16)
    out = [np.zeros(0, np.int64)]
    for low in range(0, int(group[-1]) + 1 if len(group) else 0, 1 << 20):
        a, b = np.searchsorted(group, (low, low + (1 << 20)))
        out.append(np.argsort((group[a:b] - low).astype(np.uint64) << np.uint64(44) | key[a:b], kind="stable") + a)
    return np.concatenate(out)


def _rare_tokens(batches: Iterator[pa.RecordBatch], counts: np.ndarray, similarity: float) -> Iterator[pa.RecordBatch]:
    """The rarest tokens of each distinct line, with the line's number of tokens, the token's place and the line's parity bits.

    A row holds all tokens of one part of the token range, as packed numbers: there are many times more tokens than lines,
    and most are shared with no other line. Lines of fewer than five words share their token only with equal lines, which
    their key already brings together.
    """
    rank = np.argsort(np.argsort(counts, kind="stable")).astype(np.uint64)
    for batch in batches:
        for part in slices(batch.column("text"), LINE_TEXT):
            row, _, group, token = line_runs(part, short=False)
            key, bits = group_keys(len(row), group, token), parity_bits(group, token)
            once = np.zeros(len(row), bool)
            once[np.unique(key, return_index=True)[1]] = True
            starts = np.searchsorted(group, np.arange(len(row) + 1))
            size = np.diff(starts)
            place = np.arange(len(token)) - starts[group]
            at = np.flatnonzero((place < prefix_size(size, similarity)[group]) & once[group])
            bucket = token[rare_order(group, token, rank)[at]] >> np.uint64(2)
            order = np.argsort(bucket >> np.uint64(32), kind="stable")
            bucket, of, place = bucket[order], group[at[order]], place[at[order]]
            parts, first = np.unique(bucket >> np.uint64(32), return_index=True)
            bounds = np.append(first, len(bucket))
            columns = [bucket.astype(np.uint32), key[of], bits[of], _narrow(size[of]), _narrow(place)]
            yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *(_packed(c, bounds) for c in columns)], ["part", *_PACKED])


#: Packed columns of a part of the tokens; those with a type always have it, the others are as narrow as their numbers allow.
_PACKED = {"bucket": np.uint32, "id": np.int64, "bits": np.int64, "size": None, "pos": None}
_TOKENS = "part int, " + ", ".join(f"{c} binary" for c in _PACKED)


def _narrow(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The numbers between each two bounds as one binary value."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _shared_tokens(part: pa.Table) -> pa.Table:
    """Tokens of one part that several lines have, as rows; each line once for a token."""
    values = {c: part[c].to_pylist() for c in _PACKED}
    sizes = [len(v) // 4 for v in values["bucket"]]
    found = {
        c: np.frombuffer(b"".join(v), kind) if kind else np.concatenate([np.frombuffer(x, f"u{len(x) // n}").astype(np.int32) for x, n in zip(v, sizes)])
        for (c, v), kind in zip(values.items(), _PACKED.values())
    }
    order = np.lexsort((found["id"], found["bucket"]))
    bucket, line = found["bucket"][order], found["id"][order]
    new = np.append(True, bucket[1:] != bucket[:-1])
    once = new | np.append(True, line[1:] != line[:-1])
    order, new = order[once], new[once]
    shared = ~(new & np.append(new[1:], True))
    rows = {c: v[order[shared]] for c, v in found.items()}
    rows["bucket"] = rows["bucket"].astype(np.int64) | part["part"][0].as_py() << 32
    return pa.table(rows)


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def runs_of_lines(column: pa.Array, wanted: pa.Array) -> pa.Array:
    """Token sets of the wanted lines of each text, in the order asked for."""
    out, done = [], 0
    for part in slices(column, LINE_TEXT):
        row, number, group, token = line_runs(part)
        place = row.astype(np.int64) << 32 | number
        numbers = wanted.slice(done, len(part))
        asked = pc.list_parent_indices(numbers).to_numpy().astype(np.int64) << 32 | numbers.flatten().to_numpy()
        at = np.minimum(np.searchsorted(place, asked), len(place) - 1)
        starts = np.searchsorted(group, np.arange(len(row) + 1)).tolist()
        found = [token[starts[i] : starts[i + 1]].tobytes() for i in at.tolist()]
        ends = np.cumsum(pc.list_value_length(numbers).to_numpy()).tolist()
        out += [found[a:b] for a, b in zip([0, *ends], ends)]
        done += len(part)
    return pa.array(out, pa.list_(pa.binary()))


@F.arrow_udf(T.StringType())
def without_lines(column: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without the lines of the given numbers."""
    out, done = [pa.array([], pa.string())], 0
    for part in slices(column, LINE_TEXT):
        texts = part.to_pylist()
        for i, numbers in enumerate(removed.slice(done, len(part)).to_pylist()):
            if texts[i] is not None and numbers:
                gone = set(numbers)
                texts[i] = "\n".join(x for k, x in enumerate(texts[i].split("\n")) if k not in gone)
        out.append(pa.array(texts, pa.string()))
        done += len(part)
    return pa.concat_arrays(out)


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with later copies of similar lines removed from ``text``, and ``n_lines_removed``.

    Lines are similar when the Jaccard similarity of their sets of five-word runs is at least
    ``similarity``. Of all lines linked by similarity, the first by document key and line number
    stays. A line of fewer than five words is similar only to lines of the same words. Lines without words
    always stay, as do texts without a key; a null text stays null. Rows that repeat a key lose the same lines. An
    existing column ``n_lines_removed`` is replaced.
    """
    plain = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    kind = plain.schema["id"].dataType
    schema = T.StructType().add("id", kind).add("line", T.IntegerType()).add("key", T.LongType()).add("n", T.LongType())
    seen = fixed(plain.mapInArrow(_line_rows, schema))
    counts = total_counts(seen.where("line is null").select(F.col("key").alias("counter"), "n"))
    lines = seen.where("line is not null")
    firsts = fixed(lines.groupBy("key").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n")))

    tokens = plain.select("text").mapInArrow(lambda batches: _rare_tokens(batches, counts, similarity), _TOKENS)
    buckets = fixed(tokens.groupBy("part").applyInArrow(_shared_tokens, "bucket long, id long, bits long, size int, pos int"))
    links = _links(buckets, lambda keys: _sets_of(keys, firsts, plain), similarity)
    roots = components(links).withColumnRenamed("id", "key")

    alone = join_checked(firsts.where("n > 1"), roots, "key", "left_anti").withColumn("root", F.col("key"))
    classes = join_checked(firsts, roots, "key").unionByName(alone)
    stays = classes.groupBy("root").agg(F.min("first").alias("stays"), F.sum("n").alias("n")).where("n > 1")
    repeated = fixed(classes.select("key", "root").join(stays, "root").select("key", "stays"))
    later = join_checked(lines, repeated, "key").where(F.struct("id", "line") != F.col("stays"))
    removed = fixed(later.groupBy(F.col("id").alias(key)).agg(F.collect_set("line").alias("_removed")))
    joined = join_checked(docs, removed, key, "left", values="_removed")
    changed = F.when(F.col("_removed").isNotNull(), F.col(text))
    new = F.when(F.col("_removed").isNull(), F.col(text)).otherwise(without_lines(changed, F.col("_removed")))
    count = F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed"))
    return joined.withColumns({text: new, "n_lines_removed": count}).select(*docs.columns, *(["n_lines_removed"] if "n_lines_removed" not in docs.columns else []))


def _links(buckets: DataFrame, sets_of: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """Links that connect all similar lines. Buckets of few lines are compared in pairs, others through their hubs.

    Only lines that the filters leave in a pair, and those of large buckets, have their tokens read and compared.
    """
    large = fixed(buckets.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > PAIRED_LINES).select("bucket"))
    pairs = fixed(close_pairs(join_checked(buckets, large, "bucket", "left_anti"), similarity))
    crowded = fixed(join_checked(buckets, large, "bucket", "left_semi").drop("bits"))
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).union(crowded.select("id")).distinct()
    sets = sets_of(keys)
    return similar_links(crowded, sets, similarity).union(verified(pairs, sets, similarity))


def _sets_of(keys: DataFrame, firsts: DataFrame, plain: DataFrame) -> DataFrame:
    """The token sets of the given lines, each read from the first document that has it."""
    wanted = firsts.join(keys, "key").groupBy("first.id").agg(F.collect_list(F.struct("first.line", "key")).alias("w"))
    texts = join_checked(plain, fixed(wanted), "id", values="w")
    read = texts.select("w", runs_of_lines("text", "w.line").alias("runs"))
    return fixed(read.select(F.explode(F.arrays_zip(F.col("w.key").alias("id"), "runs")).alias("x")).select("x.id", "x.runs").dropDuplicates(["id"]))
