"""Audit of how the sources of each language differ in the terms they use.

Every task folds whole documents into stripes: one row for a term with the number of documents that have it and its
occurrences by source. A task that holds many terms spills its stripes and goes on. Stripes of one term meet sorted,
are merged as they pass, and the merged stripes give the divergences of the sources directly.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.session import fixed

#: Letters of ASCII and all other characters beyond it, as UTF-8 bytes in lower case.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Terms by source that a task holds before it spills its stripes, some 200 MB.
MOST_HELD = 1 << 20
#: Terms whose shares are compared at a time.
TERMS_AT_A_TIME = 4096
#: Shares are whole numbers of billionths; each of three divisions gives three digits, so no product passes 64 bits.
DIGITS = 1000
STRIPE = "lang string, term binary, documents long, sources array<struct<source:string,n:long>>"
_SOURCES = pa.list_(pa.struct([("source", pa.string()), ("n", pa.int64())]))
_STRIPE = pa.schema([("lang", pa.string()), ("term", pa.binary()), ("documents", pa.int64()), ("sources", _SOURCES)])
#: The term under which a stripe counts the documents of each source, so that one without terms is seen too.
ALL = b""


def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the documents ``text``, ``lang``, ``source`` of a task."""
    documents: dict[str, Counter] = defaultdict(Counter)
    uses: dict[tuple[str, str], Counter] = defaultdict(Counter)
    held = 0
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        for text, lang, source in zip(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist()):
            found = Counter(map(itemgetter(0), TERM.finditer(text.as_py().lower())))
            found[ALL] = 1
            used = uses[lang, source]
            held -= len(used)
            used.update(found)
            held += len(used)
            documents[lang].update(found.keys())
            if held > MOST_HELD:
                yield from _spilled(documents, uses)
                documents.clear(), uses.clear()
                held = 0
    yield from _spilled(documents, uses)


def _spilled(documents: dict[str, Counter], uses: dict[tuple[str, str], Counter]) -> Iterator[pa.RecordBatch]:
    for lang, counted in documents.items():
        place = {term: i for i, term in enumerate(counted)}
        of = [(source, used) for (other, source), used in uses.items() if other == lang]
        term = np.concatenate([np.fromiter(map(place.__getitem__, used), np.int64, len(used)) for _, used in of])
        n = np.concatenate([np.fromiter(used.values(), np.int64, len(used)) for _, used in of])
        source = np.repeat(np.arange(len(of)), [len(used) for _, used in of])
        order = np.argsort(term, kind="stable")
        names = pa.array([source for source, _ in of], pa.string())
        lists = _lists(np.searchsorted(term[order], np.arange(len(place) + 1)), names.take(pa.array(source[order])), n[order])
        columns = [pa.array([lang], pa.string()).take(pa.array(np.zeros(len(place), np.int64))), pa.array(list(counted), pa.binary())]
        rows = pa.RecordBatch.from_arrays([*columns, pa.array(list(counted.values()), pa.int64()), lists], schema=_STRIPE)
        yield from (rows.slice(at, 10_000) for at in range(0, len(rows), 10_000))


def _lists(offsets: np.ndarray, source: pa.Array, n: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays([source, pa.array(n)], ["source", "n"]))


def merge_stripes(rows: pa.Table) -> pa.RecordBatch:
    """One stripe for each run of rows with the same language and term."""
    rows = rows.combine_chunks()
    lang, term, documents, sources = (c.chunk(0) for c in rows.columns)
    new = np.ones(len(rows), bool)
    if len(rows) > 1:
        new[1:] = ~pc.and_(pc.equal(lang[1:], lang[:-1]), pc.equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
    first, run = np.flatnonzero(new), np.cumsum(new) - 1
    items = sources.flatten()
    names = items.field("source").dictionary_encode()
    kinds = max(len(names.dictionary), 1)
    key = run[pc.list_parent_indices(sources).to_numpy()] * kinds + names.indices.to_numpy()
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    n = np.add.reduceat(items.field("n").to_numpy()[order], starts)
    merged = key[order][starts]
    lists = _lists(np.searchsorted(merged // kinds, np.arange(len(first) + 1)), names.dictionary.take(pa.array(merged % kinds)), n)
    at = pa.array(first)
    return pa.RecordBatch.from_arrays([lang.take(at), term.take(at), pa.array(np.add.reduceat(documents.to_numpy(), first)), lists], schema=_STRIPE)


def kept_stripes(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Merged stripes of sorted rows, of terms in at least ``least`` documents and of ``ALL``."""
    last = None
    for batch in batches:
        if len(batch):
            rows = pa.Table.from_batches([*([last] if last else []), batch.cast(_STRIPE)])
            merged = merge_stripes(rows)
            yield _frequent(merged[:-1], least)
            last = merged[-1:]
    if last:
        yield _frequent(last, least)


def _frequent(rows: pa.RecordBatch, least: int) -> pa.RecordBatch:
    return rows.filter(pc.or_(pc.greater_equal(rows["documents"], least), pc.equal(rows["term"], ALL)))


def shares(n: np.ndarray, total: np.ndarray | int, terms: int, smoothing: int) -> np.ndarray:
    """``1 + floor(10^9 (n + smoothing) / (total + smoothing * terms))``, exactly."""
    whole, rest = np.zeros_like(n), n + smoothing
    for _ in range(3):
        rest = rest * DIGITS
        whole = whole * DIGITS + rest // (total + smoothing * terms)
        rest = rest % (total + smoothing * terms)
    return whole + 1


def _compare(terms: pa.Table, sources: pa.Table, smoothing: int, top: int) -> pa.Table:
    """Differences between all sources of a language over some of its terms, and each source's leading terms."""
    lang, names = sources["lang"][0], sources["source"].to_pylist()
    total, kept = sources["total"].to_numpy(), sources["terms"][0].as_py()
    terms = terms.sort_by("term").combine_chunks()
    apart = np.zeros((len(names), len(names)), np.int64)
    leading: list[tuple[int, bytes, int]] = []
    place = {name: i for i, name in enumerate(names)}
    step = max((1 << 22) // len(names), 1)
    for at in range(0, len(terms), step):
        part = terms.slice(at, step)
        lists = part["sources"].combine_chunks()
        items = lists.flatten()
        n = np.zeros((len(part), len(names)), np.int64)
        n[pc.list_parent_indices(lists).to_numpy(), [place[s] for s in items.field("source").to_pylist()]] = items.field("n").to_numpy()
        share = shares(n, total, kept, smoothing)
        for i in range(len(names)):
            apart[i] += np.abs(share - share[:, i : i + 1]).sum(0)
        over = np.where(n > 0, share - shares(n.sum(1), total.sum(), kept, smoothing)[:, None], 0)
        for i in range(len(names)):
            best = np.argsort(-over[:, i], kind="stable")[:top]
            leading += [(i, part["term"][int(t)].as_py(), int(over[t, i])) for t in best if over[t, i] > 0]
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    source = pa.array(np.concatenate([a, np.array([i for i, _, _ in leading], np.int64)]))
    items = [names[i].encode() for i in b] + [term for _, term, _ in leading]
    part = ["pair"] * len(a) + ["term"] * len(leading)
    values = pa.array(np.concatenate([apart[a, b], np.array([v for _, _, v in leading], np.int64)]))
    columns = [pa.array([lang.as_py()] * len(part), pa.string()), sources["source"].combine_chunks().take(source), pa.array(part, pa.string())]
    return pa.Table.from_arrays([*columns, pa.array(items, pa.binary()), values], ["lang", "source", "part", "item", "value"])


def source_divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_documents: int = 30, smoothing: int = 5, top: int = 50
) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each source off from its language.

    A term is a run of letters and characters beyond ASCII; only A-Z are lower-cased. A language keeps its terms that
    occur in at least ``least_documents`` of its documents. The share of a term in a source is in billionths, with
    ``smoothing`` added to every count. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: for each other source of the language, the sum of absolute differences over all kept terms;
    * part ``term``: the ``top`` terms whose share in the source exceeds that in the whole language the most.

    Ranks go by value, highest first, then by item. Null texts, languages and sources count as empty. A source
    whose documents have no terms is compared too; in a language that keeps no term all differences are 0. Repeated
    rows count each time, a text of any length is read whole, other columns are ignored, and no rows give no rows.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))]
    sorted_ = docs.select(*columns).mapInArrow(stripes, STRIPE).repartition("lang", "term").sortWithinPartitions("lang", "term")
    kept = fixed(sorted_.mapInArrow(lambda batches: kept_stripes(batches, least_documents), STRIPE))

    is_term = F.col("term") != F.lit(ALL)
    langs = kept.groupBy("lang").agg(F.count_if(is_term).alias("terms")).withColumn("parts", F.ceil(F.greatest("terms", F.lit(1)) / TERMS_AT_A_TIME).cast("int"))
    uses = kept.select("lang", F.explode("sources").alias("s"), is_term.alias("is_term"))
    totals = uses.groupBy("lang", "s.source").agg(F.coalesce(F.sum(F.when(F.col("is_term"), F.col("s.n"))), F.lit(0)).alias("total"))
    totals = fixed(totals.join(langs, "lang")).withColumn("dealt", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    terms = kept.where(is_term).join(langs, "lang").withColumn("dealt", F.pmod(F.xxhash64("term"), "parts").cast("int"))

    compared = (
        terms.select("lang", "dealt", "term", "sources").groupBy("lang", "dealt")
        .cogroup(totals.select("lang", "dealt", "source", "total", "terms").groupBy("lang", "dealt"))
        .applyInArrow(lambda t, s: _compare(t, s, smoothing, top), "lang string, source string, part string, item binary, value long")
    )
    summed = compared.groupBy("lang", "source", "part", F.col("item").cast("string").alias("item")).agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
