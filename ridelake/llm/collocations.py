"""Phrases whose words occur together far more often than apart, by direct-address tiling.

Words are ranked by frequency. The matrix of pairs of the most frequent words is cut into tiles; a tile that many
pairs fall into is counted in a dense array, addressed by the two ranks, and all other pairs are sorted and counted
as coordinates. Frequent pairs are ranked anew and paired with the word that follows, up to the longest phrase. A
phrase can only be frequent if both phrases one word shorter are, so a bit table of those keeps the others out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.session import fixed
from ridelake.llm.words import hash_words, mix, row_of, slices, text_bytes

#: Bytes that end a piece of text, and those that only separate words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
#: Items with a rank, and the ranks along one side of a tile.
RANKED = 1 << 16
SIDE = 1 << 10
#: Pairs in a tile from which it is counted densely.
DENSE_FROM = SIDE * SIDE // 16
#: Pairs that a task counts at a time, some 150 MB.
PAIRS_AT_A_TIME = 1 << 21
#: The bit table has this many words of 64 bits (8 MB) whatever the data; a full one lets more pairs through, none is lost.
BIT_WORDS = 1 << 20
#: Parts in which the phrases of a language are ranked before the leaders of all parts are.
RANK_PARTS = 64
UNKNOWN = "und"
_ODD = np.uint64(0x9E3779B97F4A7C15)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Value of each byte, A-Z as a-z, and whether it separates words."""
    byte = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    return mix(byte.astype(np.uint64) * _ODD + np.uint64(1)), np.isin(np.arange(256), list(PIECE_ENDS + SPACES))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Id of the phrase ``left`` followed by the word ``right``."""
    return mix(left * _ODD + right)


@F.arrow_udf(T.LongType())
def joined_id(left: pa.Array, right: pa.Array) -> pa.Array:
    """``joined`` for columns."""
    return pa.array(joined(left.to_numpy().view(np.uint64), right.to_numpy().view(np.uint64)).view(np.int64))


def word_ids(column: pa.Array, salt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Id, row, piece, first and end byte of every word; ``salt`` sets the words of one language apart from another's."""
    hashes, starts, ends, bounds = hash_words(column, tables=_tables())
    row = row_of(bounds)
    breaks = np.flatnonzero(np.isin(np.arange(256), list(PIECE_ENDS))[text_bytes(column)[0]])
    return joined(salt.view(np.uint64)[row], hashes), row, np.searchsorted(breaks, starts) + row, starts, ends


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """Texts in slices of bounded size, with their languages and the salts of those."""
    for batch in batches:
        at = 0
        for part in slices(batch.column("text")):
            yield part, batch.column("lang").slice(at, len(part)), batch.column("salt").slice(at, len(part)).to_numpy()
            at += len(part)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word by language; the empty word counts all."""
    names = ["lang", "id", "word", "n"]
    for part, langs, salt in _parts(batches):
        ids, row, _, starts, ends = word_ids(part, salt)
        _, first, n = np.unique(ids, return_index=True, return_counts=True)
        text = text_bytes(part)[0].tobytes().lower()
        words = pa.array([text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], pa.binary())
        yield pa.RecordBatch.from_arrays([langs.take(pa.array(row[first])), pa.array(ids[first].view(np.int64)), words, pa.array(n)], names)
        all_words = [pa.array(np.zeros(len(part), np.int64)), pa.array([b""] * len(part), pa.binary()), pa.array(np.bincount(row, minlength=len(part)))]
        yield pa.RecordBatch.from_arrays([langs, *all_words], names)


class Ranking:
    """The most frequent items of one length, each with a rank, and a bit table of all frequent ones."""

    def __init__(self, frequent: DataFrame):
        top = frequent.orderBy(F.desc("n"), "id").limit(RANKED).select("id").toArrow()["id"].to_numpy()
        self.by_rank = top.view(np.uint64)
        self.rank = np.argsort(self.by_rank)
        self.ids = self.by_rank[self.rank]
        place, bit = F.shiftrightunsigned("id", 44), F.shiftrightunsigned("id", 38).bitwiseAND(63).cast("int")
        rows = frequent.groupBy(place.alias("place")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")).toArrow()
        self.bits = np.zeros(BIT_WORDS, np.uint64)
        self.bits[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def may_hold(self, ids: np.ndarray) -> np.ndarray:
        """Whether each id may be frequent; true for all that are."""
        return (self.bits[ids >> np.uint64(44)] >> (ids >> np.uint64(38) & np.uint64(63)) & np.uint64(1)).astype(bool)

    def ranks(self, ids: np.ndarray) -> np.ndarray:
        """The rank of each id, -1 without one."""
        if not len(self.ids):
            return np.full(len(ids), -1)
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return np.where(self.ids[at] == ids, self.rank[at], -1)


def tiled_counts(left: np.ndarray, right: np.ndarray, lefts: Ranking, rights: Ranking) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs."""
    a, b = lefts.ranks(left), rights.ranks(right)
    across = RANKED // SIDE
    tile = np.where((a >= 0) & (b >= 0), a // SIDE * across + b // SIDE, across * across)
    out, rest = [], np.ones(len(left), bool)
    for dense in np.flatnonzero(np.bincount(tile, minlength=across * across + 1)[:-1] >= DENSE_FROM):
        inside = tile == dense
        counts = np.bincount(a[inside] % SIDE * SIDE + b[inside] % SIDE, minlength=SIDE * SIDE)
        cell = np.flatnonzero(counts)
        out.append((lefts.by_rank[dense // across * SIDE + cell // SIDE], rights.by_rank[dense % across * SIDE + cell % SIDE], counts[cell]))
        rest &= ~inside
    left, right = left[rest], right[rest]
    _, first, n = np.unique(joined(left, right), return_index=True, return_counts=True)
    out.append((left[first], right[first], n))
    return tuple(np.concatenate(x) for x in zip(*out))


def count_pairs(batches: Iterator[pa.RecordBatch], words: int, shorter: Ranking, single: Ranking) -> Iterator[pa.RecordBatch]:
    """Phrases of ``words`` words that may be frequent, as their first part and their last word, with occurrences."""
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def counted() -> pa.RecordBatch:
        left, right, n = tiled_counts(*(np.concatenate(x) for x in zip(*waiting)), shorter, single)
        waiting.clear()
        return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n)], ["left", "right", "n"])

    for part, _, salt in _parts(batches):
        word, _, piece, _, _ = word_ids(part, salt)
        phrase = word
        for k in range(1, words - 1):
            phrase = joined(phrase[:-1], word[k:])
        known = shorter.may_hold(phrase)
        at = np.flatnonzero(known[:-1] & known[1:] & (piece[: len(phrase) - 1] == piece[words - 1 :])) if len(phrase) > 1 else np.zeros(0, np.int64)
        waiting.append((phrase[at], word[at + words - 1]))
        if sum(len(x) for x, _ in waiting) >= PAIRS_AT_A_TIME:
            yield counted()
    if waiting:
        yield counted()


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """All phrases of up to ``longest`` words with at least ``least`` occurrences in their language.

    ``docs`` has ``text``, ``lang`` and ``salt``. Returns ``lang``, ``phrase``, ``words``, ``n``; the empty phrase, of no words, counts all words.
    """
    counted = docs.mapInArrow(count_words, "lang string, id long, word binary, n long").groupBy("lang", "id", "word").agg(F.sum("n").alias("n"))
    counted = counted.select("lang", "id", F.col("word").cast("string").alias("phrase"), "n", F.when(F.length("word") > 0, 1).otherwise(0).alias("words"))
    found = fixed(counted.where((F.col("n") >= least) | (F.col("words") == 0)))
    words = shorter = found.where("words = 1")
    single = ranking = Ranking(words)
    for size in range(2, longest + 1):
        if not ranking.bits.any():
            break
        pairs = docs.mapInArrow(partial(count_pairs, words=size, shorter=ranking, single=single), "left long, right long, n long")
        frequent = fixed(pairs.groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        named = frequent.join(shorter.select(F.col("id").alias("left"), "lang", "phrase"), "left").join(words.select(F.col("id").alias("right"), F.col("phrase").alias("word")), "right")
        shorter = fixed(named.select("lang", joined_id("left", "right").alias("id"), F.concat_ws(" ", "phrase", "word").alias("phrase"), "n", F.lit(size).alias("words")))
        ranking, found = Ranking(shorter), found.unionByName(shorter)
    return found.drop("id")


def _leading(rows: DataFrame, order: list[Column], top: int) -> DataFrame:
    """The first ``top`` rows of each language with their ``rank``; the leaders of parts are found first, so no task sorts a language."""
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    leaders = rows.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    return leaders.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)


def _score(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: ``l``, ``r`` and ``score``. Decimals hold every product exactly, or raise."""
    words = F.split("phrase", " ")
    cuts = phrases.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "words", "n", "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"), F.array_join(F.slice(words, F.col("k") + 1, F.col("words")), " ").alias("right"))
    of = lambda side, n: phrases.where("words > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    cuts = cuts.withColumn("above", 1000 * exact("n") * exact("total")).withColumn("below", exact("l") * exact("r"))
    weakest = cuts.groupBy("lang", "phrase", "words", "n", "total").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "words", "n", "total", "cut.l", "cut.r", "cut.score")


def _covered(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases that lie inside a longer one which occurs at least ``percent`` percent as often."""
    words = F.split("phrase", " ")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(words, at, size), " ")),
        )
    )
    longer = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return phrases.where("words > 1").join(longer, ["lang", "phrase"]).where(100 * F.col("longer") >= percent * F.col("n")).select("lang", "phrase")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 5, least: int = 100, percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other the most.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and tabs; only A-Z are
    lower-cased. A phrase is 2 to ``longest`` words in a row that occur at least ``least`` times. Cut in two, it scores
    1000 times its occurrences times all words, over the occurrences of both parts, rounded down; its lowest-scoring cut
    counts, the first of equal ones. A phrase inside a longer one that occurs ``percent`` percent as often is left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (occurrences of the phrase), ``l`` and ``r`` (of its parts), ``n`` (of all
    words) and ``score``; equal scores go by ``a``, highest first, then by phrase. A null language is ``und`` and a null text
    has no words. Repeated rows count each time, texts of any length are read whole, other columns are ignored, and no rows
    give no rows. Words are told apart by 64-bit hashes while they are counted.
    """
    name = F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN))
    phrases = frequent_phrases(docs.select(F.col(text).alias("text"), name.alias("lang"), F.xxhash64(name).alias("salt")), longest, least)
    totals = phrases.where("words = 0").select("lang", F.col("n").alias("total"))
    scored = _score(phrases, totals).join(_covered(phrases, percent), ["lang", "phrase"], "left_anti")
    leaders = _leading(scored, [F.desc("score"), F.desc("n"), F.asc("phrase")], top)
    return leaders.select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
