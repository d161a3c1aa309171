"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit, a binary classifier over hashed character
trigrams says whether a text belongs to the languages whose bit is set. A text gets the language
whose codeword disagrees least with the classifiers, each disagreement weighted by the
classifier's loss and by how reliable that classifier is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.session import fixed
from ridelake.llm.words import CHUNK, text_bytes

UNDETERMINED = "und"
#: Trigram buckets of the classifiers.
BUCKETS = 1 << 16
#: About how many labelled documents of each language the classifiers are fitted on.
DOCS_PER_LANGUAGE = 2_000
#: Below this probability a second language is about as near as the chosen one.
AMBIGUOUS_BELOW = 0.6


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords of -1 and 1, trigram log-odds for each bit, and the bits' weights."""

    languages: tuple[str, ...]
    codes: np.ndarray
    log_odds: np.ndarray
    weights: np.ndarray


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` codewords, one row each: every split of up to six languages, random splits of more."""
    if n <= 6:
        splits = [(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest] or [(1,) * n]
        return np.array(splits).T
    rng = np.random.default_rng(seed)
    bits = 10 * int(np.ceil(np.log2(n)))
    drawn = [rng.choice((-1, 1), (n, bits)) for _ in range(200)]
    apart = lambda m: (m.shape[1] - (m @ m.T - 2 * m.shape[1] * np.eye(n))).min()
    return max((m for m in drawn if (abs(m.sum(0)) < n).all()), key=apart, default=drawn[0])


def _fold() -> np.ndarray:
    """Bytes in lower case, with anything in ASCII that is no letter as a space."""
    byte = np.arange(256)
    out = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    return np.where((byte < 128) & ~((out >= 97) & (out <= 122)), 32, out).astype(np.uint32)


_FOLDED = _fold()


def trigrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the trigrams of whole texts and the row of each, a part of the column at a time.

    A trigram lies within a word, or takes in one space beside it.
    """
    raw, bounds = text_bytes(column)
    for at in range(0, len(raw), CHUNK):
        part = _FOLDED[raw[max(at - 2, 0) : at + CHUNK]]
        if len(part) < 3:
            continue
        first = np.arange(max(at - 2, 0), max(at - 2, 0) + len(part) - 2)
        row = np.searchsorted(bounds, first, "right") - 1 if len(bounds) > 2 else np.zeros(len(first), np.int64)
        a, b, c = part[:-2], part[1:-1], part[2:]
        used = (b != 32) & (first + 2 < bounds[row + 1])
        code = (a << np.uint32(16)) + (b << np.uint32(8)) + c
        yield ((code * np.uint32(2654435769)) >> np.uint32(16))[used], row[used]


def _margins(column: pa.Array, log_odds: np.ndarray) -> np.ndarray:
    """For each text and bit, the summed log-odds over the root of the number of trigrams."""
    total = np.zeros((len(column), log_odds.shape[1]))
    seen = np.zeros(len(column))
    for bucket, row in trigrams(column):
        if len(row):
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            total[row[starts]] += np.add.reduceat(log_odds[bucket], starts, axis=0)
            seen[row[starts]] += np.diff(starts, append=len(row))
    return total / np.sqrt(np.maximum(seen, 1))[:, None]


def fit_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of labelled documents.

    Rows without text or label are ignored. Of each language, about ``docs_per_language``
    documents are used, chosen by a hash of their text; that bound is the only sampling. Trigrams are counted
    on the executors, and the driver gets at most ``BUCKETS`` counts for each language. A model learned from no documents
    finds every text ``und``.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes)) or (UNDETERMINED,)
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, min(1.0, docs_per_language / sizes.get(name, 1))).otherwise(share)
    sample = fixed(labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            label = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            for bucket, row in trigrams(batch.column("text")):
                seen += np.bincount(label[row] * BUCKETS + bucket, minlength=seen.size).reshape(seen.shape)
        which, bucket = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(which), pa.array(bucket), pa.array(seen[which, bucket])], ["which", "bucket", "n"])

    rows = sample.mapInArrow(count, "which long, bucket long, n long").groupBy("which", "bucket").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    counts = np.zeros((len(languages), BUCKETS))
    counts[table["which"].to_numpy(), table["bucket"].to_numpy()] = table["n"].to_numpy()
    codes = codewords(len(languages))
    rates = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    log_odds = np.empty((BUCKETS, codes.shape[1]), np.float32)
    for bit in range(codes.shape[1]):
        on, off = (rates[codes[:, bit] == side].sum(0) / max((codes[:, bit] == side).sum(), 1) for side in (1, -1))
        log_odds[:, bit] = np.log(on + 1e-6) - np.log(off + 1e-6)

    def right(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            agrees = _margins(batch.column("text"), log_odds) * codes[label] > 0
            yield pa.RecordBatch.from_arrays([pa.array(agrees.sum(0)), pa.array(np.arange(codes.shape[1])), pa.array(np.full(codes.shape[1], len(label)))], ["hits", "bit", "n"])

    hits = sample.mapInArrow(right, "hits long, bit long, n long").groupBy("bit").agg((F.sum("hits") / F.sum("n")).alias("rate")).collect()
    weights = np.zeros(codes.shape[1])
    for r in hits:
        weights[r["bit"]] = max(r["rate"] - 0.5, 0.01)
    return LanguageModel(languages, codes, log_odds, weights / max(weights.sum(), 1e-9) * len(weights))


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codeword for each row of margins, and its probability among all codewords."""
    loss = np.stack([(np.logaddexp(0, -margins * code) * model.weights).sum(1) for code in model.codes], 1)
    near = np.exp(loss.min(1, keepdims=True) - loss)
    return loss.argmin(1), 1 / near.sum(1)


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``ambiguous`` for whole texts.

    A text that is null or has no letter is ``und`` with score 0 and not ambiguous.
    """

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def predict(column: pa.Array) -> pa.Array:
        best, score = decode(model, _margins(column, model.log_odds))
        raw, bounds = text_bytes(column)
        ascii_letter = np.zeros(len(column), bool)
        for at in range(0, len(raw), CHUNK):
            found = np.flatnonzero((raw[at : at + CHUNK] | 32) - 97 < 26)
            ascii_letter[np.unique(np.searchsorted(bounds, found + at, "right") - 1)] = True
        for i in np.flatnonzero(~ascii_letter):
            ascii_letter[i] = any(map(str.isalpha, column[int(i)].as_py() or ""))
        names = np.where(ascii_letter, np.array(model.languages, object)[best], UNDETERMINED)
        score = np.where(names != UNDETERMINED, score, 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score), pa.array(ascii_letter & (score < AMBIGUOUS_BELOW))],
            ["lang", "score", "ambiguous"],
        )

    return predict(text)
