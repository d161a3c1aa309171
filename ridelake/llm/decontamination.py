"""Benchmark passages in documents, found by a random-walk embedding of edit distance.

Texts are compared as sequences of words, without case and punctuation. The embedding walks over a
sequence: at every step it writes down the current word, and a random bit, drawn for that word and
step, says whether to move on. Two walks over sequences a few edits apart fall back into step, so edit
distance becomes Hamming distance. Samples of steps are then the keys of a locality-sensitive
hash, repeated until the wanted recall is met, and the edit distance of what meets is computed exactly.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.words import hash_words, mix, row_of, slices

#: Least share of an item's words that a passage keeps, after the fewest insertions, deletions and changes.
SIMILARITY = 0.8
#: Shorter items say too little to be recognised.
LEAST_WORDS = 5
#: Wanted chance of meeting a passage at the similarity above, whose walks agree in ``AGREEMENT`` of the steps.
RECALL = 0.995
AGREEMENT = 0.45
SAMPLED = 2
TABLES = ceil(log(1 - RECALL) / log(1 - AGREEMENT**SAMPLED))
#: Walks that the tables take their samples from.
WALKS = 2
#: Items searched for at a time; more are searched for in further blocks.
BLOCK = 5_000
#: Bytes of text searched at a time; bounds the working memory, not the length of a text.
TEXT_AT_ONCE = 1 << 21
_FLAGS = 1 << 16
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def allowed_edits(words: int, similarity: float = SIMILARITY) -> int:
    """Edits that leave a passage recognisable as an item of so many words."""
    return int((1 - similarity) * words + 1e-9)


def embed(words: np.ndarray, starts: np.ndarray, length: int, walk: int, steps: int) -> np.ndarray:
    """What the walk writes down over the windows of ``length`` words from each start, a row for each step."""
    at = np.zeros(len(starts), np.int64)
    out = np.zeros((steps, len(starts)), np.uint64)
    for step in range(steps):
        inside = at < length
        out[step] = np.where(inside, words[np.minimum(starts + at, len(words) - 1)], np.uint64(0))
        at += inside & (mix(out[step] + np.uint64(walk * 100_003 + step + 1)) >> np.uint64(63)).astype(bool)
    return out


def table_keys(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The hash key of each window in each table."""
    rng = np.random.default_rng(length)
    keys = np.empty((len(starts), TABLES), np.uint64)
    for walk in range(WALKS):
        # A walk moves on at every other step, so it is within the window for twice its length.
        written = embed(words, starts, length, walk, 2 * length)
        for table in range(walk, TABLES, WALKS):
            key = np.full(len(starts), np.uint64(table + 1))
            for step in rng.choice(2 * length, SAMPLED, replace=False):
                key = mix(key * _PAIR + written[step])
            keys[:, table] = key
    return keys


def edit_distance(item: list[int], text: list[int]) -> int:
    """Fewest word edits between the item and any passage of the text.

    A column of the edit table is kept as the bits of two numbers: where it rises and where it falls.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, distance = every, 0, len(item)
    least = distance
    for word in text:
        same = places.get(word, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        up = falls | ~(diagonal | rises) & every
        down = rises & diagonal
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1, down << 1
        rises = (down | ~(diagonal | up)) & every
        falls = up & diagonal & every
        least = min(least, distance)
    return least


class Items:
    """Benchmark items, arranged by length for the search."""

    def __init__(self, ids: pa.Array, text: pa.Array, similarity: float = SIMILARITY) -> None:
        hashes, _, _, bounds = hash_words(text, fold=True)
        size = np.diff(bounds)
        self.ids, self.words, self.bounds, self.similarity = ids, hashes, bounds, similarity
        self.by_length = {}
        for length in np.unique(size[size >= LEAST_WORDS]).tolist():
            which = np.flatnonzero(size == length)
            keys = table_keys(hashes, bounds[which], length)
            order = np.argsort(keys.ravel(), kind="stable")
            run = _run_words(length, allowed_edits(length, similarity))
            known = np.zeros(_FLAGS, bool)
            for i in which:
                known[_run_flags(hashes[bounds[i] : bounds[i + 1]], run)] = True
            self.by_length[length] = run, known, keys.ravel()[order], which[order // TABLES]

    def find(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, item and similarity of every item found in the texts."""
        words, _, _, bounds = hash_words(column, fold=True)
        flags = {run: _run_flags(words, run) for run in (1, 2, 3)}
        row_end = bounds[1:][row_of(bounds)]
        met = set()
        for length, (run, known, keys, which) in self.by_length.items():
            edits = allowed_edits(length, self.similarity)
            starts = _plausible(known[flags[run]], run, length, edits)
            starts = starts[row_end[starts] - starts >= length - edits]
            for some in np.array_split(starts, len(starts) // 20_000 + 1):
                found = table_keys(words, some, length).ravel()
                low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, "right")
                hits = np.flatnonzero(high > low)
                begin = some[hits // TABLES]
                for s, a, b in zip((begin // length).tolist(), low[hits].tolist(), high[hits].tolist()):
                    met.update((int(i), s, length) for i in which[a:b])
        return self._compared(met, words, bounds)

    def _compared(self, met: set[tuple[int, int, int]], words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, item and similarity of what met and is within the allowed edits."""
        best: dict[tuple[int, int], int] = {}
        for item, block, length in met:
            own = self.words[self.bounds[item] : self.bounds[item + 1]].tolist()
            low, high = block * length, (block + 1) * length
            # The last window may end beyond the last text.
            for row in range(np.searchsorted(bounds, low, "right") - 1, np.searchsorted(bounds, min(high, bounds[-1]), "left")):
                part = words[max(bounds[row], low - length) : min(bounds[row + 1], high + 2 * length)].tolist()
                distance = edit_distance(own, part)
                if distance <= allowed_edits(length, self.similarity):
                    best[row, item] = min(distance / length, best.get((row, item), 1))
        found = sorted(best)
        rows, items = (np.array([x[k] for x in found], np.int64) for k in (0, 1))
        return rows, items, np.array([1 - best[x] for x in found], np.float64)


def _run_words(length: int, edits: int) -> int:
    """Longest runs, up to three words, of which a passage of an item must keep some."""
    return max((run for run in (2, 3) if length - run + 1 - run * edits > 0), default=1)


def _plausible(known: np.ndarray, run: int, length: int, edits: int) -> np.ndarray:
    """Starts of windows in which enough runs of words occur in an item of this length.

    An edit breaks at most as many runs as a run has words, so a passage keeps the others.
    """
    total = np.append(0, np.cumsum(known, dtype=np.int32))
    span = min(length + edits - run + 1, len(known))
    kept = np.append(total[span:], np.full(span, total[-1], np.int32)) - total
    return np.flatnonzero(kept[:-1] >= length - run + 1 - run * edits)


def _run_flags(words: np.ndarray, size: int) -> np.ndarray:
    """A flag number for every run of so many neighbouring words."""
    run = words[: max(len(words) - size + 1, 0)]
    for k in range(1, size):
        run = run * _PAIR + words[k : len(run) + k]
    return (mix(run) & np.uint64(_FLAGS - 1)).astype(np.int64)


def items_found(benchmark: DataFrame, text: Column, item_key: str = "item_id", item_text: str = "text", similarity: float = SIMILARITY) -> Column:
    """Array of ``item`` and ``similarity`` for the benchmark items that a text contains.

    A passage matches when at most ``1 - similarity`` of the item's words must be inserted,
    deleted or changed. Null and empty texts hold nothing; items without text or with fewer than
    ``LEAST_WORDS`` words are not searched for. The benchmark is searched for in blocks of about
    ``BLOCK`` items, each of which goes to every task.
    """
    benchmark = benchmark.select(F.col(item_key).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    blocks = benchmark.count() // BLOCK + 1
    kind = T.ArrayType(T.StructType().add("item", benchmark.schema["id"].dataType).add("similarity", T.DoubleType()))

    def search(block: int) -> Column:
        table = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids, texts = (table[c].combine_chunks() for c in ("id", "text"))

        @F.arrow_udf(kind)
        def find(column: pa.Array) -> pa.Array:
            items, counts, ids_found, similar = prepared(), [], [], []
            for part in slices(column, TEXT_AT_ONCE):
                row, item, share = items.find(part)
                counts.append(np.bincount(row, minlength=len(part)))
                ids_found.append(ids.take(pa.array(item)))
                similar.append(share)
            values = pa.StructArray.from_arrays(
                [pa.concat_arrays([ids[:0], *ids_found]), pa.array(np.concatenate([np.zeros(0), *similar]))], ["item", "similarity"]
            )
            offsets = np.append(0, np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts])))
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

        made: list[Items] = []

        def prepared() -> Items:
            if not made:
                made.append(Items(ids, texts, similarity))
            return made[0]

        return find(text)

    return F.concat(*map(search, range(blocks)))
