"""Collocations against a count of every phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridelake.llm import queries
from ridelake.llm.collocations import DENSE_FROM, collocations, joined, tiled_counts


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def counted_by_hand(rows, longest, least, percent, top):
    """The same result from all phrases of all texts."""
    times, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text or "")):
            word = re.findall("[^ \t]+", piece)
            words[lang] += len(word)
            times[lang].update(tuple(word[i : i + k]) for k in range(1, longest + 1) for i in range(len(word) - k + 1))
    out = set()
    for lang, count in times.items():
        often = {p: a for p, a in count.items() if a >= least}
        inner = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= percent * count[p[i:j]]}
        scored = []
        for p, a in often.items():
            if len(p) > 1 and p not in inner:
                score, k = min((1000 * a * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out |= {(lang, i, p.decode(), -a, l, r, words[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.mark.parametrize("scale, least, percent", [("odd", 100, 100), ("medium", 3, 80)])
def test_equals_a_full_count(spark, scale, least, percent, request):
    docs = queries.read(spark, request.getfixturevalue(scale), "documents")
    want = counted_by_hand([(r.text, r.lang) for r in docs.select("text", "lang").collect()], 5, least, percent, 2000)
    rows = collocations(docs, least=least, percent=percent).collect()
    assert len(rows) == len(want) > 0 and set(map(tuple, rows)) == want


def test_edge_cases(spark):
    texts = [("New York new\tYORK, new. york É é", "en"), (None, "en"), ("", None), ("a b " * 50_000, None), ("a b", "x"), ("a b", "x")]
    docs = spark.createDataFrame([(t, l, 1, "n") for t, l in texts], "text string, lang string, id int, phrase string")
    rows = collocations(docs, least=2, longest=3).collect()
    assert set(map(tuple, rows)) == counted_by_hand(texts, 3, 2, 100, 2000)
    assert collocations(docs.limit(0)).collect() == []


def test_tiles_and_coordinates_count_alike():
    class Ranks:
        def __init__(self, ids):
            self.by_rank = ids

        def ranks(self, ids):
            place = {int(x): i for i, x in enumerate(self.by_rank)}
            return np.array([place.get(int(x), -1) for x in ids])

    rng = np.random.default_rng(3)
    ids = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    left = ids[np.minimum(rng.zipf(1.3, 3 * DENSE_FROM), 3000) - 1]
    right = ids[np.minimum(rng.zipf(1.3, len(left)), 3000) - 1]
    found = tiled_counts(left, right, Ranks(ids[:2500]), Ranks(ids[:2000]))
    pairs = {(int(a), int(b)): int(n) for a, b, n in zip(*found)}
    assert len(found[0]) == len(pairs) and pairs == Counter(zip(left.tolist(), right.tolist()))
    assert len(np.unique(joined(ids, ids[::-1]))) == 3000
