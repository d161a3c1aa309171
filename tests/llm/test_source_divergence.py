"""Divergence of sources against shares computed in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from ridelake.llm import queries, source_divergence
from ridelake.llm.source_divergence import source_divergence as audit

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def compared_by_hand(rows, least, top=50):
    documents, uses, out = Counter(), defaultdict(Counter), set()
    for text, lang, source in rows:
        terms = [lower(t) for t in TERM.findall(text or "")]
        documents.update((lang or "", t) for t in set(terms))
        uses[lang or "", source or ""].update(terms)
    for lang in {lang for lang, _ in uses}:
        kept = [t for (other, t), n in documents.items() if other == lang and n >= least]

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        names = [s for other, s in uses if other == lang]
        of, whole = {s: share(uses[lang, s]) for s in names}, share(sum((uses[lang, s] for s in names), Counter()))
        for s in names:
            pairs = sorted((-sum(abs(of[s][t] - of[o][t]) for t in kept), o.encode()) for o in names if o != s)
            terms = sorted((whole[t] - of[s][t], t.encode()) for t in kept if uses[lang, s][t] and of[s][t] > whole[t])[:top]
            out |= {(lang, s, part, item.decode(), -v, i) for part, rows in (("pair", pairs), ("term", terms)) for i, (v, item) in enumerate(rows, 1)}
    return out


@pytest.mark.parametrize("scale, held", [("odd", 1 << 20), ("medium", 500)])
def test_equals_shares_by_hand(spark, scale, held, request, monkeypatch):
    docs = queries.read(spark, request.getfixturevalue(scale), "documents")
    want = compared_by_hand([tuple(r) for r in docs.select("text", "lang", "source").collect()], 30)
    monkeypatch.setattr(source_divergence, "MOST_HELD", held)
    monkeypatch.setattr(source_divergence, "TERMS_AT_A_TIME", 100 if held == 500 else 4096)
    rows = audit(docs).collect()
    assert len(rows) == len(want) > 0 and set(map(tuple, rows)) == want


def test_edge_cases(spark):
    rows = [("Éa b-b 1", "en", "x"), ("b " * 300_000, "en", "y"), (None, "en", "z"), ("b", None, None), ("b", None, "x"), ("", "de", "x"), ("", "de", "y")]
    docs = spark.createDataFrame([(*r, "t", 1) for r in rows], "text string, lang string, source string, term string, n int")
    assert set(map(tuple, audit(docs, least_documents=2).collect())) == compared_by_hand(rows, 2)
    assert set(map(tuple, audit(docs, least_documents=1).collect())) == compared_by_hand(rows, 1)
    assert audit(docs.limit(0)).collect() == []
