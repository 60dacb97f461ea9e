"""Divergence between sources against a plain computation over all pairs and terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from starboard.llm import divergence

COLUMNS = "doc_id long, text string, lang string, source string, term string, p long"


def expected(rows, min_documents=10, top=10):
    """All rows of the report, from the definition."""
    groups, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in term) for term in found]
        groups[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    out = set()

    def ranked(part, lang, source, values, limit=None):
        ordered = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:limit]
        out.update((lang, source, part, item, value, rank + 1) for rank, (item, value) in enumerate(ordered))

    def f(a, b):
        return (a - b) * (a - b) // (a + b)

    for lang, held in holders.items():
        kept = [term for term, n in held.items() if n >= min_documents]
        own = {source: counts for (of, source), counts in groups.items() if of == lang}

        def shares(counts):
            total = sum(counts[term] for term in kept)
            return {term: 1 + 10**9 * (counts[term] + 2) // (total + 2 * len(kept)) for term in kept}

        p, q = {source: shares(counts) for source, counts in own.items()}, shares(sum(own.values(), Counter()))
        for source in own:
            ranked("pair", lang, source, {o: sum(f(p[source][t], p[o][t]) for t in kept) for o in own if o != source})
            ranked("term", lang, source,
                   {t: f(p[source][t], q[t]) for t in kept if own[source][t] and p[source][t] > q[t]}, top)
    return out


def test_report_equals_all_pairs_over_all_terms(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_POSTINGS", 40)  # several blocks for each language
    draw, words = random.Random(4), ["the", "THE", "café", "Été", "x1y", "ab-cd", "ß", "long" * 50, "日本", "O"]
    rows = [
        (k, " ".join(draw.choices(words[: 3 + k % 8], k=k % 40)), draw.choice(["en", "en", "de", None]),
         draw.choice(["a", "a", "a", "b", "c", "É", None]), "clash", 5)
        for k in range(300)
    ]
    rows += [(900, None, "en", "silent", "", 1), (901, "only once", "xx", "alone", "", 1), (902, "", "xx", "other", "", 1)]
    rows += rows[:20]  # repeated rows count each time
    docs = spark.createDataFrame(rows, COLUMNS)
    got = [tuple(row) for row in divergence.audit_divergence(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)
    assert {r[4] for r in got if r[0] == "xx"} == {0}
    assert divergence.audit_divergence(docs.limit(0)).count() == 0


def test_large_counts_stay_exact():
    n, total, terms = 10**12 + 7, 3 * 10**14 + 11, 10**9
    got = divergence.smoothed(np.array([n, total]), np.array([total, total]), terms)
    assert got.tolist() == [1 + 10**9 * (k + 2) // (total + 2 * terms) for k in (n, total)]


def test_one_block_needs_no_pairs_of_postings():
    owner, term = np.array([0, 1, 0, 2]), np.array([0, 0, 1, 1])
    p, base = np.array([500, 400, 300, 200]), np.array([10, 20, 30, 40])
    full = np.array([[500, 300], [400, 20], [30, 200], [40, 40]])
    want = [[sum(divergence.divergence(full[g], full[h])) for h in range(4)] for g in range(4)]
    assert np.array_equal(list(divergence.accumulate(owner, term, p, base)), want)
