"""Divergence of sources against whole-number arithmetic over all terms. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, least_docs=30, top=50):
    """All rows of the audit for (lang, source, text) rows, by comparing all pairs over all terms."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        groups = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        q = shares(sum(groups.values(), Counter()))
        p = {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(p[s][t] - q[t], t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(found, 1) if part == "pair" or i <= top]
    return sorted(out)


def audit(docs, **options):
    return sorted(tuple(r) for r in divergence.source_divergence(docs, **options).collect())


@pytest.mark.parametrize("per_task", [3, 400_000])
def test_audit_matches_plain_arithmetic(spark, monkeypatch, per_task):
    monkeypatch.setattr(divergence, "TERMS_AT_ONCE", per_task)
    rng = random.Random(2)
    words = [a + b for a in "abcdeé" for b in "xyzÉ"] + ["Mixed", "mixed", "x1y"]
    rows = []
    for _ in range(400):
        source = rng.choice([None, "", "a", "a", "a", "b", "c", "d-1"])
        rows.append((rng.choice(["en", "en", "en", "fr", None]), source, " ".join(rng.choices(words[:8 + 4 * len(source or "")], k=rng.randrange(30)))))
    rows += [("en", "silent", None), ("en", "silent", ""), ("xx", "alone", "too rare"), ("yy", "p", "too rare"), ("yy", "q", "1 2 3"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, 2.0) for r in rows], "lang string, source string, text string, rank int, value double").repartition(5)
    got = audit(docs, least_docs=20, top_terms=4)
    assert got == plain_audit(rows, 20, 4)
    assert ("yy", "p", "pair", "q", 0, 1) in got
    assert audit(docs.limit(0)) == []


def test_shares_stay_exact_for_huge_counts(spark):
    from pyspark.sql import functions as F
    count, total = 9_000_000_000_000_000, 9_100_000_000_000_001
    row = spark.range(1).select(divergence._share(F.lit(count), F.lit(total), F.lit(7))).first()
    assert row[0] == 1 + 1_000_000_000 * (count + 5) // (total + 35)


def test_stored_documents(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("lang", "source", "text").collect()]
    assert sorted(tuple(r) for r in divergence.document_divergence(spark, sf0001).collect()) == plain_audit(rows)
