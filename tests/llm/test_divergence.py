"""Differences between sources, against a plain count of all terms."""

import re
from collections import Counter, defaultdict

from soclake.llm.source_divergence import source_divergence, term_counts
from tests.llm.conftest import GERMAN, prose


def plain_divergence(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups.add((lang or "", source or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang in {x for x, _ in groups}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = sorted(s for x, s in groups if x == lang)

        def shares(count: Counter) -> dict:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        all_shares = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(all_shares[t] - own[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and own[s][t] > all_shares[t]]
            for part, listed in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(listed)}
    return found


def test_equals_a_plain_count(spark, monkeypatch):
    rows = [(prose(i, 30 + i % 50), "en", f"s{i % 5}") for i in range(90)] + [(prose(i, 60, GERMAN).title() + " Straße,Garten-garten; ÉTÉ", "de", f"s{i % 3}") for i in range(60)]
    rows += [(None, "en", "silent"), ("", None, None), ("word " * 40, None, "s1"), (prose(3, 20_000), "en", "s1"), ("1234 ... \x1c--\t\n", "en", "s2"), ("\U0001f600 joy　", "en", "s2"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, term int, block string").repartition(3)
    expected = plain_divergence(rows, 4, 7)
    assert {tuple(r) for r in source_divergence(docs, least_documents=4, top=7).collect()} == expected
    assert {x[2] for x in expected} == {"pair", "term"} and ("en", "silent") in {x[:2] for x in expected}
    monkeypatch.setattr("soclake.llm.source_divergence.CELLS", 20)  # many buckets
    assert {tuple(r) for r in source_divergence(docs, least_documents=4, top=7).collect()} == expected
    assert source_divergence(docs.limit(0)).count() == 0


def test_documents_are_counted_once_for_all_spellings(spark):
    rows = [(f"Stone stone, (stone) x{i % 2 * 'y'}", "en", "a") for i in range(6)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert {(r.term, r.n) for r in term_counts(docs, least_documents=6).collect()} == {("stone", 18)}
    assert {(r.term, r.n) for r in term_counts(docs, least_documents=3).collect()} == {("stone", 18), ("x", 3), ("xy", 3)}
