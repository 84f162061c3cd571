"""Exact and near copies against comparisons of all rows with each other."""

import re
from collections import Counter
from hashlib import sha256

import pytest

from soclake.llm.components import components
from soclake.llm.exact_copies import ExactCopies, RadixTrie
from soclake.llm.ngram_join import ngram_components


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_trie_tells_texts_apart():
    trie, texts = RadixTrie(), [b"", b"a", b"ab", b"abc", b"abd", b"b", b"abcde", b"ab"]
    for i, t in enumerate(texts):
        trie.owner(t).append(i)
    assert [trie.owner(t) for t in texts] == [[0], [1], [2, 7], [3], [4], [5], [6], [2, 7]]


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_exact_groups(odd, odd_rows, block_bytes):
    copies = ExactCopies(odd, block_bytes=block_bytes)
    groups = {}
    for i, text, _ in odd_rows:
        groups.setdefault(lowered(text), []).append(i)
    rows = copies.members().collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == Counter(
        (i, max(g), len(g), sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    assert sorted(r.doc_id for r in rows if r.kept) == sorted(map(max, groups.values()))
    kept = copies.kept()
    assert kept.columns == odd.columns
    texts = {r[0]: r[1] for r in odd_rows}
    assert {r.doc_id: r.text for r in kept.collect()} == {max(g): texts[max(g)] for g in groups.values()}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(1, i) for i in range(2, 9)] + [(50, 50)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).distinct().collect())
    assert found == {i: 10 for i in range(10, 41)} | {i: 1 for i in range(1, 9)}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (2, 50)])
def test_near_copies(odd, odd_rows, width, percent):
    sets = {}
    for i, text, _ in odd_rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(w[k:k + width]) for k in range(max(len(w) - width + 1, 1))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:  # carries the smallest id along the links until nothing changes
        for a, x in sets.items():
            for b, y in sets.items():
                if len(x & y) * 100 >= percent * len(x | y) > 0:
                    component[a] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    got = ngram_components(odd, width=width, percent=percent).collect()
    assert len(got) == len(odd_rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), component[i]) for i, s in sets.items()}


def test_empty_and_null_keys(spark, empty):
    assert ExactCopies(empty).members().count() == ExactCopies(empty).kept().count() == ngram_components(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, None)], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.kept) for r in ExactCopies(rows).members().collect()} == {(None, 4, False), (4, 4, True), (None, None, True)}
    assert sorted(map(str, ngram_components(rows).collect())) == sorted(
        ["Row(doc_id=None, n_shingles=2, component_id=None)", "Row(doc_id=4, n_shingles=2, component_id=4)", "Row(doc_id=None, n_shingles=0, component_id=None)"])
