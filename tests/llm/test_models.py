"""Language ID, language model, mixing and packing on small made-up texts."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from soclake.llm import language_id, language_model, mixing, packing
from soclake.llm.words import word_keys
from tests.llm.conftest import GERMAN, prose


def test_languages_of_unseen_texts(spark, odd, odd_rows):
    model = language_id.fit(odd)
    texts = [(i, prose(900 + i, 12, GERMAN) if i % 2 else prose(900 + i, 12)) for i in range(40)] + [(40, None), (41, "123 …"), (42, "Ωψφ ζηθ ξπς")]
    found = model.predict(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[:40]] == ["en", "de"] * 20
    assert [(r.lang_pred, r.score, r.rejected) for r in found[40:42]] == [("und", 0.0, True)] * 2
    assert found[42].rejected and not any(r.rejected for r in found[:40])
    assert model.predict(odd).count() == len(odd_rows)
    assert model.accept(odd).columns == odd.columns


def test_language_of_empty_tables(odd, empty):
    assert language_id.fit(odd).predict(empty).count() == 0
    assert all(r.rejected for r in language_id.fit(empty).predict(odd).collect())


def test_word_counts_and_likelihood(odd, odd_rows):
    found = language_model.score_texts(odd, F.col("doc_id") % 5 != 1, vocabulary=12, cached=20).collect()
    tokens = [(i, [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"]) for i, t, _ in odd_rows]
    counts = Counter(w for i, ws in tokens if i % 5 != 1 for w in ws)
    n, v = sum(counts.values()), len(counts)
    base = {i: sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws) for i, ws in tokens}
    assert len(found) == len(odd_rows)
    for r in found:
        words = dict(tokens)[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert math.isclose(r.base_score, base[r.doc_id], rel_tol=1e-6)
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_pairs_of_rare_words_count(spark):
    """Made-up names of two words; the model has symbols for neither."""
    rows = [(i, f"{prose(i, 20)} first{i % 50} last{i % 50} {prose(i + 1000, 20)}") for i in range(400)]
    tried = {1000: "the first7 last7 of", 1001: "the first7 last8 of"}
    docs = spark.createDataFrame([*rows, *tried.items()], "doc_id long, text string").repartition(3)
    found = [{r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 1000, vocabulary=8, cached=n).collect()} for n in (12, 1 << 18)]
    for rows in found:
        assert math.isclose(rows[1000].base_score, rows[1001].base_score)
        assert rows[1000].score > rows[1001].score + 1
    assert all(math.isclose(r.score, found[1][i].score, rel_tol=1e-6) for i, r in found[0].items())


def test_tables_of_pairs_stay_small(spark, monkeypatch):
    """Made-up words in random order, so that nearly every pair is new; tables may take twice the room of the texts."""
    pick = np.random.RandomState(3).randint(0, 5000, (400, 200))
    docs = spark.createDataFrame([(i, " ".join(f"w{w * 7919 % 99991}" for w in ws)) for i, ws in enumerate(pick.tolist())], "doc_id long, text string").repartition(2)
    written = []

    def staged(df, name, stage=language_model.staged):
        table = stage(df, name)
        written.extend(os.path.getsize(f.removeprefix("file:")) for f in table.inputFiles())
        return table

    monkeypatch.setattr(language_model, "staged", staged)
    assert language_model.score_texts(docs, F.col("doc_id") % 5 != 1, cached=1000).count() == 400
    assert 0 < sum(written) < 2 * docs.agg(F.sum(F.length("text"))).first()[0]


def test_scores_by_plain_counts(odd, odd_rows, monkeypatch):
    """The mixture, computed anew from plain counts and the weights that were found."""
    made = {}
    for name in ("symbol_scores", "pair_weights"):
        monkeypatch.setattr(language_model, name, lambda *a, name=name, find=getattr(language_model, name): made.setdefault(name, find(*a)))
    find_words = language_model.FrequentWords.of
    monkeypatch.setattr(language_model.FrequentWords, "of", lambda *a: made.setdefault("words", find_words(*a)))
    found = language_model.score_texts(odd, F.col("doc_id") % 5 != 1, vocabulary=12, cached=20).collect()
    model, weights, words = made["symbol_scores"], made["pair_weights"], made["words"]
    symbols = dict(zip(words.keys.tolist(), words.symbols.tolist()))
    end = int(language_model.END)
    texts = {i: [end, *word_keys([(t or "").encode()])[0].tolist(), end] for i, t, _ in odd_rows}
    learned = [texts[i] for i, _, _ in odd_rows if i % 5 != 1]
    n, pairs = Counter(w for t in learned for w in t[1:]), Counter(p for t in learned for p in zip(t, t[1:]))
    others = [k for w, k in n.items() if not symbols.get(w)]

    def chance(before, word):
        coarse = 10.0 ** model[symbols.get(before, 0), symbols.get(word, 0)]
        if not symbols.get(word):
            coarse *= (n[word] + 0.5) / (sum(others) + 0.5 * (len(others) + 1))
        weight = weights[n[before].bit_length()]
        return weight * pairs[before, word] / max(n[before], 1) + (1 - weight) * coarse

    assert weights.max() > 0.1
    for before in [*n, 0]:
        assert math.isclose(sum(chance(before, w) for w in [*n, 1]), 1, rel_tol=1e-4)
    for r in found:
        assert math.isclose(r.score, sum(math.log10(chance(*p)) for p in zip(texts[r.doc_id], texts[r.doc_id][1:])), rel_tol=1e-4)


def test_symbol_probabilities_sum_to_one():
    pairs = np.random.RandomState(1).poisson(2, (2, 9, 9))
    assert np.allclose((10.0 ** language_model.symbol_scores(pairs)).sum(axis=1), 1, atol=1e-5)


def test_scores_of_empty_tables(odd, empty, odd_rows):
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    assert language_model.score_texts(odd, F.lit(False)).count() == len(odd_rows)


def test_mix_reaches_targets(spark, odd, empty):
    kinds = {"good": "the river and the stone", "poor": "buy now %%% $$$"}
    rows = [(i, " ".join([kinds["good" if i % 2 else "poor"], prose(i, 20)])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, "good" if i % 2 else "poor") for i in range(0, 400, 3)], "doc_id long, domain string")
    model = mixing.fit_domains(docs, labels)
    rates = {r.doc_id: r for r in mixing.mixing_rates(docs, model, {"good": 0.5, "poor": 0.1}).collect()}
    assert all(r.rate > 0.95 for i, r in rates.items() if i % 2)
    assert all(r.rate < 0.5 for i, r in rates.items() if i % 2 == 0)
    expected = sum(r.rate * r.n_tokens * r.p_poor for r in rates.values())
    assert math.isclose(expected, 0.1 * sum(r.n_tokens for r in rates.values()), rel_tol=0.01)
    assert mixing.mixing_rates(odd, model, {"good": 1.0}).count() == odd.count()
    assert mixing.mixing_rates(empty, model, {"good": 1.0}).count() == 0
    none = mixing.fit_domains(docs, labels.limit(0))
    assert all(r.kept for r in mixing.mixing_rates(docs, none, {"good": 1.0}).collect())


def test_texts_are_split_once(odd, capsys):
    model = mixing.DomainModel(["good", "poor"], {mixing.START: [0.5, 0.0], "river": [1.0, 0.0]})
    model.probabilities(odd, "doc_id", "text").explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1


def test_scarce_domain_shrinks_all_targets(spark):
    """Good text is a third of the tokens, so poor text shrinks with it until it is a tenth of what is kept."""
    kinds = ["the river stone", "buy now $$$", "buy later $$$"]
    docs = spark.createDataFrame([(i, f"{kinds[i % 3]} {prose(i, 20)}") for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, "good" if i % 3 == 0 else "poor") for i in range(600)], "doc_id long, domain string")
    rates = mixing.mixing_rates(docs, mixing.fit_domains(docs, labels), {"good": 0.9, "poor": 0.1}).collect()
    good, poor = (sum(r.rate * r.n_tokens * r[p] for r in rates) for p in ("p_good", "p_poor"))
    assert math.isclose(poor / (good + poor), 0.1, abs_tol=0.01)
    assert all(r.rate > 0.95 for r in rates if r.doc_id % 3 == 0)


def test_domains_of_unseen_texts_in_two_languages(spark):
    """A made-up marker word per language; few of the texts in the rarer language are labelled as poor."""
    def row(i):
        german, poor = i % 4 == 0, i % 5 == 0
        marker = ("ramsch" if german else "junk") if poor else ""
        return i, f"{prose(i, 15, GERMAN) if german else prose(i, 15)} {marker} {prose(i + 1000, 5)}", "de" if german else None, "poor" if poor else "good"
    docs = spark.createDataFrame([row(i) for i in range(1000)], "doc_id long, text string, lang string, domain string")
    model = mixing.fit_domains(docs.drop("domain"), docs.where("doc_id < 500").select("doc_id", "domain"), language="lang")
    rates = mixing.mixing_rates(docs.where("doc_id >= 500"), model, {"good": 1.0}).collect()
    assert len(rates) == 500 and all((r.p_poor > 0.5) == (r.doc_id % 5 == 0) for r in rates)
    assert all(r.kept == (r.doc_id % 5 != 0) for r in rates if r.rate in (0.0, 1.0))


def test_packing_is_a_round_trip(odd, odd_rows, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pieces, sequences = Tokenizer.from_file(path), {}, {}
    for r in packing.pack(odd.dropDuplicates(["doc_id"]), path, length=64).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    texts = {i: t for i, t, _ in odd_rows}
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            assert (p.start, p.ids_crc32, p.doc_tokens) == (at, zlib.crc32(ids[at:at + p.length].tobytes()), len(ids))
            at += p.length
        assert at == len(ids)
    sizes = []
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        sizes.append(sum(n for _, n in parts))
    assert sorted(sizes)[1:] == [64] * (len(sizes) - 1)
    assert packing.pack(empty, path).count() == 0


def test_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(range(8), range(8), indexing="ij"), axis=-1).reshape(-1, 2)
    keys = packing.hilbert_key(cells, 3)
    assert sorted(keys) == list(range(64))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
