"""The corpus pipeline on a small made-up corpus, stage by stage."""

import pytest

import corpus_pipeline
from tests.llm.conftest import GERMAN, prose


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: two languages, copies, near copies, junk, an insulting word, nulls."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(i, 60, GERMAN if i % 4 == 0 else prose(0, 40).split()), "de" if i % 4 == 0 else "en") for i in range(200)]
    rows = [(i, f"{t} scoundrel" if i % 10 == 3 else t, lang) for i, t, lang in rows]
    rows += [(300, rows[5][1].upper(), "en"), (301, rows[6][1] + " coda", None), (302, None, None), (303, "Ωψφ ζηθ ξπς", None)]
    spark.createDataFrame([(*r, "web", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 3)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_drops_what_it_names(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = corpus_pipeline.staged(stage(spark, docs, corpus), "stage")
        assert docs.columns == columns
        left[name] = before - {r.doc_id for r in docs.select("doc_id").collect()}
    assert left["known languages"] == {302, 303}
    assert left["distinct texts"] == {5}
    assert left["without near copies"] == {301}
    assert left["wanted mix"] == set(range(3, 200, 10))


def test_run_packs_every_remaining_document_whole(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    lengths = {}
    for p in pieces:
        lengths[p.doc_id] = lengths.get(p.doc_id, 0) + p.length
    assert lengths == {p.doc_id: p.doc_tokens for p in pieces}
    assert set(lengths) == set(range(200)) - {5} - set(range(3, 200, 10)) | {300}


def test_stages_take_empty_tables(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    assert all(stage(spark, docs, corpus).count() == 0 for _, stage in corpus_pipeline.STAGES)
