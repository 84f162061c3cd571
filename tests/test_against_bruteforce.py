"""The Spark jobs against row-at-a-time Python versions on small and odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from soclake.plans import queries as Q
from soclake.sources.tables import Tables
from tests import bruteforce


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, "sf0.001"), os.path.join(root, "odd")]


@pytest.mark.parametrize("tables_dir", _dirs())
def test_triage_decisions(spark, tables_dir):
    exp = bruteforce.triage(tables_dir)
    got = {r.alert_id: (r.severity, r.risk_score, r.risk_level, r.action_taken, r.enriched)
           for r in Q._frames(spark, tables_dir).triaged.collect()}
    assert set(got) == set(exp)
    diff = {k: (got[k], exp[k]) for k in exp if got[k] != exp[k]}
    assert not diff, list(diff.items())[:5]


@pytest.mark.parametrize("tables_dir", _dirs())
def test_incident_fold_equals_replay(spark, tables_dir):
    exp = bruteforce.fold_incidents(tables_dir)
    cols = ("incident_status", "assigned_to", "analyst_notes", "updated_at", "resolved_at")
    rows = Q.incidents.apply_incident_commands(spark.read.parquet(f"{tables_dir}/incident_store.parquet"),
                                               spark.read.parquet(f"{tables_dir}/incident_commands.parquet")).collect()
    got = {r.incident_id: tuple(r[c] for c in cols) for r in rows}
    assert set(got) == set(exp)
    norm = {k: tuple(v[c].replace(tzinfo=None) if hasattr(v[c], "tzinfo") and v[c] is not None else v[c] for c in cols)
            for k, v in exp.items()}
    diff = {k: (got[k], norm[k]) for k in norm if got[k] != norm[k]}
    assert not diff, list(diff.items())[:3]


def test_ingest_counts_add_up(spark, small_dir):
    f = Q._frames(spark, small_dir)
    assert f.parsed.count() == Tables(spark, small_dir).alert_inbox.count() == f.quarantine.count() + f.candidates.count()
    assert f.firsts.agg(F.sum("copies")).first()[0] == f.candidates.count()
    assert f.firsts.where("not stored").count() == f.triaged.count()
