"""Indicator sightings against plain Python over the same alerts."""

import pytest

from soclake.operators.ingest import ioc_extract
from soclake.plans import queries
from soclake.sources.tables import Tables
from tests.conftest import data_dir

FOUND_AS = {"ip": "ip", "scanner": "ip", "sender": "email", "domain": "domain", "url": "url", "hash": "hash"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sightings(spark, folder):
    t = Tables(spark, data_dir(folder))
    received = {r.seq: r.received_at for r in t.alert_inbox.select("seq", "received_at").collect()}
    seen = {}
    for r in ioc_extract(t.alert_inbox).collect():
        seen.setdefault((r.kind, r.value.strip().lower()), {})[r.seq] = r.alert_id
    expected = []
    for r in t.indicator_list.collect():
        rows = seen.get((FOUND_AS.get(r.kind), (r.value or "").strip().lower()), {})
        times = [received[seq] for seq in rows]
        expected.append((r.indicator_id, len(rows), len(set(rows.values()) - {None}), min(times, default=None), max(times, default=None)))
    found = queries.indicator_sightings(spark, data_dir(folder)).select("indicator_id", "sightings", "alerts", "first_seen", "last_seen")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert any(r[1] for r in expected)
