"""Response times, reputation ages and cascading deletes against plain Python over the same tables."""

from statistics import mean, median

from soclake.operators import alert_state, incidents
from soclake.operators.intel import feed_abuse, latest_status
from soclake.plans import queries
from soclake.sources.tables import Tables


def test_first_responses_per_priority(spark, small_dir):
    t, first, groups = Tables(spark, small_dir), {}, {}
    for r in incidents.validate_commands(t.incident_commands, t.incident_store).filter("accepted").collect():
        first[r.incident_id] = min(first.get(r.incident_id, r.ts), r.ts)
    for r in t.incident_store.collect():
        groups.setdefault(r.priority, []).append((first[r.incident_id] - r.created_at).total_seconds() / 60 if r.incident_id in first else None)
    found = {r.priority: r for r in queries.incident_sla(spark, small_dir).collect()}
    assert set(found) == set(groups)
    for priority, all_minutes in groups.items():
        minutes, r = [m for m in all_minutes if m is not None], found[priority]
        assert (r.incidents, r.responded) == (len(all_minutes), len(minutes))
        if minutes:
            assert abs(r.mean_minutes - mean(minutes)) < 1e-6 and abs(r.median_minutes - median(minutes)) < 1e-6


def test_newest_response_per_provider(spark, small_dir):
    t = Tables(spark, small_dir)
    found = {(r.provider, r.ip): r for r in queries.intel_freshness(spark, small_dir).collect()}
    newest = {}
    for r in t.intel_responses.select("provider", "ip", "fetched_at").collect():
        newest[r.provider, r.ip] = max(newest.get((r.provider, r.ip), r.fetched_at), r.fetched_at)
    assert {k: r.fetched_at for k, r in found.items()} == newest
    for provider in ("abuse", "geo"):
        assert {r.ip: r.ok for r in latest_status(t.intel_responses, provider).collect() if ("%s" % provider, r.ip) in found} == {ip: r.ok for (p, ip), r in found.items() if p == provider}
    assert feed_abuse(t.intel_responses).count() == sum(p == "abuse" for p, _ in found)


def test_cascading_deletes(spark, small_dir):
    t = Tables(spark, small_dir)
    live = {r.alert_id for r in alert_state.apply_alert_commands(t.alert_store, t.alert_commands).collect()}
    left = {r.incident_id: r.alert_id for r in incidents.apply_incident_commands(t.incident_store, t.incident_commands).collect()}
    kept = {i for i, a in left.items() if a in live}
    expected = {("incident_store", i, a) for i, a in left.items() if i not in kept}
    expected |= {("incident_log", str(r.activity_id), r.incident_id) for r in t.incident_log.collect() if r.incident_id not in kept}
    assert {tuple(r) for r in queries.cascade_deletes(spark, small_dir).collect()} == expected
