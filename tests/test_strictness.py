"""Bodies that are not exactly one JSON object, empty batches, and repeated or differing batches."""

import tempfile

from pyspark.sql import functions as F

from soclake.operators.ingest import alert_parse
from soclake.operators.intel import feed_abuse, provider_context, refresh_intel
from soclake.plans import jobs
from soclake.plans.triage import TriagePaths, run_triage
from soclake.sources import writers
from soclake.sources.tables import Tables
from soclake.streaming.triage_stream import stream_dedup_windowed, stream_triage

# Deliberately broken bodies, made up for the tests.
NOT_ONE_OBJECT = ['{"alert_id":"a"}{"alert_id":"b"}', '{"alert_id":"a"} x}', "{'alert_id':'a'}", '{"alert_id":NaN}', '{"alert_id":"a"},{}', '{"alert_id":"a"', "[]", "", '{"a":1}]', '{"alert_id":"a"}] x}', '{"alert_id":"a"},{"alert_id":"b"}] {}', '"a"', "7"]


def test_only_single_objects_are_parsed(spark):
    rows = [(i, b) for i, b in enumerate([*NOT_ONE_OBJECT, ' {"alert_id":"a","severity":7}\n'])]
    found = alert_parse(spark.createDataFrame(rows, "seq long, payload string")).orderBy("seq").collect()
    assert [r.malformed for r in found] == [True] * len(NOT_ONE_OBJECT) + [False]
    assert (found[-1].alert_id, found[-1].severity) == ("a", "7")


def test_provider_bodies_are_single_objects(spark):
    good = '{"data":{"abuseConfidenceScore":90}}'
    rows = [("abuse", f"10.0.0.{i}", b) for i, b in enumerate([good, good + " x}", good + good, good + ",", good + "] x}", '{"data":{"abuseConfidenceScore":9},"data":{"abuseConfidenceScore":90}}'])]
    rows += [("exposure", "10.0.0.9", '{"ports":[80,"443",null,22],"hostnames":["a",7],"vulns":["v",7,null]}'), ("exposure", "10.0.0.8", '{"ports":[1],"vulns":{"b":{},"a":1}}'), ("exposure", "10.0.0.7", '{"ports":[1]}] x}')]
    rows += [("noise", "10.0.0.9", '{"noise":false,"noise":true,"classification":" Benign "}'), ("noise", "10.0.0.8", '{"noise":true}] x}')]
    intel = spark.createDataFrame(rows, "provider string, ip string, body string").withColumn("http_status", F.lit(200)).withColumn("fetched_at", F.current_timestamp())
    assert {r.ip: r.abuse_score for r in feed_abuse(intel).collect()} == {"10.0.0.0": 90} | {f"10.0.0.{i}": 0 for i in range(1, 6)}
    exposed = {r.ip: (r.ports, r.vulns, r.hostnames) for r in provider_context(intel, "exposure").collect() if r.ip > "10.0.0.6"}
    assert exposed == {"10.0.0.9": ([80, 22], ["v"], ["a"]), "10.0.0.8": ([1], ["a", "b"], []), "10.0.0.7": ([], [], [])}
    noise = {r.ip: (r.seen, r.noise, r.classification) for r in provider_context(intel, "noise").collect() if r.ip > "10.0.0.7"}
    assert noise == {"10.0.0.9": (True, True, "benign"), "10.0.0.8": (False, False, "unknown")}


def test_batches_of_a_day_stay_apart(spark, small_dir):
    t, path = Tables(spark, small_dir), tempfile.mkdtemp() + "/alerts"
    odd, even = (t.alert_inbox.where(F.col("seq") % 2 == k) for k in (1, 0))
    first = jobs.append_alerts(spark, odd, t.alert_store, path).count()
    both = jobs.append_alerts(spark, even, t.alert_store, path).count()
    assert both == jobs.new_alert_rows(t.alert_inbox, t.alert_store).count() > first
    assert jobs.append_alerts(spark, odd, t.alert_store, path).count() == both


def test_each_incident_is_created_once(spark, small_dir):
    t, path = Tables(spark, small_dir), tempfile.mkdtemp() + "/activity"
    jobs.seed_table(t.incident_log, path)
    new = jobs.new_alert_rows(t.alert_inbox, t.alert_store).count()
    for batch in (t.alert_inbox.where("seq % 2 = 1"), t.alert_inbox, t.alert_inbox.where("seq % 2 = 1")):
        found = jobs.append_creation_activity(spark, batch, t.alert_store, path)
    assert found.count() == found.select("activity_id").distinct().count() == t.incident_log.count() + new


def test_nothing_accepted(spark, small_dir):
    t, root = Tables(spark, small_dir), tempfile.mkdtemp()
    inbox = t.alert_inbox.withColumn("payload", F.lit("{"))
    counts = run_triage(spark, inbox, refresh_intel(t.intel_responses), t.alert_store, TriagePaths(root))
    assert counts == {"inbox": inbox.count(), "accepted": 0, "quarantined": inbox.count(), "duplicates": 0}
    assert writers.read_written(spark, f"{root}/run_counts").first().accepted == 0
    assert writers.read_written(spark, f"{root}/alerts").count() == 0
    assert jobs.run_alert_commands(spark, t.alert_store.limit(0), t.alert_commands, tempfile.mkdtemp()).count() == 0
    assert jobs.run_incident_commands(spark, t.incident_store.limit(0), t.incident_commands, tempfile.mkdtemp()).count() == 0
    source = tempfile.mkdtemp() + "/inbox"
    inbox.write.parquet(source)
    assert stream_triage(spark, source, t.intel_responses, t.alert_store, tempfile.mkdtemp()).count() == 0


def test_windowed_dedup_keeps_first_copies(spark):
    rows = [(i, f"2026-03-01 10:{i % 60:02d}:00", '{"alert_id":"a%d","alert_type":"t","source_ip":"s"}' % (i % 50)) for i in range(200)]
    source = tempfile.mkdtemp() + "/inbox"
    frame = spark.createDataFrame(rows, "seq long, at string, payload string").select("seq", F.to_timestamp("at").alias("received_at"), "payload")
    frame.repartition(7).write.parquet(source)
    assert sorted(r.seq for r in stream_dedup_windowed(spark, source, tempfile.mkdtemp()).collect()) == list(range(50))
