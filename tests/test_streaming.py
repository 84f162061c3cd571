"""Streaming jobs end equal to their batch twins across micro-batches and a restart."""

import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from soclake.operators.incidents import apply_incident_commands
from soclake.operators.intel import refresh_intel
from soclake.plans import queries as Q
from soclake.streaming.incident_stream import stream_incident_state
from soclake.streaming.intel_stream import stream_intel_refresh
from soclake.sources import writers
from soclake.streaming import triage_stream
from soclake.streaming.triage_stream import stream_audit_events, stream_dedup, stream_dedup_windowed, stream_triage
from tests.helpers import rows_of_spark


def _split(src: str, parts: int, order: str) -> str:
    """Lay a table out as several files (one per micro-batch) in a new folder, a second apart: streams read by age."""
    out = tempfile.mkdtemp(prefix="soclake-stream-in-")
    t = pq.read_table(src).sort_by(order)
    step = -(-t.num_rows // parts)
    now = time.time()
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (now, now + i - parts))
    return out


def _root():
    return tempfile.mkdtemp(prefix="soclake-stream-out-")


def test_stream_triage_equals_batch(spark, small_dir):
    src = _split(f"{small_dir}/alert_inbox.parquet", 3, "seq")
    intel = spark.read.parquet(f"{small_dir}/intel_responses.parquet")
    store = spark.read.parquet(f"{small_dir}/alert_store.parquet")
    got = stream_triage(spark, src, intel, store, _root(), max_files_per_trigger=1)
    exp = Q._frames(spark, small_dir).triaged
    assert rows_of_spark(got.select(*exp.columns)) == rows_of_spark(exp)


def test_stream_dedup_survives_restart(spark, small_dir):
    parts = _split(f"{small_dir}/alert_inbox.parquet", 4, "seq")
    store = spark.read.parquet(f"{small_dir}/alert_store.parquet")
    root = _root()
    src = tempfile.mkdtemp(prefix="soclake-stream-arrivals-")
    files = sorted(os.listdir(parts))
    # The first run sees half the files; the second run resumes from the checkpoint.
    for f in files[:2]:
        shutil.copy(os.path.join(parts, f), src)
    stream_dedup(spark, src, store, root, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(os.path.join(parts, f), src)
    got = stream_dedup(spark, src, store, root, max_files_per_trigger=1)
    exp = Q.alert_dedup(spark, small_dir).filter("outcome = 'kept'").select("alert_id", "seq")
    assert rows_of_spark(got.select("alert_id", "seq")) == rows_of_spark(exp)


def test_stream_incident_state_equals_fold(spark, small_dir):
    src = _split(f"{small_dir}/incident_commands.parquet", 3, "ts")
    incidents = spark.read.parquet(f"{small_dir}/incident_store.parquet")
    got = stream_incident_state(spark, src, incidents, _root(), max_files_per_trigger=1)
    exp = apply_incident_commands(incidents, spark.read.parquet(f"{small_dir}/incident_commands.parquet"))
    assert rows_of_spark(got.select(*exp.columns)) == rows_of_spark(exp)


def test_stream_intel_refresh_equals_batch(spark, small_dir):
    src = _split(f"{small_dir}/intel_responses.parquet", 3, "ip")
    got = stream_intel_refresh(spark, src, _root(), max_files_per_trigger=1)
    exp = refresh_intel(spark.read.parquet(f"{small_dir}/intel_responses.parquet"))
    assert rows_of_spark(got.select(*exp.columns)) == rows_of_spark(exp)


def test_stream_audit_events_after_a_failure(spark, small_dir, monkeypatch):
    src = _split(f"{small_dir}/alert_inbox.parquet", 3, "seq")
    intel = spark.read.parquet(f"{small_dir}/intel_responses.parquet")
    store = spark.read.parquet(f"{small_dir}/alert_store.parquet")
    root, write = _root(), writers.write_batch

    def breaks(df, path, batch_id, day_of=None):
        """Fails in the second micro-batch, after half of its events."""
        if path.endswith("audit_events") and batch_id == "1":
            write(df.where("event_type < 'B'"), path, batch_id, day_of)
            raise OSError("the disk is full")
        write(df, path, batch_id, day_of)

    monkeypatch.setattr(triage_stream.writers, "write_batch", breaks)
    with pytest.raises(Exception, match="the disk is full"):
        stream_audit_events(spark, src, intel, store, root, max_files_per_trigger=1)
    tables = [writers.read_written(spark, f"{root}/{t}", finished_in=f"{root}/run_counts") for t in ("audit_events", "alerts", "incidents")]
    events, alerts, incidents = ({r[0] for r in t.select("alert_id").collect()} for t in tables)
    assert events == alerts == incidents != set()
    assert len(events) < writers.read_written(spark, f"{root}/alerts").count()

    monkeypatch.setattr(triage_stream.writers, "write_batch", write)
    got = stream_audit_events(spark, src, intel, store, root, max_files_per_trigger=1)
    exp = Q.audit_events(spark, small_dir)
    assert rows_of_spark(got.select(*exp.columns)) == rows_of_spark(exp)


def test_windowed_dedup_forgets_after_an_hour(spark):
    # Made-up alerts: copies after 50 minutes, 3 hours and, much too late, at the end.
    minutes = [("a", 0), ("b", 5), ("a", 50), ("c", 90), ("a", 230), ("c", 231), ("d", 232), ("e", 233), ("late", 10), ("f", 234)]
    body = '{"alert_id":"%s","alert_type":"t","source_ip":"s"}'
    rows = spark.createDataFrame([(i, m, body % k) for i, (k, m) in enumerate(minutes)], "seq long, m int, payload string").select(
        "seq", (F.lit("2026-03-01 00:00:00").cast("timestamp") + F.make_dt_interval(mins="m")).alias("received_at"), "payload")
    whole = tempfile.mkdtemp() + "/inbox"
    rows.coalesce(1).write.parquet(whole)
    root = _root()
    found = stream_dedup_windowed(spark, _split(whole, 5, "seq"), root, max_files_per_trigger=1)
    assert sorted(r.seq for r in found.collect()) == [0, 1, 3, 4, 5, 6, 7, 9]
    state = spark.read.format("statestore").load(f"{root}/_checkpoints/windowed").select("key.alert_id").distinct()
    assert {r.alert_id for r in state.collect()} == {"a", "c", "d", "e", "f"}
