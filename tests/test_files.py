"""Reading raw alert files, the CSV report, and jobs that write tables of their own."""

import csv
import glob
import io

import pytest

from soclake.operators.audit import audit_retention
from soclake.operators.ingest import ingest_alerts
from soclake.plans import jobs, queries
from soclake.sources import writers
from soclake.sources.files import CSV_HEADER, read_alert_files, read_incident_csv, write_incident_csv
from soclake.sources.tables import Tables


@pytest.mark.parametrize("whole_files", [False, True])
def test_alert_files(spark, tmp_path, whole_files):
    # Made-up alerts, one of them cut off.
    bodies = ['{"alert_id": "A1", "severity": "high"}', '{"alert_id": "A2"', '{"alert_id": "A3", "failed_attempts": 4}']
    if whole_files:
        bodies[0] = bodies[0].replace(", ", ",\n")
        for i, body in enumerate(bodies):
            (tmp_path / f"{i}.json").write_text(body)
    else:
        (tmp_path / "alerts.jsonl").write_text("\n".join([*bodies[:2], "", bodies[2]]) + "\n")
    rows = ingest_alerts(read_alert_files(spark, str(tmp_path), whole_files)).collect()
    assert {(r.alert_id, r.malformed, r.failed_attempts, r.raw) for r in rows} == {
        ("A1", False, None, bodies[0]), (None, True, None, bodies[1]), ("A3", False, 4, bodies[2])}
    assert len({r.seq for r in rows}) == 3 and all(r.received_at for r in rows)


def test_csv_report_keeps_every_character(spark, tmp_path):
    # Made-up titles with the characters that CSV treats specially.
    titles = ['a,b', 'say "hi"', '"', ' padded ', 'back\\slash\\', 'two\nlines', 'two\r\nlines', 'old\rmac', '', None, '#x', "\\\"", 'ümlaut', ',"\n"']
    rows = [(f"INC-{i}", i, t, f"2026-01-01 00:00:{i // 2:02d}") for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, "incident_id string, seq long, title string, at string").selectExpr(
        "incident_id", "seq", "'A' as alert_id", "title", "'P1' as priority", "'NEW' as incident_status", "cast(null as string) as assigned_to", "cast(at as timestamp) as created_at")
    path = str(tmp_path / "report")
    write_incident_csv(df.repartition(5), path)
    found = sorted(read_incident_csv(spark, path).collect(), key=lambda r: r.position)
    expected = [(i, "A", t or "", "P1", "NEW", "", at) for i, _, t, at in reversed(rows)]
    assert [tuple(r)[:7] for r in found] == expected
    assert [r.position for r in found] == list(range(1, len(rows) + 1))
    written = "".join(open(p, newline="", encoding="utf-8").read() for p in sorted(glob.glob(f"{path}/part-*")))
    assert list(csv.reader(io.StringIO(written, newline=""))) == [list(CSV_HEADER), *map(list, expected)]


def test_csv_report_of_all_incidents(spark, small_dir):
    stored = sorted(Tables(spark, small_dir).incident_store.collect(), key=lambda r: (r.created_at, r.seq), reverse=True)
    found = sorted(queries.export_csv(spark, small_dir).collect(), key=lambda r: r.position)
    assert [(r.incident_id, r.title, r.assigned_to) for r in found] == [(r.incident_id, r.title or "", r.assigned_to or "") for r in stored]


def test_appended_rows_are_written_once(spark, tmp_path):
    def events(*ids):
        return spark.createDataFrame([(i, "2026-01-01 10:00:00") for i in ids], "event_id string, at string").selectExpr("event_id", "cast(at as timestamp) as event_time")

    path = str(tmp_path / "audit")
    for batch, ids in (("1", "ab"), ("2", "bc"), ("1", "ab"), ("2", "bc")):
        found = jobs.append_rows(spark, events(*ids), path, batch, "event_id", day_of="event_time")
    assert sorted(r.event_id for r in found.collect()) == ["a", "b", "c"]


def test_daily_retention_keeps_each_event_in_one_tier(spark, small_dir, tmp_path):
    trail = Tables(spark, small_dir).audit_trail
    days = ["2026-01-01", "2026-03-12", "2026-03-20", "2026-03-29"]
    for since, day in (*zip(days, days[1:3]), (days[1], days[2]), (days[2], days[3])):  # one run is repeated; each gets some old events again
        new = trail.where(f"event_time < '{day}' and (event_time >= '{since}' or hash(event_id) % 5 = 0)")
        found = jobs.split_audit_log(spark, new, str(tmp_path), f"{day}T00:00:00Z")
        expected = audit_retention(trail.where(f"event_time < '{day}'"), f"{day}T00:00:00Z").select("event_id", "event_day", "tier")
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_rejected_commands_are_written(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    judged = jobs.record_commands(spark, jobs.validate_commands(t.incident_commands, t.incident_store), str(tmp_path), "1")
    rejected = writers.read_written(spark, f"{tmp_path}/rejected_commands")
    assert {(r.seq, *r.reasons) for r in rejected.collect()} == {(r.seq, *r.reasons) for r in judged.filter("not accepted").collect()} != set()
