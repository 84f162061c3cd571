"""The query catalog: every job of the engine as a function of (spark, tables_dir).

``tables_dir`` is a folder holding the stored tables as ``<name>.parquet``
(see ``soclake.sources.tables``). Each function builds the lazy plan over
those tables and returns the result DataFrame; jobs that write tables write
them to a fresh folder under the shared working folder (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soclake.functions import payload as P
from soclake.operators import alert_state, analytics, audit, incidents, ingest, intel, response, scoring, sessions
from soclake.plans import jobs
from soclake.plans.triage import (
    ALERT_TABLE_COLUMNS, TriagePaths, action_outbox as _outbox, incident_derive as _incident_derive,
    run_triage, triage_tables,
)
from soclake.session import apply_engine_conf, new_run_dir
from soclake.sources import writers
from soclake.sources.files import read_incident_csv, write_incident_csv
from soclake.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    apply_engine_conf(spark)
    return Tables(spark, tables_dir)


def _frames(spark, tables_dir, extra_fields=()):
    t = _t(spark, tables_dir)
    return triage_tables(t.alert_inbox, t.intel_responses, t.alert_store, extra_fields)


# ---- ingest ---------------------------------------------------------------

def alert_parse(spark, tables_dir):
    return ingest.alert_parse(_t(spark, tables_dir).alert_inbox)


def alert_normalize(spark, tables_dir):
    return ingest.alert_normalize(ingest.alert_parse(_t(spark, tables_dir).alert_inbox))


def alert_quarantine(spark, tables_dir):
    """Write the rejected alerts with their reasons to a table of their own and return it."""
    inbox = _t(spark, tables_dir).alert_inbox
    rejected = ingest.alert_quarantine(ingest.parse_inbox(inbox.select("seq", "received_at", "payload"), P.CORE_FIELDS))
    return jobs.append_rows(spark, rejected, f"{new_run_dir(spark, 'quarantine')}/quarantine", writers.batch_of(inbox), "seq")


def alert_dedup(spark, tables_dir):
    t = _t(spark, tables_dir)
    parsed = ingest.parse_inbox(t.alert_inbox.select("seq", "received_at", "payload"), P.CORE_FIELDS)
    return ingest.alert_dedup(ingest.candidates(parsed), t.alert_store)


def ingest_alerts(spark, tables_dir):
    return ingest.ingest_alerts(_t(spark, tables_dir).alert_inbox)


def dialect_unify(spark, tables_dir):
    return ingest.dialect_unify(_t(spark, tables_dir).alert_inbox)


def contract_check(spark, tables_dir):
    return ingest.contract_check(_t(spark, tables_dir).alert_inbox)


def ioc_extract(spark, tables_dir):
    return ingest.ioc_extract(_t(spark, tables_dir).alert_inbox)


def ip_classify(spark, tables_dir):
    from soclake.functions.ip import screen_reason
    from soclake.functions.text import strip_ws
    p = ingest.alert_parse(_t(spark, tables_dir).alert_inbox).filter(~F.col("malformed"))
    reason = screen_reason(F.col("attacker_ip"))
    return p.select("seq", "attacker_ip", strip_ws(F.col("attacker_ip")).alias("ip"),
                    (reason == F.lit("Valid")).alias("is_valid"), reason.alias("reason"))


def severity_score(spark, tables_dir):
    p = ingest.alert_parse(_t(spark, tables_dir).alert_inbox).filter(~F.col("malformed"))
    return scoring.severity_score(p)


# ---- feeds ----------------------------------------------------------------

def feed_sanitize(spark, tables_dir):
    return intel.feed_sanitize(_t(spark, tables_dir).intel_responses)


def feed_abuse(spark, tables_dir):
    return intel.feed_abuse(_t(spark, tables_dir).intel_responses)


def feed_engines(spark, tables_dir):
    return intel.feed_engines(_t(spark, tables_dir).intel_responses)


def feed_geo(spark, tables_dir):
    return intel.feed_geo(_t(spark, tables_dir).intel_responses)


def engine_score(spark, tables_dir):
    return intel.engine_score_table(_t(spark, tables_dir).intel_responses)


def refresh_intel(spark, tables_dir):
    current = intel.refresh_intel(_t(spark, tables_dir).intel_responses)
    return jobs.write_intel(spark, current, f"{new_run_dir(spark, 'intel')}/intel_current")


def enrich_alerts(spark, tables_dir):
    return scoring.enrich_view(_frames(spark, tables_dir).wide)


def intel_coverage(spark, tables_dir):
    f = _frames(spark, tables_dir)
    ips = scoring.enriched_only(f.wide).select("ip")
    return intel.intel_coverage(ips, _t(spark, tables_dir).intel_responses)


def _context(spark, tables_dir, provider):
    f = _frames(spark, tables_dir)
    ctx = intel.provider_context(_t(spark, tables_dir).intel_responses, provider)
    return scoring.enriched_only(f.wide).select("alert_id", "ip").join(ctx, "ip", "left")


def noise_context(spark, tables_dir):
    j = _context(spark, tables_dir, "noise")
    return j.select("alert_id", "ip", F.coalesce("seen", F.lit(False)).alias("seen"),
                    F.coalesce("noise", F.lit(False)).alias("noise"), F.coalesce("riot", F.lit(False)).alias("riot"),
                    F.coalesce("classification", F.lit("unknown")).alias("classification"), "noise_priority")


def exposure_context(spark, tables_dir):
    j = _context(spark, tables_dir, "exposure")
    return j.select("alert_id", "ip",
                    F.coalesce("ports", F.array().cast("array<int>")).alias("ports"),
                    F.coalesce("vulns", F.array().cast("array<string>")).alias("vulns"),
                    F.coalesce("hostnames", F.array().cast("array<string>")).alias("hostnames"))


def provider_bands(spark, tables_dir):
    from soclake import config
    from soclake.functions.risk import band
    e = scoring.enriched_only(_frames(spark, tables_dir).wide)
    return e.groupBy(band(F.col("abuse_score"), config.ABUSE_BANDS).alias("abuse_band"),
                     band(F.col("virustotal_score"), config.ENGINE_BANDS).alias("engine_band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("alerts"))


# ---- scoring and routing --------------------------------------------------

def triage(spark, tables_dir):
    """Run the batch triage job (writes every table) and return the accepted alerts."""
    t = _t(spark, tables_dir)
    paths = TriagePaths(new_run_dir(spark, "triage"))
    current = jobs.write_intel(spark, intel.refresh_intel(t.intel_responses), paths.intel)
    run_triage(spark, t.alert_inbox, current, t.alert_store, paths)
    return scoring.triage_view(spark.read.parquet(paths.stage))


def triage_summary(spark, tables_dir):
    return scoring.triage_summary(_frames(spark, tables_dir).triaged)


def risk_score(spark, tables_dir):
    return scoring.risk_score_view(_frames(spark, tables_dir).wide)


def risk_level(spark, tables_dir):
    return scoring.risk_level_view(_frames(spark, tables_dir).wide)


def risk_factors(spark, tables_dir):
    return scoring.risk_factors_view(_frames(spark, tables_dir).wide)


def recommended_action(spark, tables_dir):
    return scoring.recommended_action_view(_frames(spark, tables_dir).wide)


def risk_fallback(spark, tables_dir):
    return scoring.risk_fallback_view(_frames(spark, tables_dir).wide)


def playbook_select(spark, tables_dir):
    return scoring.playbook_view(_frames(spark, tables_dir).wide)


def action_outbox(spark, tables_dir):
    """Write one instruction per accepted alert for the responders and return the outbox."""
    rows = _outbox(_frames(spark, tables_dir).triaged)
    batch = writers.batch_of(_t(spark, tables_dir).alert_inbox)
    return jobs.append_rows(spark, rows, f"{new_run_dir(spark, 'outbox')}/action_outbox", batch, "alert_id")


def incident_derive(spark, tables_dir):
    return _incident_derive(_frames(spark, tables_dir).triaged)


def type_playbooks(spark, tables_dir):
    f = _frames(spark, tables_dir)
    return response.type_playbooks(f.wide.select("alert_id", "alert_type", "severity_canon", "action_taken", "risk_level"))


def scanner_suppress(spark, tables_dir):
    t = _t(spark, tables_dir)
    return response.scanner_suppress(_frames(spark, tables_dir).triaged, t.indicator_list)


def severity_escalate(spark, tables_dir):
    f = _frames(spark, tables_dir, ("destination_ip",))
    w = f.wide.withColumnRenamed("destination_ip", "destination_ip_raw").filter(F.col("destination_ip_raw").isNotNull())
    return response.severity_escalate(w, _t(spark, tables_dir).indicator_list)


def url_reputation(spark, tables_dir):
    t = _t(spark, tables_dir)
    return response.url_reputation(ingest.ioc_extract(t.alert_inbox), t.indicator_list)


def indicator_sightings(spark, tables_dir):
    """Look back through the whole inbox for every known indicator."""
    t = _t(spark, tables_dir)
    return response.indicator_sightings(t.alert_inbox, ingest.ioc_extract(t.alert_inbox), t.indicator_list)


def enrichment_accuracy(spark, tables_dir):
    from soclake.functions.text import is_blank, strip_ws
    f = _frames(spark, tables_dir, ("expected_enrichment_result",))
    e = f.wide.filter(~is_blank(F.col("expected_enrichment_result")))
    return e.groupBy(F.lower(strip_ws(F.col("expected_enrichment_result"))).alias("expected"), "risk_level").agg(
        F.count(F.lit(1)).cast("bigint").alias("alerts"))


def attacker_top_k(spark, tables_dir, k: int = 10):
    e = scoring.enriched_only(_frames(spark, tables_dir).wide)
    top = e.groupBy("ip").agg(F.count(F.lit(1)).cast("bigint").alias("alerts")).orderBy(
        F.col("alerts").desc(), F.col("ip").asc()).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(F.col("alerts").desc(), F.col("ip").asc())).cast("bigint"))


def attack_sessions(spark, tables_dir):
    """Accepted alerts grouped into attacks, so that analysts look into one attack instead of many alerts."""
    return sessions.attack_sessions(scoring.enriched_only(_frames(spark, tables_dir).wide))


def rescore_alerts(spark, tables_dir):
    """Where stored alerts would get another risk level or response with today's reputation."""
    t = _t(spark, tables_dir)
    return scoring.rescore_alerts(t.alert_store, intel.refresh_intel(t.intel_responses))


def audit_events(spark, tables_dir):
    """Append the triage stages' events to an audit table, by UTC day, and return it."""
    rows = audit.audit_events(_frames(spark, tables_dir).wide)
    batch = writers.batch_of(_t(spark, tables_dir).alert_inbox)
    return jobs.append_rows(spark, rows, f"{new_run_dir(spark, 'audit')}/audit_events", batch, "event_id", day_of="event_time")


# ---- stored-table writes --------------------------------------------------

def write_alerts(spark, tables_dir):
    t = _t(spark, tables_dir)
    path = f"{new_run_dir(spark, 'alerts')}/alerts"
    jobs.seed_table(t.alert_store.select(*ALERT_TABLE_COLUMNS), path)
    return jobs.append_alerts(spark, t.alert_inbox, t.alert_store, path)


def write_incidents(spark, tables_dir):
    t = _t(spark, tables_dir)
    path = f"{new_run_dir(spark, 'incidents')}/incidents"
    jobs.seed_table(t.incident_store.select(*incidents.INCIDENT_COLUMNS), path)
    return jobs.append_incidents(spark, t.alert_inbox, t.alert_store, path)


def write_activity(spark, tables_dir):
    t = _t(spark, tables_dir)
    path = f"{new_run_dir(spark, 'activity')}/incident_activity"
    jobs.seed_table(t.incident_log, path)
    return jobs.append_creation_activity(spark, t.alert_inbox, t.alert_store, path)


# ---- incident and alert commands ------------------------------------------

def command_validate(spark, tables_dir):
    """Judge every analyst command on incidents; the rejected ones are written with their reasons."""
    t = _t(spark, tables_dir)
    judged = jobs.record_commands(spark, incidents.validate_commands(t.incident_commands, t.incident_store),
                                  new_run_dir(spark, "commands"), writers.batch_of(t.incident_commands))
    return judged.select("seq", "incident_id", "op", "channel", "reasons", "accepted")


def activity_derive(spark, tables_dir):
    t = _t(spark, tables_dir)
    return incidents.activity_derive(incidents.validate_commands(t.incident_commands, t.incident_store))


def apply_incident_commands(spark, tables_dir):
    t = _t(spark, tables_dir)
    return jobs.run_incident_commands(spark, t.incident_store, t.incident_commands, new_run_dir(spark, "incident-commands"),
                                      existing_activity=t.incident_log)


def apply_alert_commands(spark, tables_dir):
    t = _t(spark, tables_dir)
    return jobs.run_alert_commands(spark, t.alert_store, t.alert_commands, new_run_dir(spark, "alert-commands"))


def incident_set_status(spark, tables_dir):
    t = _t(spark, tables_dir)
    return incidents.incident_set_status(t.incident_store, t.incident_commands)


def incident_assign(spark, tables_dir):
    t = _t(spark, tables_dir)
    return incidents.incident_assign(t.incident_store, t.incident_commands)


def incident_add_note(spark, tables_dir):
    t = _t(spark, tables_dir)
    return incidents.incident_add_note(t.incident_store, t.incident_commands)


def incident_resolve(spark, tables_dir):
    t = _t(spark, tables_dir)
    return incidents.incident_resolve(t.incident_store, t.incident_commands)


def incident_delete(spark, tables_dir):
    t = _t(spark, tables_dir)
    return incidents.incident_delete(t.incident_store, t.incident_commands)


def alert_set_status(spark, tables_dir):
    t = _t(spark, tables_dir)
    return alert_state.alert_set_status(t.alert_store, t.alert_commands)


def alert_set_action(spark, tables_dir):
    t = _t(spark, tables_dir)
    return alert_state.alert_set_action(t.alert_store, t.alert_commands)


def alert_delete(spark, tables_dir):
    t = _t(spark, tables_dir)
    return alert_state.alert_delete(t.alert_store, t.alert_commands)


def alerts_lookup(spark, tables_dir):
    t = _t(spark, tables_dir)
    return alert_state.alerts_lookup(t.alert_store, t.alert_commands)


def incidents_lookup(spark, tables_dir):
    t = _t(spark, tables_dir)
    return incidents.incidents_lookup(t.incident_store, t.incident_commands)


def incident_exists(spark, tables_dir):
    t = _t(spark, tables_dir)
    return incidents.incident_exists(t.incident_store, t.incident_commands)


# ---- dashboards, lists and reports ----------------------------------------

def _alerts(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir).alert_store


def _incidents(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir).incident_store


def kpi_total_alerts(spark, tables_dir):
    return analytics.kpi_total_alerts(_alerts(spark, tables_dir))


def kpi_high_risk(spark, tables_dir):
    return analytics.kpi_high_risk(_alerts(spark, tables_dir))


def kpi_critical(spark, tables_dir):
    return analytics.kpi_critical(_alerts(spark, tables_dir))


def kpi_playbook_runs(spark, tables_dir):
    return analytics.kpi_playbook_runs(_alerts(spark, tables_dir))


def kpi_blocked_ips(spark, tables_dir):
    return analytics.kpi_blocked_ips(_alerts(spark, tables_dir))


def kpi_open_incidents(spark, tables_dir):
    return analytics.kpi_open_incidents(_incidents(spark, tables_dir))


def severity_distribution(spark, tables_dir):
    return analytics.severity_distribution(_alerts(spark, tables_dir))


def status_distribution(spark, tables_dir):
    return analytics.status_distribution(_incidents(spark, tables_dir))


def daily_alerts(spark, tables_dir):
    return analytics.daily_alerts(_alerts(spark, tables_dir))


def risk_distribution(spark, tables_dir):
    return analytics.risk_distribution(_alerts(spark, tables_dir))


def incident_cards(spark, tables_dir):
    return analytics.incident_cards(_incidents(spark, tables_dir))


def dashboard_snapshot(spark, tables_dir):
    return analytics.dashboard_snapshot(_alerts(spark, tables_dir), _incidents(spark, tables_dir))


def analyst_workload(spark, tables_dir):
    return analytics.analyst_workload(_incidents(spark, tables_dir))


def list_alerts(spark, tables_dir):
    return analytics.list_alerts(_alerts(spark, tables_dir))


def recent_alerts(spark, tables_dir):
    return analytics.recent_alerts(_alerts(spark, tables_dir), 10)


def list_incidents(spark, tables_dir):
    return analytics.list_incidents(_incidents(spark, tables_dir))


def incident_summary(spark, tables_dir):
    return analytics.incident_summary(_incidents(spark, tables_dir))


def report_rows(spark, tables_dir):
    return analytics.report_rows(_incidents(spark, tables_dir))


def export_csv(spark, tables_dir):
    """Write all incidents as a CSV report, newest first, and read it back."""
    path = f"{new_run_dir(spark, 'report')}/incidents.csv"
    write_incident_csv(_incidents(spark, tables_dir), path)
    return read_incident_csv(spark, path)


def incidents_by_status(spark, tables_dir):
    return analytics.incidents_by_status(_incidents(spark, tables_dir), "INVESTIGATING")


def incidents_by_analyst(spark, tables_dir):
    return analytics.incidents_by_analyst(_incidents(spark, tables_dir), "analyst_1")


def incident_search(spark, tables_dir):
    return analytics.incident_search(_incidents(spark, tables_dir), "brute")


def incident_timeline(spark, tables_dir):
    return analytics.incident_timeline(_t(spark, tables_dir).incident_log)


def incident_detail(spark, tables_dir):
    t = _t(spark, tables_dir)
    return analytics.incident_detail(t.incident_store, t.incident_log)


def mttr(spark, tables_dir):
    return analytics.mttr(_incidents(spark, tables_dir))


def approx_distinct_attackers(spark, tables_dir):
    return analytics.approx_distinct_attackers(_alerts(spark, tables_dir))


def risk_score_quantiles(spark, tables_dir):
    return analytics.risk_score_quantiles(_alerts(spark, tables_dir))


# ---- audit ----------------------------------------------------------------

def audit_timeline(spark, tables_dir):
    return audit.audit_timeline(_t(spark, tables_dir).audit_trail)


def audit_retention(spark, tables_dir):
    """Write the audit log as a live set of seven days and an archive; returns every event's tier."""
    return jobs.split_audit_log(spark, _t(spark, tables_dir).audit_trail, new_run_dir(spark, "retention"), "2026-03-29T00:00:00Z")


# ---- streaming ------------------------------------------------------------

def _path(tables_dir: str, name: str) -> str:
    from soclake.sources.tables import table_path
    return table_path(tables_dir, name)


def stream_triage(spark, tables_dir):
    from soclake.streaming.triage_stream import stream_triage as run
    t = _t(spark, tables_dir)
    return run(spark, _path(tables_dir, "alert_inbox"), t.intel_responses, t.alert_store,
               new_run_dir(spark, "stream-triage")).select(*scoring.TRIAGE_COLUMNS)


def stream_audit_events(spark, tables_dir):
    from soclake.streaming.triage_stream import stream_audit_events as run
    t = _t(spark, tables_dir)
    return run(spark, _path(tables_dir, "alert_inbox"), t.intel_responses, t.alert_store, new_run_dir(spark, "stream-audit"))


def stream_dedup(spark, tables_dir):
    from soclake.streaming.triage_stream import stream_dedup as run
    t = _t(spark, tables_dir)
    return run(spark, _path(tables_dir, "alert_inbox"), t.alert_store, new_run_dir(spark, "stream-dedup"))


def stream_dedup_windowed(spark, tables_dir):
    from soclake.streaming.triage_stream import stream_dedup_windowed as run
    _t(spark, tables_dir)
    return run(spark, _path(tables_dir, "alert_inbox"), new_run_dir(spark, "stream-windowed"))


def stream_dashboard(spark, tables_dir):
    from soclake.streaming.dashboard_stream import stream_dashboard as run
    t = _t(spark, tables_dir)
    return run(spark, _path(tables_dir, "alert_inbox"), t.intel_responses, t.alert_store,
               new_run_dir(spark, "stream-dashboard"))


def stream_incident_state(spark, tables_dir):
    from soclake.streaming.incident_stream import stream_incident_state as run
    t = _t(spark, tables_dir)
    return run(spark, _path(tables_dir, "incident_commands"), t.incident_store, new_run_dir(spark, "stream-incidents"),
               existing_activity=t.incident_log)


def stream_intel_refresh(spark, tables_dir):
    from soclake.streaming.intel_stream import stream_intel_refresh as run
    _t(spark, tables_dir)
    return run(spark, _path(tables_dir, "intel_responses"), new_run_dir(spark, "stream-intel"))


# ---- response times and freshness ------------------------------------------

def incident_sla(spark, tables_dir):
    t = _t(spark, tables_dir)
    return incidents.incident_sla(t.incident_store, t.incident_commands)


def intel_freshness(spark, tables_dir):
    return intel.intel_freshness(_t(spark, tables_dir).intel_responses)


def cascade_deletes(spark, tables_dir):
    t = _t(spark, tables_dir)
    return jobs.cascade_deletes(
        spark, alert_state.apply_alert_commands(t.alert_store, t.alert_commands),
        incidents.apply_incident_commands(t.incident_store, t.incident_commands), t.incident_log, new_run_dir(spark, "cascade"))
