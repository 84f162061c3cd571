"""Audit events of the triage stages, their timelines and retention tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soclake import config
from soclake.operators.ordering import with_previous


def audit_events(wide: DataFrame) -> DataFrame:
    """Standard nine-field events per accepted alert; ids are hashes, so replays are stable."""
    sev = F.when(F.col("severity_canon") == F.lit("info"), F.lit("low")).otherwise(F.col("severity_canon"))
    enriched, partial = F.col("enriched"), F.coalesce(F.col("partial_enrichment"), F.lit(False))
    action = F.col("action_taken")

    def ev(kind: str, source: str, cond: Column, status: str = "success") -> Column:
        return F.when(cond, F.struct(F.lit(kind).alias("event_type"), F.lit(source).alias("source"),
                                     F.lit(status).alias("status")))

    events = F.array_compact(F.array(
        ev("ALERT_RECEIVED", "ingest", F.lit(True)),
        ev("ALERT_NORMALIZED", "ingest", F.lit(True)),
        ev("ENRICHMENT_COMPLETED", "threat-intel", enriched & ~partial),
        ev("THREAT_LOOKUP_FAILED", "threat-intel", enriched & partial, "failure"),
        ev("PLAYBOOK_TRIGGERED", "playbooks", action != F.lit(config.PLAYBOOK_PENDING)),
        ev("IP_BLOCKED", "playbooks", action == F.lit("block_ip")),
    ))
    details = F.to_json(F.struct(F.col("risk_score").alias("risk_score"), action.alias("action_taken"),
                                 F.col("risk_level").alias("risk_level")))
    x = wide.select("alert_id", "created_at", sev.alias("severity"), details.alias("details"), F.explode(events).alias("e"))
    return x.select(
        F.sha2(F.concat(F.col("alert_id"), F.lit("|"), F.col("e.event_type")), 256).alias("event_id"),
        F.col("created_at").alias("event_time"), F.col("e.event_type").alias("event_type"), "severity", "alert_id",
        F.lit(config.AUDIT_ACTOR).alias("actor"), F.col("e.status").alias("status"), F.col("e.source").alias("source"),
        "details",
    )


def audit_timeline(trail: DataFrame) -> DataFrame:
    """Each alert's events in time order with the gap since the previous one."""
    ev = trail.filter(F.col("alert_id").isNotNull()).select("alert_id", "event_id", "event_type", "event_time").distinct()
    ranked = with_previous(ev, ["alert_id"], [F.col("event_time").asc(), F.col("event_id").asc()], ["event_time"], "step")
    gap = (F.unix_micros("event_time") - F.unix_micros("prev_event_time")) / F.lit(1_000_000.0)
    return ranked.select("alert_id", "event_id", "event_type", "event_time", F.col("step").cast("int").alias("step"),
                         gap.alias("gap_seconds"))


def audit_retention(trail: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """The distinct events with their UTC day and tier: live when within ``days`` of ``as_of`` (or later), else archive."""
    cutoff = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {int(days)} DAYS")
    tier = F.when(F.col("event_time") >= cutoff, F.lit("live")).otherwise(F.lit("archive"))
    return trail.dropDuplicates(["event_id"]).withColumns({"event_day": F.to_date("event_time"), "tier": tier})


# Reference SQL (DuckDB dialect) for the audit log queries.
AUDIT_TIERS_SQL = (
    "SELECT DISTINCT event_id, CAST(timezone('UTC', event_time) AS DATE) AS event_day, "
    "CASE WHEN event_time >= TIMESTAMPTZ '2026-03-29 00:00:00+00' - INTERVAL 7 DAY THEN 'live' ELSE 'archive' END "
    "AS tier FROM audit_trail")
AUDIT_STEPS_SQL = (
    "SELECT alert_id, event_id, event_type, event_time, "
    "CAST(row_number() OVER w AS INTEGER) AS step, "
    "(epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1000000.0 AS gap_seconds "
    "FROM (SELECT DISTINCT alert_id, event_id, event_type, event_time FROM audit_trail WHERE alert_id IS NOT NULL) "
    "WINDOW w AS (PARTITION BY alert_id ORDER BY event_time, event_id)")
