"""The triage pipeline: raw inbox alerts to scored, routed alerts.

``triage_frames`` parses the inbox into a written table and composes the rest
as a plan: quarantine -> dedup -> enrich -> score -> route. ``run_triage`` is
the batch job: it materializes the scored alerts once in the shared working
folder (cutting lineage), then writes alerts, incidents, activity, the action
outbox and the quarantine from that one copy, each idempotently per batch.
The table of run counts comes last: it names the batches that are complete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soclake import config
from soclake.functions import payload as P
from soclake.functions import risk as R
from soclake.operators import ingest
from soclake.operators.audit import audit_events
from soclake.operators.intel import refresh_intel
from soclake.operators.scoring import score_alerts, triage_view
from soclake.session import new_run_dir
from soclake.sources import writers


@dataclass
class TriageFrames:
    parsed: DataFrame
    quarantine: DataFrame
    candidates: DataFrame
    firsts: DataFrame
    wide: DataFrame

    @property
    def triaged(self) -> DataFrame:
        return triage_view(self.wide)


def parse_once(inbox: DataFrame, path: str, extra_fields=()) -> DataFrame:
    """Write the inbox with its core fields, and why rows can't be stored, to ``path``; only those rows keep their body."""
    fields = tuple(P.CORE_FIELDS) + tuple(f for f in extra_fields if f not in P.CORE_FIELDS)
    parsed = ingest.with_reasons(ingest.parse_inbox(inbox.select("seq", "received_at", "payload"), fields))
    parsed = parsed.withColumn("payload", F.when(F.size("reasons") > 0, F.col("payload")))
    parsed.write.mode("overwrite").parquet(path)
    return inbox.sparkSession.read.schema(parsed.schema).parquet(path)


def triage_frames(parsed: DataFrame, intel_current: DataFrame, stored_alerts: DataFrame) -> TriageFrames:
    """Triage of a table that ``parse_once`` wrote."""
    rejected = F.size("reasons") > 0
    cands = parsed.filter(~rejected).drop("payload", "reasons")
    firsts = ingest.first_per_id(cands, stored_alerts)
    wide = score_alerts(ingest.kept_rows(cands, firsts), intel_current, received=cands)
    return TriageFrames(parsed, parsed.filter(rejected).select("seq", "received_at", "payload", "reasons"), cands, firsts, wide)


def triage_tables(inbox: DataFrame, intel: DataFrame, stored_alerts: DataFrame, extra_fields=()) -> TriageFrames:
    """Triage straight from stored provider responses."""
    parsed = parse_once(inbox, new_run_dir(inbox.sparkSession, "parsed"), extra_fields)
    return triage_frames(parsed, refresh_intel(intel), stored_alerts)


def incident_derive(triaged: DataFrame) -> DataFrame:
    """One new incident per accepted alert."""
    return triaged.select(
        F.concat(F.lit("INC-"), F.col("alert_id")).alias("incident_id"),
        "seq", "alert_id",
        F.concat(F.col("alert_type"), F.lit(" Alert")).alias("title"),
        R.priority(F.col("risk_level")).alias("priority"),
        F.lit("NEW").alias("incident_status"),
        F.lit("Unassigned").alias("assigned_to"),
        F.lit("").alias("analyst_notes"),
        F.col("created_at"),
        F.col("created_at").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"),
    )


def action_outbox(triaged: DataFrame) -> DataFrame:
    """One response instruction per accepted alert, for a downstream responder."""
    return triaged.select(
        "alert_id",
        F.col("action_taken").alias("action"),
        F.col("attacker_ip").alias("target"),
        F.when(F.col("action_taken") == F.lit(config.PLAYBOOK_PENDING), F.lit("skipped")).otherwise(F.lit("success")).alias("status"),
        F.col("created_at").alias("issued_at"),
    )


def creation_activity(incidents: DataFrame) -> DataFrame:
    """The CREATED activity row of each new incident (actor not supplied)."""
    return incidents.select(
        "seq", "incident_id", F.lit("CREATED").alias("activity_type"),
        F.lit(config.CREATED_ACTIVITY).alias("activity"), F.lit(None).cast("string").alias("performed_by"),
        "created_at",
    )


@dataclass
class TriagePaths:
    root: str

    @property
    def alerts(self): return f"{self.root}/alerts"
    @property
    def incidents(self): return f"{self.root}/incidents"
    @property
    def activity(self): return f"{self.root}/incident_activity"
    @property
    def outbox(self): return f"{self.root}/action_outbox"
    @property
    def quarantine(self): return f"{self.root}/quarantine"
    @property
    def audit(self): return f"{self.root}/audit_events"
    @property
    def runs(self): return f"{self.root}/run_counts"
    @property
    def stage(self): return f"{self.root}/_stage"
    @property
    def intel(self): return f"{self.root}/intel_current"


ALERT_TABLE_COLUMNS = ("alert_id", "seq", "alert_type", "severity", "source_ip", "attacker_ip", "risk_score",
                       "risk_level", "action_taken", "status", "created_at")


def run_triage(spark: SparkSession, inbox: DataFrame, intel_current: DataFrame, stored_alerts: DataFrame,
               paths: TriagePaths, batch_id: str | None = None, existing_incidents: DataFrame | None = None,
               existing_activity: DataFrame | None = None, with_audit: bool = False) -> dict:
    """Run triage over one batch and write every table, audit events if asked for; returns row counts.

    The inbox is parsed once into a compact staged table (core fields, and the
    raw body only for rejected rows). Quarantine, deduplication and the counts
    read that copy; the scored alerts are staged once more and every sink
    reads them, so a lost executor recomputes from a stage, not the inbox.
    """
    batch_id = batch_id or writers.batch_of(inbox)
    frames = triage_frames(parse_once(inbox, f"{paths.stage}_parsed/batch={batch_id}"), intel_current, stored_alerts)
    parsed, rejected = frames.parsed, F.size("reasons") > 0
    writers.write_batch(frames.quarantine, paths.quarantine, batch_id)

    stage = f"{paths.stage}/batch={batch_id}"
    frames.wide.write.mode("overwrite").parquet(stage)
    wide = spark.read.schema(frames.wide.schema).parquet(stage)
    triaged = triage_view(wide)

    writers.write_batch(triaged.select(*ALERT_TABLE_COLUMNS), paths.alerts, batch_id, day_of="created_at")

    incidents = incident_derive(triaged)
    if existing_incidents is not None:
        incidents = incidents.join(existing_incidents.select("incident_id"), "incident_id", "left_anti")
    writers.write_batch(incidents, paths.incidents, batch_id, day_of="created_at")
    written_incidents = writers.read_written(spark, paths.incidents, only_batch=batch_id)

    activity = with_activity_ids(
        creation_activity(written_incidents.select("seq", "incident_id", "created_at")),
        existing_activity,
    ).withColumn("performed_by", F.coalesce("performed_by", F.lit(config.ACTIVITY_DEFAULT_ACTOR)))
    writers.write_batch(activity, paths.activity, batch_id, day_of="created_at")

    writers.write_batch(action_outbox(triaged), paths.outbox, batch_id)
    if with_audit:
        writers.write_batch(audit_events(wide), paths.audit, batch_id, day_of="event_time")

    c = parsed.agg(F.count(F.lit(1)).alias("inbox"), F.count_if(rejected).alias("quarantined")).first()
    accepted = wide.count()
    counts = {"inbox": c["inbox"], "accepted": accepted, "quarantined": c["quarantined"],
              "duplicates": c["inbox"] - accepted - c["quarantined"]}
    writers.write_batch(spark.createDataFrame([tuple(counts.values())], ", ".join(f"{k} bigint" for k in counts)), paths.runs, batch_id)
    return counts


def with_activity_ids(rows: DataFrame, existing: DataFrame | None, step_col: str | None = None) -> DataFrame:
    """Give new activity rows ids above every existing id.

    ids are ``base + 4*seq + step``: unique because seq is unique per batch
    and a command yields at most two rows; deterministic, so a rerun of the
    same batch (which excludes its own earlier rows from ``existing``)
    reproduces them exactly.
    """
    base = 0
    if existing is not None:
        m = existing.agg(F.max("activity_id")).first()[0]
        base = int(m) if m is not None else 0
    step = F.col(step_col) if step_col else F.lit(0)
    ids = F.lit(base + 1) + F.col("seq") * F.lit(4) + step
    return rows.select(ids.cast("bigint").alias("activity_id"), "incident_id", "activity_type", "activity",
                       "performed_by", "created_at")
