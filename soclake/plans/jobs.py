"""Batch jobs that write tables: appends with defaults, and command folds.

Every job writes through ``soclake.sources.writers.write_batch``, so a rerun
of the same batch replaces exactly its own earlier output. Unless the caller
names a batch, its id comes from the rows' sequence numbers: the same input is
the same batch, and another input never replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soclake import config
from soclake.functions import payload as P
from soclake.functions.risk import normalized_severity
from soclake.operators import ingest
from soclake.operators.alert_state import ALERT_COLUMNS, apply_alert_commands
from soclake.operators.audit import audit_retention
from soclake.operators.incidents import (
    INCIDENT_COLUMNS, activity_derive, apply_validated_commands, validate_commands,
)
from soclake.plans.triage import creation_activity, with_activity_ids
from soclake.sources import writers


def seed_table(df: DataFrame, path: str, day_of: str | None = "created_at") -> None:
    """Load an existing table as the first batch of a written table."""
    writers.write_batch(df, path, "seed", day_of=day_of)


def new_alert_rows(inbox: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """Alerts kept by deduplication, with only the supplied fields and the stored defaults."""
    parsed = ingest.parse_inbox(inbox.select("seq", "received_at", "payload"), P.CORE_FIELDS)
    cands = ingest.candidates(parsed)
    kept = ingest.kept_rows(cands, ingest.first_per_id(cands, stored_alerts))
    d = config.ALERT_DEFAULTS
    return kept.select(
        "alert_id", "seq", "alert_type", normalized_severity(F.col("severity")).alias("severity"), "source_ip",
        "attacker_ip", F.lit(d["risk_score"]).cast("int").alias("risk_score"), F.lit(d["risk_level"]).alias("risk_level"),
        F.lit(d["action_taken"]).alias("action_taken"), F.lit(d["status"]).alias("status"),
        F.col("received_at").alias("created_at"),
    )


def append_alerts(spark: SparkSession, inbox: DataFrame, stored_alerts: DataFrame, path: str, batch_id: str | None = None) -> DataFrame:
    """Write new alerts whose id no other batch has written; returns the whole table."""
    return append_rows(spark, new_alert_rows(inbox, stored_alerts), path, batch_id or writers.batch_of(inbox), "alert_id", day_of="created_at").select(*ALERT_COLUMNS)


def new_incident_rows(inbox: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    rows = new_alert_rows(inbox, stored_alerts)
    d = config.INCIDENT_DEFAULTS
    return rows.select(
        F.concat(F.lit("INC-"), F.col("alert_id")).alias("incident_id"), "seq", "alert_id",
        F.concat(F.col("alert_type"), F.lit(" Alert")).alias("title"), F.lit(d["priority"]).alias("priority"),
        F.lit(d["incident_status"]).alias("incident_status"), F.lit(d["assigned_to"]).alias("assigned_to"),
        F.lit(d["analyst_notes"]).alias("analyst_notes"), "created_at", F.col("created_at").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"),
    )


def append_incidents(spark: SparkSession, inbox: DataFrame, stored_alerts: DataFrame, path: str,
                     batch_id: str | None = None) -> DataFrame:
    batch_id = batch_id or writers.batch_of(inbox)
    return append_rows(spark, new_incident_rows(inbox, stored_alerts), path, batch_id, "incident_id", day_of="created_at").select(*INCIDENT_COLUMNS)


def append_creation_activity(spark: SparkSession, inbox: DataFrame, stored_alerts: DataFrame, path: str,
                             batch_id: str | None = None) -> DataFrame:
    batch_id = batch_id or writers.batch_of(inbox)
    existing = writers.read_written(spark, path, exclude_batch=batch_id)
    inc = new_incident_rows(inbox, stored_alerts).select("seq", "incident_id", "created_at")
    if existing is not None:
        created = existing.where((F.col("activity_type") == "CREATED") & (F.col("activity") == config.CREATED_ACTIVITY)).select("incident_id")
        inc = inc.join(created, "incident_id", "left_anti")
    rows = with_activity_ids(creation_activity(inc), existing).withColumn(
        "performed_by", F.coalesce("performed_by", F.lit(config.ACTIVITY_DEFAULT_ACTOR)))
    writers.write_batch(rows, path, batch_id, day_of="created_at")
    return writers.read_written(spark, path).select(
        "activity_id", "incident_id", "activity_type", "activity", "performed_by", "created_at")


def run_incident_commands(spark: SparkSession, incidents: DataFrame, cmds: DataFrame, root: str,
                          batch_id: str | None = None, existing_activity: DataFrame | None = None) -> DataFrame:
    """Validate and fold commands; write rejections, UI activity and the new incident state."""
    batch_id = batch_id or writers.batch_of(cmds)
    validated = record_commands(spark, validate_commands(cmds, incidents), root, batch_id)
    act = activity_derive(validated)
    act_rows = with_activity_ids(act, existing_activity, step_col="step")
    writers.write_batch(act_rows, f"{root}/incident_activity", batch_id, day_of="created_at")
    state = apply_validated_commands(incidents, validated)
    writers.write_batch(state, f"{root}/incidents", batch_id, day_of="created_at")
    return writers.read_written(spark, f"{root}/incidents").select(*INCIDENT_COLUMNS)


def record_commands(spark: SparkSession, validated: DataFrame, root: str, batch_id: str) -> DataFrame:
    """Stage validated commands once, write the rejected ones with their reasons, and return all."""
    stage = f"{root}/_commands/batch={batch_id}"
    validated.write.mode("overwrite").parquet(stage)
    validated = spark.read.schema(validated.schema).parquet(stage)
    writers.write_batch(validated.filter(~F.col("accepted")).select("seq", "incident_id", "op", "value", "channel", "ts", "reasons"),
                        f"{root}/rejected_commands", batch_id)
    return validated


def run_alert_commands(spark: SparkSession, alerts: DataFrame, cmds: DataFrame, root: str, batch_id: str | None = None) -> DataFrame:
    batch_id = batch_id or writers.batch_of(cmds)
    state = apply_alert_commands(alerts, cmds)
    writers.write_batch(state, f"{root}/alerts", batch_id, day_of="created_at")
    return writers.read_written(spark, f"{root}/alerts").select(*ALERT_COLUMNS)


def append_rows(spark: SparkSession, rows: DataFrame, path: str, batch_id: str, key: str, day_of: str | None = None) -> DataFrame:
    """Add those rows to a written table whose ``key`` no other batch has written; returns the whole table."""
    existing = writers.read_written(spark, path, exclude_batch=batch_id)
    if existing is not None:
        rows = rows.join(existing.select(key), key, "left_anti").select(*rows.columns)
    writers.write_batch(rows, path, batch_id, day_of=day_of)
    return writers.read_written(spark, path)


def split_audit_log(spark: SparkSession, trail: DataFrame, root: str, as_of: str, days: int = 7) -> DataFrame:
    """Move events older than ``days`` from the live set to the archive; returns each event's id, day and tier.

    ``trail`` holds events that came since the last run into ``root``; events logged before may be among them. The
    archive gets a folder per UTC day, and the live set is written anew without what it lost. A run that failed
    leaves both as they were for readers, and is repeated under its ``as_of``. Runs go forward in time.
    """
    live, archive, runs = (f"{root}/{t}" for t in ("live", "archive", "runs"))
    run = as_of.replace(":", "")
    done = writers.read_written(spark, runs, exclude_batch=run)
    events, last = trail, None
    if done is not None and (last := done.agg(F.max("run")).first()[0]):
        events = trail.unionByName(writers.read_written(spark, live, only_batch=last).select(trail.columns))
        known = writers.read_written(spark, archive, exclude_batch=run, finished_in=runs).select("event_id")
        events = events.join(known, "event_id", "left_anti")
    tiered = audit_retention(events, as_of, days)
    writers.write_batch(tiered.where("tier = 'archive'").drop("tier"), archive, run, day_of="event_time")
    writers.write_batch(tiered.where("tier = 'live'").drop("tier"), live, run, day_of="event_time")
    writers.write_batch(spark.createDataFrame([(run,)], "run string"), runs, run)
    archived = writers.read_written(spark, archive, finished_in=runs)
    return archived.select("event_id", "event_day", F.lit("archive").alias("tier")).union(
        writers.read_written(spark, live, only_batch=run).select("event_id", "event_day", F.lit("live")))


def write_intel(spark: SparkSession, current: DataFrame, path: str) -> DataFrame:
    """Write the current-intel table, clustered by ip so lookups prune row groups."""
    current.repartitionByRange("ip").sortWithinPartitions("ip").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cascade_deletes(spark: SparkSession, alerts: DataFrame, incidents: DataFrame, log: DataFrame, root: str) -> DataFrame:
    """Write the incidents whose alert still exists and the activity whose incident remains; return the orphans.

    An incident without an alert takes its activity with it.
    """
    marked = incidents.join(alerts.select("alert_id").withColumn("has_alert", F.lit(True)), "alert_id", "left")
    marked.write.parquet(f"{root}/_incidents")
    marked = spark.read.parquet(f"{root}/_incidents")
    remaining = marked.filter("has_alert").select(*incidents.columns)
    remaining.write.parquet(f"{root}/incidents")
    ids = spark.read.parquet(f"{root}/incidents").select("incident_id")
    log.join(ids, "incident_id", "left_semi").write.parquet(f"{root}/incident_activity")
    lost = log.join(ids, "incident_id", "left_anti")
    return marked.filter("has_alert is null").select(F.lit("incident_store").alias("table_name"), F.col("incident_id").alias("row_id"), F.col("alert_id").alias("parent_id")).union(
        lost.select(F.lit("incident_log"), F.col("activity_id").cast("string"), "incident_id"))
