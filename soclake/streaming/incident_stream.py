"""Incident state kept current from the analysts' command stream.

Each micro-batch validates its commands, appends them to a command log
(partitioned by batch id, so a replay replaces its own rows), appends the
activity of accepted UI commands, and refolds only the incidents it touched
from the whole log. Folding from the log, not patching the last state, keeps
seq order even when a lower seq arrives after a higher one; a repeated
delivery is dropped by the fold's distinct. The current state is the stored
incidents overlaid with each touched incident's newest refold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soclake.operators.incidents import INCIDENT_COLUMNS, activity_derive, apply_incident_commands, validate_commands
from soclake.plans.triage import with_activity_ids
from soclake.sources import writers
from soclake.streaming.common import run_available, schema_of, stream_source

_CMD_COLUMNS = ("seq", "incident_id", "op", "value", "channel", "ts")


def current_state(spark: SparkSession, incidents: DataFrame, versions_path: str) -> DataFrame:
    """Stored incidents overlaid with the newest version of every refolded incident."""
    versions = writers.read_written(spark, versions_path, exclude_batch=None)
    if versions is None:
        return incidents.select(*INCIDENT_COLUMNS)
    raw = spark.read.parquet(versions_path).withColumn("_b", F.col(writers.BATCH_COL).cast("long"))
    newest = raw.groupBy("incident_id").agg(F.max_by(F.struct(*INCIDENT_COLUMNS, "_deleted"), "_b").alias("v"))
    live = newest.filter(~F.col("v._deleted")).select(*[F.col(f"v.{c}").alias(c) for c in INCIDENT_COLUMNS])
    untouched = incidents.join(newest.select("incident_id"), "incident_id", "left_anti").select(*INCIDENT_COLUMNS)
    return untouched.unionByName(live)


def stream_incident_state(spark: SparkSession, commands_path: str, incidents: DataFrame, root: str,
                          existing_activity: DataFrame | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    log_path, versions_path, act_path = f"{root}/command_log", f"{root}/incident_versions", f"{root}/incident_activity"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        bid = str(batch_id)
        validated = validate_commands(batch.select(*_CMD_COLUMNS), incidents)
        writers.write_batch(validated, log_path, bid)
        mine = spark.read.parquet(log_path).filter(F.col(writers.BATCH_COL) == bid)
        earlier_log = writers.read_written(spark, log_path, exclude_batch=bid)
        fresh = mine if earlier_log is None else mine.join(earlier_log.select("seq"), "seq", "left_anti")
        earlier_act = writers.read_written(spark, act_path, exclude_batch=bid)
        ids = [d.select("activity_id") for d in (existing_activity, earlier_act) if d is not None]
        known_ids = None
        for d in ids:
            known_ids = d if known_ids is None else known_ids.unionByName(d)
        writers.write_batch(with_activity_ids(activity_derive(fresh), known_ids, step_col="step"), act_path, bid,
                            day_of="created_at")
        touched = mine.filter(F.col("known")).select("incident_id").distinct()
        log = spark.read.parquet(log_path).join(touched, "incident_id", "left_semi").select(*_CMD_COLUMNS)
        base_rows = incidents.join(touched, "incident_id", "left_semi").select(*INCIDENT_COLUMNS)
        state = apply_incident_commands(base_rows, log).withColumn("_deleted", F.lit(False))
        gone = base_rows.join(state.select("incident_id"), "incident_id", "left_anti").withColumn("_deleted", F.lit(True))
        writers.write_batch(state.unionByName(gone), versions_path, bid)

    src = stream_source(spark, commands_path, schema_of(spark, commands_path), max_files_per_trigger)
    run_available(src, per_batch, f"{root}/_checkpoints/incidents")
    return current_state(spark, incidents, versions_path)
