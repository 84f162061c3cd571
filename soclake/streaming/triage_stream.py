"""Continuous triage and deduplication of the alert inbox.

Triage: every micro-batch is triaged against the stored alerts plus the alerts
accepted by earlier micro-batches (read from the written alerts table,
excluding the batch's own earlier output, so a replay does not see its own
rows as duplicates). The current-intel table is materialized once per run
and joined by every batch. Deduplication alone keeps its ids in Spark's state
store instead, which each micro-batch asks for its own ids only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soclake.functions import payload as P
from soclake.operators import ingest
from soclake.operators.intel import refresh_intel
from soclake.operators.scoring import triage_view
from soclake.plans import jobs
from soclake.plans.triage import TriagePaths, run_triage
from soclake.sources import writers
from soclake.streaming.common import run_available, schema_of, stream_source


def _earlier(spark: SparkSession, path: str, batch_id: str, cols) -> DataFrame | None:
    df = writers.read_written(spark, path, exclude_batch=batch_id)
    return None if df is None else df.select(*cols)


def stream_triage(spark: SparkSession, inbox_path: str, intel: DataFrame, stored_alerts: DataFrame,
                  root: str, max_files_per_trigger: int | None = None, after_batch=None, with_audit: bool = False) -> DataFrame:
    """Run triage over the inbox stream; returns the accepted alerts written so far."""
    paths = TriagePaths(root)
    current = jobs.write_intel(spark, refresh_intel(intel), paths.intel)
    store_ids = stored_alerts.select("alert_id")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        bid = str(batch_id)
        earlier = _earlier(spark, paths.alerts, bid, ["alert_id"])
        known = store_ids if earlier is None else store_ids.unionByName(earlier)
        run_triage(spark, batch, current, known, paths, batch_id=bid,
                   existing_incidents=_earlier(spark, paths.incidents, bid, ["incident_id"]),
                   existing_activity=_earlier(spark, paths.activity, bid, ["activity_id"]), with_audit=with_audit)
        if after_batch is not None:
            after_batch(bid)

    src = stream_source(spark, inbox_path, schema_of(spark, inbox_path), max_files_per_trigger)
    run_available(src, per_batch, f"{root}/_checkpoints/triage")
    return triage_view(spark.read.parquet(paths.stage))


def stream_audit_events(spark: SparkSession, inbox_path: str, intel: DataFrame, stored_alerts: DataFrame, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Triage the inbox stream and log each accepted alert's events with the micro-batch that accepts it.

    A micro-batch that failed is run again and replaces whatever events it had written, by its id. Until it is
    complete, its events are not read.
    """
    paths = TriagePaths(root)
    stream_triage(spark, inbox_path, intel, stored_alerts, root, max_files_per_trigger, with_audit=True)
    return writers.read_written(spark, paths.audit, finished_in=paths.runs)


def _valid_rows(spark: SparkSession, inbox_path: str, max_files_per_trigger: int | None) -> DataFrame:
    """The inbox stream's rows that could be stored; ``batch_at`` is the same for all rows of a micro-batch."""
    src = stream_source(spark, inbox_path, schema_of(spark, inbox_path), max_files_per_trigger)
    valid = ingest.candidates(ingest.parse_inbox(src.select("seq", "received_at", "payload"), P.CORE_FIELDS))
    return valid.select("alert_id", "seq", "received_at", F.current_timestamp().alias("batch_at"))


#: Spark's state store keeps an id's first copy, and when the id was first and last seen.
_FIRST_COPY = "min(struct(seq, received_at)) as first", "min(batch_at) as since", "max(batch_at) as last"


def stream_dedup(spark: SparkSession, inbox_path: str, stored_alerts: DataFrame, root: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Exact stream deduplication: ids are remembered for good in Spark's state store.

    The store is dealt by id, so a micro-batch looks up its own ids only. The stored alerts' ids enter it with the
    first micro-batch.
    """
    kept_path, known_path = f"{root}/accepted_ids", f"{root}/known_ids"
    if not writers.path_exists(spark, f"{known_path}/_SUCCESS"):
        stored_alerts.select("alert_id").write.mode("overwrite").parquet(known_path)
    known = stream_source(spark, known_path, "alert_id string").select(
        "alert_id", F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("timestamp").alias("received_at"), F.current_timestamp().alias("batch_at"))
    rows = _valid_rows(spark, inbox_path, max_files_per_trigger).unionByName(known)
    firsts = rows.groupBy("alert_id").agg(*map(F.expr, _FIRST_COPY), F.bool_or(F.col("seq").isNull()).alias("stored"))

    def per_batch(seen: DataFrame, batch_id: int) -> None:
        new = seen.where("since = last and not stored").select("alert_id", "first.seq", "first.received_at")
        writers.write_batch(new, kept_path, str(batch_id))

    run_available(firsts, per_batch, f"{root}/_checkpoints/dedup", "update")
    return writers.read_written(spark, kept_path)


def stream_dedup_windowed(spark: SparkSession, inbox_path: str, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Deduplication that remembers ids for an hour of arrival time; Spark then drops them from its state store.

    Windows of two hours begin every hour, so copies that arrive within an hour of each other share a window. A row
    is kept if it is the first of its id in both of its windows. Rows more than an hour late are left out.
    """
    kept_path = f"{root}/windowed_dedup"
    rows = _valid_rows(spark, inbox_path, max_files_per_trigger).withWatermark("received_at", "1 hour")
    firsts = rows.groupBy("alert_id", F.window("received_at", "2 hours", "1 hour")).agg(*map(F.expr, _FIRST_COPY))

    def per_batch(seen: DataFrame, batch_id: int) -> None:
        new = seen.where("since = last").groupBy("first.seq", "alert_id", "first.received_at").count().where("count = 2")
        writers.write_batch(new.drop("count"), kept_path, str(batch_id))

    run_available(firsts, per_batch, f"{root}/_checkpoints/windowed", "update")
    return writers.read_written(spark, kept_path)
