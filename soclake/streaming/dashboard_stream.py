"""Dashboard figures kept current while triaged alerts arrive.

Every micro-batch's accepted alerts are reduced to partial counts per
(metric, day), written under the batch's id (so a replay replaces them). The
dashboard is the sum of the partials: a tiny table (metrics x days) that is
exact after each micro-batch, the last day included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soclake.operators.scoring import triage_view
from soclake.plans.triage import TriagePaths
from soclake.sources import writers
from soclake.streaming.triage_stream import stream_triage

SCALARS = ("total_alerts", "high_risk", "critical", "playbook_runs", "blocked_ips")


def batch_counts(triaged: DataFrame) -> DataFrame:
    """Partial dashboard counts of one batch of accepted alerts."""
    a = triaged.select(
        F.to_date("created_at").alias("day"),
        F.col("risk_level").isin("HIGH", "CRITICAL").alias("high_risk"),
        (F.col("severity") == F.lit("CRITICAL")).alias("critical"),
        (F.col("action_taken") != F.lit("Pending")).alias("playbook_runs"),
        (F.col("action_taken") == F.lit("Block IP")).alias("blocked_ips"),
    )
    g = a.groupBy("day").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(c).alias(c) for c in SCALARS[1:]])
    rows = F.array(
        F.struct(F.lit("daily_alerts").alias("metric"), F.col("day").alias("day"), F.col("n").alias("value")),
        F.struct(F.lit("total_alerts").alias("metric"), F.lit(None).cast("date").alias("day"), F.col("n").alias("value")),
        *[F.struct(F.lit(m).alias("metric"), F.lit(None).cast("date").alias("day"), F.col(m).alias("value")) for m in SCALARS[1:]],
    )
    # The day is stored as ``on_day``: ``day`` names the tables' partition column.
    return g.select(F.explode(rows).alias("r")).select("r.metric", F.col("r.day").alias("on_day"),
                                                       F.col("r.value").cast("bigint").alias("value"))


def dashboard_from_partials(spark: SparkSession, partials: DataFrame | None) -> DataFrame:
    zeros = spark.createDataFrame([(m, None, 0) for m in SCALARS], "metric string, day date, value bigint")
    allrows = zeros if partials is None else zeros.unionByName(
        partials.select("metric", F.col("on_day").alias("day"), "value"))
    return allrows.groupBy("metric", "day").agg(F.sum("value").cast("bigint").alias("value"))


def stream_dashboard(spark: SparkSession, inbox_path: str, intel: DataFrame, stored_alerts: DataFrame,
                     root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Triage the inbox stream and keep the dashboard table current after every batch."""
    paths = TriagePaths(root)
    partial_path = f"{root}/dashboard_partials"
    current_path = f"{root}/dashboard"
    stream_triage(spark, inbox_path, intel, stored_alerts, root, max_files_per_trigger,
                  after_batch=lambda bid: _refresh(spark, paths, bid, partial_path, current_path))
    return spark.read.parquet(current_path)


def _refresh(spark: SparkSession, paths: TriagePaths, bid: str, partial_path: str, current_path: str) -> None:
    batch = triage_view(spark.read.parquet(f"{paths.stage}/batch={bid}"))
    writers.write_batch(batch_counts(batch), partial_path, bid)
    dash = dashboard_from_partials(spark, writers.read_written(spark, partial_path))
    dash.coalesce(1).write.mode("overwrite").parquet(current_path)
