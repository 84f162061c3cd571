"""Attack sessions: the alerts of one attacker address without a long pause between them.

Alerts of the same half hour can never be more than the gap apart, so they always share a session. They are
added up per address and half hour before anything is ordered, which leaves a busy attacker with 48 rows a
day in the window that looks for pauses, however many alerts it caused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soclake.session import work_dir


def attack_sessions(alerts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session of ``alerts`` (ip, created_at, alert_type, source_ip, risk_score).

    An alert more than ``gap_minutes`` after the address's previous one starts a new session.
    """
    work_dir(alerts.sparkSession)
    parts = alerts.groupBy("ip", F.window("created_at", f"{gap_minutes} minutes")["start"].alias("slot"), "alert_type", "source_ip").agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count(F.lit(1)).alias("n"), F.max("risk_score").alias("top")).checkpoint()

    in_order = Window.partitionBy("ip").orderBy("slot")
    slots = parts.groupBy("ip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    pause = F.col("first") > F.lag("last").over(in_order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    starts = slots.withColumn("start", F.when(F.coalesce(pause, F.lit(True)), F.col("first")))
    starts = starts.select("ip", "slot", F.last("start", ignorenulls=True).over(in_order).alias("started_at"))

    return parts.join(starts, ["ip", "slot"]).groupBy("ip", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("n").alias("alerts"), F.array_sort(F.collect_set("alert_type")).alias("alert_types"),
        F.count_distinct("source_ip").alias("sources"), F.max("top").cast("int").alias("max_risk_score"))
