"""Alert commands: fold analysts' status, action and delete commands onto alerts.

As for incidents, repeated deliveries are dropped and each alert's commands
are reduced by one partial ``groupBy(alert_id)``; ``max_by(value, seq)``
keeps the last non-null value of each kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALERT_COLUMNS = ("alert_id", "seq", "alert_type", "severity", "source_ip", "attacker_ip", "risk_score",
                 "risk_level", "action_taken", "status", "created_at")


def _fold(cmds: DataFrame) -> DataFrame:
    c = cmds.select("seq", "alert_id", "op", "value").distinct()

    def last(op):
        return F.max_by(F.col("value"), F.when((F.col("op") == F.lit(op)) & F.col("value").isNotNull(), F.col("seq")))

    return c.groupBy("alert_id").agg(
        last("STATUS").alias("_status"), last("ACTION").alias("_action"),
        F.max(F.col("op") == F.lit("DELETE")).alias("_deleted"),
    )


def apply_alert_commands(alerts: DataFrame, cmds: DataFrame) -> DataFrame:
    j = alerts.join(_fold(cmds), "alert_id", "left").filter(~F.coalesce(F.col("_deleted"), F.lit(False)))
    return j.select(*[
        F.coalesce("_status", "status").alias("status") if c == "status"
        else F.coalesce("_action", "action_taken").alias("action_taken") if c == "action_taken"
        else F.col(c)
        for c in ALERT_COLUMNS
    ])


def alert_set_status(alerts: DataFrame, cmds: DataFrame) -> DataFrame:
    j = alerts.join(_fold(cmds), "alert_id", "left")
    return j.select("alert_id", F.coalesce("_status", "status").alias("status"))


def alert_set_action(alerts: DataFrame, cmds: DataFrame) -> DataFrame:
    j = alerts.join(_fold(cmds), "alert_id", "left")
    return j.select("alert_id", F.coalesce("_action", "action_taken").alias("action_taken"))


def alert_delete(alerts: DataFrame, cmds: DataFrame) -> DataFrame:
    dels = cmds.filter(F.col("op") == F.lit("DELETE")).select("alert_id").distinct()
    return alerts.join(dels, "alert_id", "left_anti").select(*ALERT_COLUMNS)


def alerts_lookup(alerts: DataFrame, cmds: DataFrame) -> DataFrame:
    req = cmds.select("alert_id").distinct()
    return alerts.join(req, "alert_id", "left_semi").select(*ALERT_COLUMNS)


# Reference SQL (DuckDB dialect) for the alert command folds.
_LAST_VALUE_SQL = ("SELECT alert_id, arg_max(value, seq) AS v FROM (SELECT DISTINCT seq, alert_id, op, value "
                   "FROM alert_commands) WHERE op = '{op}' AND value IS NOT NULL GROUP BY alert_id")
LAST_STATUS_SQL = ("SELECT s.alert_id, coalesce(c.v, s.status) AS status FROM alert_store s LEFT JOIN ("
                   + _LAST_VALUE_SQL.format(op="STATUS") + ") c USING (alert_id)")
LAST_ACTION_SQL = ("SELECT s.alert_id, coalesce(c.v, s.action_taken) AS action_taken FROM alert_store s LEFT JOIN ("
                   + _LAST_VALUE_SQL.format(op="ACTION") + ") c USING (alert_id)")
UNDELETED_ALERTS_SQL = ("SELECT * FROM alert_store WHERE alert_id NOT IN "
                        "(SELECT alert_id FROM alert_commands WHERE op = 'DELETE')")
REQUESTED_ALERTS_SQL = "SELECT * FROM alert_store WHERE alert_id IN (SELECT alert_id FROM alert_commands)"
ALERT_STATE_SQL = (
    "SELECT s.alert_id, s.seq, s.alert_type, s.severity, s.source_ip, s.attacker_ip, s.risk_score, s.risk_level, "
    "coalesce(a.v, s.action_taken) AS action_taken, coalesce(st.v, s.status) AS status, s.created_at "
    "FROM alert_store s LEFT JOIN (" + _LAST_VALUE_SQL.format(op="STATUS") + ") st USING (alert_id) "
    "LEFT JOIN (" + _LAST_VALUE_SQL.format(op="ACTION") + ") a USING (alert_id) "
    "WHERE s.alert_id NOT IN (SELECT alert_id FROM alert_commands WHERE op = 'DELETE')")
