"""Dashboard figures, lists, lookups and reports over the stored tables.

Scalar figures are single partial aggregates (``count_if``) that return one
row even on empty input. Distributions are ``groupBy().count()``. Lists and
reports carry a global ``position`` computed without a single-partition
window (see ``soclake.operators.ordering``); the top-k list uses Spark's
``TakeOrderedAndProject``, which keeps only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soclake import config
from soclake.functions.text import format_utc_seconds, map_lookup, strip_ws
from soclake.operators.alert_state import ALERT_COLUMNS
from soclake.operators.incidents import INCIDENT_COLUMNS
from soclake.operators.ordering import global_position, newest_first, position_within


def _count(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def kpi_total_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.agg(F.count(F.lit(1)).cast("bigint").alias("total_alerts"))


def kpi_high_risk(alerts: DataFrame) -> DataFrame:
    return alerts.agg(_count(F.col("risk_level").isin("HIGH", "CRITICAL")).alias("high_risk_alerts"))


def kpi_critical(alerts: DataFrame) -> DataFrame:
    return alerts.agg(
        _count(F.col("severity") == F.lit("CRITICAL")).alias("critical_alerts"),
        _count(F.upper(F.col("severity")) == F.lit("CRITICAL")).alias("critical_any_case"),
    )


def kpi_playbook_runs(alerts: DataFrame) -> DataFrame:
    return alerts.agg(_count(F.col("action_taken").isNotNull() & (F.col("action_taken") != F.lit("Pending"))).alias("playbook_runs"))


def kpi_blocked_ips(alerts: DataFrame) -> DataFrame:
    ip = strip_ws(F.col("attacker_ip"))
    blocked = F.col("action_taken").isin("block_ip", "Block IP")
    return alerts.agg(
        _count(F.col("action_taken") == F.lit("Block IP")).alias("blocked_ips"),
        _count(F.col("action_taken") == F.lit("block_ip")).alias("block_actions"),
        F.count_distinct(F.when(blocked & (ip != F.lit("")), ip)).cast("bigint").alias("distinct_blocked_ips"),
    )


def kpi_open_incidents(incidents: DataFrame) -> DataFrame:
    return incidents.agg(_count(F.col("incident_status").isin(*config.OPEN_STATUSES)).alias("open_incidents"))


def _dist(df: DataFrame, col: str, out: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias(out))


def severity_distribution(alerts: DataFrame) -> DataFrame:
    return _dist(alerts, "severity", "alerts")


def status_distribution(incidents: DataFrame) -> DataFrame:
    return _dist(incidents, "incident_status", "incidents")


def risk_distribution(alerts: DataFrame) -> DataFrame:
    return _dist(alerts, "risk_level", "alerts")


def analyst_workload(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("assigned_to", "incident_status").agg(F.count(F.lit(1)).cast("bigint").alias("incidents"))


def daily_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts per UTC day; the position window runs over days only (a calendar-bounded table)."""
    days = alerts.groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).cast("bigint").alias("alerts"))
    return days.withColumn("position", F.row_number().over(Window.orderBy("day")).cast("bigint"))


def incident_cards(incidents: DataFrame) -> DataFrame:
    return incidents.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_incidents"),
        _count(F.col("incident_status") == F.lit("NEW")).alias("new_incidents"),
        _count(F.col("priority") == F.lit("P1")).alias("p1_incidents"),
        _count(~F.col("assigned_to").eqNullSafe(F.lit("Unassigned"))).alias("assigned_incidents"),
    )


def dashboard_snapshot(alerts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every dashboard figure as (metric, label, value) rows.

    The alert table is scanned once: one grouping-sets aggregate yields the
    per-severity, per-level and per-day counts and the table-wide counts
    together (Spark expands each row to the four sets before the partial
    aggregate). The incident table is scanned once the same way.
    """
    day = F.date_format(F.to_date("created_at"), "yyyy-MM-dd").alias("day")
    a = alerts.select("severity", "risk_level", day, "action_taken")
    g = a.groupingSets([["severity"], ["risk_level"], ["day"], []], "severity", "risk_level", "day").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("risk_level").isin("HIGH", "CRITICAL")).alias("high_risk"),
        F.count_if(F.col("severity") == F.lit("CRITICAL")).alias("critical"),
        F.count_if(F.col("action_taken").isNotNull() & (F.col("action_taken") != F.lit("Pending"))).alias("playbook_runs"),
        F.count_if(F.col("action_taken") == F.lit("Block IP")).alias("blocked_ips"),
    )
    # grouping_id bits follow (severity, risk_level, day): 3 = severity only, 5 = level only, 6 = day only.
    per = (
        F.when(F.col("gid") == 3, F.array(F.struct(F.lit("severity").alias("metric"), F.col("severity").alias("label"), F.col("n").alias("value"))))
        .when(F.col("gid") == 5, F.array(F.struct(F.lit("risk").alias("metric"), F.col("risk_level").alias("label"), F.col("n").alias("value"))))
        .when(F.col("gid") == 6, F.array(F.struct(F.lit("daily").alias("metric"), F.col("day").alias("label"), F.col("n").alias("value"))))
        .otherwise(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.lit(None).cast("string").alias("label"), F.col(c).alias("value"))
            for m, c in (("total_alerts", "n"), ("high_risk", "high_risk"), ("critical", "critical"),
                         ("playbook_runs", "playbook_runs"), ("blocked_ips", "blocked_ips"))
        ]))
    )
    alert_rows = g.select(F.explode(per).alias("r")).select("r.metric", "r.label", F.col("r.value").cast("bigint").alias("value"))
    # An empty alert table still yields its table-wide figures as zeros.
    zero = alerts.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 0).select(
        F.explode(F.array(*[F.lit(m) for m in ("total_alerts", "high_risk", "critical", "playbook_runs", "blocked_ips")])).alias("metric"),
        F.lit(None).cast("string").alias("label"), F.lit(0).cast("bigint").alias("value"))
    ig = incidents.groupingSets([["incident_status"], []], "incident_status").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("incident_status").isin(*config.OPEN_STATUSES)).alias("open"))
    inc_rows = ig.select(
        F.when(F.col("gid") == 0, F.lit("status")).otherwise(F.lit("open_incidents")).alias("metric"),
        F.when(F.col("gid") == 0, F.col("incident_status")).alias("label"),
        F.when(F.col("gid") == 0, F.col("n")).otherwise(F.col("open")).cast("bigint").alias("value"))
    zero_inc = incidents.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 0).select(
        F.lit("open_incidents").alias("metric"), F.lit(None).cast("string").alias("label"),
        F.lit(0).cast("bigint").alias("value"))
    return alert_rows.unionByName(zero).unionByName(inc_rows).unionByName(zero_inc)


def list_alerts(alerts: DataFrame) -> DataFrame:
    return global_position(alerts.select(*ALERT_COLUMNS), newest_first())


def recent_alerts(alerts: DataFrame, k: int = 10) -> DataFrame:
    top = alerts.select("alert_id", "source_ip", "severity", "risk_score", "status", "created_at", "seq").orderBy(
        *newest_first()).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*newest_first())).cast("bigint")).drop("seq")


def list_incidents(incidents: DataFrame) -> DataFrame:
    return global_position(incidents.select(*INCIDENT_COLUMNS), newest_first())


SUMMARY_COLUMNS = ("incident_id", "alert_id", "title", "priority", "incident_status", "assigned_to", "created_at")


def incident_summary(incidents: DataFrame) -> DataFrame:
    ranked = global_position(incidents.select(*SUMMARY_COLUMNS, "seq"), newest_first())
    return ranked.select(*SUMMARY_COLUMNS, "position")


def report_rows(incidents: DataFrame) -> DataFrame:
    ranked = global_position(incidents.select("incident_id", "alert_id", "priority", "incident_status", "assigned_to",
                                              "created_at", "seq"), newest_first())
    return ranked.select("incident_id", "alert_id", "priority", F.col("incident_status").alias("status"),
                         F.col("assigned_to").alias("assigned"), F.col("created_at").alias("created"), "position")


def _filtered_ranked(incidents: DataFrame, cond: Column) -> DataFrame:
    return global_position(incidents.filter(cond).select(*INCIDENT_COLUMNS), newest_first())


def incidents_by_status(incidents: DataFrame, status: str = "INVESTIGATING") -> DataFrame:
    return _filtered_ranked(incidents, F.col("incident_status") == F.lit(status))


def incidents_by_analyst(incidents: DataFrame, analyst: str = "analyst_1") -> DataFrame:
    return _filtered_ranked(incidents, F.col("assigned_to") == F.lit(analyst))


def incident_search(incidents: DataFrame, term: str = "brute") -> DataFrame:
    """Rows of the incident list whose shown text contains the term, ignoring case."""
    summary = incident_summary(incidents)
    if term == "":
        return summary
    needle = F.lit(term.upper())

    def shown(c: str) -> Column:
        v = format_utc_seconds(F.col(c)) if c == "created_at" else F.col(c)
        return F.coalesce(v, F.lit("None"))

    cond = F.lit(False)
    for c in SUMMARY_COLUMNS:
        cond = cond | F.upper(shown(c)).contains(needle)
    return summary.filter(cond)


def activity_label(kind: Column) -> Column:
    return map_lookup(kind, config.ACTIVITY_LABELS, config.ACTIVITY_LABEL_OTHER)


def incident_timeline(log: DataFrame) -> DataFrame:
    rows = log.select("incident_id", "activity_id", "activity_type", "activity", "performed_by", "created_at",
                      activity_label(F.col("activity_type")).alias("label"))
    return position_within(rows, ["incident_id"], [F.col("created_at").desc_nulls_last(), F.col("activity_id").desc()])


def incident_detail(incidents: DataFrame, log: DataFrame) -> DataFrame:
    """Each incident with its nested timeline (newest first) and page placeholders.

    Entries are gathered per incident with a partial ``collect_list`` and sorted
    inside the array; the nested timeline of an incident is one value of its row.
    """
    entry = F.struct(
        F.col("created_at").alias("k_created"), F.col("activity_id").alias("k_id"),
        F.struct("activity_type", "activity", "performed_by", "created_at").alias("e"),
    )
    tl = log.groupBy("incident_id").agg(F.collect_list(entry).alias("_t"))
    tl = tl.select("incident_id", F.transform(F.sort_array("_t", asc=False), lambda x: x["e"]).alias("timeline"))
    j = incidents.select(*INCIDENT_COLUMNS).join(tl, "incident_id", "left")
    empty = F.array().cast("array<struct<activity_type:string,activity:string,performed_by:string,created_at:timestamp>>")
    return j.select(
        *INCIDENT_COLUMNS,
        F.coalesce(format_utc_seconds(F.col("resolved_at")), F.lit(config.NOT_RESOLVED_TEXT)).alias("resolved_text"),
        F.when(F.col("analyst_notes").isNull() | (F.col("analyst_notes") == F.lit("")), F.lit(config.NO_NOTES_TEXT))
        .otherwise(F.col("analyst_notes")).alias("notes_text"),
        F.coalesce(F.col("timeline"), empty).alias("timeline"),
    )


def mttr(incidents: DataFrame) -> DataFrame:
    """Mean minutes from creation to resolution, over incidents with a resolution time."""
    minutes = (F.unix_micros(F.col("resolved_at")) - F.unix_micros(F.col("created_at"))) / F.lit(60_000_000.0)
    return incidents.agg(
        F.count("resolved_at").cast("bigint").alias("resolved_incidents"),
        F.avg(F.when(F.col("resolved_at").isNotNull(), minutes)).alias("mttr_minutes"),
    )


def approx_distinct_attackers(alerts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct attacker addresses per UTC day."""
    ip = strip_ws(F.col("attacker_ip"))
    return alerts.groupBy(F.to_date("created_at").alias("day")).agg(
        F.approx_count_distinct(F.when(ip != F.lit(""), ip), rsd).cast("bigint").alias("distinct_attackers"))


def risk_score_quantiles(alerts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of stored risk scores per risk level (Greenwald-Khanna sketch)."""
    a = alerts.filter(F.col("risk_score").isNotNull())
    return a.groupBy("risk_level").agg(
        F.count(F.lit(1)).cast("bigint").alias("alerts"),
        F.percentile_approx("risk_score", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select("risk_level", "alerts", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
             F.col("_q")[2].cast("int").alias("p99"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the dashboard, list and report queries above return. The test suite
# runs each against the same tables and compares.
_UTC_DAY = "CAST(timezone('UTC', created_at) AS DATE)"

TOTAL_ALERTS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_alerts FROM alert_store"
HIGH_RISK_ALERTS_SQL = ("SELECT CAST(count(*) FILTER (WHERE risk_level IN ('HIGH', 'CRITICAL')) AS BIGINT) "
                        "AS high_risk_alerts FROM alert_store")
CRITICAL_ALERTS_SQL = ("SELECT CAST(count(*) FILTER (WHERE severity = 'CRITICAL') AS BIGINT) AS critical_alerts, "
                       "CAST(count(*) FILTER (WHERE upper(severity) = 'CRITICAL') AS BIGINT) AS critical_any_case "
                       "FROM alert_store")
PLAYBOOK_RUNS_SQL = ("SELECT CAST(count(*) FILTER (WHERE action_taken IS NOT NULL AND action_taken <> 'Pending') "
                     "AS BIGINT) AS playbook_runs FROM alert_store")
OPEN_INCIDENTS_SQL = ("SELECT CAST(count(*) FILTER (WHERE incident_status IN ('NEW', 'INVESTIGATING', 'CONTAINED')) "
                      "AS BIGINT) AS open_incidents FROM incident_store")
ALERTS_PER_SEVERITY_SQL = "SELECT severity, CAST(count(*) AS BIGINT) AS alerts FROM alert_store GROUP BY severity"
INCIDENTS_PER_STATUS_SQL = ("SELECT incident_status, CAST(count(*) AS BIGINT) AS incidents FROM incident_store "
                            "GROUP BY incident_status")
ALERTS_PER_RISK_LEVEL_SQL = "SELECT risk_level, CAST(count(*) AS BIGINT) AS alerts FROM alert_store GROUP BY risk_level"
ALERTS_PER_DAY_SQL = (f"SELECT day, alerts, CAST(row_number() OVER (ORDER BY day) AS BIGINT) AS position FROM "
                      f"(SELECT {_UTC_DAY} AS day, CAST(count(*) AS BIGINT) AS alerts FROM alert_store GROUP BY 1)")
INCIDENT_PAGE_COUNTS_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS total_incidents, "
    "CAST(count(*) FILTER (WHERE incident_status = 'NEW') AS BIGINT) AS new_incidents, "
    "CAST(count(*) FILTER (WHERE priority = 'P1') AS BIGINT) AS p1_incidents, "
    "CAST(count(*) FILTER (WHERE assigned_to IS DISTINCT FROM 'Unassigned') AS BIGINT) AS assigned_incidents "
    "FROM incident_store")
WORKLOAD_SQL = ("SELECT assigned_to, incident_status, CAST(count(*) AS BIGINT) AS incidents FROM incident_store "
                "GROUP BY assigned_to, incident_status")
ALERTS_NEWEST_FIRST_SQL = ("SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, seq DESC) AS BIGINT) "
                           "AS position FROM alert_store")
NEWEST_TEN_ALERTS_SQL = ("SELECT alert_id, source_ip, severity, risk_score, status, created_at, "
                         "CAST(row_number() OVER (ORDER BY created_at DESC, seq DESC) AS BIGINT) AS position "
                         "FROM alert_store ORDER BY created_at DESC, seq DESC LIMIT 10")
INCIDENTS_NEWEST_FIRST_SQL = ("SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, seq DESC) AS BIGINT) "
                              "AS position FROM incident_store")
INCIDENT_LIST_PAGE_SQL = ("SELECT incident_id, alert_id, title, priority, incident_status, assigned_to, created_at, "
                          "CAST(row_number() OVER (ORDER BY created_at DESC, seq DESC) AS BIGINT) AS position "
                          "FROM incident_store")
REPORT_ROWS_SQL = ("SELECT incident_id, alert_id, priority, incident_status AS status, assigned_to AS assigned, "
                   "created_at AS created, CAST(row_number() OVER (ORDER BY created_at DESC, seq DESC) AS BIGINT) "
                   "AS position FROM incident_store")
INVESTIGATING_INCIDENTS_SQL = ("SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, seq DESC) AS BIGINT) "
                               "AS position FROM incident_store WHERE incident_status = 'INVESTIGATING'")
ANALYST_1_INCIDENTS_SQL = ("SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, seq DESC) AS BIGINT) "
                           "AS position FROM incident_store WHERE assigned_to = 'analyst_1'")
TIMELINE_SQL = (
    "SELECT incident_id, activity_id, activity_type, activity, performed_by, created_at, "
    "CASE activity_type WHEN 'CREATED' THEN 'Incident Created' WHEN 'STATUS' THEN 'Status Updated' "
    "WHEN 'ASSIGNED' THEN 'Analyst Assigned' WHEN 'NOTE' THEN 'Investigation Note' "
    "WHEN 'RESOLVED' THEN 'Incident Resolved' ELSE 'Activity' END AS label, "
    "CAST(row_number() OVER (PARTITION BY incident_id ORDER BY created_at DESC, activity_id DESC) AS BIGINT) "
    "AS position FROM incident_log")
MEAN_MINUTES_TO_RESOLVE_SQL = (
    "SELECT CAST(count(resolved_at) AS BIGINT) AS resolved_incidents, "
    "avg((epoch_us(resolved_at) - epoch_us(created_at)) / 60000000.0) AS mttr_minutes FROM incident_store")
