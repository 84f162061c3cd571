"""Scoring and routing of accepted alerts.

``score_alerts`` screens each accepted alert's attacker address, attaches the
current reputation of valid addresses, and computes score, level, response and
stored severity in one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soclake.functions import risk as R
from soclake.functions.ip import lookup_ip
from soclake.operators.intel import enrichment_columns
from soclake.operators.joins import busy_keys, lookup_join


def severity_score(parsed: DataFrame) -> DataFrame:
    """Canonical type and severity and the severity's points, per parsed row."""
    canon = R.canonical_severity(F.col("severity"))
    return parsed.select(
        "seq",
        R.canonical_type(F.col("alert_type")).alias("alert_type_canon"),
        canon.alias("severity_canon"),
        R.severity_points(canon).alias("severity_score"),
    )


def enrich(accepted: DataFrame, intel_current: DataFrame, received: DataFrame | None = None) -> DataFrame:
    """Accepted alerts with ``ip`` (valid stripped address or null) and reputation.

    Busy addresses are found in ``received``, a written table that holds the accepted alerts, or else in these.
    """
    ip = lookup_ip(F.col("attacker_ip"))
    staged = accepted.withColumn("ip", ip)
    busy = busy_keys((accepted if received is None else received).select(ip.alias("ip")), "ip")
    joined = lookup_join(staged, intel_current, "ip", "ip", "seq", busy)
    keep = [c for c in staged.columns]
    return joined.select(*keep, *enrichment_columns(joined))


def score_alerts(accepted: DataFrame, intel_current: DataFrame, received: DataFrame | None = None) -> DataFrame:
    """Triage decisions for accepted alerts (wide: keeps enrichment columns); see ``enrich`` for ``received``."""
    e = enrich(accepted, intel_current, received)
    canon = R.canonical_severity(F.col("severity"))
    points = R.severity_points(canon)
    enriched = F.col("ip").isNotNull()
    wl = F.coalesce(F.col("whitelisted"), F.lit(False))
    score = F.when(
        enriched,
        R.risk_score(F.col("abuse_score"), F.col("virustotal_score"), points, F.col("total_reports"),
                     F.col("malicious_engines"), wl),
    ).otherwise(F.lit(0))
    scored = e.withColumns({
        "severity_canon": canon,
        "severity_points": points,
        "enriched": enriched,
        "risk_score": score,
    })
    level = F.when(F.col("enriched"), R.risk_level(F.col("risk_score"), wl)).otherwise(R.fallback_level(F.col("risk_score")))
    return scored.withColumns({
        "risk_level": level,
        "action_taken": R.playbook(F.col("risk_score"), F.col("attacker_ip")),
        "stored_severity": F.when(F.col("enriched"), F.col("severity_canon")).otherwise(R.normalized_severity(F.col("severity"))),
        "status": F.lit("NEW"),
        "created_at": F.col("received_at"),
    })


TRIAGE_COLUMNS = (
    "alert_id", "seq", "alert_type", "severity", "source_ip", "attacker_ip", "risk_score", "risk_level",
    "action_taken", "status", "created_at", "enriched",
)


def triage_view(wide: DataFrame) -> DataFrame:
    """The stored-alert view of scored alerts (plus ``enriched``)."""
    return wide.select(
        "alert_id", "seq", "alert_type", F.col("stored_severity").alias("severity"), "source_ip", "attacker_ip",
        F.col("risk_score").cast("int").alias("risk_score"), "risk_level", "action_taken", "status", "created_at",
        "enriched",
    )


def enrich_view(wide: DataFrame) -> DataFrame:
    return wide.select("alert_id", "ip", *[c for c in ("abuse_score", "total_reports", "whitelisted", "isp",
                                                        "abuse_country", "virustotal_score", "malicious_engines",
                                                        "suspicious_engines", "total_engines", "country", "city",
                                                        "region", "org", "timezone")], "partial_enrichment")


def enriched_only(wide: DataFrame) -> DataFrame:
    return wide.filter(F.col("ip").isNotNull())


def risk_score_view(wide: DataFrame) -> DataFrame:
    return enriched_only(wide).select("alert_id", F.col("risk_score").cast("int").alias("risk_score"))


def risk_level_view(wide: DataFrame) -> DataFrame:
    return enriched_only(wide).select("alert_id", F.col("risk_score").cast("int").alias("risk_score"), "risk_level")


def risk_factors_view(wide: DataFrame) -> DataFrame:
    e = enriched_only(wide)
    return e.select("alert_id", R.risk_factors(F.col("abuse_score"), F.col("virustotal_score"), F.col("total_reports"),
                                               F.col("malicious_engines"), F.col("whitelisted")).alias("risk_factors"))


def recommended_action_view(wide: DataFrame) -> DataFrame:
    return enriched_only(wide).select("alert_id", "risk_level", R.recommended_action(F.col("risk_level")).alias("recommended_action"))


def risk_fallback_view(wide: DataFrame) -> DataFrame:
    return wide.filter(F.col("ip").isNull()).select(
        "alert_id", F.lit(0).alias("risk_score"), R.fallback_level(F.lit(0)).alias("risk_level"),
        F.lit(False).alias("enriched"),
    )


def playbook_view(wide: DataFrame) -> DataFrame:
    return wide.select("alert_id", F.col("risk_score").cast("int").alias("risk_score"), "action_taken")


def triage_summary(triaged: DataFrame) -> DataFrame:
    return triaged.groupBy("risk_level", "action_taken").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("risk_score").cast("bigint").alias("score_sum")
    )


def rescore_alerts(stored: DataFrame, intel_current: DataFrame) -> DataFrame:
    """Stored alerts with a valid attacker address, scored anew with current reputation, beside what was stored."""
    before = stored.select(
        "alert_id", "seq", "severity", "attacker_ip", F.col("created_at").alias("received_at"), F.col("risk_score").alias("score_before"),
        F.col("risk_level").alias("level_before"), F.col("action_taken").alias("action_before"))
    return enriched_only(score_alerts(before, intel_current)).select(
        "alert_id", "ip", "score_before", "level_before", "action_before", F.col("risk_score").cast("int").alias("risk_score"), "risk_level",
        "action_taken", "partial_enrichment", (~F.col("level_before").eqNullSafe(F.col("risk_level"))).alias("level_changed"))
