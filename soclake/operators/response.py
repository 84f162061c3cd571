"""Response rules beyond the score ladder, and indicator-list lookups.

Each lookup first reduces the indicator list to one row per (kind, value) key;
adaptive execution broadcasts it where its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soclake import config
from soclake.functions.text import first_match, strip_ws


def type_playbooks(triaged: DataFrame, severity_canon_col: str = "severity_canon") -> DataFrame:
    """Respond by alert type first, falling back to the score-based response."""
    t = F.lower(F.upper(strip_ws(F.col("alert_type"))))
    sev = F.col(severity_canon_col)
    rules = [
        (t.contains("ransomware"), "ransomware", "isolate_host"),
        (t.contains("malware") & sev.isin("high", "critical"), "malware", "isolate_host"),
        (t.contains("phishing"), "phishing", "reset_credentials"),
        (t.contains("brute force"), "brute_force", "block_ip"),
        (t.contains("scan") & sev.isin("low", "medium"), "scan", "log_event"),
    ]
    action = first_match([(c, F.lit(a)) for c, _, a in rules], F.col("action_taken"))
    rule = first_match([(c, F.lit(r)) for c, r, _ in rules], F.lit("score"))
    level = F.when(rules[0][0], F.lit("CRITICAL")).otherwise(F.col("risk_level"))
    return triaged.select("alert_id", "alert_type", action.alias("action"), level.alias("risk_level"), rule.alias("rule"))


def scanner_suppress(triaged: DataFrame, indicators: DataFrame) -> DataFrame:
    """Close alerts raised by known internal scanners as false positives."""
    scanners = indicators.filter(F.col("kind") == F.lit("scanner")).select(strip_ws(F.col("value")).alias("_src")).distinct()
    j = triaged.withColumn("_src", strip_ws(F.col("source_ip"))).join(
        scanners.withColumn("_hit", F.lit(True)), "_src", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select("alert_id", "source_ip", hit.alias("suppressed"),
                    F.when(hit, F.lit("CLOSED")).otherwise(F.col("status")).alias("status"),
                    F.when(hit, F.lit("false_positive")).alias("resolution"))


def severity_escalate(triaged_with_dest: DataFrame, indicators: DataFrame) -> DataFrame:
    """Raise severity one step when the contacted address is listed as malicious."""
    bad = indicators.filter((F.col("kind") == F.lit("ip")) & (F.col("verdict") == F.lit("malicious"))).select(
        strip_ws(F.col("value")).alias("destination_ip")).distinct().withColumn("_hit", F.lit(True))
    a = triaged_with_dest.filter(strip_ws(F.col("destination_ip_raw")) != F.lit("")).select(
        "alert_id", strip_ws(F.col("destination_ip_raw")).alias("destination_ip"),
        F.col("severity_canon").alias("severity_before"))
    j = a.join(bad, "destination_ip", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    step = first_match([(F.col("severity_before") == F.lit(k), F.lit(v)) for k, v in config.SEVERITY_STEP_UP.items()],
                       F.col("severity_before"))
    return j.select("alert_id", "destination_ip", "severity_before", hit.alias("escalated"),
                    F.when(hit, step).otherwise(F.col("severity_before")).alias("severity_after"))


def url_reputation(iocs: DataFrame, indicators: DataFrame) -> DataFrame:
    """Match extracted URLs and domains against the indicator list (case-blind)."""
    rank = first_match([(F.col("verdict") == F.lit(v), F.lit(i)) for i, v in enumerate(config.VERDICT_ORDER)], F.lit(len(config.VERDICT_ORDER)))
    listed = indicators.filter(F.col("kind").isin("url", "domain")).select(
        "kind", F.lower(strip_ws(F.col("value"))).alias("_v"), rank.alias("_rank"), "verdict")
    best = listed.groupBy("kind", "_v").agg(F.min(F.struct("_rank", "verdict")).alias("_best"))
    rows = iocs.filter(F.col("kind").isin("url", "domain")).withColumn("_v", F.lower(F.col("value")))
    j = rows.join(best, ["kind", "_v"], "left")
    return j.select("seq", "alert_id", "kind", "value", F.col("_best").isNotNull().alias("listed"),
                    F.col("_best")["verdict"].alias("verdict"))


def indicator_sightings(inbox: DataFrame, iocs: DataFrame, indicators: DataFrame) -> DataFrame:
    """How often, and when first and last, the received alerts named each listed indicator (case-blind)."""
    kind = F.col("kind")
    found_as = F.when(kind == "scanner", "ip").when(kind == "sender", "email").when(kind.isin("ip", "domain", "url", "hash"), kind)
    listed = indicators.select("*", found_as.alias("_kind"), F.lower(strip_ws(F.col("value"))).alias("_v"))
    seen = iocs.select("seq", "alert_id", kind.alias("_kind"), F.lower(strip_ws(F.col("value"))).alias("_v")).join(
        listed.select("_kind", "_v"), ["_kind", "_v"], "left_semi").distinct()
    counts = seen.join(inbox.select("seq", "received_at"), "seq").groupBy("_kind", "_v").agg(
        F.count("*").alias("sightings"), F.count_distinct("alert_id").alias("alerts"),
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"))
    return listed.join(counts, ["_kind", "_v"], "left").select(
        "indicator_id", "kind", "value", "verdict", F.coalesce("sightings", F.lit(0)).cast("long").alias("sightings"),
        F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"), "first_seen", "last_seen")
