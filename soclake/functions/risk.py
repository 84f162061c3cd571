"""Risk scoring, banding and routing expressions.

All of them are CASE WHEN chains and integer arithmetic over literal rules from
``soclake.config``, so Catalyst constant-folds the rules into generated code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from soclake import config
from soclake.functions.text import first_match, ladder, map_lookup, strip_ws


def canonical_type(alert_type: Column) -> Column:
    """Alert type stripped; 'unknown' when null or empty."""
    t = strip_ws(alert_type)
    return F.when(t.isNull() | (t == F.lit("")), F.lit("unknown")).otherwise(t)


def normalized_severity(severity: Column) -> Column:
    """Stored severity of an un-enriched alert: upper-cased as given, 'NONE' for null."""
    return F.upper(F.coalesce(severity, F.lit("None")))


def canonical_severity(severity: Column) -> Column:
    """Lower-cased, stripped severity; anything unknown becomes 'medium'."""
    s = F.lower(strip_ws(normalized_severity(severity)))
    return F.when(s.isin(*config.SEVERITY_POINTS), s).otherwise(F.lit(config.DEFAULT_SEVERITY))


def severity_points(canon: Column) -> Column:
    return map_lookup(canon, config.SEVERITY_POINTS, config.SEVERITY_POINTS[config.DEFAULT_SEVERITY])


def _bonus(value: Column, steps) -> Column:
    return first_match([(value >= F.lit(t), F.lit(b)) for t, b in steps], F.lit(0))


def risk_score(abuse: Column, engines: Column, sev_points: Column, reports: Column,
               malicious: Column, whitelisted: Column) -> Column:
    """Weighted 0-100 score with report and engine bonuses; 0 when whitelisted.

    With the 0.4/0.4/0.2 weights the base is a multiple of 0.2 and never a
    half, so rounding is exact in integers: floor((2a + 2v + s + 2) / 5).
    """
    base = F.floor((F.lit(2) * abuse + F.lit(2) * engines + sev_points + F.lit(2)) / F.lit(5))
    total = base + _bonus(reports, config.REPORT_BONUS) + _bonus(malicious, config.MALICIOUS_BONUS)
    clamped = F.least(F.greatest(total, F.lit(0)), F.lit(100)).cast("int")
    return F.when(whitelisted, F.lit(0)).otherwise(clamped)


def risk_level(score: Column, whitelisted: Column) -> Column:
    return F.when(whitelisted, F.lit(config.WHITELISTED_LEVEL)).otherwise(
        ladder(score, config.RISK_LEVELS, config.RISK_LEVEL_FLOOR)
    )


def risk_factors(abuse: Column, engines: Column, reports: Column, malicious: Column,
                 whitelisted: Column) -> Column:
    """Ordered reasons behind a score; never empty."""
    found = F.array_compact(
        F.array(
            F.when(reports >= 50, F.format_string(config.FACTOR_HIGH_REPORTS, reports)).when(
                reports >= 10, F.format_string(config.FACTOR_MULTIPLE_REPORTS, reports)
            ),
            F.when(malicious >= 5, F.format_string(config.FACTOR_MALICIOUS_ENGINES, malicious)),
            F.when(abuse >= 80, F.format_string(config.FACTOR_VERY_HIGH_ABUSE, abuse)).when(
                abuse >= 50, F.format_string(config.FACTOR_HIGH_ABUSE, abuse)
            ),
            F.when(engines >= 50, F.format_string(config.FACTOR_HIGH_ENGINES, engines)),
        )
    )
    return (
        F.when(whitelisted, F.array(F.lit(config.FACTOR_WHITELISTED)))
        .when(F.size(found) == 0, F.array(F.lit(config.FACTOR_NONE)))
        .otherwise(found)
    )


def recommended_action(level: Column) -> Column:
    return map_lookup(level, config.RECOMMENDED_ACTIONS)


def fallback_level(score: Column) -> Column:
    return ladder(score, config.FALLBACK_LEVELS, config.FALLBACK_FLOOR)


def playbook(score: Column, attacker_ip: Column) -> Column:
    """Response for an alert: Pending without an attacker address, else by score."""
    return F.when(attacker_ip.isNull() | (attacker_ip == F.lit("")), F.lit(config.PLAYBOOK_PENDING)).otherwise(
        ladder(score, config.PLAYBOOKS, config.PLAYBOOK_FLOOR)
    )


def priority(level: Column) -> Column:
    return map_lookup(level, config.PRIORITY_BY_LEVEL, config.PRIORITY_FLOOR)


def engine_score(malicious: Column, suspicious: Column, total: Column) -> Column:
    """Percentage of engines flagging an address, half-even on a double, capped at 100."""
    pct = F.bround(F.try_divide((malicious + suspicious).cast("double"), total.cast("double")) * F.lit(100.0), 0)
    return F.when(total == 0, F.lit(0)).otherwise(F.least(pct, F.lit(100.0)).cast("int"))


def band(score: Column, steps) -> Column:
    return ladder(score, steps, config.BAND_FLOOR)
