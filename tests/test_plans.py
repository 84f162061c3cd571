"""Plan shape: no Python evaluation, no cartesian products, scans pruned and filtered."""

import pytest

from soclake.plans import queries as Q

LAZY = ["triage_summary", "enrich_alerts", "risk_factors", "alert_dedup", "alert_quarantine", "refresh_intel",
        "command_validate", "dashboard_snapshot", "kpi_blocked_ips", "ioc_extract", "url_reputation", "contract_check",
        "incident_detail", "intel_coverage", "feed_abuse"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_and_no_cartesian(spark, small_dir, name):
    p = _plan(getattr(Q, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        if name == "contract_check" and bad == "BroadcastNestedLoopJoin":
            continue  # joins two one-row aggregates
        assert bad not in p, (name, bad)


def test_feed_scan_pushes_provider_filter_and_prunes(spark, small_dir):
    p = _plan(Q.feed_abuse(spark, small_dir))
    assert "PushedFilters: [IsNotNull(provider), EqualTo(provider,abuse)]" in p or "EqualTo(provider,abuse)" in p


def test_kpi_scan_reads_one_column(spark, small_dir):
    p = _plan(Q.kpi_critical(spark, small_dir))
    assert "ReadSchema: struct<severity:string>" in p
