"""Registered queries against reference SQL run by DuckDB on the same tables."""

import pytest

from soclake.operators import alert_state, analytics, audit, incidents
from soclake.plans import queries as Q
from tests.helpers import assert_same_rows, duck

CASES = {
    "kpi_total_alerts": analytics.TOTAL_ALERTS_SQL,
    "kpi_high_risk": analytics.HIGH_RISK_ALERTS_SQL,
    "kpi_critical": analytics.CRITICAL_ALERTS_SQL,
    "kpi_playbook_runs": analytics.PLAYBOOK_RUNS_SQL,
    "kpi_open_incidents": analytics.OPEN_INCIDENTS_SQL,
    "severity_distribution": analytics.ALERTS_PER_SEVERITY_SQL,
    "status_distribution": analytics.INCIDENTS_PER_STATUS_SQL,
    "risk_distribution": analytics.ALERTS_PER_RISK_LEVEL_SQL,
    "daily_alerts": analytics.ALERTS_PER_DAY_SQL,
    "incident_cards": analytics.INCIDENT_PAGE_COUNTS_SQL,
    "analyst_workload": analytics.WORKLOAD_SQL,
    "list_alerts": analytics.ALERTS_NEWEST_FIRST_SQL,
    "recent_alerts": analytics.NEWEST_TEN_ALERTS_SQL,
    "list_incidents": analytics.INCIDENTS_NEWEST_FIRST_SQL,
    "incident_summary": analytics.INCIDENT_LIST_PAGE_SQL,
    "report_rows": analytics.REPORT_ROWS_SQL,
    "incidents_by_status": analytics.INVESTIGATING_INCIDENTS_SQL,
    "incidents_by_analyst": analytics.ANALYST_1_INCIDENTS_SQL,
    "incident_timeline": analytics.TIMELINE_SQL,
    "mttr": analytics.MEAN_MINUTES_TO_RESOLVE_SQL,
    "alert_set_status": alert_state.LAST_STATUS_SQL,
    "alert_set_action": alert_state.LAST_ACTION_SQL,
    "alert_delete": alert_state.UNDELETED_ALERTS_SQL,
    "alerts_lookup": alert_state.REQUESTED_ALERTS_SQL,
    "apply_alert_commands": alert_state.ALERT_STATE_SQL,
    "command_validate": incidents.COMMAND_CHECKS_SQL,
    "incidents_lookup": incidents.REQUESTED_INCIDENTS_SQL,
    "incident_exists": incidents.INCIDENT_ID_EXISTS_SQL,
    "audit_retention": audit.AUDIT_TIERS_SQL,
    "audit_timeline": audit.AUDIT_STEPS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, mid_dir, name):
    assert_same_rows(getattr(Q, name)(spark, mid_dir), duck(mid_dir), CASES[name])


@pytest.mark.parametrize("name", ["kpi_total_alerts", "incident_timeline", "apply_alert_commands", "command_validate"])
def test_query_matches_reference_sql_on_odd_rows(spark, name):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(getattr(Q, name)(spark, odd), duck(odd), CASES[name])
