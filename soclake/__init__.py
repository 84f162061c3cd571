"""soclake: security-alert triage and incident analytics on Spark.

Raw JSON alerts are parsed, screened, deduplicated, enriched from stored
reputation-feed responses, scored and routed; incidents, activity and an
action outbox are derived from them; analysts' commands are folded onto the
stored incidents and alerts; dashboards, timelines and reports are computed
over the stored tables. Everything is a DataFrame-to-DataFrame operator that
Catalyst plans and Spark distributes.
"""

__version__ = "0.1.0"
