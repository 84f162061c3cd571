"""Fixed rules of the triage engine.

These values define the engine's behaviour (score weights, ladders, texts).
They are plain data so that a deployment can read them, and so that Catalyst
folds them into literals inside the generated code.
"""

# Severity names and the points each one adds to the risk score.
SEVERITY_POINTS = {"critical": 100, "high": 75, "medium": 50, "low": 25, "info": 10}
DEFAULT_SEVERITY = "medium"

# Risk-score weights: abuse confidence, engine score, severity points.
WEIGHT_ABUSE = 0.4
WEIGHT_ENGINES = 0.4
WEIGHT_SEVERITY = 0.2

# Bonus ladders: (threshold, bonus), highest first.
REPORT_BONUS = ((50, 10), (10, 5))
MALICIOUS_BONUS = ((10, 10), (5, 5))

# Risk level bands for an enriched alert: (lowest score, level), highest first.
RISK_LEVELS = ((90, "CRITICAL"), (70, "HIGH"), (45, "MEDIUM"), (20, "LOW"))
RISK_LEVEL_FLOOR = "SAFE"
WHITELISTED_LEVEL = "SAFE"

# Fallback ladder for alerts that were not enriched (their score is 0).
FALLBACK_LEVELS = ((90, "CRITICAL"), (70, "HIGH"), (40, "MEDIUM"))
FALLBACK_FLOOR = "LOW"

# Playbook ladder: (lowest score, action), highest first.
PLAYBOOKS = ((90, "block_ip"), (70, "notify_soc"), (40, "create_incident"))
PLAYBOOK_FLOOR = "log_event"
PLAYBOOK_PENDING = "Pending"

# Incident priority per risk level; anything else is P4.
PRIORITY_BY_LEVEL = {"CRITICAL": "P1", "HIGH": "P2", "MEDIUM": "P3"}
PRIORITY_FLOOR = "P4"

# Advice text per risk level.
RECOMMENDED_ACTIONS = {
    "CRITICAL": "Auto-block IP immediately + create P1 incident + notify SOC",
    "HIGH": "Block IP + create incident + alert SOC analyst",
    "MEDIUM": "Flag for analyst review + monitor traffic",
    "LOW": "Log and monitor — no immediate action needed",
    "SAFE": "Whitelisted IP — allow traffic",
}

# Address prefixes treated as private or reserved (a textual test).
PRIVATE_PREFIXES = (
    "0.", "10.", "127.", "169.254.",
    "172.16.", "172.17.", "172.18.", "172.19.", "172.20.", "172.21.", "172.22.", "172.23.",
    "172.24.", "172.25.", "172.26.", "172.27.", "172.28.", "172.29.", "172.30.", "172.31.",
    "192.168.", "255.",
)

# IP screening reason texts; {ip} is the stripped address.
REASON_NOT_STRING = "IP address must be a non-empty string"
REASON_BLANK = "IP address cannot be empty or whitespace"
REASON_FORMAT = "'{ip}' is not a valid IPv4 format"
REASON_OCTET = "Invalid octet value in IP: {ip}"
REASON_PRIVATE = "Private/reserved IP address: {ip}"
REASON_VALID = "Valid"

# Risk factor texts; %d is the value.
FACTOR_WHITELISTED = "IP is whitelisted"
FACTOR_HIGH_REPORTS = "High report count (%d reports)"
FACTOR_MULTIPLE_REPORTS = "Multiple reports (%d reports)"
FACTOR_MALICIOUS_ENGINES = "Flagged by %d malicious engines"
FACTOR_VERY_HIGH_ABUSE = "Very high abuse score (%d)"
FACTOR_HIGH_ABUSE = "High abuse score (%d)"
FACTOR_HIGH_ENGINES = "High VirusTotal score (%d)"
FACTOR_NONE = "No significant threat indicators found"

# Feed value ranges and defaults.
ABUSE_SCORE_RANGE = (0, 100)
TOTAL_REPORTS_RANGE = (0, 999_999)
ENGINE_COUNT_RANGE = (0, 999)
UNKNOWN = "Unknown"

# Stored-table defaults.
ALERT_DEFAULTS = {"risk_score": 0, "risk_level": "LOW", "action_taken": "Pending", "status": "NEW"}
INCIDENT_DEFAULTS = {"priority": "P3", "incident_status": "NEW", "assigned_to": "Unassigned",
                     "analyst_notes": "", "resolved_at": None}
ACTIVITY_DEFAULT_ACTOR = "System"

# Incident lifecycle.
INCIDENT_STATUSES = ("NEW", "INVESTIGATING", "CONTAINED", "RESOLVED", "CLOSED")
OPEN_STATUSES = ("NEW", "INVESTIGATING", "CONTAINED")
INCIDENT_OPS = ("STATUS", "ASSIGN", "NOTE", "DELETE")
ALERT_OPS = ("STATUS", "ACTION", "DELETE")
ANALYST_ACTOR = "SOC Analyst"
CREATED_ACTIVITY = "Incident created automatically from alert."
RESOLVED_ACTIVITY = "Incident resolved."
NOTE_SEPARATOR = "\n\n"

# Labels the incident page shows per activity type.
ACTIVITY_LABELS = {
    "CREATED": "Incident Created",
    "STATUS": "Status Updated",
    "ASSIGNED": "Analyst Assigned",
    "NOTE": "Investigation Note",
    "RESOLVED": "Incident Resolved",
}
ACTIVITY_LABEL_OTHER = "Activity"

# Detail page placeholders.
NOT_RESOLVED_TEXT = "Not Resolved"
NO_NOTES_TEXT = "No analyst notes available."

# Documented provider bands: (lowest score, band), highest first; 0 is Clean.
ABUSE_BANDS = ((75, "High"), (50, "Medium"), (1, "Low"))
ENGINE_BANDS = ((75, "Critical"), (50, "High"), (25, "Medium"), (1, "Low"))
BAND_FLOOR = "Clean"

# Documented severity step-up for alerts that contacted a malicious address.
SEVERITY_STEP_UP = {"info": "low", "low": "medium", "medium": "high", "high": "critical",
                    "critical": "critical"}

# Verdicts of the known-indicator list, most severe first.
VERDICT_ORDER = ("malicious", "suspicious", "benign", "allow")

# Audit event layout.
AUDIT_ACTOR = "system"
