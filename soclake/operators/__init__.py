"""DataFrame-to-DataFrame operators of the triage and incident engine."""
