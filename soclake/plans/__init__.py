"""Composed plans: the triage pipeline, command folding jobs and the query catalog."""
