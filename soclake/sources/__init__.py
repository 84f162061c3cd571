"""Sources and sinks: reading the stored tables and raw alert files, and
writing the engine's tables idempotently."""
