"""Sinks: versioned tables, keyed replace, database writes."""
