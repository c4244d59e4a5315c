"""Data sources and sinks: tables, JSON files, topics and stored results."""
