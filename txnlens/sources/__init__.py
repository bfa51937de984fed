"""Data sources and sinks: tables, topics, databases and report files."""
