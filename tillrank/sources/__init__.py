"""Data sources and sinks: delimited files, external tables, report files and stored tables."""
