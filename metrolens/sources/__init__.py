"""Readers and writers: the raw tables, CSV exports, JDBC targets and
commit-once table versions."""
