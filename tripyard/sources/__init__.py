"""Scans and sinks: files, feed lines, catalog tables and JDBC."""
