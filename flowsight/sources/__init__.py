"""Scans, sources and sinks: tables, capture files, CSV exports and the bronze layer."""
