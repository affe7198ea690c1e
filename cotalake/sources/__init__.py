"""Readers and writers: CSV exports, the raw history, catalog tables and merged tables."""
