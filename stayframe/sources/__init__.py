"""Readers and writers: declared-schema parquet tables, CSV ingest with
quarantine, CSV score sinks and keyed parquet tables with upsert."""
