"""Readers and writers: Parquet tables, CSV line exports, CSV sinks, JSON envelopes."""
