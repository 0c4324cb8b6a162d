"""Batch reports: the dashboard pages as jobs that write their tables for any set of events."""
