"""Readers for the input tables, batch and streaming."""

from ticketlens.sources.tables import Tables, conform, load_tables, read_stream, read_table

__all__ = ["Tables", "conform", "load_tables", "read_stream", "read_table"]
