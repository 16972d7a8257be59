"""Readers for the raw sources and the CSV sink."""

from panelwright.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
