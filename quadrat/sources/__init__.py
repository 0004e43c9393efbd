"""Readers and writers for the survey tables and for delimited text."""

from quadrat.sources.tables import SCHEMAS, load_table

__all__ = ["SCHEMAS", "load_table"]
