"""Readers for the platform tables, contact files, documents and captures."""

from voxframe.sources.tables import SCHEMAS, Tables, load_tables, read_table

__all__ = ["SCHEMAS", "Tables", "load_tables", "read_table"]
