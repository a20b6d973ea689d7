"""Readers for landed topics and change logs, batch and streaming."""

from sluice.sources.tables import read_cdc, read_table, read_topic, table_path

__all__ = ["read_table", "read_topic", "read_cdc", "table_path",
           ]
