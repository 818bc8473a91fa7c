"""Readers for the lake's inputs: landed raw lines, message topics, table
rows, storage listings and catalog exports."""

from wxlake.sources.tables import read_table, work_dir

__all__ = ["read_table", "work_dir"]
