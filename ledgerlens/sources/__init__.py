"""Typed readers and writers for the library's tables."""

from ledgerlens.sources.tables import SCHEMAS, load, load_csv, load_many, save_as_table, save_bucketed, save_table

__all__ = ["SCHEMAS", "load", "load_csv", "load_many", "save_as_table", "save_bucketed", "save_table"]
