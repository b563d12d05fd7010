"""Sources and sinks: named tables, raw text files, partitioned Parquet folders and SQL over named results."""

from tickline.sources import storage, tables, text, views

__all__ = ["storage", "tables", "text", "views"]
