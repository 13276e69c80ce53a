"""Readers: report documents, text lines, the cell table, delimited files, JDBC and the catalog."""

from helixline.sources.tables import read_lines, read_reports, read_table, reports_since, table_path

__all__ = ["read_lines", "read_reports", "read_table", "reports_since", "table_path"]
