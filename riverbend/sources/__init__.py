"""Readers: Parquet tables (batch or arriving files), text lines, delimited lines with
validity rules, message-log records and JDBC scans and polls."""
