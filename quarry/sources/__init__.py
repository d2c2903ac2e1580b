"""Readers: files, catalog tables, JDBC and message topics."""
