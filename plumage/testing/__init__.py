"""Helpers for checking jobs against reference SQL on DuckDB."""
