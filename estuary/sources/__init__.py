"""Readers: Parquet tables, text CSV, landed JSON Lines and HTTP pages."""
