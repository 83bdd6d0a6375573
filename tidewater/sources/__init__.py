"""Readers for the inputs the jobs consume: broker records, landed lines, JSON, Parquet and JDBC."""
