"""Readers for the Parquet tables and for landing text files."""

from sieve.sources import landing, tables

__all__ = ["landing", "tables"]
