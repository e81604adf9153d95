"""Readers for Parquet folders, SQL databases, band files and tenants' export files."""
