"""Readers for raw feed tables, landed CSV files and the dataset catalog."""

from epiload.sources.tables import read_raw, RAW_TABLES
from epiload.sources.catalog import catalog_scan, CATALOG_SCHEMA
from epiload.sources.jdbc import jdbc_publish, jdbc_scan

__all__ = ["read_raw", "RAW_TABLES", "catalog_scan", "CATALOG_SCHEMA", "jdbc_publish", "jdbc_scan"]
