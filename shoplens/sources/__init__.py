"""Sources and sinks: Parquet exports, CSV files and stored catalog tables."""

from shoplens.sources.files import csv_export, csv_scan, read_export, read_exports
from shoplens.sources.schemas import SCHEMAS

__all__ = ["SCHEMAS", "csv_export", "csv_scan", "read_export", "read_exports"]
