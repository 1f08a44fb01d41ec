"""Readers and writers for the tables the analytics run on."""

from funnelscope.sources.merchants import (
    MERCHANT_COLUMNS,
    MERCHANT_SCHEMA,
    canonical_merchants,
    load_merchants,
    read_merchants_csv,
    read_merchants_table,
)
from funnelscope.sources.uploads import UPLOAD_ID_COLUMNS, non_empty_lines, read_export_csv
from funnelscope.sources.steps import read_funnel

__all__ = [
     "MERCHANT_COLUMNS", "MERCHANT_SCHEMA",
    "UPLOAD_ID_COLUMNS", "canonical_merchants", "load_merchants", "non_empty_lines",
     "read_export_csv", "read_funnel",
    "read_merchants_csv", "read_merchants_table",
    
]
