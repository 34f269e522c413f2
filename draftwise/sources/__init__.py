"""Readers and writers: raw player rows, lookup tables and saved dataset splits."""

from draftwise.sources.tables import read_table
from draftwise.sources.pro import PRO_COLUMNS, scan_pro_rows, read_pro_csv
from draftwise.sources.ladder import REGIONS, check_region, read_ladder_csv, scan_ladder_rows

__all__ = [
    "read_table",
    "PRO_COLUMNS",
    "scan_pro_rows",
    "read_pro_csv",
    "REGIONS",
    "check_region",
    "scan_ladder_rows",
    "read_ladder_csv",
]
