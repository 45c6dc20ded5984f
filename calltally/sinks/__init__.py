"""Output sinks: CSV reports, tables with a quarantine, and versioned tables updated per batch."""

from calltally.sinks.csv_files import publish_report, write_csv, write_csv_per_value
from calltally.sinks.partitioned import publish_partitioned
from calltally.sinks.screened import Screened, write_screened
from calltally.sinks.versioned_table import VersionedTable

__all__ = [
    "Screened",
    "VersionedTable",
    "publish_partitioned",
    "publish_report",
    "write_csv",
    "write_csv_per_value",
    "write_screened",
]
