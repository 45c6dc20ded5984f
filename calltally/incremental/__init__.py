"""Persistent tables that are updated incrementally in batches and can recover from a failure at any point."""

from calltally.incremental.employees import EmployeeTable
from calltally.incremental.keyed_table import KeyedTable
from calltally.incremental.ledger import SalesLedger
from calltally.incremental.running_totals import RunningTotals
from calltally.incremental.sales import ProductTotals, SalesTable

__all__ = [
    "EmployeeTable",
    "KeyedTable",
    "ProductTotals",
    "RunningTotals",
    "SalesLedger",
    "SalesTable",
]
