"""Structured Streaming jobs that read Parquet files as they arrive in a folder.

The jobs use no watermarks, so late data is never dropped. Results are independent of arrival order,
batch boundaries and restarts.
"""

from calltally.streaming.daily_totals import DailyCountryTotals
from calltally.streaming.job import StreamJob
from calltally.streaming.landing import SalesLanding
from calltally.streaming.selling_sessions import SellingSessions
from calltally.streaming.success_rate import DepartmentSuccessRate
from calltally.streaming.top_products import LiveTopProducts

__all__ = [
    "DailyCountryTotals",
    "DepartmentSuccessRate",
    "LiveTopProducts",
    "SalesLanding",
    "SellingSessions",
    "StreamJob",
]
