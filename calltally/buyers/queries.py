"""Buyer queries that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltally.buyers import accounts, loyalty
from calltally.sources import Tables


def company_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly retention rate of each cohort of first-time buyers."""
    return loyalty.compute_cohort_retention(Tables(spark, data_dir).call_sales)


def rolling_active_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact rolling 30-day count of distinct buyers per country and day."""
    return loyalty.active_companies(Tables(spark, data_dir).call_sales)


def company_volume_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each country's buyers to ABC classes: the first 80 percent of units, the next 15 and the rest."""
    return accounts.classify_buyers_by_volume(Tables(spark, data_dir).call_sales)


def accounts_to_reassign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies whose primary caller has left, with a suggested replacement for each."""
    tables = Tables(spark, data_dir)
    return accounts.find_orphaned_accounts(
        tables.employee_calls, tables.employee_updates, tables.call_sales
    )
