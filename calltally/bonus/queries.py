"""Bonus queries that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltally.bonus import awards
from calltally.sources import Tables


def bonus_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees on each department's Pareto frontier of success rate and sales amount."""
    tables = Tables(spark, data_dir)
    return awards.select_bonus_candidates(tables.employee_calls, tables.employee_sales)


def bonus_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate one percent of each department's sales, to the cent, to employees with over 75 percent success."""
    tables = Tables(spark, data_dir)
    return awards.compute_bonus_payouts(tables.employee_calls, tables.employee_sales)
