"""Staffing history queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltally.sources import Tables
from calltally.staffing import history


def department_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's department assignments with their start and end timestamps."""
    tables = Tables(spark, data_dir)
    return history.build_department_history(
        tables.employee_calls, tables.employee_updates
    )


def monthly_staff_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joiners, transfers, leavers and headcount per department and month."""
    tables = Tables(spark, data_dir)
    return history.compute_monthly_flows(tables.employee_calls, tables.employee_updates)
