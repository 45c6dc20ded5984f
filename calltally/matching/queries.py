"""Entry points that run the matching jobs on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltally.matching import accounts, companies, people
from calltally.sources import Tables


def shared_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group callers who are connected by selling to the same companies."""
    return accounts.group_callers_by_shared_accounts(Tables(spark, data_dir).call_sales)


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of a company name to its canonical name."""
    return companies.cluster_company_names(Tables(spark, data_dir).call_sales)


def link_duplicate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link employee ids that refer to the same person."""
    return people.find_duplicate_people(Tables(spark, data_dir).employee_sales)
