"""Group callers by the companies they sell to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from calltally.operators import connected_components, salted_join
from calltally.workspace import materialize


def group_callers_by_shared_accounts(call_sales: DataFrame) -> DataFrame:
    """Group callers that are connected, directly or transitively, through shared companies.

    ``group_id`` is the group's smallest caller id. Each caller of a company is linked only to that company's
    smallest caller id, so the edge count stays linear even for an account with a million callers.
    """
    caller_companies = materialize(
        call_sales.select("caller_id", "company").dropna().distinct()
    )
    representatives = materialize(
        caller_companies.groupBy("company").agg(F.min("caller_id").alias("lead"))
    )
    edges = (
        salted_join(caller_companies, representatives, "company")
        .select("caller_id", "lead")
        .distinct()
    )

    # Each company has exactly one representative caller ("lead"), so it is counted once in its group.
    company_counts = representatives.groupBy(col("lead").alias("node")).agg(
        count("*").alias("companies")
    )
    members = materialize(connected_components(edges, "caller_id", "lead"))
    groups = (
        members.join(company_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_id"),
            count("*").alias("group_callers"),
            F.sum("companies").alias("group_companies"),
        )
    )
    return (
        salted_join(members, groups, "component")
        .drop("component")
        .withColumnRenamed("node", "caller_id")
    )
