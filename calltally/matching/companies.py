"""Map spelling variants of a company name to a canonical name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    monotonically_increasing_id,
    struct,
)

from calltally.functions.names import normalize_company_name
from calltally.operators import connected_components, salted_join
from calltally.operators.near_matches import find_single_edit_edges
from calltally.workspace import materialize


def cluster_company_names(call_sales: DataFrame) -> DataFrame:
    """Return each company spelling with its cluster's canonical name (``usual_name``) and size (``spellings``).

    Spellings are linked if their normalized forms are equal or one edit apart; clusters are the connected
    components. The canonical name is the spelling with the most sales, with ties going to the one that sorts first.
    """
    sale_counts = (
        call_sales.filter(isnotnull("company"))
        .groupBy("company")
        .agg(count("*").alias("sale_rows"))
    )
    spellings = materialize(
        sale_counts.withColumn("plain", normalize_company_name("company"))
    )
    # Use numeric node ids because names can be very long.
    nodes = materialize(
        spellings.select("plain")
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    components = connected_components(
        find_single_edit_edges(nodes, "plain", label="node"), "node", "match"
    )
    lookup = nodes.join(components, "node", "left").select(
        "plain", coalesce("component", "node").alias("cluster")
    )
    members = materialize(salted_join(spellings, lookup, "plain").drop("plain"))
    clusters = members.groupBy("cluster").agg(
        F.min(struct(-col("sale_rows"), "company"))["company"].alias("usual_name"),
        count("*").alias("spellings"),
    )
    return salted_join(members, clusters, "cluster").drop("cluster")
