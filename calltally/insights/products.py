"""Product sales by age band, and product co-occurrence analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    when,
)

from calltally.functions.numbers import as_count
from calltally.reports.sales import get_top_products
from calltally.workspace import materialize


def top_products_per_age_band(
    call_sales: DataFrame, n: int = 3, band_years: int = 10
) -> DataFrame:
    """Return the top ``n`` products by quantity per country and age band. Null and negative ages get a null band."""
    age = as_count("age")
    age_band = when(age >= 0, age - age % band_years).cast("int").alias("age_band")
    total_quantity = F.sum(as_count("quantity")).alias("total_quantity")
    totals = call_sales.groupBy("country", age_band, "product_sold").agg(total_quantity)
    return get_top_products(totals, ["country", "age_band"], n)


def compute_product_cooccurrence(call_sales: DataFrame) -> DataFrame:
    """Compute joint and per-product buyer counts, and lift, for each product pair with a common buyer.

    A lift above 1 means that the products co-occur more often than expected by chance.

    To avoid a self-join on sales, each company is aggregated to a basket of distinct products, whose size is
    bounded by the catalogue regardless of sales volume. Identical baskets are grouped, and their product
    pairs are partially aggregated within each task, so only aggregated pairs are shuffled.
    """
    baskets = materialize(
        call_sales.dropna(subset=["company", "product_sold"])
        .groupBy("company")
        .agg(sort_array(collect_set("product_sold")).alias("basket"))
        .groupBy("basket")
        .agg(count("*").alias("companies"))
    )
    subsequent_products = F.slice("basket", col("place") + 2, size("basket"))
    pair_counts = (
        baskets.select("*", posexplode("basket").alias("place", "product_a"))
        .select(
            "product_a", explode(subsequent_products).alias("product_b"), "companies"
        )
        .groupBy("product_a", "product_b")
        .agg(F.sum("companies").alias("companies_both"))
    )
    buyer_counts = (
        baskets.select(explode("basket").alias("product"), "companies")
        .groupBy("product")
        .sum("companies")
    )
    total_companies = baskets.agg(F.sum("companies").cast("double")).scalar()
    lift = (
        col("companies_both")
        * total_companies
        / (col("companies_a").cast("double") * col("companies_b"))
    )
    return (
        pair_counts.join(buyer_counts.toDF("product_a", "companies_a"), "product_a")
        .join(buyer_counts.toDF("product_b", "companies_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "companies_both",
            "companies_a",
            "companies_b",
            lift.alias("lift"),
        )
    )
