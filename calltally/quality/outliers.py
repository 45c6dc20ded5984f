"""Outlier detection for quantities that parse correctly but are so large that one typo could change a ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from calltally.functions.numbers import as_count
from calltally.operators import exact_percentiles, null_safe_join
from calltally.workspace import materialize


def find_quantity_outliers(call_sales: DataFrame, iqr_multiplier: int = 6) -> DataFrame:
    """Return sales whose quantity exceeds the product's ``upper_limit``, with its median as ``usual_quantity``.

    The limit is ``Q3 + iqr_multiplier * max(IQR, 1)``, where IQR is the interquartile range. Unlike the mean and
    standard deviation, quartiles are robust to outliers.
    Only positive quantities are considered, and sales with a null product form their own group.
    """
    sales = call_sales.select(
        "sale_id",
        "received_at",
        "caller_id",
        "product_sold",
        as_count("quantity").alias("quantity"),
    ).filter(col("quantity") > 0)
    quartiles = exact_percentiles(
        sales, "product_sold", "quantity", low=25, usual_quantity=50, high=75
    )
    upper_limit = col("high") + iqr_multiplier * greatest(
        col("high") - col("low"), lit(1)
    )
    limits = materialize(
        quartiles.select(
            "product_sold", "usual_quantity", upper_limit.alias("upper_limit")
        )
    )
    outliers = null_safe_join(sales, limits, "product_sold").filter(
        col("quantity") > col("upper_limit")
    )
    return outliers.select(*sales.columns, "usual_quantity", "upper_limit")
