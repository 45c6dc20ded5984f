"""Sales cleaning for analysts: resolves the duplicates and spelling variants that distort aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from calltally.functions.dates import month_number, utc_date
from calltally.functions.numbers import as_age, as_count
from calltally.operators import latest_per_key
from calltally.quality.labels import find_abbreviations, find_spelling_variants
from calltally.workspace import materialize


def clean_sales(call_sales: DataFrame) -> DataFrame:
    """Deduplicate sales to their latest version, parse numeric columns and normalize label spellings.

    Country abbreviations are expanded. ``sale_month`` is the UTC month of the sale, as a number such as 202503.
    No sale is dropped.
    """
    variants = materialize(
        find_spelling_variants(call_sales, "country", "product_sold")
    )
    mappings = [
        (column, variants.filter(col("column_name") == column))
        for column in ("country", "product_sold")
    ]
    sales = latest_per_key(call_sales, "sale_id", "received_at")
    for column, mapping in [
        *mappings,
        ("country", materialize(find_abbreviations(call_sales, "country"))),
    ]:
        lookup = mapping.select(col("spelling").alias(column), "usual_spelling")
        sales = sales.join(lookup, column, "left").withColumn(
            column, coalesce("usual_spelling", column)
        )
        sales = sales.select(call_sales.columns)
    return sales.withColumns(
        {
            "quantity": as_count("quantity"),
            "age": as_age("age"),
            "sale_month": month_number(utc_date("sold_at")),
        }
    )
