"""Sales listings."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from calltally.functions.numbers import as_count
from calltally.operators import extract_pattern, sort_numbered, top_n_per_group

#: Company legal forms used in the countries covered by the sales data.
LEGAL_FORMS = ("B.V.", "N.V.", "S.A.", "SARL", "GmbH", "AG", "ApS", "A/S", "Ltd", "PLC")


def sales_by_quantity(call_sales: DataFrame, ascending: bool = False) -> DataFrame:
    """Sort and number all sales by quantity, by default descending with unparseable quantities last."""
    sales = call_sales.select(
        as_count("quantity").alias("quantity"), "sale_id", "product_sold"
    )
    return sort_numbered(sales, "quantity", ascending, ties=["sale_id", "product_sold"])


def largest_sales_per_caller(call_sales: DataFrame, n: int = 2) -> DataFrame:
    """Return each caller's ``n`` largest sales. Duplicates are ranked separately; null callers form one group."""
    quantity = as_count("quantity").alias("quantity")
    sales = call_sales.select(
        "caller_id", "sale_id", "company", "product_sold", quantity, "received_at"
    )
    return top_n_per_group(
        sales, "caller_id", "quantity", n, ties=["sale_id", "received_at"]
    ).drop("received_at")


def extract_legal_forms(
    call_sales: DataFrame, forms: Sequence[str] = LEGAL_FORMS
) -> DataFrame:
    """Extract the first whole-word match of ``forms`` from each company name, or an empty string if none match."""
    # A lookahead on the first letter rejects most positions before the alternation is tried.
    initials = re.escape("".join(sorted({form[0] for form in forms})))
    pattern = f"(?=[{initials}])(?<![A-Za-z])(?:{'|'.join(map(re.escape, forms))})(?![A-Za-z])"
    return extract_pattern(
        call_sales.select("sale_id", "company"), "company", "legal_form", pattern
    )
