"""Late-arriving and corrected sales, which explain why historical reports change between runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_diff,
    greatest,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
)

from calltally.functions.dates import utc_date, format_utc_timestamp
from calltally.operators import salted_join, with_previous
from calltally.workspace import materialize

#: All sale attributes included in a delivery.
REPORTED_COLUMNS = (
    "caller_id",
    "company",
    "country",
    "product_sold",
    "quantity",
    "age",
    "sold_at",
)


def get_corrections(
    call_sales: DataFrame, columns: Sequence[str] = REPORTED_COLUMNS
) -> DataFrame:
    """Return one row per delivery and column whose string value differs from the previous delivery of the same sale.

    Timestamps are formatted in UTC, such as ``2025-01-31T23:00:00.000000Z``.

    Few sales are redelivered. They are identified from ids and timestamps alone, and only their rows are sorted.
    """
    redelivered = (
        call_sales.groupBy("sale_id")
        .agg((F.min("received_at") < F.max("received_at")).alias("came_again"))
        .filter("came_again")
    )
    dtypes = dict(call_sales.dtypes)
    string_exprs = {
        name: (
            format_utc_timestamp(name)
            if dtypes[name] == "timestamp"
            else col(name).cast("string")
        )
        for name in columns
    }
    formatted_sales = call_sales.withColumns(string_exprs).select(
        "sale_id", "received_at", *columns
    )
    deliveries = materialize(
        salted_join(formatted_sales, materialize(redelivered), "sale_id", "left_semi")
    )
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col("previous")[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in columns
    ]
    return (
        with_previous(deliveries, "sale_id", "received_at", columns)
        .filter(isnotnull("previous"))
        .select("sale_id", "received_at", inline(array(comparisons)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def compute_arrival_delays(call_sales: DataFrame) -> DataFrame:
    """Count ``sales`` by country and ``days_late``, the number of UTC days from a sale to its first delivery.

    ``share_known`` is the cumulative fraction received by then, which shows how long to wait before closing a month.
    A sale received before its ``sold_at`` counts as on time, and deliveries with a null ``sold_at`` are excluded.
    """
    days_late = greatest(
        date_diff(utc_date("received_at"), utc_date("sold_at")), lit(0)
    ).alias("days_late")
    country_window = Window.partitionBy("country")
    return (
        call_sales.filter(isnotnull("sold_at"))
        .groupBy("sale_id")
        .agg(min_by(struct("country", days_late), "received_at").alias("first"))
        .groupBy("first.country", "first.days_late")
        .agg(count("*").alias("sales"))
        .withColumn(
            "share_known",
            F.sum("sales").over(country_window.orderBy("days_late"))
            / F.sum("sales").over(country_window),
        )
    )
