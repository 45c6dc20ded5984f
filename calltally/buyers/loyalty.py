"""Buyer retention metrics. Days and months are derived from ``sold_at`` in UTC; names are matched exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    explode,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    months_between,
    sequence,
    struct,
)

from calltally.functions.dates import month_sequence, utc_date, utc_month_start
from calltally.operators.arguments import require_positive
from calltally.operators.periods import date_range, fill_periods
from calltally.workspace import materialize


def compute_cohort_retention(call_sales: DataFrame) -> DataFrame:
    """Compute retention by first-purchase month: the share of ``cohort_companies`` that bought ``months_later``.

    Every cohort has a row per month up to the last month with a sale, including months without purchases. Each
    company is pre-aggregated to a set of months before the shuffle, so its size is bounded by the date range.
    """
    cohort_counts = materialize(
        call_sales.filter(isnotnull("company") & isnotnull("sold_at"))
        .groupBy("company")
        .agg(collect_set(utc_month_start("sold_at")).alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("companies"))
    )
    _, last_month = date_range(call_sales, utc_month_start("sold_at"))
    months_later = (
        months_between("month", "cohort_month").cast("int").alias("months_later")
    )
    return (
        fill_periods(
            cohort_counts,
            "cohort_month",
            "month",
            month_sequence(col("cohort_month"), last_month),
        )
        .select("cohort_month", months_later, "companies")
        .withColumn(
            "cohort_companies",
            F.max("companies").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("companies") / col("cohort_companies"))
    )


def active_companies(call_sales: DataFrame, days: int = 30) -> DataFrame:
    """Count distinct buyers per country and day, both on that day and over a rolling window of ``days`` days.

    Every country has a row for each day between the overall first and last sale, including days without sales.

    The count is exact and avoids exploding each purchase into every window containing it. A purchase emits +1
    on its own day and -1 when it expires or the company buys again, whichever comes first. Both window
    functions see at most one row per day in each partition.
    """
    require_positive("days", days)
    next_purchase = lead("day").over(
        Window.partitionBy("country", "company").orderBy("day")
    )
    start_event = struct(col("day").alias("sale_day"), lit(1).alias("step"))
    end_event = struct(
        least(next_purchase, date_add("day", days)).alias("sale_day"),
        lit(-1).alias("step"),
    )
    active_count = F.sum("change").over(
        Window.partitionBy("country").orderBy("sale_day")
    )
    daily_deltas = materialize(
        call_sales.filter(isnotnull("company") & isnotnull("sold_at"))
        .select("country", "company", utc_date("sold_at").alias("day"))
        .distinct()
        .withColumn("steps", array(start_event, end_event))
        .select("country", inline("steps"))
        .groupBy("country", "sale_day")
        .agg(
            count_if(col("step") == 1).alias("companies"), F.sum("step").alias("change")
        )
    )
    first_day, last_day = date_range(call_sales, utc_date("sold_at"))
    return (
        fill_periods(daily_deltas, "country", "sale_day", sequence(first_day, last_day))
        .select(
            "country", "sale_day", "companies", active_count.alias("active_companies")
        )
        .filter(col("sale_day") <= last_day)
    )
