"""Forecast weekly demand per product and country."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_diff,
    exp,
    explode,
    greatest,
    least,
    lit,
    percentile,
    when,
)

from calltally.functions.dates import utc_week_start
from calltally.functions.numbers import count_or_zero
from calltally.models.history import filter_sales_before
from calltally.operators.arguments import require_positive
from calltally.workspace import materialize

#: Candidate smoothing half-lives, in weeks. The one with the lowest holdout error on the latest weeks is used.
HALF_LIVES = (26, 13, 8, 4, 2, 1)
#: Half-life, in weeks, of the weights used to fit the growth rate.
GROWTH_HALF_LIFE = 52

_SERIES_KEYS = ["country", "product_sold"]


def forecast(
    call_sales: DataFrame,
    cutoff: date,
    weeks: int = 4,
    max_growth: float = 0.02,
    outlier_factor: float = 10,
) -> DataFrame:
    """Forecast weekly units per country and product for ``weeks`` weeks from ``cutoff``, which must be a Monday.

    A single series is too noisy to estimate a trend, so all series share one global growth rate. Each series'
    level is the exponentially weighted mean of its weekly demand, adjusted for that growth. Weeks
    without sales count as 0.

    :param max_growth: the maximum weekly rate of growth or decline to extrapolate.
    :param outlier_factor: weekly demand is capped at this multiple of the series' median positive weekly quantity,
        so that a mistyped quantity does not distort the forecast.
    """
    require_positive("weeks", weeks)
    if cutoff.weekday() != 0:
        raise ValueError(f"cutoff must be a Monday, not {cutoff:%A %Y-%m-%d}.")
    weekly = materialize(_weekly_totals(call_sales, cutoff, outlier_factor))
    sales_per_week = dict(weekly.groupBy("weeks_ago").sum("sale_rows").collect())
    span = max(sales_per_week, default=1)
    growth = max(-max_growth, min(max_growth, _estimate_weekly_growth(sales_per_week)))

    series = weekly.groupBy(_SERIES_KEYS).agg(
        F.sum(when(col("weeks_ago") == 1, col("quantity")).otherwise(0)).alias(
            "last_week_quantity"
        ),
        _smoothed_level(
            _best_half_life(weekly, span, growth, weeks), span, growth
        ).alias("level"),
    )
    return series.withColumn("ahead", explode(lit(list(range(weeks))))).select(
        *_SERIES_KEYS,
        date_add(lit(cutoff), col("ahead") * 7).alias("week_start"),
        "last_week_quantity",
        (col("level") * exp(col("ahead") * growth)).alias("forecast_quantity"),
    )


def _weekly_totals(
    call_sales: DataFrame, cutoff: date, outlier_factor: float
) -> DataFrame:
    weeks_ago = (
        (date_diff(lit(cutoff), utc_week_start("sold_at")) / 7)
        .cast("int")
        .alias("weeks_ago")
    )
    quantity = col("quantity")
    median_quantity = percentile(when(quantity > 0, quantity), 0.5).over(
        Window.partitionBy(_SERIES_KEYS)
    )
    return (
        filter_sales_before(call_sales, cutoff, _SERIES_KEYS)
        .groupBy(*_SERIES_KEYS, weeks_ago)
        .agg(
            count("*").alias("sale_rows"),
            F.sum(count_or_zero("quantity")).alias("quantity"),
        )
        .withColumn(
            "demand",
            greatest(least(quantity, outlier_factor * median_quantity), lit(0)),
        )
    )


def _estimate_weekly_growth(sales_per_week: dict[int, int]) -> float:
    """Estimate weekly growth in sale count over the full history, excluding the oldest week as it may be partial."""
    weeks = np.array(sorted(sales_per_week)[:-1])
    if len(weeks) < 2:
        return 0.0
    log_counts = np.log([sales_per_week[week] for week in weeks])
    slope, _ = np.polyfit(
        weeks, log_counts, 1, w=np.sqrt(0.5 ** ((weeks - weeks[0]) / GROWTH_HALF_LIFE))
    )
    return -float(slope)


def _smoothed_level(
    half_life: int, span: int, growth: float, holdout_weeks: int = 0
) -> Column:
    """Estimate a series' demand in the cutoff week by exponential smoothing, excluding the latest ``holdout_weeks``."""
    decay = math.log(2) / half_life
    total_weight = sum(
        math.exp(-decay * week) for week in range(holdout_weeks + 1, span + 1)
    )
    weighted_demand = col("demand") * exp(col("weeks_ago") * (growth - decay))
    return (
        F.sum(when(col("weeks_ago") > holdout_weeks, weighted_demand).otherwise(0))
        / total_weight
    )


def _best_half_life(weekly: DataFrame, span: int, growth: float, weeks: int) -> int:
    if span <= weeks:
        return HALF_LIVES[0]
    is_holdout = col("weeks_ago") <= weeks
    actual = (
        F.sum(
            when(is_holdout, col("demand") * exp(col("weeks_ago") * growth)).otherwise(
                0
            )
        )
        / weeks
    )
    squared_errors = [
        ((_smoothed_level(h, span, growth, weeks) - actual) ** 2).alias(f"miss_{h}")
        for h in HALF_LIVES
    ]
    total_errors = (
        weekly.groupBy(_SERIES_KEYS).agg(*squared_errors).groupBy().sum().first()
    )
    return HALF_LIVES[total_errors.index(min(total_errors))]
