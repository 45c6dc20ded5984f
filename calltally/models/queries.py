"""Entry points that run the models on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from calltally.models import (
    amount_fit,
    demand,
    recommendations,
    repeat_purchase,
    segments,
)
from calltally.models.caller_strength import estimate_caller_strengths
from calltally.sources import Tables

#: Default cutoff dates for the predictive models.
CAMPAIGN_START = date(2025, 10, 1)
FORECAST_START = date(2025, 12, 1)


def caller_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each caller's effect on order size, controlling for the companies they sell to."""
    return estimate_caller_strengths(Tables(spark, data_dir).call_sales)


def fit_sales_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sales amount on calls made and successful calls, per department."""
    tables = Tables(spark, data_dir)
    return amount_fit.fit_amounts(tables.employee_calls, tables.employee_sales)


def segment_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employees into four segments by call volume, success rate and sales amount."""
    tables = Tables(spark, data_dir)
    return segments.cluster_employees(tables.employee_calls, tables.employee_sales)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = CAMPAIGN_START
) -> DataFrame:
    """Recommend three products to each company that it has not bought yet."""
    return recommendations.recommend(Tables(spark, data_dir).call_sales, cutoff)


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = CAMPAIGN_START
) -> DataFrame:
    """Predict each company's probability of a repeat purchase within 90 days."""
    return repeat_purchase.repeat_probabilities(
        Tables(spark, data_dir).call_sales, cutoff
    )


def forecast_product_demand(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_START
) -> DataFrame:
    """Forecast weekly units per country and product, four weeks ahead."""
    return demand.forecast(Tables(spark, data_dir).call_sales, cutoff)
