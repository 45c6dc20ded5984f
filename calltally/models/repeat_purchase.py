"""Predict each company's probability of a repeat purchase."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
    ln,
    log1p,
    unix_micros,
    when,
)

from calltally.functions.dates import MICROS_PER_DAY
from calltally.models.history import filter_sales_before, utc_day_start
from calltally.operators.arguments import require_positive
from calltally.workspace import materialize


def repeat_probabilities(
    call_sales: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict the ``probability`` of another sale within the horizon for each company with a sale before ``cutoff``.

    A logistic regression is trained on features as of one horizon before the cutoff, so its labels fall within
    the history. A single pass over the sales builds both the training and the scoring features.
    """
    require_positive("horizon_days", horizon_days)
    days_ago = (
        unix_micros(utc_day_start(cutoff)) - unix_micros("sold_at")
    ) / MICROS_PER_DAY
    history = filter_sales_before(call_sales, cutoff, ["company"]).withColumns(
        {
            "days_ago": days_ago,
            "days_before_then": when(days_ago > horizon_days, days_ago - horizon_days),
        }
    )
    companies = materialize(
        history.groupBy("company").agg(
            count("*").alias("sale_rows"),
            F.max("sold_at").alias("last_sold_at"),
            _build_features(col("days_ago"), horizon_days).alias("now"),
            _build_features(col("days_before_then"), horizon_days).alias("then"),
            (F.min("days_ago") <= horizon_days).cast("double").alias("label"),
        )
    )
    train_df = companies.filter(isnotnull("then")).select(
        array_to_vector("then").alias("features"), "label"
    )
    return companies.select(
        "company",
        "sale_rows",
        "last_sold_at",
        _fit_predict(train_df, col("now")).alias("probability"),
    )


def _build_features(age_days: Column, horizon_days: int) -> Column:
    """Build a company's recency and frequency features from the ages of its sales; null if it has no sales."""
    sale_count = count(age_days)
    recency = F.min(age_days)
    tenure = F.max(age_days)
    active_days = tenure - recency
    sales_per_horizon = sale_count * horizon_days / (tenure + horizon_days)
    expected_sales_since_last = recency * sale_count / (active_days + horizon_days)
    features = array(
        ln(sales_per_horizon),
        log1p(recency),
        log1p(count_if(age_days <= horizon_days)),
        log1p(expected_sales_since_last),
        (active_days < 1).cast("double"),
    )
    return when(sale_count > 0, features)


def _fit_predict(train_df: DataFrame, features: Column) -> Column:
    """Fit the model and return the probability for ``features``, or a smoothed base rate if either class is missing."""
    total, positives = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    model = LogisticRegression(regParam=1 / total, maxIter=50, tol=1e-5).fit(train_df)
    log_odds = sum(
        (features[i] * float(weight) for i, weight in enumerate(model.coefficients)),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-log_odds))
