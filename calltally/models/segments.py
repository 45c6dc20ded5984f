"""Employee segmentation with k-means."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from calltally.pairing import join_employee_records
from calltally.workspace import materialize

FEATURES = ["calls_made", "success_rate", "sales_amount"]


def cluster_employees(
    employee_calls: DataFrame, employee_sales: DataFrame, k: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each valid employee record a ``segment`` from 0 to ``k - 1``.

    Records are clustered on call volume, success rate and sales amount, each standardized to unit variance.
    A record is valid if it has an amount, at least one call and no more successes than calls.
    """
    made = col("calls_made")
    successful = col("calls_successful")
    records = materialize(
        join_employee_records(employee_calls, employee_sales)
        .filter(isnotnull("sales_amount") & (made > 0) & successful.between(0, made))
        .select(
            "id",
            "calls_made",
            (successful / made).alias("success_rate"),
            "sales_amount",
        )
    )
    if records.isEmpty():
        return records.withColumn("segment", lit(0))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        # One initialization step per cluster finds enough distinct centroids even if nearly all records are identical.
        KMeans(
            k=k, initSteps=k, maxIter=50, tol=0.01, seed=seed, predictionCol="segment"
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(records)
        .transform(records)
        .select(*records.columns, "segment")
    )
