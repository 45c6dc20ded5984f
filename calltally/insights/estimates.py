"""Aggregations that use small mergeable sketches to avoid shuffling every distinct value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    call_function,
    col,
    count,
    explode,
    from_json,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    xxhash64,
)

from calltally.operators import salted_join
from calltally.operators.arguments import require_positive
from calltally.pairing import caller_departments, with_amount

#: HyperLogLog sketches with 2**14 registers have a standard error of 0.8 percent.
SKETCH_BITS = 14
#: The relative rank error of a quantile sketch is at most the reciprocal of this value.
PERCENTILE_ACCURACY = 10_000
#: Number of evenly spaced quantiles read from each quantile sketch.
SKETCH_QUANTILES = 2000
#: Number of tasks that merge the frequency sketches.
SKETCH_BUCKETS = 128


def estimate_distinct_companies(
    employee_calls: DataFrame, call_sales: DataFrame
) -> DataFrame:
    """Estimate the number of distinct companies each department sold to, per country and across ``all_countries``."""
    # Hash the names first, because the sketch would ignore empty strings.
    sales = call_sales.dropna(subset="company").select(
        "caller_id", "country", xxhash64("company").alias("buyer")
    )
    country_sketches = (
        salted_join(sales, caller_departments(employee_calls), "caller_id")
        .groupBy("area", "country")
        .agg(hll_sketch_agg("buyer", SKETCH_BITS).alias("sketch"))
    )
    return (
        country_sketches.groupingSets(
            [["area", "country"], ["area"]], "area", "country"
        )
        .agg(
            (grouping("country") == 1).alias("all_countries"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("companies"),
        )
        .select("area", "all_countries", "country", "companies")
    )


def estimate_amount_percentiles(
    employee_calls: DataFrame,
    employee_sales: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of each department's sales amounts. Results are observed values, never interpolated.

    Each amount is weighted by the number of call records for its id, without materialising the many-to-many join.
    The record count is decomposed into powers of two, with one sketch per power. Each sketch is then reduced to
    evenly spaced quantiles, weighted by the number of joined rows they represent, and only those are sorted.
    """
    record_count = col("employee_rows")
    weights = (
        caller_departments(employee_calls)
        .withColumn("bit", explode(sequence(lit(0), length(F.bin(record_count)) - 1)))
        .filter(bit_get(record_count, "bit") == 1)
        .select(
            col("caller_id").alias("id"),
            "area",
            F.pow(2, "bit").cast("bigint").alias("weight"),
        )
    )
    amounts = with_amount(employee_sales).select("id", "sales_amount").dropna()
    probabilities = from_json(
        lit(str([(i + 0.5) / SKETCH_QUANTILES for i in range(SKETCH_QUANTILES)])),
        "array<double>",
    )
    sketches = (
        salted_join(amounts, weights, "id")
        .groupBy("area", "weight")
        .agg(
            F.sum("weight").alias("pairs"),
            percentile_approx("sales_amount", probabilities, PERCENTILE_ACCURACY).alias(
                "marks"
            ),
        )
    )
    department_window = Window.partitionBy("area")
    return (
        sketches.withColumn("amount_count", F.sum("pairs").over(department_window))
        .select("area", "amount_count", "pairs", explode("marks").alias("mark"))
        .withColumn(
            "reached",
            F.sum("pairs").over(department_window.orderBy("mark")) / SKETCH_QUANTILES,
        )
        .withColumn("percentile", explode(lit(list(percentiles))))
        .filter(100 * col("reached") >= col("percentile") * col("amount_count"))
        .groupBy("area", "percentile", "amount_count")
        .agg(F.min("mark").alias("sales_amount"))
    )


def find_frequent_companies(call_sales: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find the heavy hitters: companies with at least ``1 / one_in`` of the sales that have a non-null company.

    The first pass groups the input partitions into a fixed number of buckets and sketches each. A company with that
    share overall also has it in at least one bucket, which yields at most ``2 * one_in`` candidates. The second
    pass counts only the candidates, so the counts are exact and the long tail is never shuffled.
    """
    require_positive("one_in", one_in)
    companies = call_sales.select("company").dropna()
    # The sketch may overestimate a count, here by less than half the threshold, but never underestimates one.
    top_k = call_function(
        "approx_top_k", col("company"), lit(2 * one_in), lit(8 * one_in)
    )
    candidates = (
        companies.withColumn("lot", spark_partition_id() % SKETCH_BUCKETS)
        .groupBy("lot")
        .agg(count("*").alias("lot_rows"), top_k.alias("leaders"))
        .select("lot_rows", inline("leaders"))
        .filter(col("count") * one_in >= col("lot_rows"))
        .select(col("item").alias("company"))
    )
    return (
        companies.join(broadcast(candidates), "company", "left_semi")
        .groupBy("company")
        .agg(count("*").alias("sale_rows"))
        .withColumn("all_rows", companies.agg(count("*")).scalar())
        .filter(col("sale_rows") * one_in >= col("all_rows"))
    )
