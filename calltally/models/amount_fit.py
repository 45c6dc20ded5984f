"""Per-department linear regression of sales amount on calls made and successful calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, udf

from calltally.functions.numbers import to_cents
from calltally.pairing import with_amount, with_call_counts

_FIT_SCHEMA = "intercept double, per_call double, per_success double, r_squared double"


def fit_amounts(
    employee_calls: DataFrame, employee_sales: DataFrame, min_pairs: int = 30
) -> DataFrame:
    """Fit ``amount = intercept + per_call * made + per_success * successful`` per department by least squares.

    Departments with fewer than ``min_pairs`` complete records are excluded. The coefficients are null if the
    solution is not unique, for example when a count is constant.

    A single pass computes each department's sums of products as exact decimals. The normal equations are
    then solved in integer arithmetic, so detecting a singular system needs no numerical tolerance.
    """
    made, successful = (
        col(name).cast("decimal(9,0)") for name in ("calls_made", "calls_successful")
    )
    cents = to_cents("sales_amount")
    one = lit(1).cast("decimal(1,0)")
    call_terms = {"": one, "m": made, "s": successful}
    call_terms |= {
        "mm": made * made,
        "ms": made * successful,
        "ss": successful * successful,
    }
    amount_terms = {"": one, "y": cents, "yy": cents * cents}
    call_sums = (
        with_call_counts(employee_calls)
        .dropna(subset=["calls_made", "calls_successful"])
        .groupBy("id", "area")
        .agg(*(F.sum(term).alias(f"calls_{name}") for name, term in call_terms.items()))
    )
    amount_sums = (
        with_amount(employee_sales)
        .dropna(subset=["sales_amount"])
        .groupBy("id")
        .agg(
            *(
                F.sum(term).alias(f"amounts_{name}")
                for name, term in amount_terms.items()
            )
        )
    )
    # Across all joined row pairs for an id, the sum of products equals the product of each side's sums.
    term_pairs = [
        *((name, "") for name in call_terms),
        ("", "y"),
        ("m", "y"),
        ("s", "y"),
        ("", "yy"),
    ]
    moments = [
        F.sum(col(f"calls_{left}") * col(f"amounts_{right}"))
        for left, right in term_pairs
    ]
    return (
        call_sums.join(amount_sums, "id")
        .groupBy("area")
        .agg(
            moments[0].cast("bigint").alias("pair_count"),
            array(moments).alias("moments"),
        )
        .filter(col("pair_count") >= min_pairs)
        .withColumn("fit", _make_least_squares_solver()("moments"))
        .select("area", "pair_count", "fit.*")
    )


def _make_least_squares_solver():
    """Build the per-department solver UDF. It uses Python integers as products overflow Spark's 38-digit decimals."""

    def solve(moments):
        n, m, s, mm, ms, ss, y, my, sy, yy = map(int, moments)
        mm = n * mm - m * m
        ms = n * ms - m * s
        ss = n * ss - s * s
        my = n * my - m * y
        sy = n * sy - s * y
        yy = n * yy - y * y
        determinant = mm * ss - ms * ms
        if determinant == 0:
            return None
        per_call = my * ss - sy * ms
        per_success = sy * mm - my * ms
        return (
            (y * determinant - per_call * m - per_success * s)
            / (100 * n * determinant),
            per_call / (100 * determinant),
            per_success / (100 * determinant),
            (per_call * my + per_success * sy) / (determinant * yy) if yy else None,
        )

    return udf(solve, _FIT_SCHEMA, useArrow=True)
