"""Validation rules that split an input into accepted and quarantine tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
)

from calltally.functions.addresses import parse_address
from calltally.functions.numbers import as_age, as_count, as_money
from calltally.operators import salted_join
from calltally.sinks import Screened, write_screened

#: Minimum and maximum valid age on a sale, inclusive.
PLAUSIBLE_AGE_RANGE = (15, 110)


def with_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``broken_rule``, emitting one row per violation. Valid rows appear once, with a null rule.

    :param rules: maps each rule name to its violation condition. A null result is not a violation.
    """
    violations = [
        when(is_violated, lit([name])).otherwise(array())
        for name, is_violated in rules.items()
    ]
    return df.withColumn("broken_rule", explode_outer(concat(*violations)))


def write_validated(validated_df: DataFrame, path: str) -> Screened:
    """Write the result of :func:`with_rule_violations` to accepted and quarantine tables."""
    accepted, quarantine = write_screened(validated_df, isnotnull("broken_rule"), path)
    return Screened(accepted.drop("broken_rule"), quarantine)


def judge_employee_calls(employee_calls: DataFrame) -> DataFrame:
    """Flag call records that would be dropped from reports, be double-counted or yield an invalid success rate."""
    calls_made = as_count("calls_made")
    calls_successful = as_count("calls_successful")
    rules = {
        "missing_id": isnull("id"),
        "repeated_id": isnotnull("id_rows"),
        "missing_area": _is_blank("area"),
        "bad_count": _is_not_true((calls_made >= 0) & (calls_successful >= 0)),
        "no_calls": calls_made == 0,
        "too_many_successes": calls_successful > calls_made,
    }
    return with_rule_violations(_with_duplicate_id_count(employee_calls), rules).select(
        *employee_calls.columns, "broken_rule"
    )


def judge_employee_sales(employee_sales: DataFrame) -> DataFrame:
    """Flag employee sales records with a missing or duplicate id, a missing name or postcode, or an invalid amount.

    The postcode is needed to send gifts, and the name is needed for the bonus list.
    """
    _, label_postcode, _ = parse_address("address")
    rules = {
        "missing_id": isnull("id"),
        "repeated_id": isnotnull("id_rows"),
        "missing_name": _is_blank("name"),
        "no_postcode": isnull(label_postcode),
        "bad_amount": _is_not_true(as_money("sales_amount") >= 0),
    }
    return with_rule_violations(_with_duplicate_id_count(employee_sales), rules).select(
        *employee_sales.columns, "broken_rule"
    )


def judge_call_sales(call_sales: DataFrame, employee_calls: DataFrame) -> DataFrame:
    """Flag sales with an unknown caller, a missing country or product, or an invalid quantity, age or timestamp order.

    Age is optional, but must be within the plausible range when present.
    """
    known_callers = employee_calls.select(
        col("id").alias("caller_id"), lit(True).alias("is_known")
    ).distinct()
    rules = {
        "unknown_caller": isnull("is_known"),
        "missing_country": _is_blank("country"),
        "missing_product": _is_blank("product_sold"),
        "bad_quantity": _is_not_true(as_count("quantity") > 0),
        "implausible_age": isnotnull("age")
        & _is_not_true(as_age("age").between(*PLAUSIBLE_AGE_RANGE)),
        "received_before_sold": col("received_at") < col("sold_at"),
    }
    sales = salted_join(call_sales, known_callers, "caller_id", "left")
    return with_rule_violations(sales, rules).select(*call_sales.columns, "broken_rule")


def _with_duplicate_id_count(employees: DataFrame) -> DataFrame:
    """Add ``id_rows``: the row count for duplicate ids, or null for unique ones."""
    duplicate_ids = (
        employees.groupBy("id")
        .agg(count("*").alias("id_rows"))
        .filter(col("id_rows") > 1)
    )
    return salted_join(employees, duplicate_ids, "id", "left")


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def _is_blank(column: str) -> Column:
    return isnull(column) | (trim(column) == "")
