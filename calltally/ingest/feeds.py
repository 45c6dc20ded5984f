"""The required and optional columns of each feed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column

from calltally.functions.numbers import as_age, as_count, as_id


@dataclass(frozen=True)
class Feed:
    """The schema of one type of input file.

    :param columns: the columns to load, matched by name against each file's header.
    :param optional: the columns that a header may omit; they are null for such a file.
    :param numbers: a parser for each numeric column. All other columns remain strings.
    """

    name: str
    columns: Sequence[str]
    optional: Sequence[str] = ()
    numbers: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    @property
    def needed(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]


EMPLOYEE_CALLS = Feed(
    "employee_calls",
    ("id", "area", "calls_made", "calls_successful"),
    numbers={"id": as_id, "calls_made": as_count, "calls_successful": as_count},
)
EMPLOYEE_SALES = Feed("employee_sales", ("id", "name", "address", "sales_amount"))
CALL_SALES = Feed(
    "call_sales",
    ("sale_id", "caller_id", "company", "country", "product_sold", "quantity", "age"),
    optional=("sale_id", "company"),
    numbers={"sale_id": as_id, "caller_id": as_id, "quantity": as_count, "age": as_age},
)

FEEDS = (EMPLOYEE_CALLS, EMPLOYEE_SALES, CALL_SALES)
