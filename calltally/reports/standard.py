"""Definitions of the eight standard reports, with their required inputs and output directories."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from calltally.operators.sorting import sort_keys
from calltally.reports import employees, sales
from calltally.sinks import publish_report, write_csv
from calltally.sources import CsvFormat, Source, read_input
from calltally.sources.csv_files import SPLITTABLE
from calltally.sources.schemas import SCHEMAS, select_fields


@dataclass(frozen=True)
class Report:
    """A report that is written to a directory as CSV.

    :param build: takes the tables in ``needs`` as keyword arguments and returns the report DataFrame.
    :param needs: the required columns for each input.
    :param order: the sort columns for the output file. Sorting runs in a single task, so leave this empty for
        reports that grow with their input.
    :param descending: whether to sort the first of those columns in descending order.
    """

    folder: str
    build: Callable[..., DataFrame]
    needs: Mapping[str, Sequence[str]]
    order: Sequence[str] = ()
    descending: bool = False

    def run(
        self,
        spark: SparkSession,
        output_dir: str,
        csv_format: CsvFormat = SPLITTABLE,
        text_ids: bool = False,
        **sources: Source,
    ) -> DataFrame:
        """Read the named inputs, overwrite ``<output_dir>/<folder>`` with a single file and return the report.

        :param text_ids: compare ids as strings, so that ``E-4`` is a valid id and ``04`` differs from ``4``.
        :raises ValueError: if an input or one of its required columns is missing.
        """
        if missing_inputs := sorted(self.needs.keys() - sources.keys()):
            raise ValueError(
                f"Report {self.folder} needs the input(s) {missing_inputs}."
            )
        tables = {
            name: read_input(
                spark,
                sources[name],
                select_fields(SCHEMAS[name], columns),
                csv_format,
                text_ids,
            )
            for name, columns in self.needs.items()
        }
        return self.write(tables, output_dir)

    def write(self, tables: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
        """Like :meth:`run`, but for inputs that are already loaded and validated."""
        report_df, sort_cols = self._rows(tables)
        return publish_report(report_df, f"{output_dir}/{self.folder}", sort_cols)

    def write_counted(self, tables: Mapping[str, DataFrame], output_dir: str) -> int:
        """Like :meth:`write`, but return only the row count, which is collected during the write."""
        report_df, sort_cols = self._rows(tables)
        return write_csv(
            report_df, f"{output_dir}/{self.folder}", single_file=True, order=sort_cols
        )

    def _rows(self, tables: Mapping[str, DataFrame]) -> tuple[DataFrame, list[Column]]:
        report_df = self.build(**{name: tables[name] for name in self.needs})
        return report_df, (
            sort_keys(report_df, self.order[0], not self.descending, self.order[1:])
            if self.order
            else []
        )


_DEPARTMENT_COLUMNS = ("id", "area")
_CALL_COLUMNS = ("id", "area", "calls_made", "calls_successful")

IT_TOP_SELLERS = Report(
    "it_data",
    employees.top_sellers,
    {
        "employee_calls": _CALL_COLUMNS,
        "employee_sales": ("id", "name", "address", "sales_amount"),
    },
    order=("sales_amount", *employees.SELLER_TIEBREAKERS),
    descending=True,
)
MARKETING_ADDRESSES = Report(
    "marketing_address_info",
    employees.department_addresses,
    {
        "employee_calls": _DEPARTMENT_COLUMNS,
        "employee_sales": ("id", "name", "address"),
    },
)
DEPARTMENT_BREAKDOWN = Report(
    "department_breakdown",
    employees.department_breakdown,
    {"employee_calls": _CALL_COLUMNS, "employee_sales": ("id", "sales_amount")},
    order=("area",),
)
TOP_PERFORMERS = Report(
    "top_3",
    employees.top_performers,
    {"employee_calls": _CALL_COLUMNS, "employee_sales": ("id", "name", "sales_amount")},
    order=("area", "rank"),
)
TOP_PRODUCTS_NETHERLANDS = Report(
    "top_3_most_sold_per_department_netherlands",
    sales.top_products_per_department,
    {
        "employee_calls": _DEPARTMENT_COLUMNS,
        "call_sales": ("caller_id", "country", "product_sold", "quantity"),
    },
    order=("area", "rank"),
)
BEST_SALESPERSON = Report(
    "best_salesperson",
    sales.best_salesperson,
    {
        "employee_sales": ("id", "name", "sales_amount"),
        "call_sales": ("caller_id", "country"),
    },
    order=("country", "rank"),
)
TOP_PRODUCT_PER_COUNTRY = Report(
    "extra_insight_one",
    sales.top_products_per_country,
    {"call_sales": ("country", "product_sold", "quantity")},
    order=("country", "rank"),
)
AVERAGE_AGE = Report(
    "extra_insight_two",
    sales.average_age,
    {"employee_calls": _DEPARTMENT_COLUMNS, "call_sales": ("caller_id", "age")},
    order=("area",),
)

STANDARD_REPORTS = (
    IT_TOP_SELLERS,
    MARKETING_ADDRESSES,
    DEPARTMENT_BREAKDOWN,
    TOP_PERFORMERS,
    TOP_PRODUCTS_NETHERLANDS,
    BEST_SALESPERSON,
    TOP_PRODUCT_PER_COUNTRY,
    AVERAGE_AGE,
)
REPORTS_BY_FOLDER = {report.folder: report for report in STANDARD_REPORTS}
