"""Read inputs from DataFrames, Parquet or CSV, selecting columns by name and casting to the declared types."""

from calltally.sources.csv_files import CsvFormat, read_csv
from calltally.sources.inputs import Source, Tables, read_input

__all__ = ["CsvFormat", "Source", "Tables", "read_csv", "read_input"]
