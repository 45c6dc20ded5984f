"""Detection of inconsistent spellings in department, country and product labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    first,
    left,
    length,
    lit,
    lower,
    min_by,
    struct,
    trim,
)

from calltally.operators.arguments import require_columns


def find_spelling_variants(df: DataFrame, *columns: str) -> DataFrame:
    """Find values in ``columns`` that differ from the canonical spelling only in case or surrounding spaces.

    The canonical spelling is the most frequent one, with ties broken lexicographically. Rows are aggregated
    first, so each window partition holds only the distinct spellings of one label.
    """
    require_columns(df, columns)
    spelling_counts = (
        df.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
    )
    label_window = Window.partitionBy("column_name", lower(trim("spelling")))
    canonical = first("spelling").over(
        label_window.orderBy(desc("row_count"), "spelling")
    )
    mapping_df = spelling_counts.select(
        "column_name", "spelling", canonical.alias("usual_spelling"), "row_count"
    )
    return mapping_df.filter(col("spelling") != col("usual_spelling"))


def find_abbreviations(df: DataFrame, column: str) -> DataFrame:
    """Map each two- or three-character ``spelling`` that prefixes exactly one longer label to its ``usual_spelling``.

    Matching ignores case and surrounding spaces. ``NET`` maps to ``Netherlands``, but ``AUS`` is skipped as
    ambiguous if both ``Austria`` and ``Australia`` are present.
    """
    require_columns(df, [column])
    spelling_counts = (
        df.groupBy(col(column).alias("spelling"))
        .count()
        .withColumn("label", lower(trim("spelling")))
    )
    prefixes = explode(array(left("label", lit(2)), left("label", lit(3))))
    expansions = (
        spelling_counts.filter(length("label") > 3)
        .groupBy("label")
        .agg(
            min_by("spelling", struct(-col("count"), "spelling")).alias(
                "usual_spelling"
            )
        )
        .select(prefixes.alias("label"), "usual_spelling")
        .groupBy("label")
        .agg(
            F.min("usual_spelling").alias("usual_spelling"),
            count("*").alias("readings"),
        )
    )
    return spelling_counts.join(
        expansions.filter(col("readings") == 1), "label"
    ).select("spelling", "usual_spelling")
