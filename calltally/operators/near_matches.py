"""Fuzzy matching of strings that are one typo apart, without pairwise comparison.

A *deletion variant* is a string with one character removed. Two strings differ by an insertion or a
deletion if and only if one is a variant of the other, and by a substitution if and only if they have the
same variant at the same position. Grouping by variant therefore finds every match, and linking all
members of a group to one representative connects them with a linear number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    overlay,
    reverse,
    sequence,
    substring,
    when,
    xxhash64,
)

from calltally.operators.arguments import Names, to_name_list, require_columns


def find_single_edit_edges(
    df: DataFrame, text_col: str, label: str, within: Names = ()
) -> DataFrame:
    """Return ``(label, match)`` edges that connect the labels of all strings at edit distance 1.

    ``df`` must contain each string once per ``within`` group, and is read twice. The number of strings sharing
    a deletion variant is bounded by its length and the alphabet size, so no window grows with the data.

    :param label: the column that identifies a string in the edges; it may be ``text_col`` itself.
    :param within: blocking columns, which must match exactly.
    """
    within = to_name_list(within)
    require_columns(df, [*within, text_col, label])
    hashed = df.withColumn("_text", xxhash64(*within, text_col))
    # Deleting just past the last character leaves the string unchanged.
    past_end = length(text_col) + 1
    deletion_variant = overlay(text_col, lit(""), "_cut", 1)

    # Most variants belong to a single string. Dropping them by hash keeps the strings out of the large shuffle.
    candidates = (
        hashed.withColumn("_cut", explode(sequence(lit(1), past_end)))
        .select("_text", "_cut", xxhash64(*within, deletion_variant).alias("_hash"))
        .withColumn("_holders", count("*").over(Window.partitionBy("_hash")))
        .filter(col("_holders") > 1)
    )
    # Group the candidates by the variant itself, so hash collisions can neither add nor hide an edge.
    deletion_match = F.min(when(col("_cut") == past_end, col(label))).over(
        Window.partitionBy(*within, "_stump")
    )
    substitution_match = F.min(label).over(
        Window.partitionBy(*within, "_stump", "_cut")
    )
    return (
        hashed.join(candidates, "_text")
        .withColumn("_stump", deletion_variant)
        .withColumn("_shorter", deletion_match)
        .select(label, coalesce("_shorter", substitution_match).alias("match"))
        .filter(col(label) != col("match"))
    )


def find_transposition_edges(
    df: DataFrame, text_col: str, label: str, within: Names = ()
) -> DataFrame:
    """Like :func:`find_single_edit_edges`, for strings that differ by a transposition of two adjacent characters.

    Each string looks up only the transposed variants that sort before it, so each pair is found once.
    """
    within = to_name_list(within)
    require_columns(df, [*within, text_col, label])
    transposed = overlay(text_col, reverse(substring(text_col, col("_cut"), 2)), "_cut")
    variants = (
        df.withColumn(
            "_cut", explode(sequence(lit(1), greatest(length(text_col) - 1, lit(1))))
        )
        .filter(transposed < col(text_col))
        .select(*within, label, transposed.alias("_form"))
    )
    originals = df.select(
        *within, col(text_col).alias("_form"), col(label).alias("match")
    )
    return variants.join(originals, [*within, "_form"]).select(label, "match")
