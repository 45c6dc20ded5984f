"""Find people recorded under more than one employee id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

from calltally.functions.names import (
    sort_name_tokens,
    normalize_person_name,
    abbreviate_given_name,
)
from calltally.functions.numbers import as_money
from calltally.operators import connected_components, salted_join
from calltally.operators.near_matches import (
    find_single_edit_edges,
    find_transposition_edges,
)
from calltally.workspace import materialize


def find_duplicate_people(employee_sales: DataFrame) -> DataFrame:
    """Return one row per id that refers to the same person as another id, with its recorded name and address.

    ``person_id`` is the person's smallest id and ``person_ids`` their number of ids.

    Neither name nor address is enough on its own, since different people can share either.
    Two records match if they have the same :func:`_blocking_key` and their names

    * are equal ignoring case, accents, spacing, nicknames and word order,
    * are both unabbreviated and differ by a single edit or transposition, or
    * are an initial plus a surname, and the only full name in the block that matches it.
    """
    records = materialize(
        employee_sales.select(
            "id",
            _blocking_key().alias("anchor"),
            normalize_person_name("name").alias("plain"),
        )
    ).filter(isnotnull("id") & isnotnull("anchor") & (col("plain") != ""))
    # Most blocks contain a single id, so drop those before comparing names.
    shared_blocks = (
        records.groupBy("anchor")
        .agg((F.min("id") < F.max("id")).alias("is_shared"))
        .filter("is_shared")
    )
    candidates = materialize(salted_join(records, shared_blocks, "anchor", "left_semi"))

    # A typo can change the token sort order, so compare names in both original and sorted order.
    variants = candidates.withColumn(
        "form", explode(array_distinct(array("plain", sort_name_tokens("plain"))))
    )
    names = materialize(
        variants.groupBy("anchor", "form").agg(F.min("id").alias("first_id"))
    )
    full_names = names.filter(~_has_initial("form"))
    edges = (
        salted_join(variants, names, ["anchor", "form"])
        .select("id", "first_id")
        .union(find_single_edit_edges(full_names, "form", "first_id", within="anchor"))
        .union(
            find_transposition_edges(full_names, "form", "first_id", within="anchor")
        )
        .union(_link_unambiguous_initials(candidates))
        .filter(col("id") != col("first_id"))
    )

    members = materialize(
        connected_components(edges, "id", "first_id")
    ).withColumnRenamed("node", "id")
    people = members.groupBy("component").agg(
        F.min("id").alias("person_id"), count("*").alias("person_ids")
    )
    employee_details = employee_sales.groupBy("id").agg(
        F.max(struct("name", "address")).alias("record")
    )
    duplicates = salted_join(members, people, "component").join(employee_details, "id")
    return duplicates.select("id", "person_id", "person_ids", "record.*")


def _blocking_key() -> Column:
    """Build the blocking key that two records must share before their names are compared.

    The key is the lowercased address without punctuation. An address with no digits (``unknown``, or just a
    town) does not identify a household, so the key falls back to the sales amount, unless that is zero or unparseable.
    """
    address = regexp_replace(lower("address"), r"[^\p{L}\p{N}]+", "")
    amount = as_money("sales_amount")
    return when(address.rlike(r"\p{N}"), address).when(
        amount != 0, concat(lit("amount "), amount.cast("string"))
    )


def _has_initial(name_column: str) -> Column:
    return col(name_column).rlike(r"(^| )\S( |$)")


def _link_unambiguous_initials(records: DataFrame) -> DataFrame:
    """Link each abbreviated name to its full name if exactly one matches. The given name may come first or last."""
    is_abbreviated = col("plain").rlike(r"^\S | \S$")
    surname_first = regexp_replace("plain", r"\A(.*) (\S+)\z", "$2 $1")
    abbreviations = array(
        abbreviate_given_name("plain"), abbreviate_given_name(surname_first)
    )
    match_keys = when(is_abbreviated, array("plain")).otherwise(abbreviations)
    full_name = when(~is_abbreviated, sort_name_tokens("plain"))
    return (
        records.withColumn("short", explode(match_keys))
        .groupBy("anchor", sort_name_tokens("short"))
        .agg(
            F.min(when(is_abbreviated, col("id"))).alias("shortened"),
            F.min(when(~is_abbreviated, col("id"))).alias("written_out"),
            (F.min(full_name) == F.max(full_name)).alias("is_clear"),
        )
        .filter("is_clear")
        .select("shortened", "written_out")
    )
