"""Recommend new products to each company using item-based collaborative filtering."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    log1p,
    rint,
    row_number,
    sqrt,
    struct,
    when,
)

from calltally.insights.products import compute_product_cooccurrence
from calltally.models.history import filter_sales_before
from calltally.operators import sort_numbered, top_n_per_group
from calltally.operators.arguments import require_positive
from calltally.session import BROADCAST_ROWS, TASK_CANDIDATES
from calltally.workspace import materialize

#: Added to a product's buyer count to down-weight chance co-occurrences of rare products.
SHRINKAGE = 10
#: Popularity score of the most popular product. It is divided by rank, so the second gets half, and so on.
POPULARITY_WEIGHT = 0.05


def recommend(
    call_sales: DataFrame, cutoff: date, n: int = 3, min_affinity: float = 0.02
) -> DataFrame:
    """Return each company's top ``n`` products among those it had not bought before ``cutoff``.

    Each purchased product adds an affinity score to the products that are bought with it unusually often,
    and a small popularity term is added. A product with no affinity ranks on popularity alone, and a company
    with ``k`` products has not bought at least ``n`` of the ``k + n`` most popular. Scoring only those and the
    products with affinity therefore gives the same result as scoring the full catalogue.

    :param min_affinity: the minimum increase in purchase probability for one product to contribute to another's score.
    """
    require_positive("n", n)
    history = filter_sales_before(call_sales, cutoff, ["company", "product_sold"])
    purchases = materialize(
        history.groupBy("company", "product_sold").agg(log1p(count("*")).alias("habit"))
    )
    buyer_counts = purchases.groupBy("product_sold").count()
    popularity = sort_numbered(
        buyer_counts, "count", ascending=False, ties="product_sold", position="place"
    )
    ranks = popularity.drop("count")
    products = materialize(
        popularity.join(
            _compute_affinities(purchases, ranks, min_affinity), "product_sold", "left"
        )
    )

    # From here on, products are identified by popularity rank and rows stay partitioned by company.
    top_popular = when(
        col("nth") == 1, _zero_affinity_candidates(*range(1, n + 1))
    ).otherwise(array())
    next_popular = _zero_affinity_candidates(col("nth") + n)
    purchased = _zero_affinity_candidates(col("place"))
    candidates = concat(
        coalesce("pulls", array()), top_popular, next_popular, purchased
    )
    score = F.sum(col("habit") * col("affinity")) + POPULARITY_WEIGHT / col("offer")
    scored_candidates = (
        _repartition_by_company(purchases, products, n)
        .select("company", "place", "habit", inline(candidates))
        .groupBy("company", "offer")
        # Round to nine decimals so that floating-point noise from summation order does not break ties.
        .agg(
            (rint(score * 1e9) / 1e9).alias("score"),
            bool_or(col("offer") == col("place")).alias("is_bought"),
        )
        .filter(~col("is_bought"))
    )
    top_n = top_n_per_group(scored_candidates, "company", "score", n, ties="offer")
    return top_n.join(ranks, col("offer") == col("place")).select(
        "company", "rank", "product_sold", "score"
    )


def _repartition_by_company(
    purchases: DataFrame, products: DataFrame, n: int
) -> DataFrame:
    """Join purchases to products, repartition by company and add a per-company row number, ``nth``.

    The partition count is derived from the candidate count to limit task memory. Spark would size partitions
    by the purchase rows, but each of those explodes into many candidates.
    """
    spark = purchases.sparkSession
    fanout = coalesce(array_size("pulls"), lit(0)) + n + 2
    lookup_size, max_candidates = (
        products.agg(F.sum(fanout), F.sum(fanout * col("count"))).fillna(0).first()
    )
    partitions = max(
        max_candidates // TASK_CANDIDATES.of(spark) + 1,
        spark.sparkContext.defaultParallelism,
    )
    row_num = row_number().over(Window.partitionBy("company").orderBy("product_sold"))
    products = products.drop("count")
    if lookup_size > BROADCAST_ROWS.of(spark):
        return (
            purchases.join(products, "product_sold")
            .repartition(partitions, "company")
            .withColumn("nth", row_num)
        )
    return (
        purchases.repartition(partitions, "company")
        .withColumn("nth", row_num)
        .join(broadcast(products), "product_sold")
    )


def _zero_affinity_candidates(*ranks: Column | int) -> Column:
    candidates = [lit(rank).cast("bigint").alias("offer") for rank in ranks]
    return array(
        [struct(candidate, lit(0.0).alias("affinity")) for candidate in candidates]
    )


def _compute_affinities(
    purchases: DataFrame, ranks: DataFrame, min_affinity: float
) -> DataFrame:
    """For each product, collect the products whose co-occurrence exceeds the expected count by more than noise."""
    observed = col("companies_both")
    excess = observed - observed / col("lift")
    directed_pairs = [
        struct(
            col(f"product_{source}").alias("product_sold"),
            col(f"product_{target}").alias("other"),
            (excess / (col(f"companies_{source}") + SHRINKAGE)).alias("affinity"),
        )
        for source, target in ("ab", "ba")
    ]
    return (
        compute_product_cooccurrence(purchases)
        .filter(excess > sqrt(observed))
        .select(inline(array(directed_pairs)))
        .filter(col("affinity") >= min_affinity)
        .join(ranks.toDF("offer", "other"), "other")
        .groupBy("product_sold")
        .agg(collect_list(struct("offer", "affinity")).alias("pulls"))
    )
