"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents in random order. A document's virtual finish time is its source's cumulative
token count, including that document, divided by the source's target. Ordering all documents by finish time keeps
every prefix of the mix as close to the target shares as whole documents allow, so it can be truncated anywhere.

Both running totals use range sorts split into even partitions, so a source of any size is distributed over all tasks.
Only ids and sizes are sorted, never texts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from calltally.llm.columns import deduplicate_by_key, row_key, word_count
from calltally.operators import HotKeys, running_in_groups, salted_join, sort_numbered
from calltally.operators.arguments import require_columns, require_positive
from calltally.operators.hot_keys import broadcast_if_small
from calltally.workspace import materialize, release

#: Takes a DataFrame with one row per ``source`` and adds a ``weight`` column.
SourceWeighter = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], others: float = 0.0
) -> SourceWeighter:
    """Return a weighter that looks up sources by name, defaulting to ``others``. A None key matches the null source."""
    weight_map = create_map(
        *(
            lit(item)
            for name in weights
            if name is not None
            for item in (name, weights[name])
        )
    )
    weight = when(isnull("source"), weights.get(None)).otherwise(
        weight_map.cast("map<string,double>")[col("source")]
    )
    return lambda sources: sources.withColumn("weight", coalesce(weight, lit(others)))


def round_robin_weights(weights: Sequence[float]) -> SourceWeighter:
    """Return a weighter that assigns ``weights`` round-robin to sources in code point order, with null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", isnull("source"))
        numbered = sort_numbered(flagged, "unnamed", ties="source", position="n")
        weight = lit([float(weight) for weight in weights])[
            (col("n") - 1) % len(weights)
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mix. Sources with a null or non-positive weight are excluded."""

    weigh: SourceWeighter
    #: The token budget, as a multiple of the total input token count.
    budget_share: float = 1.0
    #: Maximum uses per document. A small source's shortfall is redistributed to the other sources by weight.
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        require_positive("max_epochs", self.max_epochs)
        if not self.budget_share >= 0:
            raise ValueError(
                f"budget_share must not be negative, not {self.budget_share!r}."
            )


def schedule_mix(
    df: DataFrame, mixture: Mixture, key: Column, source: Column, size: Column
) -> DataFrame:
    """Build the full schedule, with ``max_epochs`` rows per input row. Rows with a non-null ``position`` form the mix.

    The output columns are ``key``, ``source`` and ``size`` as given, ``ticket`` (a unique id per input row),
    ``epoch``, ``source_size``, the source's ``target`` in tokens, ``finish`` (the virtual finish time) and
    ``position`` (the row's token offset in the mix). The mix ends with the last document that fits the budget, and
    each source is within about one document of its target.

    Null is treated as a separate source. Null and negative sizes count as 0, and rows of size 0 are never selected.
    Duplicate rows and null keys are scheduled normally. Ties are broken by a hash of the key, so the order depends
    only on ``seed``, not on the partitioning.
    """
    size = greatest(size.cast("long"), lit(0))
    row_id = monotonically_increasing_id().alias("ticket")
    items = materialize(
        df.select(key.alias("key"), source.alias("source"), size.alias("size"), row_id)
    )
    source_sizes = materialize(
        items.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    source_count, total_tokens = source_sizes.agg(
        count("*"), F.sum("source_size")
    ).first()
    budget = mixture.budget_share * (total_tokens or 0)
    targets = materialize(
        compute_source_targets(mixture.weigh(source_sizes), budget, mixture.max_epochs)
    )

    # Wrap the join key in a struct to make the join null-safe.
    keyed_items, lookup = (
        table.withColumn("queue", struct("source")) for table in (items, targets)
    )
    queued = (
        HotKeys.find(keyed_items, "queue")
        .join(keyed_items, broadcast_if_small(lookup.drop("source"), source_count))
        .drop("queue")
        .withColumn("epoch", explode(sequence(lit(1), lit(mixture.max_epochs))))
    )
    sort_keys = [
        col("epoch"),
        xxhash64(lit(mixture.seed), "epoch", "key"),
        col("key"),
        col("size"),
    ]
    running_totals = running_in_groups(
        queued, "source", sort_keys, F.sum, "size", "sent"
    )
    finish_time = try_divide(coalesce("sent", lit(0)) + col("size"), "target")
    with_finish = materialize(
        running_totals.withColumn("finish", finish_time).drop("sent")
    )

    schedule = running_in_groups(
        with_finish,
        [],
        [asc_nulls_last("finish"), *sort_keys, "source"],
        F.sum,
        "size",
        "position",
    )
    release(items, source_sizes, targets, with_finish)
    position = coalesce("position", lit(0))
    is_selected = (
        isnotnull("finish") & (col("size") > 0) & (position + col("size") <= budget)
    )
    return schedule.withColumn("position", when(is_selected, position))


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate ``budget`` by ``weight``, capping each source's ``target`` at ``max_epochs`` times its ``source_size``.

    Sources are exhausted in order of supply per unit weight. For each source, assume all earlier ones are exhausted
    and divide the remaining budget by the remaining weight. The maximum of these rates is the allocation rate.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    supply = col("source_size") * max_epochs
    sources = sources.withColumns({"weight": weight, "supply": supply})
    active_sources = sources.filter(col("weight") > 0)
    order = [col("supply") / col("weight"), col("source")]
    totals = running_in_groups(
        active_sources, [], order, F.sum, "supply", "supply_before"
    )
    totals = running_in_groups(
        totals, [], [column.desc() for column in order], F.sum, "weight", "weight_after"
    )
    filled = totals.fillna(0, ["supply_before", "weight_after"])
    (rate,) = filled.agg(
        F.max((budget - col("supply_before")) / (col("weight") + col("weight_after")))
    ).first()
    target = least(col("weight") * (rate or 0.0), col("supply").cast("double"))
    return sources.select("source", "source_size", target.alias("target"))


def mix_documents(
    documents: DataFrame,
    mixture: Mixture,
    position_column: str | None = "mix_position",
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return the full documents selected by :func:`schedule_mix`, one row per use, counting words as tokens.

    Sort by ``position_column`` to get the mix order. It overwrites any existing column of that name; pass None
    to return only the columns of ``documents``. Null and empty texts are never selected. Rows with the same id,
    source and text are treated as duplicates, and one of them represents all of them in the output.
    """
    require_columns(documents, [id_column, source_column, text_column])
    key = row_key(documents, id_column, source_column, text_column)
    schedule = schedule_mix(
        documents, mixture, key, col(source_column), word_count(text_column)
    )
    selected = materialize(schedule.select("key", "position").dropna(subset="position"))
    mixed = salted_join(selected, deduplicate_by_key(documents, key), "key")
    if position_column:
        mixed = mixed.withColumn(
            "row", col("row").withField(position_column, col("position"))
        )
    return mixed.select("row.*")
