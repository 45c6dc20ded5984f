import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from calltally.llm import queries
from calltally.llm.mixing import (
    Mixture,
    mix_documents,
    schedule_mix,
    compute_source_targets,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.texts import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_documents,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_rows_equal, create_df, get_executed_plan, collect_rows


def reference_targets(source_sizes):
    """Allocate 150% of the total size by weights 5, 2, 1, redistributing any excess over twice a source's size."""
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            itertools.cycle([5, 2, 1]),
        )
    )
    budget = 1.5 * sum(source_sizes.values())
    targets = {}
    while True:
        rate = (budget - sum(targets.values())) / sum(weights.values())
        allocations = {source: rate * weight for source, weight in weights.items()}
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2.0 * source_sizes[source]
            del weights[source]


def collect_schedule(df, mixture):
    return (
        schedule_mix(df, mixture, col("id"), col("origin"), col("n"))
        .drop("ticket")
        .collect()
    )


def test_sample_document_mix_approximates_source_targets(spark, medium_dir):
    input_rows = collect_rows(
        spark.read.parquet(f"{medium_dir}/documents.parquet").select(
            "doc_id", "source", "text"
        )
    )
    source_sizes, sampled_sizes, max_doc_size = Counter(), Counter(), 0
    for _, source, text in input_rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_targets(source_sizes)
    results_by_id = {
        row.doc_id: row for row in queries.source_mix(spark, medium_dir).collect()
    }
    assert len(results_by_id) == len(input_rows)
    for doc_id, source, text in input_rows:
        row = results_by_id[doc_id]
        assert row[1:4] == (
            len(split_words(text)),
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[source] += row.taken
        max_doc_size = max(max_doc_size, row.size)
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_size
        for source, target in targets.items()
    )
    assert 0 <= 1.5 * source_sizes.total() - sampled_sizes.total() < max_doc_size


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    rows = [
        ("a", 10, 5.0),
        ("b", 60, 2.0),
        ("c", 500, 1.0),
        (None, 0, 3.0),
        ("d", 40, None),
        ("e", 40, -1.0),
    ]
    targets_df = compute_source_targets(
        create_df(spark, rows, "source string, source_size long, weight double"),
        300.0,
        2,
    )
    expected = [
        ("a", 20.0),
        ("b", 120.0),
        ("c", 160.0),
        (None, 0.0),
        ("d", 0.0),
        ("e", 0.0),
    ]
    assert_rows_equal(targets_df.drop("source_size"), expected)


def test_schedule_is_proportional_at_every_prefix_and_independent_of_partitioning(
    spark, spread_out
):
    rng = random.Random(0)
    input_rows = [
        (n, rng.choice(["big"] * 4 + ["small", None, "unwanted"]), rng.randint(0, 9))
        for n in range(700)
    ]
    df = create_df(
        spark, input_rows + [(1, "big", 4)] * 50, "id long, origin string, n long"
    )
    weights = {"big": 0.5, "small": 0.3, None: 0.2}
    mixture = Mixture(weights_by_name(weights), budget_share=0.6, max_epochs=2)
    schedule = collect_schedule(df, mixture)
    assert Counter(schedule) == Counter(collect_schedule(df.repartition(5), mixture))

    selected_rows = sorted(
        (row for row in schedule if row.position is not None),
        key=lambda row: row.position,
    )
    assert [row.finish for row in selected_rows] == sorted(
        row.finish for row in schedule if row.finish and row.size
    )[: len(selected_rows)]
    running_sizes = Counter()
    for row in selected_rows:
        assert row.position == running_sizes.total()
        running_sizes[row.source] += row.size
        assert row.finish == pytest.approx(running_sizes[row.source] / row.target)
        assert all(
            abs(running_sizes[source] - weight * running_sizes.total()) <= 9
            for source, weight in weights.items()
        )
    assert (
        0 <= 0.6 * (sum(row[2] for row in input_rows) + 200) - running_sizes.total() < 9
    )
    assert {(row.source, row.epoch) for row in selected_rows if row.source} == {
        ("big", 1),
        ("small", 1),
        ("small", 2),
    }


def test_oversized_budget_selects_all_edge_case_rows_with_words_in_every_epoch(spark):
    docs_df = with_colliding_columns(documents(spark, make_edge_case_documents()))
    mixed_df = mix_documents(
        docs_df,
        Mixture(round_robin_weights([3, 1]), budget_share=5, max_epochs=2),
        "position",
    )
    assert mixed_df.columns == docs_df.columns
    rows_with_words = [row for row in make_edge_case_documents() if split_words(row[1])]
    assert_rows_equal(
        mixed_df.select("doc_id", "text", "lang", "source"), 2 * rows_with_words
    )
    assert_colliding_columns_preserved(mixed_df, replaced=["position"])


def test_texts_are_shuffled_once(spark, spread_out):
    docs_df = documents(spark, [(n, f"text {n}", "en", "a") for n in range(4)])
    plan = get_executed_plan(mix_documents(docs_df, Mixture(weights_by_name({"a": 1}))))
    assert (
        plan.count("Exchange hashpartitioning") == 2
    ), "one shuffle of the texts and one of the schedule"


def test_empty_input_returns_empty_mix(spark):
    assert mix_documents(
        documents(spark, []), Mixture(weights_by_name({}, others=1))
    ).isEmpty()
