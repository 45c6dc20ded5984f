import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    lit,
    lower,
    spark_partition_id,
    when,
)

from calltally.functions.addresses import POSTCODE
from calltally.operators import (
    HotKeys,
    as_of_join,
    connected_components,
    exact_percentiles,
    extract_pattern,
    filter_in_list,
    latest_per_key,
    null_safe_join,
    rank_in_groups,
    running_in_groups,
    running_per_key,
    salted_join,
    sort_numbered,
    sort_rows,
    top_k,
    top_n_per_group,
    with_previous,
)
from calltally.operators.near_matches import find_single_edit_edges
from calltally.operators.sessions import merge_sessions
from calltally.operators.slices import SLICE, assign_sorted_slices
from calltally.operators.hot_keys import SALT_BUCKETS, SALT
from calltally.session import HOT_KEY_ROWS
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    brute_force_components,
    is_within_one_edit,
    collect_rows,
    settings,
)

STAFF = [
    (1, "IT", 54),
    (2, "Marketing", 20),
    (3, "Marketing", 20),
    (4, None, 5),
    (5, "it", None),
    (6, "Marketing", 31),
]


@pytest.fixture
def staff(spark):
    return create_df(spark, STAFF, "id bigint, area string, calls bigint")


def ids(df):
    return [row[0] for row in collect_rows(df.select("id"))]


def test_filter_in_list_is_exact_and_idempotent(staff):
    filtered_df = filter_in_list(staff, "area", ["IT", "Marketing", "Travel", None])
    assert (
        ids(filtered_df)
        == ids(filter_in_list(filtered_df, "area", ["IT", "Marketing"]))
        == [1, 2, 3, 6]
    )
    assert ids(filter_in_list(staff, "area", [])) == []


def test_extract_pattern_returns_first_match_empty_string_or_null(spark):
    # Synthetic addresses.
    cases = [
        ("Weg 3, 7801 OC (was 7800 KL)", "7801 OC"),
        ("12345 ABC", "2345 AB"),
        ("1234 ab", ""),
        (None, None),
    ]
    addresses_df = create_df(spark, [case[:1] for case in cases], "address string")
    assert (
        collect_rows(extract_pattern(addresses_df, "address", "postcode", POSTCODE))
        == cases
    )


def test_sort_is_ascending_by_default_with_null_as_smallest(staff):
    assert ids(sort_rows(staff, "calls", ties="id")) == [5, 4, 2, 3, 6, 1]
    assert ids(sort_rows(staff, "calls", ascending=False, ties="id")) == [
        1,
        6,
        2,
        3,
        4,
        5,
    ]
    assert ids(top_k(staff, "calls", 3, ties="id")) == [1, 6, 2]


def test_top_n_breaks_ties_and_keeps_small_and_null_groups(staff):
    top_df = top_n_per_group(
        staff.withColumn("rank", lit("replaced")), "area", "calls", 2, ties="id"
    )
    assert top_df.dtypes[-1] == ("rank", "bigint")
    assert_rows_equal(
        top_df.select("id", "rank"), [(1, 1), (6, 1), (2, 2), (4, 1), (5, 1)]
    )


def test_top_n_falls_back_to_slices_above_window_group_limit(spread_out, staff):
    with settings(spread_out, {"spark.sql.optimizer.windowGroupLimitThreshold": 1}):
        top_df = top_n_per_group(staff, "area", "calls", 2, ties="id")
        assert top_df.columns == ["id", "area", "calls", "rank"]
        assert_rows_equal(
            top_df.select("id", "rank"), [(1, 1), (6, 1), (2, 2), (4, 1), (5, 1)]
        )


@pytest.mark.parametrize(
    "call",
    [
        lambda df: filter_in_list(df, "nope", ["IT"]),
        lambda df: filter_in_list(df, "area", "IT"),
        lambda df: filter_in_list(df, "area", ("IT",)),
        lambda df: extract_pattern(df, "nope", "found", "x"),
        lambda df: sort_rows(df, "nope"),
        lambda df: sort_numbered(df, "nope"),
        lambda df: top_k(df, "calls", 0),
        lambda df: top_n_per_group(df, "nope", "calls", 1),
        lambda df: top_n_per_group(df, "area", "nope", 1),
        lambda df: top_n_per_group(df, "area", "calls", 1, ties="nope"),
        lambda df: top_n_per_group(df, "area", "calls", 0),
        lambda df: top_n_per_group(df, "area", "calls", 2.0),
        lambda df: top_n_per_group(df, "area", "calls", True),
        lambda df: rank_in_groups(df, "nope", "calls"),
        lambda df: salted_join(df, df, "id", "full"),
        lambda df: running_per_key(df, "nope", ["id"], F.sum, "calls", "before"),
        lambda df: with_previous(df, "area", "id", "nope"),
        lambda df: exact_percentiles(df, "area", "nope", median=50),
    ],
)
def test_invalid_arguments_raise_value_error(staff, call):
    with pytest.raises(ValueError):
        call(staff)


def make_skewed_rows(count=600):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", "a", "b", None]), rng.choice([5, 5, 1, 9, None]))
        for _ in range(count)
    ]
    return rows + [(f"single {n}", n) for n in range(10)]


def test_duplicate_rows_are_split_across_slices(spread_out):
    duplicates_df = spread_out.range(0, 4000, numPartitions=8).select(
        lit("same").alias("value")
    )
    sizes = [
        size
        for _, size in collect_rows(
            assign_sorted_slices(duplicates_df, ["value"]).groupBy(SLICE).count()
        )
    ]
    assert sum(sizes) == 4000 and max(sizes) <= 1500


def test_slices_of_compressible_duplicates_are_not_coalesced(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "id div 4000 AS value"
    )
    sizes = [
        size
        for _, size in collect_rows(
            assign_sorted_slices(duplicates_df, ["value"]).groupBy(SLICE).count()
        )
    ]
    assert sum(sizes) == 4000 and max(sizes) <= 1500


@pytest.mark.parametrize("ascending", [True, False])
def test_row_numbers_are_consecutive_across_slices(spread_out, ascending):
    rows = make_skewed_rows()
    numbered_df = sort_numbered(
        create_df(spread_out, rows, "name string, value bigint"), "value", ascending
    )
    sorted_values = sorted(
        (value for _, value in rows),
        key=lambda v: -1 if v is None else v,
        reverse=not ascending,
    )
    assert_rows_equal(
        numbered_df.select("sort_position", "value"), enumerate(sorted_values, start=1)
    )
    assert_rows_equal(numbered_df.drop("sort_position"), rows)


def test_group_ranks_are_consecutive_across_slices(spread_out):
    rows = make_skewed_rows()
    rows_desc = sorted(rows, key=lambda row: 1 if row[1] is None else -row[1])
    expected = [
        (group, value, rank)
        for group in {group for group, _ in rows}
        for rank, value in enumerate(
            (value for name, value in rows_desc if name == group), start=1
        )
    ]
    assert_rows_equal(
        rank_in_groups(
            create_df(spread_out, rows, "name string, value bigint"), "name", "value"
        ),
        expected,
    )


@pytest.mark.parametrize("running", [running_in_groups, running_per_key])
@pytest.mark.parametrize("aggregate, by_hand", [(F.sum, sum), (F.max, max)])
def test_running_aggregates_accumulate_across_slices(
    spread_out, running, aggregate, by_hand
):
    rows = [(*row, n) for n, row in enumerate(make_skewed_rows())]
    preceding_by_key = {}
    expected = []
    for name, value, n in reversed(rows):
        values = preceding_by_key.setdefault(name, [])
        expected.append((name, value, n, by_hand(values) if values else None))
        values += [] if value is None else [value]
    df = create_df(spread_out, rows, "name string, value bigint, n int")
    assert_rows_equal(
        running(df, "name", [desc("n")], aggregate, "value", "before"), expected
    )


def test_with_previous_orders_nulls_first(staff):
    lagged_df = with_previous(
        staff.withColumn("area", lower("area")), "area", ["calls", "id"], []
    )
    assert_rows_equal(
        lagged_df.select("id", "previous.id"),
        [(5, None), (1, 5), (2, None), (3, 2), (6, 3), (4, None)],
    )


def test_exact_percentiles_do_not_interpolate(spread_out):
    rows = [("many", n) for n in range(1, 201)] + [
        (None, 5),
        (None, 5),
        (None, 9),
        (None, None),
        ("none", None),
    ]
    df = create_df(spread_out, rows, "name string, value int")
    percentiles_df = exact_percentiles(
        df, "name", "value", least=0, median=50, high=67, most=100
    )
    assert_rows_equal(percentiles_df, [("many", 1, 100, 134, 200), (None, 5, 5, 9, 9)])


def test_hot_keys_are_detected_by_sampling(spark):
    key = (
        when(col("id") % 3 == 0, -1)
        .when(col("id") % 10 != 1, col("id") % 1000)
        .alias("key")
    )
    df = spark.range(300_000).select(key)
    with settings(spark, {HOT_KEY_ROWS.key: 5000}):
        hot_keys = HotKeys.find(df, "key")
    assert {key for key, _ in hot_keys.table.collect()} == {-1, None}
    assert_rows_equal(
        hot_keys.with_pieces(df).groupBy(col(SALT_BUCKETS) > 1).count(),
        [(True, 120_000), (False, 180_000)],
    )


def test_all_hot_keys_are_salted_regardless_of_key_count(spark, spread_out):
    df = spark.range(60_000).withColumn("key", col("id") % 1_500)
    salted_df = HotKeys.find(df, "key").deal(df)
    split_flags_df = salted_df.groupBy("key").agg(
        (count_distinct(SALT) > 1).alias("is_split")
    )
    assert_rows_equal(split_flags_df.groupBy("is_split").count(), [(True, 1_500)])


def test_latest_row_per_key(staff):
    assert sorted(
        ids(latest_per_key(staff.filter("id < 6"), "area", ["calls", "id"]))
    ) == [1, 3, 4, 5]


def test_null_safe_join_matches_null_keys(spark, staff):
    floors_df = create_df(spark, [(None, 0), ("IT", 1)], "area string, floor int")
    assert_rows_equal(
        null_safe_join(staff, floors_df, "area"), [(1, "IT", 54, 1), (4, None, 5, 0)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spread_out, how):
    df = create_df(spread_out, make_skewed_rows(), "name string, value bigint")
    lookup_df = create_df(
        spread_out,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("single 1", 5)],
        "name string, extra int",
    )
    assert {key for key, _ in HotKeys.find(df, "name").table.collect()} == {
        "hot",
        "a",
        "b",
        None,
    }
    assert_rows_equal(
        salted_join(df, lookup_df, "name", how),
        collect_rows(df.join(lookup_df, "name", how)),
    )


def test_salted_join_distributes_hot_key_across_partitions(spread_out):
    df = spread_out.range(4000).withColumn("key", lit(1) + (col("id") < 10).cast("int"))
    joined_df = salted_join(df, df.groupBy("key").count(), "key")
    sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(sizes) == 4000 and max(sizes) <= 2200


def test_as_of_join_matches_brute_force_lookup(spread_out):
    rng = random.Random(3)

    def sample_key():
        return rng.choice([1] * 12 + [2, 3, 4, None])

    events = [(sample_key(), rng.choice([None, *range(100)]), n) for n in range(800)]
    states = [
        (
            sample_key(),
            rng.choice([None, 10, 10, 12, 95]),
            n,
            rng.choice(["a", "b", None]),
        )
        for n in range(25)
    ]

    def get_state_as_of(key, time):
        candidates = [
            s[1:]
            for s in states
            if None not in (key, time, s[1]) and s[0] == key and s[1] <= time
        ]
        return max(candidates)[1:] if candidates else (None, None)

    joined_df = as_of_join(
        create_df(spread_out, events, "who int, time int, event int"),
        create_df(
            spread_out, states * 2, "who int, time int, version int, area string"
        ),
        *("who", "time", "version"),
    )
    assert_rows_equal(
        joined_df, [(*event, *get_state_as_of(*event[:2])) for event in events]
    )


def collect_components(df):
    members = {}
    for node, component in collect_rows(df):
        members.setdefault(component, []).append(node)
    assert all(
        component in nodes and len(set(nodes)) == len(nodes)
        for component, nodes in members.items()
    )
    return {frozenset(nodes) for nodes in members.values()}


@pytest.mark.parametrize("kind, name", [("bigint", int), ("string", str)])
def test_connected_components_on_path_star_and_random_graphs(spread_out, kind, name):
    rng = random.Random(4)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(5000, 5000)]
    )
    edges += [(rng.randint(2000, 2200), rng.randint(2000, 2200)) for _ in range(120)]
    edges = [(name(a), name(b)) for a, b in edges]
    undirected_edges = {*edges, *((b, a) for a, b in edges)}
    expected = brute_force_components(
        {a for a, _ in undirected_edges}, lambda a, b: (a, b) in undirected_edges
    )
    edges_df = create_df(
        spread_out, edges * 2 + [(name(9), None)], f"a {kind}, b {kind}"
    )
    assert collect_components(connected_components(edges_df, "a", "b")) == set(expected)


def test_single_edit_edges_yield_same_components_as_pairwise_comparison(spread_out):
    rng = random.Random(5)
    records = {
        (rng.randint(1, 2), "".join(rng.choices("abc😀", k=rng.randint(0, 7))))
        for _ in range(300)
    }
    df = create_df(
        spread_out,
        [(*record, str(record)) for record in records],
        "block int, text string, label string",
    )
    actual_edges = {
        frozenset(edge)
        for edge in collect_rows(
            find_single_edit_edges(df, "text", "label", within="block")
        )
    }
    reference_edges = {
        frozenset((str(a), str(b)))
        for a, b in itertools.combinations(records, 2)
        if a[0] == b[0] and is_within_one_edit(a[1], b[1])
    }
    assert actual_edges <= reference_edges
    actual, expected = (
        brute_force_components(map(str, records), lambda a, b: {a, b} in edges)
        for edges in (actual_edges, reference_edges)
    )
    assert set(actual) == set(expected)


def test_sessions_split_only_when_gap_is_exceeded(spark):
    def minute(n, micros=0):
        return at("1969-12-31T23:00") + timedelta(minutes=n, microseconds=micros)

    intervals = [(minute(n), minute(n), 1) for n in (0, 0, 30, 60, 200, 290)] + [
        (minute(90, 1), minute(260), None)
    ]
    intervals += [(minute(321), minute(321), None)]
    df = create_df(
        spark,
        [(1, *interval) for interval in intervals],
        "who int, start timestamp, end timestamp, units bigint",
    )
    assert_rows_equal(
        merge_sessions(df, "who", "start", "end", timedelta(minutes=30), ["units"]),
        [
            (1, minute(0), minute(60), 4),
            (1, minute(90, 1), minute(290), 2),
            (1, minute(321), minute(321), None),
        ],
    )
