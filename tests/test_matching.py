import random
from collections import Counter

from calltally.matching import queries
from calltally.matching.people import find_duplicate_people
from calltally.sources.schemas import EMPLOYEE_SALES
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    create_df,
    brute_force_components,
    is_within_one_edit,
    collect_rows,
)


def test_account_groups_match_brute_force_components(spark, data_dir):
    companies_by_caller = {}
    for caller, company in (
        connect_duckdb(data_dir)
        .sql("SELECT caller_id, company FROM call_sales")
        .fetchall()
    ):
        if None not in (caller, company):
            companies_by_caller.setdefault(caller, set()).add(company)
    expected = [
        (
            caller,
            min(group),
            len(group),
            len(set().union(*map(companies_by_caller.get, group))),
        )
        for group in brute_force_components(
            companies_by_caller,
            lambda a, b: not companies_by_caller[a].isdisjoint(companies_by_caller[b]),
        )
        for caller in group
    ]
    assert_rows_equal(queries.shared_account_groups(spark, data_dir), expected)


def test_name_clusters_match_pairwise_comparison(spark, data_dir):
    names = (
        connect_duckdb(data_dir)
        .sql("SELECT company FROM call_sales WHERE company IS NOT NULL")
        .fetchall()
    )
    sale_counts = Counter(name for (name,) in names)
    normalized = {
        name: "".join(char for char in name.lower() if char not in ' ."')
        for name in sale_counts
    }
    expected = [
        (
            name,
            sale_counts[name],
            min(cluster, key=lambda candidate: (-sale_counts[candidate], candidate)),
            len(cluster),
        )
        for cluster in brute_force_components(
            sale_counts, lambda a, b: is_within_one_edit(normalized[a], normalized[b])
        )
        for name in cluster
    ]
    assert_rows_equal(queries.company_name_clusters(spark, data_dir), expected)


def test_links_duplicates_but_not_address_only_or_name_only_matches(spread_out):
    # Synthetic names and addresses.
    home_address = "Weg 5, 1234 AB, Oss"
    other_address = "4321 ZZ, Ede"
    records = [
        (1, "Anna de Vos", home_address, "10"),
        (1, "Anna de Vos", home_address, "10"),
        (2, "de Vos, Anna", "WEG 5, 1234AB, OSS ", "20"),
        (3, "A. de Vos", home_address, None),
        (4, 'Anna "An" de Voss', home_address, "n/a"),
        (5, "Bert de Vos", home_address, "10"),
        (6, "C. de Vos", home_address, "10"),
        (7, "Anna de Vos", other_address, "10"),
        (8, "Jan Ek", other_address, "1"),
        (9, "Joost Ek", other_address, "1"),
        (10, "J. Ek", other_address, "1"),
        (11, "Piet Pol", None, "123.45"),
        (12, "Piet Pol", "unknown", " 123.45"),
        (13, "Piet Pol", "unknown", "0"),
        (14, "Piet Pol", "unknown", "0"),
        (15, None, home_address, "1"),
        (16, None, home_address, "1"),
        (None, "Bert de Vos", home_address, "10"),
    ]
    linked_df = find_duplicate_people(create_df(spread_out, records, EMPLOYEE_SALES))
    expected = [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (11, 11, 2), (12, 11, 2)]
    assert_rows_equal(linked_df.select("id", "person_id", "person_ids"), expected)


def test_record_linkage_precision_and_recall_on_injected_duplicates(spark):
    # Synthetic names and addresses.
    rng = random.Random(3)

    def generate_name():
        return "".join(
            rng.sample(
                ["ja", "nsé", "ber", "smi", "öt", "ko", "vla", "dre", "wu", "pi"], 3
            )
        ).title()

    variants = [
        lambda given, family: f"{family} {given}",
        lambda given, family: f"{family}, {given}".upper(),
        lambda given, family: f"{given[0]}. {family}".replace("é", "e")
        .replace("ö", "o")
        .replace("Ö", "O"),
        lambda given, family: f"{family} {given[0]}.",
        lambda given, family: f"{given} {family[:2]}{family[3]}{family[2]}{family[4:]}",
        lambda given, family: f"X{given[1:]} {family}",
        lambda given, family: f"{family[:-1]} {given}",
    ]
    records, expected_pairs = [], set()
    for n in range(0, 1_400, 4):
        given, family, address = (
            generate_name(),
            generate_name(),
            f"Weg {n}, 1234 AB, Oss",
        )
        records += [
            (n, f"{given} {family}", address),
            (n + 1, variants[n // 4 % 7](given, family), address.upper()),
        ]
        records += [
            (n + 2, f"Hilde {family}", address),
            (n + 3, f"{given} {family}", f"Laan {n}, 4321 ZZ, Ede"),
        ]
        expected_pairs.add((n + 1, n))
    linked_df = find_duplicate_people(
        create_df(spark, [(*record, "1") for record in records], EMPLOYEE_SALES)
    )
    actual_pairs = set(
        collect_rows(linked_df.filter("id != person_id").select("id", "person_id"))
    )
    assert len(actual_pairs & expected_pairs) / len(expected_pairs) >= 0.99
    assert len(actual_pairs & expected_pairs) / len(actual_pairs) == 1


def test_duplicate_clusters_have_consistent_ids_and_sizes(spark, medium_dir):
    clusters = {}
    for employee_id, person_id, size, *_ in collect_rows(
        queries.link_duplicate_employees(spark, medium_dir)
    ):
        clusters.setdefault((person_id, size), []).append(employee_id)
    assert clusters
    assert all(
        person_id == min(ids) and size == len(set(ids)) == len(ids) > 1
        for (person_id, size), ids in clusters.items()
    )
