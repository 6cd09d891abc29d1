"""Tests for fuzzy name matching and identity resolution against brute-force references."""

import random
from functools import cache

import pytest

from duewatch.operators.identity import resolve_customer_identities
from duewatch.operators.similarity import find_similar_pairs
from duewatch.plans import rosters, rosters_sql
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    make_df,
    make_person,
    run_sql,
    write_tables,
)


@cache
def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for i, b in enumerate(right):
            row.append(min(prev_row[i] + (a != b), prev_row[i + 1] + 1, row[i] + 1))
    return row[-1]


def brute_force_pairs(left, right):
    return [
        (left_scope, a, b, edit_distance(a, b))
        for left_scope, a in left
        for right_scope, b in right
        if left_scope == right_scope
        and abs(len(a) - len(b)) <= 2
        and edit_distance(a, b) <= 2
    ]


def add_typos(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *"ab é😀"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("bucket_size", [3, 1000])
def test_finds_all_similar_pairs_regardless_of_bucket_size(spark, bucket_size):
    rng = random.Random(bucket_size)
    base_strings = [
        "".join(rng.choices("abc é😀", k=length)) for length in (*range(14), 23, 60)
    ]
    left, right = (
        {
            (rng.randrange(2), add_typos(rng, base))
            for base in base_strings
            for _ in range(14)
        }
        | {(0, f"Loja Central {rng.randrange(3000):04} Ltda.") for _ in range(60)}
        for _ in range(2)
    )
    input_dfs = (
        make_df(spark, "scope int, text string", rows) for rows in (left, right)
    )
    assert to_multiset(
        find_similar_pairs(*input_dfs, ["scope"], bucket_size)
    ) == to_multiset(brute_force_pairs(left, right))


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_similar_roster_names_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, upsert_plan = run_sql(
        data_dir, f"SELECT company_id, Nome, action FROM ({rosters_sql.UPSERT_PLAN})"
    )
    new_names, existing_names = (
        [row[:2] for row in upsert_plan if row[2] == action]
        for action in ("create", "update")
    )
    expected = brute_force_pairs(new_names, existing_names)
    assert expected and to_multiset(
        rosters.similar_roster_names(spark, data_dir)
    ) == to_multiset(expected)


def test_graph_contraction_preserves_connected_components(spark, tmp_path):
    # Synthetic records: a long chain linked alternately by name and tax number, a star
    # sharing one name, isolated customers, and a small second company.
    rng = random.Random(4)
    ids = [f"u{number}" for number in rng.sample(range(1000), 200)]
    chain = [
        make_person(ids[n], f"n{n // 2}", documento=f"10{(n + 1) // 2}")
        for n in range(120)
    ]
    star = [make_person(id, " Walk-in", documento="000") for id in ids[120:180]]
    isolated = [make_person(id, " ", documento=None) for id in ids[180:]]
    rows = (
        chain
        + star
        + star
        + isolated
        + [make_person(id, "n1", company=2) for id in "xy"]
    )
    groups_df = resolve_customer_identities(
        make_df(spark, "people", rows), edges_per_task=30
    )
    assert_matches_sql(
        groups_df, write_tables(tmp_path, people=rows), rosters_sql.IDENTITY_GROUPS
    )
    assert set(to_multiset(groups_df, "group_size")) == {(120,), (60,), (2,), (1,)}
