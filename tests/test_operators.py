"""Tests for generic operators against brute-force results, with low thresholds to exercise large-data code paths."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations, permutations
from statistics import median_low

import numpy as np
import pytest

from stoplake.operators import paging
from stoplake.operators import geometric_median
from stoplake.operators.components import TASK_EDGE_LIMIT, with_components
from stoplake.operators.duplicates import distinct_rows, with_duplicate_counts
from stoplake.operators.frames import local_frame
from stoplake.operators.geometric_median import TASK_POINT_LIMIT, geometric_medians
from stoplake.operators.medians import median_positions
from stoplake.operators.sampling import sample, sample_per_group
from stoplake.operators.similarity import (
    single_edit_edges,
    trigram_overlaps,
    with_ranked_trigrams,
)
from stoplake.workspace import materialize
from tests.support import settings, collect_sorted_tuples, collect_tuples


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_deduplication_is_null_safe_and_handles_special_column_names(spark):
    rows = [
        (None, "a"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        (None, None),
        (None, None),
    ]
    df = local_frame(spark, rows, "row string, `x.y` string")
    assert distinct_rows(df).columns == df.columns
    assert Counter(collect_tuples(distinct_rows(df))) == Counter(set(rows))
    assert {
        row[:2]: row[2] for row in collect_tuples(with_duplicate_counts(df))
    } == Counter(rows)


@pytest.mark.parametrize("sort_limit", [1, paging.SORT_LIMIT])
def test_paginate_handles_skewed_keys(spark, sort_limit):
    keys = sorted([-(2**63), 2**63 - 1, *range(-20, 20), *range(2**50, 2**50 + 59)])
    df = local_frame(
        spark,
        [(group, key) for group in range(4) for key in keys],
        "g bigint, k bigint",
    )
    requests = {0: (1, 50), 1: (2, 25), 2: (99, 50), 3: (-1, 0), 4: (1, 1)}
    actual = paging.paginate(
        df,
        "g",
        "k",
        {g: paging.PageRequest(*r) for g, r in requests.items()},
        sort_limit,
    )
    expected = {
        0: (1, 3, range(50)),
        1: (2, 5, range(25, 50)),
        2: (3, 3, [100]),
        3: (1, 3, range(50)),
    }
    assert collect_sorted_tuples(
        actual.select("g", "k", "row_no", "page", "total_pages", "total_rows")
    ) == [
        (group, keys[index], index + 1, page, total_pages, 101)
        for group, (page, total_pages, indexes) in expected.items()
        for index in indexes
    ]


def test_empty_input_resolves_to_one_empty_page():
    assert paging.PageRequest(5).resolve(0) == paging.Page(1, 1, 0, 1, 0)


def test_sample_per_group_matches_individual_samples_regardless_of_row_order(spark):
    df = spark.range(3000).selectExpr("id", "int(log10(id + 1)) AS g")
    actual = sample_per_group(df.repartition(5), ["g"], "id", 100, seed=1)
    expected = [
        row
        for g in range(4)
        for row in collect_tuples(sample(df.filter(f"g = {g}"), "id", 100, seed=1))
    ]
    assert collect_sorted_tuples(actual.select("id", "g")) == sorted(expected)
    assert set(collect_tuples(actual.select("g", "population"))) == {
        (0, 9),
        (1, 90),
        (2, 900),
        (3, 2001),
    }
    assert collect_tuples(sample(df, "id", 100, seed=1)) != collect_tuples(
        sample(df, "id", 100, seed=2)
    )


def test_median_positions_uses_lower_median_per_axis(spark):
    rng = random.Random(1)

    def generate_coordinate(center):
        return Decimal(
            center * 10**7 + rng.choice([0, rng.randint(-30_000, 30_000)])
        ).scaleb(-7)

    groups = {
        size: [(generate_coordinate(41), generate_coordinate(-99)) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 501)
    }
    rows = [(size, *point) for size, points in groups.items() for point in points]
    actual = median_positions(
        local_frame(
            spark, rows, "k int, latitude decimal(10,7), longitude decimal(10,7)"
        ),
        "k",
    )
    assert collect_sorted_tuples(actual) == [
        (n, n, *map(median_low, zip(*points, strict=True)))
        for n, points in groups.items()
    ]


@pytest.mark.parametrize("task_edge_limit", [0, 40, TASK_EDGE_LIMIT])
def test_connected_components_of_chains_stars_and_isolated_nodes(
    spark, task_edge_limit
):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(150)] + [(200, n) for n in range(200, 260)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(45)]
    node_labels = collect_tuples(
        with_components(
            spark.range(420),
            "id",
            local_frame(spark, edges, "a long, b long"),
            task_edge_limit,
        )
    )
    actual = {
        frozenset(node for node, label in node_labels if label == component_id)
        for _, component_id in node_labels
    }
    assert len(node_labels) == 420 and actual == find_connected_components(
        range(420), edges
    )


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(3)
    texts = {"".join(rng.choices("abé🚗", k=rng.randint(4, 7))) for _ in range(200)}
    texts |= {"", "x", "xy", "yx", "pq", "qp"}
    edges = collect_tuples(
        single_edit_edges(
            local_frame(spark, [(text,) for text in texts], "t string"), "t", "t"
        )
    )
    assert all(is_one_edit_apart(*edge) for edge in edges)
    assert find_connected_components(texts, edges) == find_connected_components(
        texts, [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
    )


def min_mean_distance(points):
    """Find the minimum mean distance to the points by nested ternary search, which assumes only convexity."""

    def minimize(objective, low, high):
        for _ in range(55):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    xs, ys = points.T
    return minimize(
        lambda x: minimize(
            lambda y: np.hypot(xs - x, ys - y).mean(), ys.min(), ys.max()
        ),
        xs.min(),
        xs.max(),
    )


@pytest.mark.parametrize("task_point_limit", [1, TASK_POINT_LIMIT])
def test_geometric_medians_are_within_tolerance(spark, task_point_limit):
    rng = np.random.default_rng(4)
    point_sets = {
        "one spot": [(0.1, 0.7)] * 7,
        "near tie": [(0, 0)] * 100 + [(3, 4)] * 101,
        "heavy corner": [(0, 0)] * 3 + [(1, 0), (1, 0), (0, 1), (0, 1)],
        "line": [(i**2 / 100, i**2 / 50) for i in range(12)],
        "strays": [*rng.normal(0, 3e-4, (200, 2)), *rng.uniform(-9, 9, (5, 2))],
        "two towns": [*rng.normal(0, 0.01, (100, 2)), *rng.normal(1, 0.01, (100, 2))],
        **{f"few {size}": rng.normal(0, 1e-3, (size, 2)) for size in range(2, 7)},
    }
    groups = {name: np.array(points) + (41, -99) for name, points in point_sets.items()}
    df = local_frame(
        spark,
        [(name, *p) for name, points in groups.items() for p in points],
        "k string, a double, b double",
    )
    actual = collect_tuples(geometric_medians(df, "k", "a", "b", task_point_limit))

    assert sorted(row[:2] for row in actual) == sorted(
        (name, len(points)) for name, points in groups.items()
    )
    assert ("one spot", 7, 41.1, -98.3, 0) in actual
    for name, _, x, y, mean_distance in actual:
        assert mean_distance == pytest.approx(
            np.hypot(*(groups[name] - (x, y)).T).mean(), abs=1e-12
        )
        assert mean_distance <= 1.001 * min_mean_distance(groups[name]), name


def test_geometric_medians_raises_when_solver_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(geometric_median, "_SOLVER_STEPS", 1)
    monkeypatch.setattr(geometric_median, "_FINEST_CELL_ANGLE", 0.03)
    df = local_frame(
        spark,
        [("k", 0, 0), ("k", 0, 0), ("k", 0, 1), ("k", 9, 9)],
        "k string, a double, b double",
    )
    with pytest.raises(ArithmeticError, match="'k'"):
        geometric_medians(df, "k", "a", "b")


def test_trigram_overlaps_finds_all_pairs_meeting_threshold(spark):
    rng = random.Random(5)
    texts = {"".join(rng.choices("abcd", k=rng.randrange(25))) for _ in range(150)}
    trigrams = {
        text: {f" {text} "[i : i + 3] for i in range(len(text))} for text in texts
    }
    expected = [
        (a, b)
        for a, b in permutations(sorted(texts), 2)
        if len(trigrams[a] & trigrams[b])
        / max(min(len(trigrams[a]), len(trigrams[b])), 4)
        >= 0.6
    ]
    ranked = materialize(
        with_ranked_trigrams(local_frame(spark, zip(texts), "t string"), "t", "t")
    )
    assert (
        expected
        and collect_sorted_tuples(
            trigram_overlaps(ranked, ranked, "t", 0.6, 4).select("t", "other")
        )
        == expected
    )
