"""Tests for connected components and bias-adjusted averages against reference implementations."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from reelrank.operators.components import find_connected_components
from reelrank.plans.averages import rating_offsets
from reelrank.plans.statistics import rating_components
from tests.brute_force import load_ratings
from tests.support import collect_sorted_rows


def reference_components(edges):
    component_by_node = {}
    for user_id, movie_id, *_ in edges:
        endpoints = ("user", user_id), ("movie", movie_id)
        merged = set().union(
            *(component_by_node.get(node, {node}) for node in endpoints)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = []
    for node, component in sorted(component_by_node.items()):
        movie_ids = [node_id for side, node_id in component if side == "movie"]
        expected.append(
            (*node, min(movie_ids), len(component) - len(movie_ids), len(movie_ids))
        )
    return expected


def test_components_match_reference_on_edge_case_ratings(spark, odd_dir):
    assert collect_sorted_rows(
        rating_components(spark, odd_dir)
    ) == reference_components(load_ratings(odd_dir))


def test_components_match_reference_on_long_chains(spark):
    movie_ids = Random(1).sample(range(-100, 100), 200)
    edges = [
        (user_id, movie_ids[user_id + offset])
        for user_id in range(199)
        if user_id != 80
        for offset in (0, 1)
    ]
    ratings_df = spark.createDataFrame(
        edges, "user_id bigint, movie_id bigint"
    ).coalesce(1)
    assert collect_sorted_rows(
        find_connected_components(ratings_df)
    ) == reference_components(edges)


def test_offsets_match_least_squares_solution(spark, odd_dir, any_limits):
    ratings = load_ratings(odd_dir)
    edges = [
        {("user", user_id), ("movie", movie_id)} for user_id, movie_id, _ in ratings
    ]
    degrees = Counter(node for edge in edges for node in edge)
    nodes = sorted(degrees)
    design = np.array([[node in edge for node in nodes] for edge in edges], float)
    values = np.array([rating for *_, rating in ratings])
    normal_matrix = design.T @ design + 5 * np.eye(len(nodes))
    offsets = np.linalg.solve(normal_matrix, design.T @ (values - values.mean()))
    actual = collect_sorted_rows(rating_offsets(spark, odd_dir))
    assert [row[:3] for row in actual] == [(*node, degrees[node]) for node in nodes]
    assert [row[3] for row in actual] == pytest.approx(
        values.mean() + offsets, abs=1e-9
    )
