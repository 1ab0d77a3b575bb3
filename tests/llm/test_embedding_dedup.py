"""Test embedding similarity edges and connected components against an all-pairs reference."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelrank.llm import plans
from reelrank.llm.embedding_dedup import find_embedding_duplicates
from reelrank.llm.projections import PassPlan, ProjectionSettings, Tile
from reelrank.operators.matrix.arrays import to_lists
from tests.llm.corpus import run_reference_sql
from tests.support import assert_same_rows

EDGE_CASE_EMBEDDINGS = [
    *((1, None), (2, []), (3, [0, -0.0]), (4, [0, 0]), (5, [1, None]), (6, [1, nan])),
    *((7, [-inf, 1]), (8, [1, 0]), (9, [3e38, 1e37]), (10, [1e-44, 0]), (11, [-1, 0])),
    *(
        (12, [1, 0, 0]),
        (8, [1, 0]),
        (8, [0, 1]),
        (None, [0, 2]),
        (None, [-1, -1]),
        (None, None),
    ),
]


def make_embeddings(rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


@pytest.mark.parametrize("kind", ["odd", "sample", "empty"])
def test_plan_matches_reference_sql(spark, small_dir, folder_with, kind):
    sample = pq.read_table(f"{small_dir}/embeddings.parquet")
    table = {
        "odd": make_embeddings(EDGE_CASE_EMBEDDINGS),
        "sample": sample,
        "empty": make_embeddings([]),
    }[kind]
    result = plans.embedding_dedup(spark, folder_with(embeddings=table))
    assert_same_rows(result, run_reference_sql("embedding_dedup", embeddings=table))


@pytest.fixture(scope="module")
def crowded():
    """Build unrelated vectors, near-threshold pairs, a dense cluster, duplicates and a long chain."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(200, 24))
    angles = np.arange(0, 5, 0.25)
    near_threshold = base_vectors[:80] + rng.normal(0, 0.33, (80, 24))
    cluster = base_vectors[100] + rng.normal(0, 0.2, (150, 24))
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 22)])
    vectors = np.vstack(
        [base_vectors, near_threshold, cluster, chain, np.tile(cluster[0], (40, 1))]
    )
    return make_embeddings(enumerate(rng.permutation(vectors).tolist()))


@pytest.mark.parametrize("passes_at_once", [0, 4])
def test_finds_all_edges_in_groups_larger_than_a_window(
    frame_of, crowded, passes_at_once
):
    settings = ProjectionSettings(block=32, overlap=4, passes_at_once=passes_at_once)
    result = find_embedding_duplicates(frame_of(crowded), settings)
    assert_same_rows(result, run_reference_sql("embedding_dedup", embeddings=crowded))


def test_pairs_without_a_shared_run_are_counted_once(frame_of, crowded):
    """With two passes, many pairs are found only by the window search, here in both passes."""
    result = find_embedding_duplicates(
        frame_of(crowded), ProjectionSettings(miss=0.1, block=1000)
    )
    assert_same_rows(result, run_reference_sql("embedding_dedup", embeddings=crowded))


@pytest.mark.parametrize("table_rows", [10**3, 10**6, 10**9])
def test_signature_filter_accepts_pairs_at_similarity_threshold(table_rows):
    pass_plan = PassPlan.over(table_rows, ProjectionSettings())
    planes, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(5000, 64, 2)))
    left = planes[..., 0]
    right = planes @ [0.95, np.sqrt(1 - 0.95**2)]
    bits = [
        pass_plan.unpacked(pass_plan.signatures(to_lists(side)))
        for side in (left, right)
    ]
    assert (bits[0] != bits[1]).sum(axis=(1, 2)).max() <= pass_plan.max_distance


def test_only_near_duplicates_are_candidates_each_in_one_pass():
    pass_plan = PassPlan.over(10**6, ProjectionSettings())
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(400, 64))
    vectors = np.vstack(
        [base_vectors, base_vectors[:20] + rng.normal(0, 0.1, (20, 64))]
    )
    nodes = np.arange(len(vectors))
    signatures = pass_plan.signatures(to_lists(vectors))
    rows = pa.table({"node": nodes, "rank": nodes, "signature": signatures})
    candidates = [
        Tile(pass_index, 0, 1, pass_plan).candidates(rows)
        for pass_index in range(pass_plan.count)
    ]
    assert sorted(pa.concat_tables(candidates)["node"].to_pylist()) == [
        *range(20),
        *range(400, 420),
    ]
