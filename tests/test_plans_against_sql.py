"""Compare every plan expressible in SQL with its DuckDB reference query on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelrank.plans.index import PLANS
from tests.support import SQL, assert_same_rows, run_reference_sql

# Streaming plans are tested incrementally on the edge-case tables in test_streams.py.
BATCH_PLANS = [name for name in SQL if not name.startswith("stream_")]
TILED_PLANS = [
    "because_you_liked",
    "movie_audiences",
    "ranking_quality",
    "recommendation_exposure",
    "score_all_pairs",
    "score_requested_users",
    "score_saved_model",
    "similar_movies_by_factors",
    "similar_movies_by_ratings",
    "top_movies_per_user",
]


@pytest.fixture(scope="module")
def started():
    return {}


@pytest.fixture
def result_on(spark, request, started):
    """Return a function that gets the result of the current test's plan for an input folder.

    Small jobs mostly wait, so a test's first case runs the plans for all its cases concurrently.
    """
    test_func = request.function
    cases = (item for item in request.session.items if item.function is test_func)
    plan_names = [item.callspec.params["name"] for item in cases]

    def get_result(folder):
        def run_plan(name):
            return PLANS[name](spark, folder).toArrow()

        if test_func not in started:
            with ThreadPoolExecutor(6) as pool:
                started[test_func] = {
                    name: pool.submit(run_plan, name) for name in plan_names
                }
        return started[test_func][request.getfixturevalue("name")].result()

    return get_result


@pytest.mark.parametrize("name", SQL)
def test_plan_matches_sql_on_sample_tables(result_on, small_dir, name):
    assert_same_rows(result_on(small_dir), run_reference_sql(name, small_dir))


@pytest.mark.parametrize("name", BATCH_PLANS)
def test_plan_matches_sql_on_edge_case_tables(result_on, odd_dir, name):
    expected = run_reference_sql(name, odd_dir)
    assert expected.num_rows
    assert_same_rows(result_on(odd_dir), expected)


@pytest.mark.parametrize("name", TILED_PLANS)
def test_size_limits_do_not_change_results(result_on, odd_dir, tight_limits, name):
    assert_same_rows(result_on(odd_dir), run_reference_sql(name, odd_dir))
