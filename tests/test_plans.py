"""Tests for every plan against its reference SQL, empty tables and extreme values."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from skyledger.plans import discover_plans, sql
from tests.awkward_tables import build_extreme_value_tables
from tests.builders import write_tables
from tests.comparison import assert_same_table, run_sql

PLANS = discover_plans()
EMPTY_INPUT_ROW_COUNTS = {
    # The Colorado question is rejected because that state is not in the states table.
    "answer_english_question": 1,
    "data_dictionary": 25,
    "dataset_extent": 1,
    "document_tables": 4,
    "ingest_all_tables": 4,
    "null_profile": 25,
    "primary_key_check": 3,
    "publish_sql_tables": 25,
    "setup_question_space": 14,
    "update_question_space": 11,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("extreme"), **build_extreme_value_tables()
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected tests' plans, run concurrently as small jobs leave cores idle."""

    def run_plan(name, data_dir):
        return PLANS[name](spark, data_dir).toArrow()

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, fixture_name): pool.submit(
            run_plan, name, request.getfixturevalue(fixture_name)
        )
        for name, fixture_name in map(itemgetter("name", "tables"), selected_params)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", sql.list_sql_plans())
def test_plan_matches_reference_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), sql.get_plan_sql(name))
    assert expected.num_rows > 0
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", PLANS)
def test_plan_runs_on_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("tables", ["extreme_dir"])
@pytest.mark.parametrize("name", PLANS)
def test_plan_runs_on_extreme_values(results, name, tables):
    assert results[name, tables].exception() is None
