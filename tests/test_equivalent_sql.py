"""Compare each query with its reference SQL, which uses naive night expansion and range joins."""

import pytest

from staylytics.queries.catalog import get_all_queries, has_sql
from tests.awkward import make_edge_case_tables
from tests.builders import write_tables
from tests.compare import assert_same_rows, records, run_sql_file
from tests.plan_checks import assert_scalable, physical_plan

QUERIES = {name: query for name, query in get_all_queries().items() if has_sql(name)}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql_on_sample_data(spark, sample_dir, plans, name):
    result = QUERIES[name](spark, sample_dir)
    assert_scalable([*plans, physical_plan(result)])
    assert_same_rows(records(result), run_sql_file(sample_dir, name))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    assert_same_rows(
        records(QUERIES[name](spark, awkward_dir)), run_sql_file(awkward_dir, name)
    )
