"""Test each query against its reference SQL, where available, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from cotaste.queries.catalogue import QUERIES
from tests.odd_tables import SCHEMAS, generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql


def _queries_with_sql():
    for name, query in QUERIES.items():
        sql_module_name = f"{query.__module__}_sql"
        if find_spec(sql_module_name) and (
            sql := getattr(import_module(sql_module_name), query.__name__.upper(), "")
        ):
            yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    return {
        "sample": str(data_root / "sf0.001"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ())
        ),
    }


@pytest.fixture(scope="module")
def runs(spark, folders, request):
    """Run the selected queries concurrently, since a single query on such small tables leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(query, dataset):
        return query(spark, folders[dataset]).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    cases = [(params["query"], params["tables"]) for params in selected_params]
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(runs, folders, query, sql, tables):
    assert_matches_sql(runs[query, tables].result(), sql, folders[tables])
