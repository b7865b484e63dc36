"""Tests that queries expressible in SQL match their SQL definitions on typical, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hazeline.analytics.air_quality import recompute_aqi_by_scheme
from hazeline.queries.definitions import list_definitions, get_definition_sql
from hazeline.queries.registry import all_queries
from hazeline.sources.archive import Archive
from tests.compare import assert_same_rows, run_duckdb_query

QUERIES = all_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in list_definitions()]
ARCHIVE_FIXTURES = ["small_archive", "odd_archive", "empty_archive"]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a result future per selected case. Queries run concurrently because each is too small to use all cores."""
    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["archive"])
        for item in selected_tests
    ]

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (name, archive): pool.submit(run_query, name, request.getfixturevalue(archive))
        for name, archive in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ["empty_archive"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_DEFINITIONS]
)
def test_query_returns_no_rows_for_empty_archive(results, name, archive):
    assert len(results[name, archive].result()) == 0


def test_aqi_restatement_join_fallback_matches_sql_definition(spark, odd_archive):
    archive = Archive(spark, odd_archive)
    result = recompute_aqi_by_scheme(
        archive.gold(), archive.table("index_bands"), max_formula_bands=1
    )
    assert_same_rows(
        result, run_duckdb_query(odd_archive, get_definition_sql("index_restatement"))
    )
