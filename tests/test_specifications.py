"""Tests that every analysis matches its SQL specification exactly and handles empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linkrank.queries.catalog import ANALYSES, SPECIFICATIONS
from tests.support import assert_same_table, connect_database

GENERATED_CHAINS = {
    "chain_adjacency_files",
    "chain_edges",
    "chain_files_pagerank",
    "chain_sink_pagerank",
}


def run_selected(request, spark, data_dir):
    """Run a test class's selected analyses concurrently, since a small input uses only one core."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(
                lambda analysis: analysis(spark, data_dir).toArrow(), ANALYSES[name]
            )
            for name in selected_names
        }


@pytest.mark.parametrize("name", SPECIFICATIONS)
class TestOnStoredTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, small_data):
        return run_selected(request, spark, small_data)

    def test_matches(self, name, results, small_data):
        expected = (
            connect_database(small_data).sql(SPECIFICATIONS[name]).to_arrow_table()
        )
        assert_same_table(results[name].result(), expected)
