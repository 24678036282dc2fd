"""Compare queries with their reference SQL, where available, and run all queries on empty tables."""

import pytest

from histolake.plans.catalogue import discover_queries
from histolake.plans.pipeline import JobsFailed
from histolake.plans.sql_statements import sql_statement
from histolake.sources.tables import MissingInput
from tests.support.compare import assert_same_table, run_sql
from tests.support.made_up import write_tables
from tests.support.queries import parametrize_queries

QUERIES_REQUIRING_DELIVERIES = {
    "clinical_files_to_separability",
    "clinical_ingest",
    "clinical_logistic_scoring",
    "genomics_files_to_subtypes",
    "genomics_fragment_merge",
    "genomics_ingest",
    "lake_full_run",
    "landing_inventory",
}
# Row counts for reports that emit a fixed set of rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "bi_export": 5,
    "clinical_feature_importance": 30,
    "clinical_forest_confusion": 4,
    "clinical_metrics_report": 49,
    "genomics_bias_screen": 48,
    "genomics_bulk_load": 1,
    "genomics_metrics_report": 18,
    "genomics_quantile_estimates": 75,
    "genomics_subtype_silhouette": 1,
    "image_distinct_estimates": 1,
}


@parametrize_queries(*filter(sql_statement, discover_queries().values()))
def test_query_matches_sql(request, result, tables):
    query = request.node.callspec.params["result"]
    assert_same_table(result, run_sql(sql_statement(query), tables.path))


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture(scope="module")
def empty_results(run_selected, empty_tables):
    return run_selected("query", empty_tables)


@pytest.fixture
def query(request):
    return request.param


@parametrize_queries(*discover_queries().values(), fixture="query")
def test_query_handles_empty_tables(query, empty_results, empty_tables):
    outcome = empty_results[query]
    if query.__name__ in QUERIES_REQUIRING_DELIVERIES:
        with pytest.raises((MissingInput, JobsFailed), match="no (clinical|genomics)"):
            outcome.result()
    elif sql := sql_statement(query):
        assert_same_table(outcome.result(), run_sql(sql, empty_tables))
    else:
        assert len(outcome.result()) == EMPTY_INPUT_ROW_COUNTS.get(query.__name__, 0)
