"""Object-pool queries against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from pagegraph.plans import object_queries as OQ
from tests.oracle import assert_same, duck

CASES = [
    (OQ.list_objects_query, OQ.LIST_OBJECTS_SQL),
    (OQ.fetch_objects_query, OQ.FETCH_OBJECTS_SQL),
    (OQ.delete_objects_query, OQ.DELETE_OBJECTS_SQL),
    (OQ.object_stats_query, OQ.OBJECT_STATS_SQL),
    (OQ.usage_by_folder_query, OQ.USAGE_BY_FOLDER_SQL),
    (OQ.duplicate_content_groups_query, OQ.DUPLICATE_CONTENT_SQL),
    (OQ.case_variant_names_query, OQ.CASE_VARIANTS_SQL),
    (OQ.request_validation_query, OQ.REQUEST_VALIDATION_SQL),
    (OQ.request_counts_by_name_query, OQ.REQUEST_COUNTS_SQL),
    (OQ.backend_load_by_hour_query, OQ.BACKEND_LOAD_SQL),
    (OQ.replay_request_log_query, OQ.REPLAY_SQL),
    (OQ.upsert_objects_query, OQ.UPSERT_SQL),
    (OQ.ingest_documents_as_objects_query, OQ.DOCUMENTS_AS_OBJECTS_SQL),
    (OQ.request_outcomes_query, OQ.REQUEST_OUTCOMES_SQL),
    (OQ.download_as_of_request_query, OQ.DOWNLOAD_AS_OF_SQL),
    (OQ.stats_as_of_request_query, OQ.STATS_AS_OF_SQL),
    (OQ.ls_as_of_request_query, OQ.LS_AS_OF_SQL),
    (OQ.object_version_history_query, OQ.OBJECT_VERSIONS_SQL),
    (OQ.request_misses_by_hour_query, OQ.MISSES_BY_HOUR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, query, sql, scale):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), scale)
    assert_same(query(spark, folder), duck(folder), sql)


def test_running_totals_over_many_stretches_of_the_log(spark, sf001):
    """Small logs are read as one stretch; here each keeps its own."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_same(OQ.stats_as_of_request_query(spark, sf001), duck(sf001), OQ.STATS_AS_OF_SQL)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
