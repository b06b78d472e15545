"""Tests that every query expressible in SQL matches its SQL specification run in DuckDB."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from siltless.plans import specs
from siltless.plans.publication import CURRENT_STATE_TABLES
from siltless.registry import QUERIES
from tests.helpers import assert_same_rows, run_sql_spec, as_tuples

STREAM_SPEC_NAMES = {
    "transactions_merge_stream": "transactions_merge_by_id",
    "transactions_enrichment_stream": "enriched_updates",
    "catalog_drift_stream": "unseen_catalog_values",
    "company_changes_stream": "current_companies",
    "station_history_stream": "station_history",
    "station_latest_status_stream": "latest_station_status",
    "feed_occupancy_stream": "hourly_feed_occupancy",
    "station_empty_sessions_stream": "empty_station_sessions",
}
SPEC_NAMES = {
    **{name: name for name in QUERIES if name in specs.names()},
    **STREAM_SPEC_NAMES,
}
ORDERED_QUERIES = {
    "top_days",
    "top_days_from_master",
    "status_distribution",
    "merchant_pair_frequencies",
}


@pytest.mark.query("lake_sql_catalog")
def test_sql_catalog_exposes_each_job_output(result, data_dir):
    expected = []
    for job in CURRENT_STATE_TABLES:
        spec_table = run_sql_spec(data_dir, SPEC_NAMES[job])
        expected += [
            (
                job,
                field.name,
                field.dataType.simpleString(),
                len(spec_table),
                spec_table[field.name].null_count,
            )
            for field in from_arrow_schema(spec_table.schema, prefer_timestamp_ntz=True)
            if field.name != "next_cursor"
        ]

    assert_same_rows(result.drop_columns("table_name"), expected)
    assert len(result["table_name"].unique()) == 7
