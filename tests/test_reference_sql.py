"""Every job that has reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import DUCKDB_TYPES, assert_same_rows, duckdb_types, run_duckdb
from weatherlake.plans import jobs, pipelines
from weatherlake.plans.reference_sql import available, reference_sql

# Jobs whose row order is part of the result.
ORDERED = {"sorted_report", "weather_table", "last_rows", "preview"}


def job(name):
    return getattr(jobs, name, None) or getattr(pipelines, name)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    cols, want = run_duckdb(reference_sql(name), sf001)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    spark_types = [DUCKDB_TYPES[f.dataType.simpleString()] for f in df.schema.fields]
    assert spark_types == duckdb_types(reference_sql(name), sf001), name
    assert_same_rows(df.collect(), want, ordered=name in ORDERED, label=name)


ODD_ROWS = [
    "hourly_means",
    "city_means",
    "map_points",
    "hour_of_day_means",
    "validate_messages",
    "decode_message",
    "reject_summary",
    "json_scan",
    "flatten_payload",
    "stream_ingest",
    "stream_clean",
    "message_rejects",
    "landing_export",
    "distinct_cities",
    "freshness",
    "last_rows",
    "clean_standard",
    "daily_extremes",
    "reading_gaps",
    "daily_weather",
    "export_audit",
    "dedup_documents",
    "arrival_delay",
    "silence_alarms",
    "incremental_refresh",
    "faulty_readings",
    "nearest_town",
    "complete_hours",
    "heating_degree_days",
]
