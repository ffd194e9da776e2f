"""Reading the input tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reads use
fixed schemas, so nothing is inferred, and Spark prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherlake.schemas import (
    API_RESPONSE_SCHEMA,
    CITY_SCHEMA,
    COUNTRY_SCHEMA,
    LANDING_LINE_SCHEMA,
    STORED_DOC_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)

SCHEMAS = {
    "stored_docs": STORED_DOC_SCHEMA,
    "cities": CITY_SCHEMA,
    "countries": COUNTRY_SCHEMA,
    "topic_messages": TOPIC_RECORD_SCHEMA,
    "api_responses": API_RESPONSE_SCHEMA,
    "landing_lines": LANDING_LINE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads table ``name`` of ``folder`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def document_scan(
    spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Reads a whole document collection with no filter or projection.

    ``fmt`` and ``options`` select the store: Parquet by default, or any
    connector Spark has on its class path (for example a document-database
    connector with its own connection options).
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "parquet":
        reader = reader.schema(STORED_DOC_SCHEMA)
    return reader.load(source)
