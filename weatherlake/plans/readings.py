"""Readings built from the document collection.

``standard_readings`` is the common input of every report: the stored
documents in the standard shape plus ``date``.  It is a single narrow
stage (scan, expressions, broadcast lookups), so each report adds only its
own aggregation shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from weatherlake.operators.aggregates import with_date
from weatherlake.operators.shapes import standard_shape, typed_documents, wide_shape


def standard_documents(stored_docs: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Stored documents in the 15-column standard shape."""
    return standard_shape(typed_documents(stored_docs), cities, countries)


def standard_readings(stored_docs: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Stored documents in the standard shape plus ``date``; documents stored twice count twice."""
    return with_date(standard_documents(stored_docs, cities, countries))


def wide_documents(stored_docs: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Stored documents in the 20-column wide shape."""
    return wide_shape(typed_documents(stored_docs), cities, countries)


def report_readings(stored_docs: DataFrame, cities: DataFrame) -> DataFrame:
    """Readings for the aggregate reports, which never read the country name.

    Same rows and values as ``standard_readings`` except that ``country``
    is left NULL, which saves the country lookup on every reading.
    """
    return with_date(standard_shape(typed_documents(stored_docs), cities, None))


def report_wide(stored_docs: DataFrame, cities: DataFrame) -> DataFrame:
    """The wide shape for the per-town, day and hour reports, with ``country`` left NULL."""
    return wide_shape(typed_documents(stored_docs), cities, None)
