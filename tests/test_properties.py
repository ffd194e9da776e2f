"""Properties: results do not depend on partitioning, lookups keep every row, no single-task gathers."""

from __future__ import annotations

import contextlib
import io

from weatherlake.operators import aggregates, selections
from weatherlake.plans import jobs
from weatherlake.plans.readings import standard_readings
from weatherlake.sources.tables import read_table


def dims(spark, folder):
    return read_table(spark, folder, "cities"), read_table(spark, folder, "countries")


def test_means_do_not_depend_on_partitioning(spark, sf001):
    docs = read_table(spark, sf001, "stored_docs")
    one = aggregates.hourly_means(standard_readings(docs.coalesce(1), *dims(spark, sf001)))
    many = aggregates.hourly_means(standard_readings(docs.repartition(13), *dims(spark, sf001)))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    one_c = aggregates.city_means(standard_readings(docs.coalesce(1), *dims(spark, sf001)))
    many_c = aggregates.city_means(standard_readings(docs.repartition(13), *dims(spark, sf001)))
    assert one_c.exceptAll(many_c).count() == 0


def test_lookups_keep_the_row_count(spark, odd):
    n = read_table(spark, odd, "stored_docs").count()
    assert jobs.city_lookup(spark, odd).count() == n
    assert jobs.country_lookup(spark, odd).count() == n
    assert jobs.project_serving(spark, odd).count() == n


def test_latest_conditions_gathers_no_town_in_one_task(spark, sf001):
    hourly = jobs.hourly_means(spark, sf001)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        selections.latest_conditions(hourly).explain("formatted")
    text = out.getvalue()
    assert "Window" not in text and "partial_max" in text
