"""Physical plans: cleaning stays narrow and native, reports aggregate map-side, scans are pruned."""

from __future__ import annotations

import contextlib
import io
import re

from weatherlake.operators import aggregates
from weatherlake.operators.messages import validate_messages
from weatherlake.plans import jobs
from weatherlake.plans.readings import standard_documents
from weatherlake.sources.landing import newest_lines
from weatherlake.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def docs(spark, folder):
    return (read_table(spark, folder, t) for t in ("stored_docs", "cities", "countries"))


def test_cleaning_has_no_shuffle_and_no_python(spark, sf001):
    text = plan(standard_documents(*docs(spark, sf001)))
    exchanges = re.findall(r"^\(\d+\) (\w*Exchange)", text, flags=re.MULTILINE)
    assert set(exchanges) <= {"BroadcastExchange"}, exchanges
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_reports_aggregate_before_the_shuffle(spark, sf001):
    text = plan(aggregates.hourly_means(aggregates.with_date(standard_documents(*docs(spark, sf001)))))
    assert "partial_sum" in text and "partial_count" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(jobs.hourly_means(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    doc_schema = next(s for s in schemas if "created_at" in s)
    assert "city_name" not in doc_schema and "max_temp" not in doc_schema


def test_newest_export_filter_reaches_the_scan(spark, sf001):
    text = plan(newest_lines(read_table(spark, sf001, "landing_lines")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(snapshot_date", text)


def test_message_checks_run_in_the_scan_stage(spark, sf001):
    text = plan(validate_messages(read_table(spark, sf001, "topic_messages")))
    assert "EvalPython" not in text
    # At most a round-robin spread of a small input over the cores; no keyed shuffle.
    shuffles = re.findall(r"Exchange\s*\n?Input.*\nArguments: (\w+)", text)
    assert all(s == "RoundRobinPartitioning" for s in shuffles), shuffles
    assert "hashpartitioning" not in text.lower()
