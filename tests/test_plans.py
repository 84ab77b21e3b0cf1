"""Physical plans: no cross products, filters and column pruning reach the scan."""

import pytest

from tidemark.functions.times import run_id
from tidemark.plans import page_jobs, report_jobs, snapshot_jobs
from tidemark.sources.tables import read_table


def plan_of(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_extraction_scan_is_pruned_and_filtered(spark, sf001):
    plan = plan_of(page_jobs.extract_classified(spark, sf001))
    assert "IsNotNull(html)" in plan and "EqualTo(kind,detail)" in plan and "GreaterThanOrEqual(status,200)" in plan
    assert "arrived_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_snapshot_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(snapshot_jobs.snapshot_new_since_baseline(spark, sf001))
    for schema in (part.split("\n")[0] for part in plan.split("ReadSchema:")[1:]):
        assert "desc" not in schema and "attrs" not in schema


def test_near_duplicates_send_no_table_of_texts_whole_to_every_task(spark, sf001):
    assert "BroadcastExchange" not in plan_of(report_jobs.near_duplicate_listings(spark, sf001))


def test_price_comparison_sends_no_table_of_places_whole_to_every_task(spark, sf001):
    assert "BroadcastExchange" not in plan_of(report_jobs.compare_prices(spark, sf001))


def test_repeated_deliveries_of_details_are_dropped_by_the_choice_of_a_capture(spark, sf0001):
    captures = read_table(spark, sf0001, "captures")
    once = page_jobs.classified_attached(spark, sf0001)
    twice = page_jobs.classified_attached(spark, {"root": sf0001, "captures": captures.unionByName(captures)})
    assert once.count() > 0 and once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    # No sort of whole pages' fields by capture goes before that choice.
    assert "first(desc" not in plan_of(once)
