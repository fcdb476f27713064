"""Physical plans: built-in expressions only, pruned scans, pushed filters, no needless work."""

from __future__ import annotations

import pytest

from innflow.plans import audits, cleaning, reports, snapshots, trends


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


LAZY_JOBS = [
    cleaning.flatten_feed,
    cleaning.normalize_types,
    cleaning.null_profile,
    cleaning.deduplicate,
    cleaning.lenient_cast_failures,
    cleaning.not_null_violations,
    cleaning.duplicate_offer_summary,
    reports.hotel_revenue,
    reports.monthly_demand,
    reports.rooms_overview,
    reports.insert_if_absent,
    reports.stale_gold_revenue,
    reports.hotel_name_conflicts,
    reports.approx_distinct_hotels_by_month,
    snapshots.pages_per_snapshot,
    snapshots.revenue_by_snapshot,
    snapshots.null_profile_by_snapshot,
    audits.approx_duplicate_share,
    trends.checkin_before_crawl,
    trends.hotel_price_quantiles,
    trends.hotel_name_history,
    trends.listing_price_changes,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = executed_plan(job(spark, sf001))
    assert "EvalPython" not in plan
    assert "PythonUDF" not in plan


def test_room_report_is_one_aggregate_without_join(spark, sf001):
    plan = executed_plan(reports.rooms_overview(spark, sf001))
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_revenue_has_no_global_sort(spark, sf001):
    plan = executed_plan(reports.hotel_revenue(spark, sf001))
    assert "Sort " not in plan and "TakeOrdered" not in plan
    assert "partial_sum" in plan


def test_revenue_scan_reads_three_columns(spark, sf001):
    plan = executed_plan(reports.hotel_revenue(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<hotel_id:int,hotel_name:string,room_type_price:float>" in scan


def test_snapshot_filter_reaches_the_scan(spark, sf001):
    plan = executed_plan(snapshots.latest_snapshot_scan(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(file_path), EqualTo(file_path," in scan


def test_flatten_reads_only_needed_fields(spark, sf001):
    plan = executed_plan(cleaning.flatten_feed(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "file_path" not in scan.split("ReadSchema:")[1]


def test_reports_aggregate_before_the_shuffle(spark, sf001):
    for job in (reports.hotel_revenue, reports.monthly_demand, trends.hotel_price_quantiles):
        plan = executed_plan(job(spark, sf001))
        first_exchange = plan.index("Exchange")
        assert "partial_" in plan[first_exchange:]


def test_demand_window_runs_on_aggregated_rows(spark, sf001):
    plan = optimized_plan(reports.monthly_demand(spark, sf001))
    assert plan.index("Window") < plan.index("Aggregate")
