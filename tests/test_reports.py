"""Report jobs against their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_as_sql

from innflow.plans import reports as jobs

CASES = [
    (jobs.hotel_revenue, jobs.HOTEL_REVENUE_SQL),
    (jobs.monthly_demand, jobs.MONTHLY_DEMAND_SQL),
    (jobs.rooms_overview, jobs.ROOMS_OVERVIEW_SQL),
    (jobs.revenue_ranking, jobs.REVENUE_RANKING_SQL),
    (jobs.insert_if_absent, jobs.REVENUE_ADMITTED_SQL),
    (jobs.insert_if_absent_other_guard, jobs.DEMAND_ADMITTED_BY_REVENUE_SQL),
    (jobs.insert_if_absent_by_id, jobs.ROOMS_ADMITTED_BY_ID_SQL),
    (jobs.insert_if_absent_full_grain, jobs.DEMAND_ADMITTED_BY_MONTH_SQL),
    (jobs.stale_gold_revenue, jobs.STALE_REVENUE_SQL),
    (jobs.hotel_name_conflicts, jobs.NAME_CONFLICTS_SQL),
    (jobs.gold_orphan_hotels, jobs.ORPHAN_PAIRS_SQL),
    (jobs.demand_consistency, jobs.DEMAND_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, path), path, sql)


def test_demand_law_holds(spark, odd):
    rows = jobs.demand_consistency(spark, odd).collect()
    assert rows and all(r["consistent"] for r in rows)


def test_ranking_positions_are_gap_free(spark, sf01):
    positions = [r["position"] for r in jobs.revenue_ranking(spark, sf01).collect()]
    assert positions == list(range(1, len(positions) + 1))


def test_approx_hotels_within_error(spark, sf01):
    from conftest import duck_rows

    approx = {r["month"]: r for r in jobs.approx_distinct_hotels_by_month(spark, sf01).collect()}
    _, exact = duck_rows(
        sf01,
        "SELECT strftime(checkin_date, '%Y-%m'), count(DISTINCT hotel_id), count(*) "
        "FROM silver_offers WHERE checkin_date IS NOT NULL GROUP BY 1",
    )
    assert len(approx) == len(exact)
    for month, hotels, offers in exact:
        row = approx[month]
        assert row["offers"] == offers
        assert abs(row["hotels"] - hotels) <= 0.05 * hotels
        assert row["exact"] is False
