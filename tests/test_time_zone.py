"""Results do not depend on the session time zone: business times are zone-free."""

from __future__ import annotations

import pytest

from shelfwise.plans import core, hygiene, insights


@pytest.mark.parametrize("job", [
    core.prepare_purchases_2025, insights.monthly_sales_by_area, insights.rolling_90_day_outlet_sales,
    hygiene.late_arrival_report, insights.cohort_retention_by_first_month,
])
def test_same_rows_in_any_zone(spark, sf0001, job):
    results = []
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/St_Johns"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(tuple(str(v) for v in r) for r in job(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
