"""Every job with expected-result SQL returns the same rows as that SQL, on two table sets."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir
from tillroll.plans import analytics, catalogue, core, lakejobs, marts, quality, raw, restatements
from tillroll.plans.expected_sql import EXPECTED_SQL

JOBS = {
    "order_lines": core.order_lines,
    "order_dates": core.order_dates,
    "valid_quantity": core.valid_quantity,
    "valid_price": core.valid_price,
    "line_quarantine": core.line_quarantine,
    "fact_orders": core.fact_orders,
    "daily_store_revenue": marts.daily_store_revenue,
    "daily_product_sales": marts.daily_product_sales,
    "product_rank": marts.product_rank,
    "daily_top_products": marts.daily_top_products,
    "daily_category_sales": marts.daily_category_sales,
    "daily_overall_sales": marts.daily_overall_sales,
    "weekly_sales": marts.weekly_sales,
    "daily_summary": marts.daily_summary,
    "join_product": quality.join_product,
    "join_product_store": quality.join_product_store,
    "join_calendar": quality.join_calendar,
    "calendar_dimension": quality.calendar_dimension,
    "integrity_conforming": quality.integrity_conforming,
    "integrity_orphans": quality.integrity_orphans,
    "fact_dedup": quality.fact_dedup,
    "dimension_load": quality.dimension_load,
    "batch_quality_report": quality.batch_quality_report,
    "repeated_order_report": quality.repeated_order_report,
    "order_amendments": quality.order_amendments,
    "catalogue_price_deviation": quality.catalogue_price_deviation,
    "monthly_store_revenue": analytics.monthly_store_revenue,
    "store_revenue_moving_avg": analytics.store_revenue_moving_avg,
    "store_week_over_week": analytics.store_week_over_week,
    "store_daily_rank": analytics.store_daily_rank,
    "city_daily_sales": analytics.city_daily_sales,
    "basket_metrics": analytics.basket_metrics,
    "hourly_sales_profile": analytics.hourly_sales_profile,
    "weekday_weekend_trend": analytics.weekday_weekend_trend,
    "product_pareto": analytics.product_pareto,
    "product_sales_span": analytics.product_sales_span,
    "dormant_products": analytics.dormant_products,
    "store_category_share": analytics.store_category_share,
    "category_revenue_trend": analytics.category_revenue_trend,
    "sales_rollup": analytics.sales_rollup,
    "top_products_range": analytics.top_products_range,
    "anomaly_store_days": analytics.anomaly_store_days,
    "returns_report": analytics.returns_report,
    "basket_size_distribution": analytics.basket_size_distribution,
    "batch_day_coverage": analytics.batch_day_coverage,
    "late_arrival_report": analytics.late_arrival_report,
    "store_missing_days": analytics.store_missing_days,
    "like_for_like_sales": analytics.like_for_like_sales,
    "suspected_stockouts": analytics.suspected_stockouts,
    "orphan_key_repair": catalogue.orphan_key_repair,
    "restated_days": restatements.restated_days,
    "bronze_landing": raw.bronze_landing,
    "gold_refresh": lakejobs.gold_refresh,
    "csv_snapshot": lakejobs.csv_snapshot,
    "backfill_range": lakejobs.backfill_range,
    "verified_refresh": lakejobs.verified_refresh,
    "partition_scan": lakejobs.partition_scan,
    "mart_reconciliation": lakejobs.mart_reconciliation,
}

# Jobs that load the lake batch by batch write thousands of partition folders;
# they are checked on the smallest table set only.
SMALL_ONLY = {"daily_refresh", "partition_reprocess", "late_order_refresh", "fact_upsert"}
HEAVY = {
    "daily_refresh": lakejobs.daily_refresh,
    "partition_reprocess": lakejobs.partition_reprocess,
    "late_order_refresh": lakejobs.late_order_refresh,
    "fact_upsert": lakejobs.fact_upsert,
}


def _check(spark, oracle, name, job, folder):
    source = data_dir(folder)
    df = job(spark, source)
    names, expected = duck_rows(oracle(source), EXPECTED_SQL[name])
    assert df.columns == names, f"{name}: columns {df.columns} != {names}"
    assert_same_rows(spark_rows(df), expected, f"{name} on {folder}")


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, oracle, name, folder):
    _check(spark, oracle, name, JOBS[name], folder)


@pytest.mark.parametrize("name", sorted(SMALL_ONLY))
def test_lake_loads_match_expected_sql(spark, oracle, name):
    _check(spark, oracle, name, HEAVY[name], "sf0.001")


def test_every_statement_has_a_job():
    assert set(EXPECTED_SQL) == set(JOBS) | SMALL_ONLY
