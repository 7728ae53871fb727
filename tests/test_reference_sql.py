"""Every job with a reference SQL statement matches it on the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import assert_matches_sql, duck_over
from starmart.plans import cleaning, customers, delivery, geo, jobs, quality, refresh, sales

CASES = [
    ("clean_customers", cleaning.CLEAN_CUSTOMERS_SQL),
    ("clean_orders", cleaning.CLEAN_ORDERS_SQL),
    ("clean_order_items", cleaning.CLEAN_ORDER_ITEMS_SQL),
    ("clean_order_payments", cleaning.CLEAN_ORDER_PAYMENTS_SQL),
    ("clean_products", cleaning.CLEAN_PRODUCTS_SQL),
    ("clean_category_names", cleaning.CLEAN_CATEGORY_NAMES_SQL),
    ("infer_schema", quality.INFER_SCHEMA_SQL),
    ("table_profile", quality.TABLE_PROFILE_SQL),
    ("column_null_counts", quality.COLUMN_NULL_COUNTS_SQL),
    ("duplicate_row_counts", quality.DUPLICATE_ROW_COUNTS_SQL),
    ("orphan_order_items", quality.ORPHAN_ORDER_ITEMS_SQL),
    ("orders_without_items", quality.ORDERS_WITHOUT_ITEMS_SQL),
    ("untranslated_categories", quality.UNTRANSLATED_CATEGORIES_SQL),
    ("products_missing_attributes", quality.PRODUCTS_MISSING_ATTRIBUTES_SQL),
    ("order_timeline_anomalies", quality.ORDER_TIMELINE_ANOMALIES_SQL),
    ("seller_totals", sales.SELLER_TOTALS_SQL),
    ("seller_daily_summary", sales.SELLER_DAILY_SUMMARY_SQL),
    ("payment_type_totals", sales.PAYMENT_TYPE_TOTALS_SQL),
    ("payment_reconciliation", sales.PAYMENT_RECONCILIATION_SQL),
    ("basket_size_distribution", sales.BASKET_SIZE_DISTRIBUTION_SQL),
    ("review_score_daily", sales.REVIEW_SCORE_DAILY_SQL),
    ("repeat_buyers", customers.REPEAT_BUYERS_SQL),
    ("customer_cohorts", customers.CUSTOMER_COHORTS_SQL),
    ("delivery_lead_times", delivery.DELIVERY_LEAD_TIMES_SQL),
    ("late_delivery_monthly", delivery.LATE_DELIVERY_MONTHLY_SQL),
    ("zip_centroids", geo.ZIP_CENTROIDS_SQL),
    ("order_shipping_distance", geo.ORDER_SHIPPING_DISTANCE_SQL),
    ("geolocation_city_variants", geo.GEOLOCATION_CITY_VARIANTS_SQL),
    ("seller_lateness", delivery.SELLER_LATENESS_SQL),
    ("payment_installment_mix", sales.PAYMENT_INSTALLMENT_MIX_SQL),
    ("review_response_times", sales.REVIEW_RESPONSE_TIMES_SQL),
    ("freight_share_by_state", sales.FREIGHT_SHARE_BY_STATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf01, name, sql):
    df = getattr(jobs, name)(spark, sf01)
    assert_matches_sql(df, duck_over(sf01), sql)


WRITING_CASES = [
    ("ingest_to_staging", refresh.INGEST_TO_STAGING_SQL),
    ("ingest_all_datasets", refresh.INGEST_ALL_DATASETS_SQL),
    ("staging_append", refresh.STAGING_APPEND_SQL),
    ("reviews_csv_roundtrip", refresh.REVIEWS_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,sql", WRITING_CASES, ids=[c[0] for c in WRITING_CASES])
def test_writing_job_matches_reference_sql(spark, sf01, name, sql):
    df = getattr(jobs, name)(spark, sf01)
    assert_matches_sql(df, duck_over(sf01), sql)
