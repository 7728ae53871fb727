"""Runnable jobs: each takes a Spark session and a source folder of raw
exports and returns its result as a lazy DataFrame.

These are the entry points a scheduler or a notebook calls. Each wires the
raw exports through staging, cleaning and the mart as far as it needs, then
applies one report or builder from the topical modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import approx, baskets, customers, delivery, geo, history, mart, models, quality, refresh, retention, reviews, sales, summaries
from starmart.plans.context import Mart
from starmart.session import new_work_dir
from starmart.sources.csv import read_csv, write_csv
from starmart.sources.raw import STAGING_TABLES, RawExports, read_raw
from starmart.sources.store import LayerStore


def _mart(spark: SparkSession, source_dir: str) -> Mart:
    return Mart.from_folder(spark, source_dir)


# Staging and cleaning ------------------------------------------------------


def _store(spark: SparkSession, purpose: str) -> LayerStore:
    return LayerStore(spark, new_work_dir(spark, purpose))


def _replaced(spark: SparkSession, df: DataFrame, layer: str, table: str, store: LayerStore | None) -> DataFrame:
    """Replace one table of the store, by default a new one in the shared work folder, and return what was written."""
    store = store or _store(spark, "mart")
    store.replace(df, layer, table)
    return store.read(layer, table)


def ingest_to_staging(spark: SparkSession, source_dir: str, dataset: str = "raw_customers") -> DataFrame:
    """Load one raw dataset into its staging table and return the table.

    The table is written under a new folder in the session's shared
    checkpoint folder: missing tokens null, text columns typed.
    """
    store = _store(spark, "staging")
    refresh.ingest_to_staging(spark, source_dir, dataset, store)
    return store.read("stg", STAGING_TABLES[dataset])


def ingest_all_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all nine raw datasets into staging; one row per table written."""
    return refresh.write_report(spark, refresh.ingest_all_datasets(spark, source_dir, _store(spark, "staging"))).select(
        "table_name", "row_count"
    )


def staging_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the payments, append them again with columns reordered; the result.

    Columns are matched by name, so the reordered batch lands in the right
    columns and every payment row appears twice.
    """
    store = _store(spark, "staging")
    refresh.ingest_to_staging(spark, source_dir, "raw_order_payments", store)
    batch = read_raw(spark, source_dir, "raw_order_payments")
    refresh.append_to_staging(batch.select(*reversed(batch.columns)), store, "stg_order_payments")
    return store.read("stg", "stg_order_payments")


def refresh_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild staging, cleaned and mart layers; one row per table written."""
    store = _store(spark, "mart")
    return refresh.write_report(spark, refresh.refresh_mart(spark, source_dir, store))


def purge_inactive_persons(spark: SparkSession, source_dir: str, since: str = "2018-07-01") -> DataFrame:
    """Rebuild the mart, then delete the data of buyers without an order since a day; rows left and removed per table."""
    store = _store(spark, "mart")
    refresh.refresh_mart(spark, source_dir, store)
    return retention.purge_inactive_persons(store, since)


def reviews_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the reviews export as a headered CSV folder and read it back."""
    path = new_work_dir(spark, "reviews-csv")
    write_csv(read_raw(spark, source_dir, "raw_order_reviews"), path)
    return read_csv(spark, path)


def clean_customers(spark: SparkSession, source_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Cleaned customers: staged rows with no missing value."""
    return _replaced(spark, _mart(spark, source_dir).t_customers, "cln", "t_customers", store)


def clean_orders(spark: SparkSession, source_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Cleaned orders: the five timestamps parsed, every row kept."""
    return _replaced(spark, _mart(spark, source_dir).t_orders, "cln", "t_orders", store)


def clean_order_items(spark: SparkSession, source_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Cleaned order items: shipping limit parsed, every row kept."""
    return _replaced(spark, _mart(spark, source_dir).t_order_items, "cln", "t_order_items", store)


def clean_order_payments(spark: SparkSession, source_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Cleaned payments: staged rows with no missing value."""
    return _replaced(spark, _mart(spark, source_dir).t_order_payments, "cln", "t_order_payments", store)


def clean_products(spark: SparkSession, source_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Cleaned products: staged rows with no missing value."""
    return _replaced(spark, _mart(spark, source_dir).t_products, "cln", "t_products", store)


def clean_category_names(spark: SparkSession, source_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Category translations with their display names."""
    return _replaced(spark, _mart(spark, source_dir).t_product_cat_name_translation, "cln", "t_product_cat_name_translation", store)


# Star schema ------------------------------------------------------------------


def dim_date(spark: SparkSession, source_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Sparse date dimension of purchase and shipping-limit days."""
    return _replaced(spark, _mart(spark, source_dir).dim_date, "dm", "dim_date", store)


def dim_product_cat(spark: SparkSession, source_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Products with their display category."""
    return _replaced(spark, _mart(spark, source_dir).dim_product_cat, "dm", "dim_product_cat", store)


def dim_status_order(spark: SparkSession, source_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Order statuses numbered in collation order."""
    return _replaced(spark, _mart(spark, source_dir).dim_status_order, "dm", "dim_status_order", store)


def dim_customers(spark: SparkSession, source_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Customer dimension: the cleaned customers."""
    return _replaced(spark, _mart(spark, source_dir).dim_customers, "dm", "dim_customers", store)


def fact_orders(spark: SparkSession, source_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Order fact per order and product, written and shown together with the status keys it is built with."""
    store, m = store or _store(spark, "mart"), _mart(spark, source_dir)
    build = lambda statuses: mart.build_fact_orders(m.orders, m.order_items, statuses, m.dim_product_cat, m.customers)
    refresh.write_fact(store, m.dim_status_order, build)
    return store.read("dm", "fact_orders")


# Reports over the fact ----------------------------------------------------------


def daily_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order quantity and value on each purchase day, from the raw exports."""
    return summaries.daily_order_summary(_mart(spark, source_dir).fact_orders)


def daily_order_summary_of(raw: RawExports) -> DataFrame:
    """The daily order summary of raw exports prepared by the caller."""
    return summaries.daily_order_summary(Mart(raw).fact_orders)


def monthly_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order quantity, value and orders per calendar month."""
    return summaries.monthly_order_summary(_mart(spark, source_dir).fact_orders)


def category_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order quantity and value per day and display category."""
    m = _mart(spark, source_dir)
    return summaries.category_daily_summary(m.fact_orders, m.dim_product_cat)


def category_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-period totals per display category."""
    m = _mart(spark, source_dir)
    return summaries.category_totals(m.fact_orders, m.dim_product_cat)


def status_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order quantity and value per day and order status."""
    m = _mart(spark, source_dir)
    return summaries.status_daily_summary(m.fact_orders, m.dim_status_order)


def customer_state_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, quantity and value per buyer state."""
    m = _mart(spark, source_dir)
    return summaries.customer_state_summary(m.fact_orders, m.customers)


def buyer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, quantity, value and first/last day per person."""
    m = _mart(spark, source_dir)
    return summaries.buyer_totals(m.fact_orders, m.customers)


def product_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, quantity, value and first/last day per product."""
    return summaries.product_sales_totals(_mart(spark, source_dir).fact_orders)


def top_products_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-value products of each purchase day."""
    return summaries.top_products_by_day(_mart(spark, source_dir).fact_orders)


def cumulative_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily summary with running totals."""
    return summaries.cumulative_daily_summary(daily_order_summary(spark, source_dir))


def rolling_7day_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-calendar-day totals for each summary day."""
    return summaries.rolling_7day_summary(daily_order_summary(spark, source_dir))


def dense_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily summary over an unbroken calendar."""
    return summaries.dense_daily_summary(daily_order_summary(spark, source_dir))


# Data quality --------------------------------------------------------------------


def infer_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inferred table definition of every raw dataset."""
    return quality.infer_schema(RawExports.from_folder(spark, source_dir))


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and column types of the cleaned order items."""
    return quality.table_profile(_mart(spark, source_dir).t_order_items)


def column_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of every raw dataset."""
    return quality.column_null_counts(RawExports.from_folder(spark, source_dir))


def duplicate_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows, repeats and distinct keys of every raw dataset."""
    return quality.duplicate_row_counts(RawExports.from_folder(spark, source_dir))


def fact_item_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned item rows by the first reason the fact loses them."""
    m = _mart(spark, source_dir)
    return quality.fact_item_loss(m.order_items, m.orders, m.dim_product_cat, m.customers)


def orphan_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw item rows whose order does not exist."""
    raw = RawExports.from_folder(spark, source_dir, ["raw_order_items", "raw_orders"])
    return quality.orphan_order_items(raw["raw_order_items"], raw["raw_orders"])


def orders_without_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that have no item line."""
    m = _mart(spark, source_dir)
    return quality.orders_without_items(m.orders, m.raw["raw_order_items"])


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category names of cleaned products without an exact translation."""
    m = _mart(spark, source_dir)
    return quality.untranslated_categories(m.products, m.raw["raw_category_translation"], m.raw["raw_order_items"])


def products_missing_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products lost in cleaning, by missing attribute, with their item lines."""
    m = _mart(spark, source_dir)
    return quality.products_missing_attributes(m.staged("raw_products"), m.raw["raw_order_items"])


def order_timeline_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose milestones are out of order."""
    return quality.order_timeline_anomalies(_mart(spark, source_dir).orders)


# Sales, payments and reviews -------------------------------------------------------


def seller_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: lines, orders, exact sales and freight."""
    return sales.seller_totals(_mart(spark, source_dir).order_items)


def seller_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller and purchase day: lines and exact sales."""
    m = _mart(spark, source_dir)
    return sales.seller_daily_summary(m.order_items, m.orders)


def payment_type_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment type: payments, orders, value and mean installments."""
    return sales.payment_type_totals(_mart(spark, source_dir).payments)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: items plus freight against payments."""
    m = _mart(spark, source_dir)
    return sales.payment_reconciliation(m.order_items, m.payments)


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by number of item lines."""
    raw = RawExports.from_folder(spark, source_dir, ["raw_order_items", "raw_orders"])
    return sales.basket_size_distribution(raw["raw_order_items"], raw["raw_orders"])


def review_score_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per review day: reviews, mean score, low and high counts."""
    return sales.review_score_daily(read_raw(spark, source_dir, "raw_order_reviews"))


def category_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score per display category."""
    m = _mart(spark, source_dir)
    return sales.category_review_scores(m.raw["raw_order_reviews"], m.raw["raw_order_items"], m.dim_product_cat)


def category_price_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and 90th percentile of item prices per display category."""
    m = _mart(spark, source_dir)
    return sales.category_price_percentiles(m.raw["raw_order_items"], m.dim_product_cat)


# Buyers and delivery -----------------------------------------------------------------


def repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons with more than one order."""
    m = _mart(spark, source_dir)
    return customers.repeat_buyers(m.orders, m.raw["raw_customers"])


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly buyer cohorts and their activity in later months."""
    m = _mart(spark, source_dir)
    return customers.customer_cohorts(m.orders, m.raw["raw_customers"])


def delivery_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered order: lead days and lateness."""
    return delivery.delivery_lead_times(_mart(spark, source_dir).orders)


def late_delivery_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month: delivered, late, late share, mean lead days."""
    return delivery.late_delivery_monthly(_mart(spark, source_dir).orders)


# Geography ------------------------------------------------------------------------------


def zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean point and most frequent city per zip prefix."""
    return geo.zip_centroids(read_raw(spark, source_dir, "raw_geolocation"))


def order_shipping_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per item line: distance between seller and buyer zip centroids."""
    raw = RawExports.from_folder(
        spark, source_dir, ["raw_order_items", "raw_orders", "raw_customers", "raw_sellers", "raw_geolocation"]
    )
    return geo.order_shipping_distance(
        raw["raw_order_items"],
        raw["raw_orders"],
        raw["raw_customers"],
        raw["raw_sellers"],
        geo.zip_centroids(raw["raw_geolocation"]),
    )


def geolocation_city_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zip prefixes whose city is spelled more than one way."""
    return geo.geolocation_city_variants(read_raw(spark, source_dir, "raw_geolocation"))


def geolocation_zip_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zip centroids grouped into regional delivery clusters."""
    return geo.geolocation_zip_clusters(geo.zip_centroids(read_raw(spark, source_dir, "raw_geolocation")))


def sellers_within_radius(spark: SparkSession, source_dir: str, radius_km: float = 50.0) -> DataFrame:
    """Per buyer zip prefix, how many sellers are near and how near the nearest is."""
    raw = RawExports.from_folder(spark, source_dir, ["raw_customers", "raw_sellers", "raw_geolocation"])
    return geo.sellers_within_radius(raw["raw_customers"], raw["raw_sellers"], geo.zip_centroids(raw["raw_geolocation"]), radius_km)


def frequent_baskets(spark: SparkSession, source_dir: str, min_orders: int = 3) -> DataFrame:
    """Sets of products that at least ``min_orders`` orders contain together."""
    return baskets.frequent_baskets(read_raw(spark, source_dir, "raw_order_items"), min_orders)


# Approximate reports -----------------------------------------------------------------


def distinct_buyers_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct persons in every 28 days and every year, from stored daily summaries."""
    raw = RawExports.from_folder(spark, source_dir, ["raw_orders", "raw_customers"])
    summaries = _replaced(spark, approx.daily_buyer_summaries(raw["raw_orders"], raw["raw_customers"]), "dm", "daily_buyers", None)
    return approx.buyers_in_periods(summaries, approx.usual_periods(summaries))


def approx_distinct_buyers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct persons per purchase day."""
    raw = RawExports.from_folder(spark, source_dir, ["raw_orders", "raw_customers"])
    return approx.approx_distinct_buyers_daily(raw["raw_orders"], raw["raw_customers"])


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate price quartiles and 99th percentile per seller."""
    return approx.approx_price_quantiles(read_raw(spark, source_dir, "raw_order_items"))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most sold products by item lines."""
    return approx.approx_top_products(read_raw(spark, source_dir, "raw_order_items"))


# Learning --------------------------------------------------------------------------------


def review_score_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out predictions of whether an order's review is low (1 or 2)."""
    m = _mart(spark, source_dir)
    features = models.review_features(m.orders, m.order_items, m.payments, m.raw["raw_order_reviews"])
    return models.review_score_model(features)


def delivery_time_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out predictions of days from purchase to delivery."""
    m = _mart(spark, source_dir)
    features = models.delivery_features(
        m.orders,
        m.order_items,
        m.raw["raw_customers"],
        m.raw["raw_sellers"],
        geo.zip_centroids(m.raw["raw_geolocation"]),
    )
    return models.delivery_time_model(features)


# Further reports --------------------------------------------------------------------------


def seller_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: delivered orders, late share and mean days late."""
    m = _mart(spark, source_dir)
    return delivery.seller_lateness(m.orders, m.order_items)


def category_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per display category and month: value and change against the previous month."""
    m = _mart(spark, source_dir)
    return summaries.category_monthly_growth(m.fact_orders, m.dim_product_cat)


def payment_installment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment type and installments: payments, orders and value."""
    return sales.payment_installment_mix(_mart(spark, source_dir).payments)


def review_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per review day: answered reviews, mean and 90th percentile hours to answer."""
    return sales.review_response_times(read_raw(spark, source_dir, "raw_order_reviews"))


def freight_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buyer state: orders, item value, freight, its share and median per order."""
    m = _mart(spark, source_dir)
    return sales.freight_share_by_state(m.order_items, m.orders, m.raw["raw_customers"])


def seller_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller and display category: lines, value and whether it is the main one."""
    m = _mart(spark, source_dir)
    return sales.seller_category_mix(m.order_items, m.dim_product_cat)


def repeat_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person with several orders, the median days from one to the next."""
    m = _mart(spark, source_dir)
    return customers.repeat_purchase_interval(m.orders, m.raw["raw_customers"])


def buyer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person, the periods in which their orders name the same zip prefix."""
    return customers.buyer_address_history(
        read_raw(spark, source_dir, "raw_orders"), read_raw(spark, source_dir, "raw_customers")
    )


def buyer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every buyer scored from 1 to 5 on recency, frequency and value.

    The totals are written once, as the scores' steps are found from them first.
    """
    path = new_work_dir(spark, "buyer-totals")
    buyer_totals(spark, source_dir).write.parquet(path)
    return customers.buyer_rfm_scores(spark.read.parquet(path))


def order_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity, value and orders per month, category and buyer state, with all subtotals."""
    m = _mart(spark, source_dir)
    return summaries.order_cube(m.fact_orders, m.dim_product_cat, m.customers)


def delivery_region_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders and late share per region of buyers."""
    m = _mart(spark, source_dir)
    return geo.delivery_region_lateness(
        delivery.delivery_lead_times(m.orders),
        m.raw["raw_orders"],
        m.raw["raw_customers"],
        geo.zip_centroids(m.raw["raw_geolocation"]),
    )


def review_word_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every word in the reviews, how many use it and how they score."""
    return reviews.review_word_scores(read_raw(spark, source_dir, "raw_order_reviews"))


def daily_order_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast order quantity and value per day for four weeks, tested on the last four known ones."""
    return summaries.daily_order_forecast(dense_daily_summary(spark, source_dir))


def unusual_order_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose order quantity or value departs strongly from what is usual for their weekday."""
    return summaries.unusual_order_days(dense_daily_summary(spark, source_dir))


def payment_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's payments by type, split over its products to the cent."""
    m = _mart(spark, source_dir)
    return sales.payment_allocation(m.order_items, m.payments)


# What was known or under way at a moment ----------------------------------------


def seller_rating_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each item line, the seller's mean review score as known when the buyer ordered."""
    m = _mart(spark, source_dir)
    return history.seller_rating_at_purchase(m.order_items, m.orders, m.text_staged("raw_order_reviews"))


def orders_in_transit_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders on their way to the buyer, and those overdue, on each calendar day."""
    return history.orders_in_transit_daily(_mart(spark, source_dir).orders)
