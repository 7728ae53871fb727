"""A small hand-made export run from CSV files to the mart.

All rows are invented for the test. Expected outputs were worked out by hand
from the mart's rules: the prices exercise exact money sums, some customers
and products are incomplete, one order has no items, one has no status and
one item line has no order.
"""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_bag, rows_of_spark
from starmart.plans import refresh, summaries
from starmart.sources.store import LayerStore

CUSTOMERS = """customer_id,customer_zip,customer_city
c1,01037,north town
c2,22041,south town
c3,30110,
c4,40020,NA
c5,50030,west town
"""

ORDERS = """order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2018-05-01 23:59:59,2018-05-02 00:10:00,2018-05-03 08:00:00,2018-05-07 12:00:00,2018-05-15 00:00:00
o2,c2,shipped,2018-05-01 00:00:00,2018-05-01 01:00:00,2018-05-02 09:00:00,,2018-05-20 00:00:00
o3,c3,delivered,2018-09-10 10:00:00,,,,2018-09-25 00:00:00
o4,c1,created,2018-07-04 12:00:00,,,,2018-07-20 00:00:00
o5,c2,,2018-12-30 08:00:00,,,,2019-01-15 00:00:00
o6,c2,canceled,2018-12-31 18:30:00,,,,2019-01-16 00:00:00
"""

ITEMS = """order_id,order_item_id,product_id,shipping_limit_date,price
o1,1,p1,2018-05-04 10:00:00,0.7
o1,2,p1,2018-05-04 11:00:00,0.1
o1,3,p1,2018-05-04 12:00:00,0.005
o1,4,p2,2018-05-04 12:00:00,19.90
o2,1,p2,2018-05-01 20:00:00,0.004
o2,2,p2,2018-05-01 20:00:00,0.004
o2,3,p3,2018-05-01 20:00:00,50.00
o2,4,p4,2018-05-01 20:00:00,60.00
o3,1,p1,2018-09-12 00:00:00,70.00
o5,1,p1,2019-01-02 09:00:00,80.00
o6,1,p1,2019-01-02 09:00:00,
o6,2,p2,2019-01-02 09:00:00,1.005
o9,1,p1,2020-02-29 09:00:00,90.00
"""

PRODUCTS = """product_id,product_category_name,product_size
p1,jardim_2,10
p2,impressoras,20
p3,sem_traducao,30
p4,jardim_2,
p5,,50
"""

# Written with a byte-order mark, CRLF line ends and no final newline.
TRANSLATION = "\ufeffproduct_category_name,product_category_name_english\r\njardim_2,garden_tools_2\r\nimpressoras,3d_printers\r\ndiscos,blu-ray_discs"

PAYMENTS = """order_id,payment_type,payment_value
o1,voucher,10.0
o1,voucher,10.0
o2,card,
o6,card,0.0
"""

REVIEWS = 'order_id,review_text\no1,"said ""fine"", then\nleft"\no2,\n'

SELLERS = "seller_id,seller_active\ns1,True\ns2,False\n"

GEOLOCATION = "zip,lat,lng\n01037,-23.5,-46.6\n"

FILES = {
    "raw_customers": CUSTOMERS,
    "raw_orders": ORDERS,
    "raw_order_items": ITEMS,
    "raw_products": PRODUCTS,
    "raw_category_translation": TRANSLATION,
    "raw_order_payments": PAYMENTS,
    "raw_order_reviews": REVIEWS,
    "raw_sellers": SELLERS,
    "raw_geolocation": GEOLOCATION,
}


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    source = tmp_path_factory.mktemp("exports")
    for name, text in FILES.items():
        (source / f"{name}.csv").write_bytes(text.encode("utf-8"))
    store = LayerStore(spark, str(tmp_path_factory.mktemp("mart")))
    results = refresh.refresh_mart(spark, str(source), store, fmt="csv")
    return store, {(r.layer, r.table_name): r.row_count for r in results}


def test_cleaned_row_counts(built):
    _, counts = built
    assert counts[("cln", "t_customers")] == 3
    assert counts[("cln", "t_orders")] == 6
    assert counts[("cln", "t_order_items")] == 13
    assert counts[("cln", "t_order_payments")] == 3
    assert counts[("cln", "t_products")] == 3
    assert counts[("cln", "t_product_cat_name_translation")] == 3
    assert counts[("stg", "stg_order_reviews")] == 2
    assert len(counts) == 20


def test_staged_types_and_text(built):
    store, _ = built
    sellers = store.read("stg", "stg_sellers")
    assert dict(sellers.dtypes)["seller_active"] == "boolean"
    geo = store.read("stg", "stg_geolocation").collect()
    assert geo[0]["zip"] == 1037 and geo[0]["lat"] == -23.5
    reviews = {r.order_id: r.review_text for r in store.read("stg", "stg_order_reviews").collect()}
    assert reviews == {"o1": 'said "fine", then\nleft', "o2": None}
    names = store.read("stg", "stg_product_cat_name_translation").columns
    assert names == ["product_category_name", "product_category_name_english"]


def test_dim_date(built):
    store, _ = built
    expected = [
        (_ts("2019-01-02"), 20190102, "January  ", "2019"),
        (_ts("2018-12-31"), 20181231, "December ", "2018"),
        (_ts("2018-12-30"), 20181230, "December ", "2018"),
        (_ts("2018-09-12"), 20180912, "September", "2018"),
        (_ts("2018-09-10"), 20180910, "September", "2018"),
        (_ts("2018-05-04"), 20180504, "May      ", "2018"),
        (_ts("2018-05-01"), 20180501, "May      ", "2018"),
    ]
    assert_same_bag(rows_of_spark(store.read("dm", "dim_date")), expected)


def test_dimensions(built):
    store, _ = built
    assert_same_bag(
        rows_of_spark(store.read("dm", "dim_product_cat")), [("p1", "Garden Tools 2"), ("p2", "3D Printers")]
    )
    assert_same_bag(
        rows_of_spark(store.read("dm", "dim_status_order")),
        [(1, "canceled"), (2, "created"), (3, "delivered"), (4, "shipped"), (5, None)],
    )
    assert_same_bag(
        rows_of_spark(store.read("dm", "dim_customers")),
        [("c1", 1037, "north town"), ("c2", 22041, "south town"), ("c5", 50030, "west town")],
    )


def test_fact_and_daily_summary(spark, built):
    store, _ = built
    fact = store.read("dm", "fact_orders")
    assert_same_bag(
        rows_of_spark(fact),
        [
            ("o6", 1, None, 1, 20181231, "p1", "c2"),
            ("o6", 1, 1.01, 1, 20181231, "p2", "c2"),
            ("o1", 3, 0.81, 3, 20180501, "p1", "c1"),
            ("o1", 1, 19.9, 3, 20180501, "p2", "c1"),
            ("o2", 2, 0.01, 4, 20180501, "p2", "c2"),
        ],
    )
    daily = summaries.daily_order_summary(fact)
    assert_same_bag(
        rows_of_spark(daily),
        [(_ts("2018-05-01"), 20180501, 6, 20.72), (_ts("2018-12-31"), 20181231, 2, 1.01)],
    )


def test_second_refresh_gives_same_tables(spark, built, tmp_path):
    store, counts = built
    fact_before = rows_of_spark(store.read("dm", "fact_orders"))
    source = tmp_path / "exports"
    source.mkdir()
    for name, text in FILES.items():
        (source / f"{name}.csv").write_bytes(text.encode("utf-8"))
    results = refresh.refresh_mart(spark, str(source), store, fmt="csv")
    assert {(r.layer, r.table_name): r.row_count for r in results} == counts
    assert_same_bag(rows_of_spark(store.read("dm", "fact_orders")), fact_before)


def test_layers_can_be_queried_with_sql(spark, built):
    store, _ = built
    names = store.register_views()
    assert {"stg_orders", "t_orders", "dim_date", "fact_orders"} <= set(names) and len(names) == 20
    got = spark.sql("SELECT sum(order_quantity) AS q FROM fact_orders").first().q
    assert got == 8
