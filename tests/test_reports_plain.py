"""The fact and the reports on it against plain loops over the exports' rows."""

from __future__ import annotations

from calendar import month_name
from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

import pytest

from starmart.functions.missing import MISSING_TOKENS
from starmart.plans import building_blocks, jobs


def cents(total: Decimal | None) -> float | None:
    return None if total is None else float(total.quantize(Decimal("0.01"), ROUND_HALF_UP))


def add(a: Decimal | None, b) -> Decimal | None:
    """A sum that leaves missing values out and is missing if all are."""
    return a if b is None else (a or Decimal(0)) + Decimal(str(b))


@pytest.fixture(scope="module")
def exports(spark, sf001):
    """Rows of the exports with missing tokens as None: whole buyers and products by id, lines by order, and the rest."""
    def rows(name):
        clean = lambda v: None if isinstance(v, str) and v in MISSING_TOKENS or v != v else v
        return [{k: clean(v) for k, v in r.asDict().items()} for r in spark.read.parquet(f"{sf001}/{name}.parquet").collect()]

    whole = lambda name: [r for r in rows(name) if None not in r.values()]
    buyers = defaultdict(list)
    for r in whole("raw_customers"):
        buyers[r["customer_id"]].append(r)
    title = lambda name: name.replace("_", " ").title()
    names = {r["product_category_name"]: title(r["product_category_name_english"]) for r in rows("raw_category_translation")}
    products = defaultdict(list)
    for r in whole("raw_products"):
        if r["product_category_name"] in names:
            products[r["product_id"]].append(names[r["product_category_name"]])
    lines = defaultdict(list)
    for r in rows("raw_order_items"):
        lines[r["order_id"]].append(r)
    return SimpleNamespace(buyers=buyers, products=products, lines=lines, orders=rows("raw_orders"), reviews=rows("raw_order_reviews"), payments=whole("raw_order_payments"))


@pytest.fixture(scope="module")
def plain(exports):
    """The fact by (order, status, day, product, customer), and the buyers."""
    buyers, products, lines = exports.buyers, exports.products, exports.lines
    fact = defaultdict(lambda: [0, None])
    for order in exports.orders:
        if order["order_status"] is None or order["order_purchase_timestamp"] is None:
            continue
        day = int(order["order_purchase_timestamp"][:10].replace("-", ""))
        for line in lines[order["order_id"]]:
            for _ in range(len(buyers[order["customer_id"]]) * len(products[line["product_id"]])):
                own = fact[order["order_id"], order["order_status"], day, line["product_id"], order["customer_id"]]
                own[0] += 1
                own[1] = add(own[1], line["price"])
    return {key: (n, cents(price)) for key, (n, price) in fact.items()}, buyers


def totals(fact, key) -> dict:
    return totals_under(fact, lambda k: {key(k)})


def totals_under(fact, keys) -> dict:
    """Quantity and value under each of a fact row's keys."""
    found = defaultdict(lambda: [0, None])
    for k, (n, price) in fact.items():
        for key in keys(k):
            found[key][0] += n
            found[key][1] = add(found[key][1], price)
    return {k: (n, cents(price)) for k, (n, price) in found.items()}


def distinct(fact, keys, value) -> dict:
    """How many different values are under each key."""
    found = defaultdict(set)
    for k in fact:
        for key in keys(k):
            found[key].add(value(k))
    return {key: len(values) for key, values in found.items()}


def by_key(rows: list, *key: str) -> dict:
    """The other columns of each row by its key, which must be unique."""
    found = {tuple(r[c] for c in key): tuple(v for c, v in r.asDict().items() if c not in key) for r in rows}
    assert len(found) == len(rows)
    return {k[0] if len(key) == 1 else k: v for k, v in found.items()}


def test_fact(spark, sf001, plain):
    statuses = {r.order_status_id: r.order_status for r in jobs.dim_status_order(spark, sf001).collect()}
    rows = jobs.fact_orders(spark, sf001).collect()
    found = {(r.order_id, statuses[r.order_status_id], r.purchase_date_id, r.product_id, r.customer_id): (r.order_quantity, r.price) for r in rows}
    assert len(found) == len(rows) and found == plain[0]


def test_daily_and_running_totals(spark, sf001, plain):
    expected = totals(plain[0], lambda k: k[2])
    rows = jobs.daily_order_summary(spark, sf001).collect()
    assert {r.date_id: (r.order_quantity, r.price) for r in rows} == expected
    quantity, value = 0, Decimal(0)
    for r in sorted(jobs.cumulative_daily_summary(spark, sf001).collect(), key=lambda r: r.date_id):
        quantity, value = quantity + expected[r.date_id][0], add(value, expected[r.date_id][1])
        assert tuple(r) == (r.date_id, *expected[r.date_id], quantity, float(value))


def test_product_and_person_totals(spark, sf001, plain):
    fact, buyers = plain
    persons = lambda k: {buyer["customer_unique_id"] for buyer in buyers[k[4]]}
    for job, key, keys in ((jobs.product_sales_totals, "product_id", lambda k: {k[3]}), (jobs.buyer_totals, "customer_unique_id", persons)):
        days = defaultdict(set)
        for k in fact:
            for own in keys(k):
                days[own].add(k[2])
        orders, sums = distinct(fact, keys, lambda k: k[0]), totals_under(fact, keys)
        assert by_key(job(spark, sf001).collect(), key) == {k: (orders[k], *sums[k], min(days[k]), max(days[k])) for k in sums}


def test_month_status_and_state_summaries(spark, sf001, plain):
    fact, buyers = plain
    month = lambda k: {k[2] // 100}
    orders, sums = distinct(fact, month, lambda k: k[0]), totals_under(fact, month)
    found = [(r.year, r.month, str(r.month_start), r.order_quantity, r.price, r.n_orders) for r in jobs.monthly_order_summary(spark, sf001).collect()]
    assert sorted(found) == sorted((str(m // 100), f"{month_name[m % 100]:<9}", f"{m // 100}-{m % 100:02d}-01 00:00:00", *sums[m], orders[m]) for m in sums)
    assert by_key(jobs.status_daily_summary(spark, sf001).collect(), "date_id", "order_status") == totals(fact, lambda k: (k[2], k[1]))
    states = lambda k: {buyer["customer_state"] for buyer in buyers[k[4]]}
    orders, sums = distinct(fact, states, lambda k: k[0]), totals_under(fact, states)
    assert by_key(jobs.customer_state_summary(spark, sf001).collect(), "customer_state") == {k: (orders[k], *sums[k]) for k in sums}


def test_category_summaries(spark, sf001, plain, exports):
    fact, products = plain[0], exports.products
    categories = lambda k: set(products[k[3]])
    orders, kinds, sums = distinct(fact, categories, lambda k: k[0]), distinct(fact, categories, lambda k: k[3]), totals_under(fact, categories)
    assert by_key(jobs.category_totals(spark, sf001).collect(), "product_cat_name") == {k: (*sums[k], orders[k], kinds[k]) for k in sums}
    daily = totals_under(fact, lambda k: {(k[2], own) for own in categories(k)})
    assert by_key(jobs.category_daily_summary(spark, sf001).collect(), "date_id", "product_cat_name") == daily

    monthly, expected, last = totals_under(fact, lambda k: {(own, k[2] // 100) for own in categories(k)}), {}, {}
    for (own, month), (n, price) in sorted(monthly.items()):
        before = last.get(own)
        change = None if None in (before, price) else cents(Decimal(str(price)) - Decimal(str(before)))
        expected[own, month], last[own] = (n, price, before, change), price
    assert by_key(jobs.category_monthly_growth(spark, sf001).collect(), "product_cat_name", "month") == expected


def test_rolling_and_dense_summaries(spark, sf001, plain):
    as_date = lambda key: date(key // 10_000, key // 100 % 100, key % 100)
    daily = {as_date(key): own for key, own in totals(plain[0], lambda k: k[2]).items()}
    rolling, dense = jobs.rolling_7day_summary(spark, sf001).collect(), jobs.dense_daily_summary(spark, sf001).collect()
    assert {as_date(r.date_id) for r in rolling} == set(daily)
    for r in rolling:
        week = [daily[day] for back in range(7) if (day := as_date(r.date_id) - timedelta(back)) in daily]
        value = None
        for _, price in week:
            value = add(value, price)
        assert tuple(r)[1:] == (sum(n for n, _ in week), cents(value), len(week))
    calendar = [min(daily) + timedelta(i) for i in range((max(daily) - min(daily)).days + 1)]
    found = sorted((r.date.date(), r.date_id, r.order_quantity, r.price, r.has_orders) for r in dense)
    assert found == [(day, int(day.strftime("%Y%m%d")), *daily.get(day, (0, 0.0)), day in daily) for day in calendar]


def test_category_scores_prices_and_sellers(spark, sf001, exports):
    lines = [line for own in exports.lines.values() for line in own]
    scores, prices, mix = defaultdict(set), defaultdict(list), defaultdict(lambda: [0, None])
    for r in exports.reviews:
        for product in {line["product_id"] for line in exports.lines.get(r["order_id"], [])}:
            for own in set(exports.products.get(product, [])):
                scores[own].add((r["review_id"], r["order_id"], product, r["review_score"]))
    for line in lines:
        for own in set(exports.products.get(line["product_id"], [])):
            prices[own] += [line["price"]] * (line["price"] is not None)
            mix[line["seller_id"], own][0] += 1
            mix[line["seller_id"], own][1] = add(mix[line["seller_id"], own][1], line["price"])
    for r in jobs.category_review_scores(spark, sf001).collect():
        own = scores.pop(r.product_cat_name)
        known = [score for *_, score in own if score is not None]
        assert (r.n_pairs, r.n_orders) == (len({pair[:3] for pair in own}), len({order for _, order, *_ in own}))
        assert r.avg_score == pytest.approx(sum(known) / len(known))
    assert not scores

    def percentile(values, share):
        place = (len(values) - 1) * share
        low, high = values[int(place)], values[min(int(place) + 1, len(values) - 1)]
        return low + (high - low) * (place % 1)

    expected = {own: (len(x), min(x), percentile(sorted(x), 0.5), percentile(sorted(x), 0.9), max(x)) for own, x in prices.items() if x}
    found = by_key(jobs.category_price_percentiles(spark, sf001).collect(), "product_cat_name")
    assert found.keys() == expected.keys() and all(found[own] == pytest.approx(expected[own]) for own in found)

    main = {}
    for (seller, own), (n, _) in mix.items():
        main[seller] = min(main.get(seller, (-n, own)), (-n, own))
    assert by_key(jobs.seller_category_mix(spark, sf001).collect(), "seller_id", "product_cat_name") == {(seller, own): (n, cents(price), main[seller][1] == own) for (seller, own), (n, price) in mix.items()}


def test_joins_and_unions(spark, sf001, exports, plain):
    rows = lambda job: sorted((tuple(map(str, r)) for r in job(spark, sf001).collect()))
    text = lambda found: sorted(tuple(map(str, row)) for row in found)
    buy_day = lambda order: int(order["order_purchase_timestamp"][:10].replace("-", ""))
    joined = [(order, line) for order in exports.orders for line in exports.lines.get(order["order_id"], [])]
    days = {order["order_purchase_timestamp"][:10] for order, _ in joined}
    with_day = {int(day.replace("-", "")) for day in days | {line["shipping_limit_date"][:10] for _, line in joined}}
    assert rows(building_blocks.join_inner) == text((o["order_id"], o["order_purchase_timestamp"], line["product_id"], line["price"]) for o, line in joined)
    assert rows(building_blocks.join_lookup) == text((product, name) for product, names in exports.products.items() for name in names)
    assert rows(building_blocks.join_on_day) == text((o["order_id"], buy_day(o)) for o in exports.orders if buy_day(o) in with_day)
    assert rows(building_blocks.join_existence) == text((day,) for day in days)
    assert rows(building_blocks.union_distinct) == text((day,) for day in days | {line["shipping_limit_date"][:10] for _, line in joined})

    statuses = {r.order_status: r.order_status_id for r in jobs.dim_status_order(spark, sf001).collect()}
    star = []
    for order, line in joined:
        if order["order_status"] is not None:
            times = len(exports.buyers.get(order["customer_id"], [])) * len(exports.products.get(line["product_id"], []))
            star += [(order["order_id"], line["product_id"], statuses[order["order_status"]], buy_day(order), order["customer_id"], line["price"])] * times
    assert rows(building_blocks.join_star) == text(star)

    largest = {}
    for r in exports.payments:
        own = r["payment_value"], r["payment_installments"]
        largest[r["payment_type"]] = max(largest.get(r["payment_type"], own), own)
    assert rows(building_blocks.sql_query_source) == text((kind, *own) for kind, own in largest.items())


def test_rows_of_the_date_dimension(spark, sf001):
    orders, items = (spark.read.parquet(f"{sf001}/{n}.parquet").collect() for n in ("raw_orders", "raw_order_items"))
    bought = defaultdict(set)
    for r in orders:
        bought[r.order_id].add(r.order_purchase_timestamp[:10])
    days = {day for r in items for day in bought[r.order_id] | {r.shipping_limit_date[:10]} if bought[r.order_id]}
    rows = jobs.dim_date(spark, sf001).collect()
    assert len(rows) == len(days) and {str(r.date)[:10] for r in rows} == days
