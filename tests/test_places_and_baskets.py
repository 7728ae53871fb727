"""City names, near sellers, baskets and buyer summaries against plain loops. Rows not from the exports are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from starmart.plans import approx, baskets, city_names, geo, jobs


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i:] == b[i + 1 :] or (len(a) == len(b) and a[i + 1 :] == b[i + 1 :]))


def plain_cities(rows: list[tuple]) -> set[tuple]:
    written = Counter(row for row in rows if all(value not in (None, "", "NA") for value in row))
    keys = Counter()
    for (state, city), n in written.items():
        keys[state, city_names.plain_name(city)] += n
    target = {}
    for (state, key), n in keys.items():
        near = [(-m, other) for (s, other), m in keys.items() if s == state and m >= 5 * n and one_edit(key, other)]
        if near:
            target[state, key] = state, min(near)[1]
    found = set()
    for (state, city), n in written.items():
        end = state, city_names.plain_name(city)
        while end in target:
            end = target[end]
        names = [(-m, other) for (s, other), m in written.items() if (s, city_names.plain_name(other)) == end]
        found.add((state, city, min(names)[1], n))
    return found


def test_city_names_equal_all_pairs(spark, sf001):
    chance = random.Random(1)
    words = ["São Paulo", "sao  paulo ", "sao paul", "sao pal", "so pal", "Itu", "it", "i", "", " ", "NA", None, "ITU", "ita", "Belém", "belen", "beléms", "😀lem"]
    weights = [300, 200, 40, 6, 1, 60, 8, 1, 3, 2, 3, 3, 5, 4, 100, 10, 2, 1]
    rows = [(chance.choice(["SP", "PA", None]), city) for city in chance.choices(words, weights, k=6000)]
    rows += [("RJ", city) for city, n in (("São Paulo", 150), ("sao paul", 30), ("sao pal", 6), ("so pal", 1)) for _ in range(n)]
    found = city_names.city_name_canonical(spark.createDataFrame(rows, "state string, city string"))
    expected = plain_cities(rows)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    assert {name for state, _, name, _ in expected if state == "RJ"} == {"São Paulo"}

    exports = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("raw_customers", "raw_sellers", "raw_geolocation")]
    places = city_names.city_places(*exports)
    assert {tuple(r) for r in city_names.city_name_canonical(places).collect()} == plain_cities([tuple(r) for r in places.collect()])


def test_plain_names():
    assert city_names.plain_name("  SÃO\t  João ") == "sao joao"


def km(a: tuple, b: tuple) -> float:
    """Distance from the angle between two unit vectors."""
    place = lambda p: (math.cos(math.radians(p[0])) * math.cos(math.radians(p[1])), math.cos(math.radians(p[0])) * math.sin(math.radians(p[1])), math.sin(math.radians(p[0])))
    return 2 * 6371 * math.asin(min(1, math.dist(place(a), place(b)) / 2))


def test_near_sellers_equal_all_pairs(spark):
    chance = random.Random(2)
    centres = [(-23.5, -46.6), (89.9, 10.0), (0.0, 179.9), (0.0, -179.9), (-22.9, -43.2)]
    points = {f"{i:05}": (min(90.0, lat + chance.uniform(-0.6, 0.6)), lng + chance.uniform(-0.6, 0.6)) for i, (lat, lng) in enumerate(chance.choices(centres, k=300))}
    zips = [*points, "99999", None]
    buyers = [(f"c{i}", f"p{chance.randrange(300)}", chance.choice(zips)) for i in range(500)]
    sellers = [(f"s{i}", chance.choice(zips)) for i in range(120)]
    found = geo.sellers_within_radius(
        spark.createDataFrame(buyers + buyers[:50], "customer_id string, customer_unique_id string, customer_zip_code_prefix string"),
        spark.createDataFrame(sellers, "seller_id string, seller_zip_code_prefix string"),
        spark.createDataFrame([(z, *p) for z, p in points.items()], "zip_code_prefix string, lat double, lng double"),
    ).collect()
    assert {r.zip_code_prefix for r in found} == {z for *_, z in buyers if z in points} and len(found) == len({r.zip_code_prefix for r in found})
    for r in found:
        near = [d for _, z in sellers if z in points and (d := km(points[r.zip_code_prefix], points[z])) <= 50]
        assert (r.n_buyers, r.n_sellers) == (len({p for _, p, z in buyers if z == r.zip_code_prefix}), len(near))
        assert r.nearest_km == (pytest.approx(min(near), abs=1e-4) if near else None)


def plain_baskets(lines: set[tuple], least: int) -> dict[str, tuple]:
    """Every set of products of every order, counted one by one."""
    by_order = defaultdict(set)
    for order, product in lines:
        by_order[order].add(product)
    counts = Counter(",".join(part) for items in by_order.values() for size in range(1, len(items) + 1) for part in combinations(sorted(items), size))
    share = lambda products: counts[products] / len(by_order)
    return {s: (s.count(",") + 1, n, share(s) / math.prod(map(share, s.split(",")))) for s, n in counts.items() if "," in s and n >= least}


def test_baskets_equal_all_sets(spark, sf001):
    chance = random.Random(3)
    rows = {(f"o{i}", product) for i in range(200) for product in chance.sample("abcdefghij", chance.choice([1, 1, 2, 3, 6]))}
    exported = {tuple(r) for r in spark.read.parquet(f"{sf001}/raw_order_items.parquet").select("order_id", "product_id").collect()}
    made = spark.createDataFrame([*rows, *list(rows)[:30], (None, "a"), ("o1", None)], "order_id string, product_id string")
    for found, lines in ((baskets.frequent_baskets(made), rows), (jobs.frequent_baskets(spark, sf001), exported)):
        expected = plain_baskets(lines, 3)
        got = found.collect()
        assert {r.products for r in got} == set(expected) and len(got) == len(expected)
        for r in got:
            assert (r.n_products, r.n_orders, r.lift) == (*expected[r.products][:2], pytest.approx(expected[r.products][2]))
    assert baskets.frequent_baskets(made.limit(0)).count() == 0


def test_buyers_of_any_period(spark, sf01):
    read = lambda name: spark.read.parquet(f"{sf01}/{name}.parquet")
    orders, customers = read("raw_orders"), read("raw_customers")
    persons = defaultdict(set)
    for r in customers.collect():
        persons[r.customer_id].add(r.customer_unique_id)
    bought = defaultdict(list)
    for r in orders.collect():
        bought[datetime.fromisoformat(r.order_purchase_timestamp).date()] += persons[r.customer_id]
    days = sorted(day for day in bought if bought[day])
    found = jobs.distinct_buyers_any_period(spark, sf01).collect()
    assert {(r.first_day, r.last_day) for r in found} == {(day - timedelta(27), day) for day in days} | {(date(d.year, 1, 1), date(d.year, 12, 31)) for d in days}
    errors = []
    for r in found:
        people = [p for day in days if r.first_day <= day <= r.last_day for p in bought[day]]
        assert r.n_rows == len(people)
        errors.append(abs(r.approx_buyers / len(set(people)) - 1))
    assert max(errors) < 0.1 and sorted(errors)[int(len(errors) * 0.95)] < 0.05

    odd = [(date(1, 1, 1), date(9999, 12, 31)), (date(2030, 1, 1), date(2030, 1, 2)), (date(2018, 5, 2), date(2018, 5, 1))]
    summaries = approx.daily_buyer_summaries(orders, customers)
    rows = {r.first_day: r for r in approx.buyers_in_periods(summaries, spark.createDataFrame(odd * 2, "first_day date, last_day date")).collect()}
    assert [rows[first].n_rows for first, _ in odd] == [sum(map(len, bought.values())), 0, 0]
