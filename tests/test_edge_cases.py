"""Edge cases of staging, cleaning and the mart, on small invented rows."""

from __future__ import annotations

import contextlib
import io
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions.missing import MISSING_TOKENS
from starmart.functions.money import money_total
from starmart.functions.text import display_name, title_case
from starmart.functions.timefmt import parse_timestamp
from starmart.operators.relational import drop_incomplete_rows, sort_desc, surrogate_key
from starmart.plans.mart import build_dim_date, build_fact_orders
from starmart.sources import staging
from starmart.sources.csv import read_csv
from starmart.sources.staging import infer_types, infer_types_many, stage
from starmart.sources.store import LayerStore


def _write(path, text):
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def test_every_missing_token_is_null_and_numbers_stay_numeric(spark):
    rows = [(t, "1") for t in MISSING_TOKENS] + [("kept", "2")]
    staged = stage(spark.createDataFrame(rows, "label string, amount string"))
    assert dict(staged.dtypes) == {"label": "string", "amount": "bigint"}
    got = staged.collect()
    assert [r.label for r in got].count(None) == len(MISSING_TOKENS)
    assert got[-1].label == "kept"


def test_tokens_are_matched_exactly(spark):
    staged = stage(spark.createDataFrame([(" NA",), ("na",), ("NA ",)], "v string")).collect()
    assert [r.v for r in staged] == [" NA", "na", "NA "]


def test_csv_short_row_is_padded_and_long_row_fails(spark, tmp_path):
    short = _write(tmp_path / "short.csv", "a,b,c\n1,2\n")
    assert [tuple(r) for r in read_csv(spark, short).collect()] == [(1, 2, None)]
    for i, row in enumerate(["1,2,3", "1,2,,3", "1,2,", '"1\n,",2,3']):
        long = _write(tmp_path / f"long{i}.csv", f"a,b\n1,2\n{row}\n")
        with pytest.raises(Exception, match="more fields than the header"):
            read_csv(spark, long, {}).select("b").collect()
    quoted = _write(tmp_path / "quoted.csv", 'a,b,c\n"1,""2"",\n3",x\n')
    assert [tuple(r) for r in read_csv(spark, quoted).collect()] == [('1,"2",\n3', "x", None)]


def test_csv_quotes_inside_fields_do_not_hide_long_rows(spark, tmp_path):
    for i, row in enumerate(['5" x,6" y,3', '"a"",b",c,d', '"a"b,c",d', ',,']):
        long = _write(tmp_path / f"inches{i}.csv", f"a,b\n1,2\n{row}\n")
        with pytest.raises(Exception, match="more fields than the header"):
            read_csv(spark, long, {}).collect()
    whole = _write(tmp_path / "inches.csv", 'a,b\n5" x,6" y\n"1,2","3"\n')
    assert [tuple(r) for r in read_csv(spark, whole, {}).collect()] == [('5" x', '6" y'), ("1,2", "3")]


def test_csv_header_with_dots(spark, tmp_path):
    path = _write(tmp_path / "dots.csv", "a.x,b c\n1,u\n")
    found = read_csv(spark, path)
    assert found.columns == ["a.x", "b c"] and [tuple(r) for r in found.collect()] == [(1, "u")]


def test_csv_header_only_gives_empty_table(spark, tmp_path):
    path = _write(tmp_path / "empty.csv", "a,b\n")
    df = read_csv(spark, path)
    assert df.columns == ["a", "b"] and df.count() == 0


@pytest.mark.parametrize(
    "values,expected",
    [
        (["1", "", "3"], "bigint"),
        (["2018-01-01 10:00:00", None], "string"),
        (["F"], "string"),
        (["12d", "3f"], "string"),
        (["1.5", "2", "-3e4"], "double"),
        (["true", "FALSE", "NA"], "boolean"),
        (["99999999999999999999"], "double"),
        (["+7", "-0"], "bigint"),
        (["12x5"], "string"),
        (["12\n"], "string"),
        ([None, "NA"], "string"),
    ],
)
def test_type_inference(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert infer_types(df) == {"v": expected}


def test_columns_that_start_as_text_are_not_read_again_for_their_type(spark, monkeypatch):
    """Made-up rows; some columns show their type only after thousands of rows."""
    late = lambda value: F.when(F.col("id") == 4999, value)
    rows = spark.range(5000).coalesce(1).select(
        F.concat(F.lit("x"), "id").alias("a.id"),
        F.col("id").cast("string").alias("number"),
        F.coalesce(late("1,5"), F.lit("1")).alias("late_text"),
        late("7").alias("late_number"),
        F.when(F.col("id") % 2 == 0, "true").otherwise("1").alias("mixed"),
        F.lit("NA").alias("missing"),
        "id",
    )
    read, frame = [], staging._text_types_frame
    monkeypatch.setattr(staging, "_text_types_frame", lambda df, name: read.append(df.columns) or frame(df, name))
    types = infer_types_many({"rows": rows, "empty": rows.where("id < 0").select("number")})
    expected = {"a.id": "string", "number": "bigint", "late_text": "string", "late_number": "bigint", "mixed": "string", "missing": "string"}
    assert types == {"rows": expected, "empty": {"number": "string"}}
    assert read == [["number", "late_text", "late_number", "missing"], ["number"]]


def test_drop_incomplete_rows_drops_null_and_nan_only(spark):
    df = spark.createDataFrame(
        [("a", None), ("b", float("nan")), ("", 1.0), ("d", float("inf"))], "k string, x double"
    )
    assert sorted(r.k for r in drop_incomplete_rows(df).collect()) == ["", "d"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bad_timestamp_text_fails(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("junk",)], "t string")
        with pytest.raises(Exception, match="cannot parse"):
            df.select(parse_timestamp("t")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_timestamps_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2018-03-11 02:30:00",)], "t string")
        got = df.select(parse_timestamp("t").cast("string").alias("t")).first().t
        assert got == "2018-03-11 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hour_start_ignores_session_zone(spark):
    from starmart.functions.timefmt import hour_start

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2018-03-11 02:30:00",)], "t string")
        got = df.select(hour_start(parse_timestamp("t")).cast("string").alias("h")).first().h
        assert got == "2018-03-11 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_null_day_on_joined_row_fails_date_dimension(spark):
    orders = spark.createDataFrame([("o1", "2018-01-01 00:00:00")], "order_id string, order_purchase_timestamp string")
    items = spark.createDataFrame([("o1", None)], "order_id string, shipping_limit_date string")
    orders = orders.withColumn("order_purchase_timestamp", parse_timestamp("order_purchase_timestamp"))
    items = items.withColumn("shipping_limit_date", parse_timestamp("shipping_limit_date"))
    with pytest.raises(Exception, match="null shipping-limit day"):
        build_dim_date(orders, items).collect()


def test_display_names(spark):
    df = spark.createDataFrame([("kid's_toys",), ("USB_hub",), ("água_fria",), (None,), ("3d_printing",)], "v string")
    got = [r.n for r in df.select(display_name("v").alias("n")).collect()]
    assert got == ["Kid'S Toys", "Usb Hub", "Água Fria", None, "3D Printing"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ'-_ 3éÉ", max_size=12), min_size=1, max_size=8))
def test_title_case_agrees_with_python(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "v string")
    got = [r.t for r in df.select(title_case("v").alias("t")).collect()]
    assert got == [w.title() for w in words]


@pytest.mark.parametrize(
    "prices,expected",
    [([0.7, 0.1, 0.005], 0.81), ([0.004, 0.004], 0.01), ([1.005], 1.01), ([-1.005], -1.01), ([None], None)],
)
def test_money_is_exact_and_rounds_half_away_from_zero(spark, prices, expected):
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    got = df.agg(money_total("p").alias("t")).first().t
    assert (got is None and expected is None) or math.isclose(got, expected)


def test_status_keys_follow_collation_with_null_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("C",), ("a",)], "order_status string")
    got = [tuple(r) for r in surrogate_key(df, "order_status", "order_status_id").orderBy("order_status_id").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "C"), (4, None)]


def test_duplicate_customer_rows_multiply_the_fact(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", "2018-05-01 23:59:59")],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string",
    ).withColumn("order_purchase_timestamp", parse_timestamp("order_purchase_timestamp"))
    items = spark.createDataFrame(
        [("o1", "p1", 0.7), ("o1", "p1", 0.1), ("o1", "p1", 0.005)], "order_id string, product_id string, price double"
    )
    status = spark.createDataFrame([("delivered", 1)], "order_status string, order_status_id long")
    products = spark.createDataFrame([("p1", "Garden")], "product_id string, product_cat_name string")
    customers = spark.createDataFrame([("c1",), ("c1",)], "customer_id string")
    row = build_fact_orders(orders, items, status, products, customers).first()
    assert row.order_quantity == 6 and math.isclose(row.price, 1.61)


def test_replace_changes_schema_and_append_matches_by_name(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    store.replace(spark.createDataFrame([(1, "x")], "a long, b string"), "stg", "t")
    store.replace(spark.createDataFrame([("y", 2.0)], "c string, d double"), "stg", "t")
    assert store.read("stg", "t").columns == ["c", "d"] and store.read("stg", "t").count() == 1
    store.append(spark.createDataFrame([(3.0, "z")], "d double, c string"), "stg", "t")
    store.append(spark.createDataFrame([("w",)], "c string"), "stg", "t")
    assert sorted(tuple(r) for r in store.read("stg", "t").collect()) == [("w", None), ("y", 2.0), ("z", 3.0)]
    with pytest.raises(ValueError, match="unknown columns"):
        store.append(spark.createDataFrame([("v", 1)], "c string, e long"), "stg", "t")
    assert store.read("stg", "t").count() == 3


def test_sort_desc_puts_null_first(spark):
    df = spark.createDataFrame([(20180101,), (None,), (20190101,)], "d long")
    assert [r.d for r in sort_desc(df, "d").collect()] == [None, 20190101, 20180101]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "", None]), st.sampled_from([1.0, float("nan"), None])), max_size=8))
def test_dropping_incomplete_rows_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "k string, x double")
    once = drop_incomplete_rows(df)
    assert sorted(map(tuple, drop_incomplete_rows(once).collect())) == sorted(map(tuple, once.collect()))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from starmart.plans import jobs

    base = sorted(map(tuple, jobs.daily_order_summary(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, jobs.daily_order_summary(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def test_session_zone_does_not_change_reports(spark, sf001):
    from starmart.plans import jobs

    base = sorted(map(tuple, jobs.dim_date(spark, sf001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        again = sorted(map(tuple, jobs.dim_date(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == again


def _plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_daily_summary_plan_stays_in_the_jvm_and_prunes_columns(spark, sf001):
    from starmart.plans import jobs

    plan = _plan_text(jobs.daily_order_summary(spark, sf001))
    assert "Python" not in plan and "CartesianProduct" not in plan
    orders_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "order_status" in line]
    assert orders_scan and all("order_approved_at" not in line for line in orders_scan)


def test_any_dataset_loads_into_any_staging_table(spark, tmp_path):
    from starmart.plans.refresh import ingest_to_staging

    source = tmp_path / "exports"
    source.mkdir()
    (source / "raw_extra.csv").write_bytes(b"k,v\n1,NA\n2,x\n")
    store = LayerStore(spark, str(tmp_path / "mart"))
    result = ingest_to_staging(spark, str(source), "raw_extra", store, fmt="csv", table="stg_special")
    assert (result.layer, result.table_name, result.row_count) == ("stg", "stg_special", 2)
    assert sorted(map(tuple, store.read("stg", "stg_special").collect())) == [(1, None), (2, "x")]
