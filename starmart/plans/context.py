"""One lazy mart over a set of raw exports.

``Mart`` stages, cleans and models the raw exports on demand and remembers
each DataFrame it has built, so every report over the same exports shares one
staging (one type-inference pass per dataset) and one set of plan fragments.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import cleaning, mart
from starmart.sources.raw import RawExports
from starmart.sources.staging import infer_types_many, stage


class Mart:
    """Staged, cleaned and dimensional views of raw exports, built lazily.

    Two stagings exist side by side. ``staged`` gives each text column its
    inferred type (one inference job for the datasets asked for) and feeds
    the published cleaned tables and the customer dimension. The mart's own
    keys, labels and joins use the text staging, where missing tokens are
    null and text stays text: ids are compared as written, as the star
    schema defines its joins, and no inference pass is needed. Which rows
    are dropped for missing values is the same in both, because a value
    that passes inference never becomes null when cast.
    """

    def __init__(self, raw: RawExports, types: dict[str, dict[str, str]] | None = None):
        self.raw = raw
        self._types: dict[str, dict[str, str]] = dict(types or {})
        self._staged: dict[str, DataFrame] = {}
        self._text: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Mart:
        return cls(RawExports.from_folder(spark, source_dir, fmt=fmt))

    def infer(self, *raw_names: str) -> None:
        """Infer the staging types of datasets not inferred yet, in one job."""
        todo = [n for n in raw_names if n not in self._types]
        if todo:
            self._types.update(infer_types_many({n: self.raw[n] for n in todo}))

    def staged(self, raw_name: str) -> DataFrame:
        """The raw dataset as its staging table (tokens to null, typed)."""
        if raw_name not in self._staged:
            self.infer(raw_name)
            self._staged[raw_name] = stage(self.raw[raw_name], self._types[raw_name])
        return self._staged[raw_name]

    def text_staged(self, raw_name: str) -> DataFrame:
        """The raw dataset with missing tokens as null and text kept as text."""
        if raw_name not in self._text:
            self._text[raw_name] = stage(self.raw[raw_name], {})
        return self._text[raw_name]

    # Cleaned layer, as published
    @cached_property
    def t_customers(self) -> DataFrame:
        return cleaning.clean_customers(self.staged("raw_customers"))

    @cached_property
    def t_orders(self) -> DataFrame:
        return cleaning.clean_orders(self.staged("raw_orders"))

    @cached_property
    def t_order_items(self) -> DataFrame:
        return cleaning.clean_order_items(self.staged("raw_order_items"))

    @cached_property
    def t_order_payments(self) -> DataFrame:
        return cleaning.clean_order_payments(self.staged("raw_order_payments"))

    @cached_property
    def t_products(self) -> DataFrame:
        return cleaning.clean_products(self.staged("raw_products"))

    @cached_property
    def t_product_cat_name_translation(self) -> DataFrame:
        return cleaning.clean_category_names(self.staged("raw_category_translation"))

    # Cleaned layer on text staging, for the mart's joins and the reports
    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.text_staged("raw_orders"))

    @cached_property
    def order_items(self) -> DataFrame:
        return cleaning.clean_order_items(self.text_staged("raw_order_items"))

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.text_staged("raw_customers"))

    @cached_property
    def payments(self) -> DataFrame:
        return cleaning.clean_order_payments(self.text_staged("raw_order_payments"))

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.text_staged("raw_products"))

    @cached_property
    def category_names(self) -> DataFrame:
        return cleaning.clean_category_names(self.text_staged("raw_category_translation"))

    # Mart layer
    @cached_property
    def dim_date(self) -> DataFrame:
        return mart.build_dim_date(self.orders, self.order_items)

    @cached_property
    def dim_product_cat(self) -> DataFrame:
        return mart.build_dim_product_cat(self.products, self.category_names)

    @cached_property
    def dim_status_order(self) -> DataFrame:
        return mart.build_dim_status_order(self.orders)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return mart.build_dim_customers(self.t_customers)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return mart.build_fact_orders(
            self.orders,
            self.order_items,
            self.dim_status_order,
            self.dim_product_cat,
            self.customers,
        )
