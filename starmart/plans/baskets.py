"""Products that are often bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir


def frequent_baskets(raw_order_items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Every set of two or more products that at least ``min_orders`` orders contain whole, with its lift.

    Sets are grown on frequent-pattern trees, which merge equal beginnings of
    baskets before the shuffle; no task lists the pairs of an order. Baskets
    are first cut to what can be in such a set: products that enough orders
    hold beside another one. Only the list of these products passes the driver, never baskets.
    """
    lines = raw_order_items.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct()
    single = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    n_baskets = lines.agg(F.count_distinct("order_id").alias("n_baskets"))

    shared = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    together = lines.join(shared, "order_id", "left_semi")
    common = together.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    baskets = together.join(common, "product_id", "left_semi").groupBy("order_id").agg(F.collect_list("product_id").alias("items")).where("size(items) > 1")
    checkpoint_dir(baskets.sparkSession)
    baskets = baskets.checkpoint()  # read several times
    # The least support is a share of the baskets; half an order less keeps rounding from raising it.
    share = (min_orders - 0.5) / max(baskets.count(), min_orders)
    sets = FPGrowth(minSupport=share).fit(baskets).freqItemsets.where("size(items) > 1")

    sets = sets.select(F.array_join(F.array_sort("items"), ",").alias("products"), "items", F.col("freq").alias("n_orders"))
    chance = sets.select("products", "n_orders", F.explode("items").alias("product_id")).join(single, "product_id").join(F.broadcast(n_baskets))
    return chance.groupBy("products", "n_orders").agg(
        F.count(F.lit(1)).cast("int").alias("n_products"),
        (F.col("n_orders") / F.first("n_baskets") / F.product(F.col("n") / F.col("n_baskets"))).alias("lift"),
    ).select("products", "n_products", F.col("n_orders").cast("long").alias("n_orders"), "lift")
