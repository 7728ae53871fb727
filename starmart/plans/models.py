"""Learning from the mart: low review scores and delivery times.

Features are built per order with joins and aggregates (items, payments,
distances), the models are Spark ML pipelines trained on a seeded
split by order id, and each job returns its held-out predictions next to the truth, so
its quality can be measured on orders it never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timefmt import seconds_between
from starmart.plans.geo import haversine_km

# Share of orders held out for evaluation, and the split seed.
HOLDOUT_FRACTION = 0.2
SPLIT_SEED = 42


def _days(start: str, end: str):
    return seconds_between(start, end) / 86400.0


def _item_features(t_order_items: DataFrame) -> DataFrame:
    return t_order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_items"),
        F.count_distinct("product_id").cast("double").alias("n_products"),
        F.count_distinct("seller_id").cast("double").alias("n_sellers"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("items_value"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight_value"),
    )


def _payment_features(t_order_payments: DataFrame) -> DataFrame:
    return t_order_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_payments"),
        F.sum("payment_value").alias("paid_value"),
        F.max("payment_installments").cast("double").alias("max_installments"),
        F.max(F.when(F.col("payment_type") == "voucher", 1.0).otherwise(0.0)).alias("used_voucher"),
    )


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and held-out orders, told apart by a hash of their id, so that each is in one part however often the rows are computed."""
    held_out = F.pmod(F.xxhash64("order_id", F.lit(SPLIT_SEED)), F.lit(1000)) < HOLDOUT_FRACTION * 1000
    return df.where(~held_out), df.where(held_out)


def review_features(
    t_orders: DataFrame, t_order_items: DataFrame, t_order_payments: DataFrame, raw_order_reviews: DataFrame
) -> DataFrame:
    """One row per reviewed order: its features and whether a review was low."""
    labels = raw_order_reviews.groupBy("order_id").agg(
        F.max(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("label")
    )
    orders = t_orders.groupBy("order_id").agg(
        F.min("order_status").alias("status"),
        F.max(_days("order_purchase_timestamp", "order_delivered_customer_date")).alias("lead_days"),
        F.max(_days("order_estimated_delivery_date", "order_delivered_customer_date")).alias("days_late"),
        F.max(_days("order_purchase_timestamp", "order_approved_at")).alias("approve_days"),
        F.max(F.col("order_delivered_customer_date").isNotNull().cast("double")).alias("delivered"),
    )
    features = (
        labels.join(orders, "order_id", "inner")
        .join(_item_features(t_order_items), "order_id", "left")
        .join(_payment_features(t_order_payments), "order_id", "left")
    )
    numeric = [c for c in features.columns if c not in ("order_id", "label", "status")]
    return features.fillna(0.0, subset=numeric).fillna("unknown", subset=["status"])


def review_score_model(features: DataFrame) -> DataFrame:
    """Held-out orders with the true low-review flag and the predicted one."""
    numeric = [c for c in features.columns if c not in ("order_id", "label", "status")]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="status", outputCol="status_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["status_idx"], outputCols=["status_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=numeric + ["status_vec"], outputCol="features", handleInvalid="keep"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, seed=SPLIT_SEED),
        ]
    )
    train, test = _split(features)
    scored = pipeline.fit(train).transform(test)
    return scored.select(
        "order_id",
        F.col("label").cast("int").alias("is_low_review"),
        vector_to_array("probability")[1].alias("p_low_review"),
        F.col("prediction").cast("int").alias("predicted_low_review"),
    )


def delivery_features(
    t_orders: DataFrame,
    t_order_items: DataFrame,
    raw_customers: DataFrame,
    raw_sellers: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """One row per delivered order: its features and days to delivery."""
    delivered = (
        t_orders.filter(
            F.col("order_delivered_customer_date").isNotNull() & F.col("order_purchase_timestamp").isNotNull()
        )
        .groupBy("order_id")
        .agg(
            F.max(_days("order_purchase_timestamp", "order_delivered_customer_date")).alias("label"),
            F.min("order_purchase_timestamp").alias("purchased"),
            F.min("customer_id").alias("customer_id"),
        )
    )
    buyers = raw_customers.select(
        "customer_id",
        F.col("customer_zip_code_prefix").alias("buyer_zip"),
        F.col("customer_state").alias("buyer_state"),
    ).dropDuplicates(["customer_id"])
    points = centroids.select("zip_code_prefix", "lat", "lng")
    lines = (
        t_order_items.select("order_id", "seller_id", "price", "freight_value")
        .join(raw_sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip")), "seller_id", "left")
        .join(points.withColumnRenamed("zip_code_prefix", "seller_zip"), "seller_zip", "left")
        .withColumnRenamed("lat", "s_lat")
        .withColumnRenamed("lng", "s_lng")
    )
    with_buyer = (
        delivered.join(buyers, "customer_id", "left")
        .join(points.withColumnRenamed("zip_code_prefix", "buyer_zip"), "buyer_zip", "left")
        .withColumnRenamed("lat", "b_lat")
        .withColumnRenamed("lng", "b_lng")
    )
    per_order = (
        with_buyer.join(lines, "order_id", "inner")
        .withColumn("distance_km", haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("b_lat"), F.col("b_lng")))
        .groupBy("order_id", "label", "purchased", "buyer_state")
        .agg(
            F.avg("distance_km").alias("distance_km"),
            F.count(F.lit(1)).cast("double").alias("n_items"),
            F.count_distinct("seller_id").cast("double").alias("n_sellers"),
            F.coalesce(F.sum("price"), F.lit(0.0)).alias("items_value"),
            F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight_value"),
        )
    )
    return per_order.select(
        "order_id",
        "label",
        F.coalesce("distance_km", F.lit(-1.0)).alias("distance_km"),
        "n_items",
        "n_sellers",
        "items_value",
        "freight_value",
        F.month("purchased").cast("double").alias("purchase_month"),
        F.dayofweek("purchased").cast("double").alias("purchase_weekday"),
        F.coalesce("buyer_state", F.lit("unknown")).alias("buyer_state"),
    )


def delivery_time_model(features: DataFrame) -> DataFrame:
    """Held-out delivered orders with true and predicted days to delivery."""
    numeric = [c for c in features.columns if c not in ("order_id", "label", "buyer_state")]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="buyer_state", outputCol="state_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["state_idx"], outputCols=["state_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=numeric + ["state_vec"], outputCol="features", handleInvalid="keep"),
            GBTRegressor(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, seed=SPLIT_SEED),
        ]
    )
    train, test = _split(features)
    scored = pipeline.fit(train).transform(test)
    return scored.select(
        "order_id",
        F.col("label").alias("actual_days"),
        F.col("prediction").alias("predicted_days"),
    )
