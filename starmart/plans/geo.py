"""Geography: zip-prefix centroids, shipping distances and delivery regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Mean Earth radius in kilometres, for great-circle distances.
EARTH_RADIUS_KM = 6371.0


def zip_centroids(raw_geolocation: DataFrame) -> DataFrame:
    """Per zip prefix: mean point, number of points and most frequent city.

    Points are first summed per (prefix, city), so the prefix-level step
    meets one row per spelling; ties between spellings go to the least one
    in byte order.
    """
    per_city = raw_geolocation.groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), F.col("geolocation_city").alias("city")
    ).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("geolocation_lat").alias("__lat"),
        F.sum("geolocation_lng").alias("__lng"),
    )
    return per_city.groupBy("zip_code_prefix").agg(
        (F.sum("__lat") / F.sum("__n")).alias("lat"),
        (F.sum("__lng") / F.sum("__n")).alias("lng"),
        F.sum("__n").cast("long").alias("n_points"),
        F.min_by("city", F.struct(-F.col("__n"), F.col("city"))).alias("city"),
    )


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))


def order_shipping_distance(
    raw_order_items: DataFrame,
    raw_orders: DataFrame,
    raw_customers: DataFrame,
    raw_sellers: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """Per item line: great-circle distance between seller and buyer zip centroids.

    Lines are de-duplicated first; sellers, buyers and centroids are reduced
    to one row per key and value before they meet the lines.
    """
    lines = raw_order_items.select("order_id", "order_item_id", "seller_id").distinct()
    orders = raw_orders.select("order_id", "customer_id").distinct()
    buyers = raw_customers.select(
        "customer_id", F.col("customer_zip_code_prefix").alias("customer_zip")
    ).filter(F.col("customer_zip").isNotNull()).distinct()
    sellers = raw_sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip")).filter(
        F.col("seller_zip").isNotNull()
    ).distinct()
    cpts = centroids.select(
        F.col("zip_code_prefix").alias("customer_zip"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")
    )
    spts = centroids.select(
        F.col("zip_code_prefix").alias("seller_zip"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")
    )
    joined = (
        lines.join(orders, "order_id", "inner")
        .join(buyers, "customer_id", "inner")
        .join(sellers, "seller_id", "inner")
        .join(cpts, "customer_zip", "inner")
        .join(spts, "seller_zip", "inner")
    )
    return joined.select(
        "order_id",
        "order_item_id",
        "seller_id",
        "customer_zip",
        "seller_zip",
        haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng")).alias("distance_km"),
    ).distinct()


def _cell(lat: Column, lng: Column, width: float) -> list[Column]:
    """The cube of ``width`` km that holds a point of the globe."""
    phi, lmb = F.radians(lat), F.radians(lng)
    place = F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)
    return [F.floor(axis * EARTH_RADIUS_KM / width).alias(name) for name, axis in zip("xyz", place)]


def sellers_within_radius(raw_customers: DataFrame, raw_sellers: DataFrame, centroids: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Per buyer zip prefix with a known place: its buyers, the sellers at most ``radius_km`` away and the nearest one's distance.

    Sellers of a zip share its place, so they are counted per zip first. The globe
    is cut into cubes as wide as the radius: whatever is near lies in the same or a neighbouring cube, also at the
    poles and the date line. Seller zips are copied to the 27 cubes around them and meet buyer zips by equal cube.
    """
    located = centroids.select("zip_code_prefix", "lat", "lng").where("zip_code_prefix is not null and lat is not null and lng is not null")
    buyers = raw_customers.groupBy(F.col("customer_zip_code_prefix").alias("zip_code_prefix")).agg(F.count_distinct("customer_unique_id").alias("n_buyers"))
    sellers = raw_sellers.groupBy(F.col("seller_zip_code_prefix").alias("zip_code_prefix")).agg(F.count(F.lit(1)).alias("here"))
    buyers = buyers.join(located, "zip_code_prefix").select("*", *_cell(F.col("lat"), F.col("lng"), radius_km))
    sellers = sellers.join(located, "zip_code_prefix").select("here", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"), *_cell(F.col("lat"), F.col("lng"), radius_km))
    for axis in "xyz":
        sellers = sellers.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    km = haversine_km(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng"))
    near = buyers.join(sellers, ["x", "y", "z"]).select("zip_code_prefix", "here", km.alias("km")).where(F.col("km") <= radius_km)
    found = near.groupBy("zip_code_prefix").agg(F.sum("here").alias("n_sellers"), F.min("km").alias("nearest_km"))
    return buyers.join(found, "zip_code_prefix", "left").select("zip_code_prefix", "n_buyers", F.coalesce("n_sellers", F.lit(0)).cast("long").alias("n_sellers"), "nearest_km")


def geolocation_city_variants(raw_geolocation: DataFrame) -> DataFrame:
    """Zip prefixes spelled with more than one city name, with each spelling's rows.

    Rows are counted per (prefix, spelling) first; the window then holds one
    row per spelling of a prefix.
    """
    per_city = raw_geolocation.groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), F.col("geolocation_city").alias("city")
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("zip_code_prefix"))
    return per_city.withColumn("__spellings", spellings).filter(F.col("__spellings") >= 2).drop("__spellings")


def geolocation_zip_clusters(centroids: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Group zip centroids into ``k`` regional delivery clusters with k-means.

    Centres move until assignments are stable: then no centre moves further
    than rounding. Points are
    clustered on unit-sphere coordinates, so distances respect the globe.
    Returns each prefix with its cluster and the cluster's centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    lat, lng = F.radians("lat"), F.radians("lng")
    points = centroids.select(
        "zip_code_prefix",
        "lat",
        "lng",
        (F.cos(lat) * F.cos(lng)).alias("__x"),
        (F.cos(lat) * F.sin(lng)).alias("__y"),
        F.sin(lat).alias("__z"),
    )
    features = VectorAssembler(inputCols=["__x", "__y", "__z"], outputCol="__features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=2**31 - 1, tol=1e-12, featuresCol="__features", predictionCol="cluster").fit(
        features
    )
    assigned = model.transform(features).select("zip_code_prefix", "lat", "lng", "cluster")
    centres = assigned.groupBy("cluster").agg(
        F.avg("lat").alias("cluster_lat"), F.avg("lng").alias("cluster_lng"), F.count(F.lit(1)).alias("cluster_size")
    )
    return assigned.join(F.broadcast(centres), "cluster", "inner").select(
        "zip_code_prefix", "lat", "lng", F.col("cluster").cast("int").alias("cluster"),
        "cluster_lat", "cluster_lng", "cluster_size",
    )


def delivery_region_lateness(
    lead_times: DataFrame, raw_orders: DataFrame, raw_customers: DataFrame, centroids: DataFrame, k: int = 8, seed: int = 7
) -> DataFrame:
    """Per region of buyers, its centre and zip prefixes, delivered orders and the share that came late.

    Regions group the zip centroids by straight-line distance in degrees, until
    stable. An order counts once in each region its buyer's zips are in; orders
    whose buyer has no known place are counted in a row without a region.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = centroids.select(F.col("zip_code_prefix").alias("zip"), "lat", "lng").where("lat is not null and lng is not null")
    points = VectorAssembler(inputCols=["lat", "lng"], outputCol="point").transform(points)
    means = KMeans(k=k, seed=seed, maxIter=2**31 - 1, tol=1e-12, featuresCol="point", predictionCol="region_id").fit(points)
    zips = means.transform(points).select("zip", "lat", "lng", "region_id")
    regions = zips.groupBy("region_id").agg(
        F.avg("lat").alias("centre_lat"), F.avg("lng").alias("centre_lng"), F.count(F.lit(1)).alias("n_zips")
    )
    buyers = raw_customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip")).distinct()
    placed = buyers.join(zips.select("zip", "region_id"), "zip", "left").select("customer_id", "region_id").distinct()
    orders = raw_orders.select("order_id", "customer_id").distinct().join(placed, "customer_id", "left")
    orders = orders.select("order_id", "region_id").distinct()
    delivered = lead_times.groupBy("order_id").agg(F.max(F.coalesce("late", F.lit(False))).alias("late"))
    counts = delivered.join(orders, "order_id").groupBy(F.col("region_id").alias("region")).agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if("late").alias("late_orders")
    )
    return regions.join(counts, F.col("region_id").eqNullSafe(F.col("region")), "full").select(
        F.coalesce("region_id", "region").cast("int").alias("region_id"),
        "centre_lat",
        "centre_lng",
        "n_zips",
        F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
        F.coalesce("late_orders", F.lit(0)).cast("long").alias("late_orders"),
        (F.col("late_orders") / F.col("delivered")).alias("late_share"),
    )


# Reference SQL (DuckDB, over one view per raw export) --------------------------

_CENTROIDS_CTES = """c AS (SELECT geolocation_zip_code_prefix AS z, geolocation_city AS city, count(*) AS n
      FROM raw_geolocation GROUP BY geolocation_zip_code_prefix, geolocation_city),
best AS (SELECT z, city FROM (SELECT z, city, row_number() OVER (PARTITION BY z ORDER BY n DESC, city ASC) AS rn
                             FROM c) r WHERE rn = 1),
pts AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
               count(*) AS n FROM raw_geolocation GROUP BY geolocation_zip_code_prefix),
centroids AS (SELECT pts.z AS zip_code_prefix, lat, lng, CAST(n AS BIGINT) AS n_points, best.city
              FROM pts JOIN best ON pts.z = best.z)"""

ZIP_CENTROIDS_SQL = f"WITH {_CENTROIDS_CTES}\nSELECT * FROM centroids"

ORDER_SHIPPING_DISTANCE_SQL = f"""WITH {_CENTROIDS_CTES}
SELECT DISTINCT l.order_id, l.order_item_id, l.seller_id, b.customer_zip, s.seller_zip,
       2 * 6371.0 * asin(sqrt(pow(sin(radians(sp.lat - cp.lat) / 2), 2)
                              + cos(radians(cp.lat)) * cos(radians(sp.lat)) * pow(sin(radians(sp.lng - cp.lng) / 2), 2)))
         AS distance_km
FROM (SELECT DISTINCT order_id, order_item_id, seller_id FROM raw_order_items) l
JOIN (SELECT DISTINCT order_id, customer_id FROM raw_orders) o ON l.order_id = o.order_id
JOIN (SELECT DISTINCT customer_id, customer_zip_code_prefix AS customer_zip FROM raw_customers
      WHERE customer_zip_code_prefix IS NOT NULL) b ON o.customer_id = b.customer_id
JOIN (SELECT DISTINCT seller_id, seller_zip_code_prefix AS seller_zip FROM raw_sellers
      WHERE seller_zip_code_prefix IS NOT NULL) s ON l.seller_id = s.seller_id
JOIN centroids cp ON cp.zip_code_prefix = b.customer_zip
JOIN centroids sp ON sp.zip_code_prefix = s.seller_zip"""

GEOLOCATION_CITY_VARIANTS_SQL = """SELECT z AS zip_code_prefix, city, CAST(n AS BIGINT) AS n_rows
FROM (SELECT geolocation_zip_code_prefix AS z, geolocation_city AS city, count(*) AS n,
             count(*) OVER (PARTITION BY geolocation_zip_code_prefix) AS k
      FROM raw_geolocation GROUP BY geolocation_zip_code_prefix, geolocation_city) v
WHERE k >= 2"""
