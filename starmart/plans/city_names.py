"""One name for every city, however it is written or misspelled."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.missing import null_if_missing
from starmart.session import checkpoint_dir

# Workers may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A misspelling has at most this share of the rows of the name that it stands for.
TIMES_RARER = 5


def plain_name(city: str) -> str:
    """In lower case, without diacritics or outer white space, inner white space being one space."""
    letters = unicodedata.normalize("NFD", city.lower())
    return " ".join(unicodedata.normalize("NFC", "".join(c for c in letters if not unicodedata.combining(c))).split())


def plain_names(cities: pd.Series) -> pd.Series:
    return cities.map(plain_name)


def city_places(raw_customers: DataFrame, raw_sellers: DataFrame, raw_geolocation: DataFrame) -> DataFrame:
    """State and city of every row of the three exports."""
    places = [(raw_customers, "customer"), (raw_sellers, "seller"), (raw_geolocation, "geolocation")]
    first, second, third = (rows.select(F.col(f"{name}_state").alias("state"), F.col(f"{name}_city").alias("city")) for rows, name in places)
    return first.union(second).union(third)


def misspellings(keys: DataFrame) -> DataFrame:
    """For each key that is a misspelling, the key of its state that it stands for: ``state``, ``key``, ``target``.

    Two names one edit apart share a form: the name itself or the name without
    one of its letters. So names meet by equal form, and only those pairs are compared.
    """
    without = lambda i: F.concat(F.substring("key", F.lit(1), i - 1), F.substring("key", i + 1, F.length("key")))
    shorter = F.when(F.length("key") > 0, F.transform(F.sequence(F.lit(1), F.length("key")), without)).otherwise(F.array().cast("array<string>"))
    forms = keys.select("state", "key", "n", F.explode(F.array_distinct(F.concat(F.array("key"), shorter))).alias("form"))
    others = forms.select("state", "form", F.col("key").alias("target"), F.col("n").alias("more"))
    near = forms.join(others, ["state", "form"]).where((F.col("more") >= F.col("n") * TIMES_RARER) & (F.levenshtein("key", "target") == 1))
    return near.groupBy("state", "key").agg(F.min_by("target", F.struct(-F.col("more"), F.col("target"))).alias("target"))


def final_names(links: DataFrame) -> DataFrame:
    """Follow misspellings of misspellings to the end. Each round doubles the steps taken, and rows grow with every step, so rounds are few."""
    checkpoint_dir(links.sparkSession)
    while True:
        links = links.checkpoint()
        further = links.select("state", F.col("key").alias("target"), F.col("target").alias("next"))
        joined = links.join(further, ["state", "target"], "left")
        if joined.where("next is not null").isEmpty():
            return links
        links = joined.select("state", "key", F.coalesce("next", "target").alias("target"))


def city_name_canonical(places: DataFrame) -> DataFrame:
    """For each city as written in ``places`` (``state``, ``city``), its rows and the one name of that city.

    Rows without state or city are left out. A name is a misspelling if one inserted, deleted or replaced
    letter turns it into another of its state that has at least five times its rows. The city
    takes the most frequent writing of the name found, ties going to the least.
    """
    known = places.select(null_if_missing("state").alias("state"), null_if_missing("city").alias("city")).where("state is not null and city is not null")
    checkpoint_dir(places.sparkSession)
    counted = known.groupBy("state", "city").agg(F.count(F.lit(1)).alias("n_rows"))
    written = counted.withColumn("key", F.pandas_udf(plain_names, "string")("city")).checkpoint()
    keys = written.groupBy("state", "key").agg(
        F.sum("n_rows").alias("n"), F.min_by("city", F.struct(-F.col("n_rows"), F.col("city"))).alias("city_name")
    )
    names = keys.select("state", F.col("key").alias("target"), "city_name")
    named = written.join(final_names(misspellings(keys)), ["state", "key"], "left").withColumn("target", F.coalesce("target", "key"))
    return named.join(names, ["state", "target"]).select("state", "city", "city_name", "n_rows")
