"""Which past figures a refresh has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.summaries import daily_order_summary
from starmart.sources.store import LayerStore


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days on which two daily order summaries differ, with the figures of both; null where a day is missing."""
    figures = lambda daily, when: daily.select("date_id", F.col("order_quantity").alias(f"quantity_{when}"), F.col("price").alias(f"price_{when}"))
    both = figures(before, "before").join(figures(after, "after"), "date_id", "full")
    same = F.col("quantity_before").eqNullSafe(F.col("quantity_after")) & F.col("price_before").eqNullSafe(F.col("price_after"))
    return both.where(~same).select("date_id", "quantity_before", "quantity_after", "price_before", "price_after")


def report_changes(store: LayerStore) -> DataFrame:
    """Compare the refreshed mart's daily figures with those stored at the last report, and store them for the next.

    Call it after each refresh. The first time, every day is new. Figures and report
    are shown together, so a run that stops in between can be repeated.
    """
    figures = store.replace(daily_order_summary(store.read("dm", "fact_orders")), "reports", "daily_figures", publish=False)
    after = store.spark.read.parquet(figures.path)
    before = store.read("reports", "daily_figures") if store.exists("reports", "daily_figures") else after.limit(0)
    report = store.replace(changed_days(before, after), "reports", "changed_days", publish=False)
    store.publish(report, figures)
    return store.read("reports", "changed_days")
