"""The raw exports and where they are staged.

A source folder holds one file (or folder) per raw dataset, named after the
dataset: ``<source_dir>/raw_orders.parquet`` or ``<source_dir>/raw_orders.csv``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

# Raw dataset name -> staging table it is loaded into.
STAGING_TABLES: dict[str, str] = {
    "raw_customers": "stg_customers",
    "raw_geolocation": "stg_geolocation",
    "raw_order_items": "stg_order_items",
    "raw_order_payments": "stg_order_payments",
    "raw_order_reviews": "stg_order_reviews",
    "raw_orders": "stg_orders",
    "raw_category_translation": "stg_product_cat_name_translation",
    "raw_products": "stg_products",
    "raw_sellers": "stg_sellers",
}

RAW_DATASETS: tuple[str, ...] = tuple(STAGING_TABLES)


def raw_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of a raw dataset inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Read one raw dataset as it is.

    ``fmt`` is ``parquet`` or ``csv``; CSV goes through the project's reader
    (header, quoted multi-line fields, long rows rejected) without typing.
    Without ``multi_line`` a CSV file is split across tasks, and no field may
    hold a line break.
    """
    path = raw_path(source_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        from starmart.sources.csv import read_csv_text

        return read_csv_text(spark, path, multi_line)
    raise ValueError(f"unsupported raw format: {fmt}")


class RawExports(Mapping[str, DataFrame]):
    """Lazy handles on raw datasets, by name.

    Built either from a source folder or from DataFrames prepared elsewhere,
    so every job can run on any origin of the same exports. A dataset of a
    folder is opened on first use only.
    """

    def __init__(self, frames: Mapping[str, DataFrame | Callable[[], DataFrame]]):
        self._frames = dict(frames)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        source_dir: str,
        names: Iterable[str] = RAW_DATASETS,
        fmt: str = "parquet",
    ) -> RawExports:
        return cls({name: partial(read_raw, spark, source_dir, name, fmt) for name in names})

    def __getitem__(self, name: str) -> DataFrame:
        try:
            frame = self._frames[name]
        except KeyError:
            raise KeyError(f"raw dataset {name!r} is not loaded") from None
        if not isinstance(frame, DataFrame):
            frame = frame()
            self._frames[name] = frame
        return frame

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)
