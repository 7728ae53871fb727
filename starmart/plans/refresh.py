"""Loading and refreshing the three layers: raw exports to staging (stg), to
cleaned (cln), to the star schema (dm).

Every step writes one table through :class:`LayerStore`, and every later step
reads what the earlier one wrote, so each layer is a restart point. A replace
commits a new version of the table atomically; a refresh that stops part-way
leaves each table at its previous or its new complete contents, and running
it again rebuilds every table from the raw exports.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.plans import mart
from starmart.plans.cleaning import CLEANERS
from starmart.plans.reference_sql import RAW_SCHEMAS, nz, with_cleaned
from starmart.sources.raw import RAW_DATASETS, STAGING_TABLES, read_raw
from starmart.sources.staging import infer_types_many, stage
from starmart.sources.store import LayerStore, WriteResult

# Called with (layer, table_name) before each table is written.
ProgressHook = Callable[[str, str], None]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)


def _notify(hook: ProgressHook | None, layer: str, table: str) -> None:
    if hook is not None:
        hook(layer, table)


def _write_layer(
    store: LayerStore,
    layer: str,
    tables: list[tuple[str, Callable[[], DataFrame]]],
    on_table: ProgressHook | None,
    parallel: bool,
) -> list[WriteResult]:
    """Write independent tables of one layer, optionally as concurrent jobs.

    Tables of a layer do not read each other, so their Spark jobs can share
    the cluster at once; results come back in the order given. The first
    failure is raised after the writes already running have finished.
    """

    def write(item: tuple[str, Callable[[], DataFrame]]) -> WriteResult:
        table, build = item
        _notify(on_table, layer, table)
        return store.replace(build(), layer, table)

    if not parallel or len(tables) < 2:
        return [write(t) for t in tables]
    with ThreadPoolExecutor(max_workers=min(len(tables), 8)) as pool:
        futures = [pool.submit(write, t) for t in tables]
        return [f.result() for f in futures]


def ingest_to_staging(
    spark: SparkSession,
    source_dir: str,
    dataset: str,
    store: LayerStore,
    fmt: str = "parquet",
    on_table: ProgressHook | None = None,
    table: str | None = None,
    types: dict[str, str] | None = None,
    multi_line: bool = True,
) -> WriteResult:
    """Load one named raw dataset into a staging table, replacing rows and schema.

    ``table`` names the staging table; by default it is the dataset's usual
    staging table (``raw_orders`` to ``stg_orders``, ...). ``types`` gives text
    columns their SQL types by name, and those it leaves out stay text; without
    it types are inferred, which reads the data once more. ``multi_line`` says
    whether CSV fields can hold line breaks.
    """
    raw = read_raw(spark, source_dir, dataset, fmt, multi_line)
    target = table or STAGING_TABLES.get(dataset) or f"stg_{dataset.removeprefix('raw_')}"
    if types is None:
        types = infer_types_many({dataset: raw})[dataset]
    elif unknown := sorted(types.keys() - set(raw.columns)):
        raise ValueError(f"{dataset} has no columns {unknown}")
    return _write_layer(store, "stg", [(target, partial(stage, raw, types))], on_table, parallel=False)[0]


def ingest_all_datasets(
    spark: SparkSession,
    source: str | Mapping[str, DataFrame],
    store: LayerStore,
    datasets: Iterable[str] = RAW_DATASETS,
    fmt: str = "parquet",
    on_table: ProgressHook | None = None,
    parallel: bool = True,
    single_line: Collection[str] = (),
) -> list[WriteResult]:
    """Load raw datasets into their staging tables (a rerun replaces them).

    ``source`` is a folder of exports, or the exports themselves by name. The
    types of all datasets are inferred in one job, then the tables are
    written. ``single_line`` names the CSV datasets without line breaks inside
    fields, whose files can be split across tasks.
    """
    raw = {d: read_raw(spark, source, d, fmt, d not in single_line) if isinstance(source, str) else source[d] for d in datasets}
    types = infer_types_many(raw)
    tables = [(STAGING_TABLES[d], partial(stage, raw[d], types[d])) for d in raw]
    return _write_layer(store, "stg", tables, on_table, parallel)


def append_to_staging(batch: DataFrame, store: LayerStore, table: str) -> WriteResult:
    """Stage a further raw batch and append it, matching columns by name.

    A batch with a column the table lacks is rejected and nothing is
    written; a column the batch lacks is null in its rows; repeated rows stay.
    """
    return store.append(stage(batch), "stg", table)


def _cleaned_tables(store: LayerStore) -> dict[str, Callable[[], DataFrame]]:
    """Each cleaned table with what builds it from the stored staging tables."""
    return {
        cln_table: partial(lambda c, t: c(store.read("stg", t)), cleaner, stg_table)
        for stg_table, (cln_table, cleaner) in CLEANERS.items()
    }


def _dimensions(store: LayerStore) -> dict[str, Callable[[], DataFrame]]:
    """Each dimension with what builds it from the stored cleaned tables."""
    cln = partial(store.read, "cln")
    return {
        "dim_date": lambda: mart.build_dim_date(cln("t_orders"), cln("t_order_items")),
        "dim_product_cat": lambda: mart.build_dim_product_cat(cln("t_products"), cln("t_product_cat_name_translation")),
        "dim_status_order": lambda: mart.build_dim_status_order(cln("t_orders")),
        "dim_customers": lambda: mart.build_dim_customers(cln("t_customers")),
    }


def write_fact(
    store: LayerStore, statuses: DataFrame, build: Callable[[DataFrame], DataFrame], on_table: ProgressHook | None = None
) -> list[WriteResult]:
    """Replace the status dimension and the fact, and show them together.

    Status keys are renumbered on each run, so ``build`` makes the fact from the
    keys as written before readers see either.
    """
    _notify(on_table, "dm", "dim_status_order")
    status = store.replace(statuses, "dm", "dim_status_order", publish=False)
    _notify(on_table, "dm", "fact_orders")
    fact = store.replace(build(store.spark.read.parquet(status.path)), "dm", "fact_orders", publish=False)
    store.publish(status, fact)
    return [status, fact]


def _write_stored_fact(store: LayerStore, on_table: ProgressHook | None) -> list[WriteResult]:
    """Replace the status dimension and the fact from the stored tables before them."""

    def build(statuses: DataFrame) -> DataFrame:
        orders, items = store.read("cln", "t_orders"), store.read("cln", "t_order_items")
        return mart.build_fact_orders(orders, items, statuses, store.read("dm", "dim_product_cat"), store.read("dm", "dim_customers"))

    return write_fact(store, _dimensions(store)["dim_status_order"](), build, on_table)


def clean_layer(
    store: LayerStore, on_table: ProgressHook | None = None, parallel: bool = True
) -> list[WriteResult]:
    """Rebuild the six cleaned tables from the staged ones."""
    return _write_layer(store, "cln", list(_cleaned_tables(store).items()), on_table, parallel)


def mart_layer(
    store: LayerStore, on_table: ProgressHook | None = None, parallel: bool = True
) -> list[WriteResult]:
    """Rebuild the four dimensions and the fact against the new dimensions."""
    dims = [(name, build) for name, build in _dimensions(store).items() if name != "dim_status_order"]
    return _write_layer(store, "dm", dims, on_table, parallel) + _write_stored_fact(store, on_table)


def rebuild_table(store: LayerStore, table: str) -> list[WriteResult]:
    """Rebuild one cleaned or mart table from the stored tables before it.

    All other tables stay as they are, even outdated ones; only the fact brings
    the status dimension with it. An unknown name or a missing input fails and
    changes nothing.
    """
    if table == "fact_orders":
        return _write_stored_fact(store, None)
    for layer, tables in (("cln", _cleaned_tables(store)), ("dm", _dimensions(store))):
        if table in tables:
            return [store.replace(tables[table](), layer, table)]
    raise ValueError(f"no cleaned or mart table is named {table!r}")


def refresh_mart(
    spark: SparkSession,
    source: str | Mapping[str, DataFrame],
    store: LayerStore,
    fmt: str = "parquet",
    on_table: ProgressHook | None = None,
    parallel: bool = True,
    single_line: Collection[str] = (),
) -> list[WriteResult]:
    """Rebuild all three layers from the raw exports (a folder, or DataFrames by name), in order.

    Staging for the nine datasets, the six cleaners, the four dimensions and
    last the fact: 20 tables, each one Spark write. Within a layer the
    writes are independent and run as concurrent jobs unless ``parallel``
    is false; each layer starts after the previous one has committed.
    """
    results = ingest_all_datasets(spark, source, store, fmt=fmt, on_table=on_table, parallel=parallel, single_line=single_line)
    results += clean_layer(store, on_table, parallel)
    results += mart_layer(store, on_table, parallel)
    return results


def write_report(spark: SparkSession, results: Iterable[WriteResult]) -> DataFrame:
    """The tables written, as (layer, table_name, row_count) rows."""
    rows = [(r.layer, r.table_name, int(r.row_count)) for r in results]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# Reference SQL (DuckDB, over one view per raw export) --------------------------

INGEST_TO_STAGING_SQL = with_cleaned("SELECT * FROM stg_customers")

INGEST_ALL_DATASETS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{stg}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {raw}"
    for raw, stg in STAGING_TABLES.items()
)

STAGING_APPEND_SQL = with_cleaned("SELECT * FROM stg_order_payments UNION ALL SELECT * FROM stg_order_payments")


REVIEWS_CSV_ROUNDTRIP_SQL = (
    "SELECT "
    + ", ".join(nz(c) + f" AS {c}" if kind == "string" else c for c, kind in RAW_SCHEMAS["raw_order_reviews"])
    + " FROM raw_order_reviews"
)
