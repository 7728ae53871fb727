"""Sources and sinks: raw exports, staging, CSV, layered Parquet, JDBC."""

from starmart.sources.csv import read_csv, read_csv_text, write_csv
from starmart.sources.jdbc import jdbc_roundtrip, read_jdbc, write_jdbc
from starmart.sources.raw import RAW_DATASETS, STAGING_TABLES, RawExports, raw_path, read_raw
from starmart.sources.staging import infer_types, inferred_types_frame, stage
from starmart.sources.store import LAYERS, LayerStore, WriteResult

__all__ = [
    "LAYERS",
    "RAW_DATASETS",
    "STAGING_TABLES",
    "LayerStore",
    "RawExports",
    "WriteResult",
    "infer_types",
    "inferred_types_frame",
    "jdbc_roundtrip",
    "raw_path",
    "read_csv",
    "read_csv_text",
    "read_jdbc",
    "read_raw",
    "stage",
    "write_csv",
    "write_jdbc",
]
