"""Typed scans of telemetry exports and redelivery handling."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from fleetscope.sources.schemas import ROW_KEYS, SCHEMAS


#: CSV exports quote a value that holds a quote, a comma or a line break, and double the
#: quotes inside it; white space is part of a value.
CSV = {"header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


QUOTED_NOTHING = "\0"


def _nested(schema: StructType) -> dict[str, DataType]:
    return {f.name: f.dataType for f in schema.fields if isinstance(f.dataType, ArrayType | StructType)}


def read_snapshot(spark: SparkSession, kind: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one kind of telemetry export (Parquet, CSV or JSON) with its fixed schema.

    CSV has no lists and structures: there, these columns hold JSON text."""
    schema = SCHEMAS[kind]
    if fmt != "csv":
        return spark.read.schema(schema).format(fmt).load(path)
    nested = _nested(schema)
    flat = StructType([StructField(f.name, StringType() if f.name in nested else f.dataType) for f in schema.fields])
    # read apart from a missing value, which has no quotes
    rows = spark.read.schema(flat).options(**CSV, emptyValue=QUOTED_NOTHING).csv(path)
    texts = {f.name: F.when(F.col(f.name) == QUOTED_NOTHING, "").otherwise(F.col(f.name)) for f in schema.fields if f.dataType == StringType()}
    return rows.withColumns(texts | {name: F.from_json(name, kept) for name, kept in nested.items()})


def write_snapshot(rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write telemetry rows to a new folder so that ``read_snapshot`` returns them unchanged."""
    times = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    if fmt == "csv":
        flat = rows.withColumns({name: F.to_json(name, {"ignoreNullFields": "false"}) for name in _nested(rows.schema)})
        flat.write.options(**CSV, **times).csv(path)
    else:
        rows.write.options(**times if fmt == "json" else {}).format(fmt).save(path)


def table_path(data_dir: str, kind: str) -> str:
    return os.path.join(data_dir, f"{kind}.parquet")


def arrival_pattern(data_dir: str, kind: str) -> str:
    """File pattern of one kind's export files in a landing folder, as a stream
    source: every file named ``<kind>*.parquet`` that arrives there is picked up."""
    return os.path.join(data_dir, f"{kind}*.parquet")


def read_table(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read ``<data_dir>/<kind>.parquet`` with the declared schema of ``kind``."""
    return read_snapshot(spark, kind, table_path(data_dir, kind))


def drop_redelivered(df: DataFrame, kind: str) -> DataFrame:
    """Keep one row of every group of redelivered copies.

    Copies agree on the row key of their kind, so the de-duplication shuffles on
    that short key instead of on every column.
    """
    return df.dropDuplicates(ROW_KEYS[kind])
