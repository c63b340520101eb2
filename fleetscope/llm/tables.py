"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.session import job_table_path

#: Rows sent to a Python worker at once: texts can be long, so fewer than Spark's default.
ROWS_PER_BATCH = 1000


def text_session(spark: SparkSession) -> SparkSession:
    """Keep Arrow batches of whole texts small enough for a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no earlier work.
    """
    spark = frame.sparkSession
    path = job_table_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
