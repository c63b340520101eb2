"""Bounded training samples and folds shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.tables import stored

#: Candidates for each place in a sample.
SPARE = 2


def fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Whole texts of at most `most` labelled documents of each class (text, label).

    `labels` has doc_id and label, and holds only rows to learn from. The choice goes by
    a hash of doc_id, so it is the same in every run. Rows without id or label count for
    nothing; a repeated id counts once, with its highest label.

    The lowest hashes of a class are chosen. They are ranked among the lowest `SPARE`
    times `most` or so, which its size tells, so ranking stays small for any class.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    order = Window.partitionBy("label").orderBy("hash", "doc_id")
    # only ids of documents at hand count towards the bound
    present = stored(known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").withColumn("hash", F.xxhash64("doc_id")), "labelled")
    sizes = F.broadcast(present.groupBy("label").agg(F.count("*").alias("size")))  # one row for each class
    low = present.join(sizes, "label").where((F.col("hash") / 2.0**64 + 0.5) * F.col("size") <= SPARE * most + 100)
    chosen = low.select("doc_id", "label", "hash").withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).select("doc_id", "label")
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), "sample")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))
