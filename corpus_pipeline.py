"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All but the last return the
columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import jobs
from fleetscope.llm.near_duplicates import near_duplicate_groups, text_id
from fleetscope.llm.packing import packed_documents
from fleetscope.llm.pseudonyms import pseudonymized
from fleetscope.llm.quality import quality_scores
from fleetscope.llm.tables import stored
from fleetscope.llm.toxicity import toxicity_scores


#: Stages' own columns beside those of the documents, which may have any other name.
SCORE, TEXT_ID = "__score", "__text_id"


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of good quality."""
    scored = quality_scores(docs, jobs.labels_to_learn(spark, data_dir, "quality"), SCORE)
    return scored.where(F.col(SCORE) >= jobs.GOOD_QUALITY).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    scored = toxicity_scores(docs, jobs.labels_to_learn(spark, data_dir, "toxic"), SCORE)
    return scored.where(F.col(SCORE) < jobs.TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by shingles of five words.

    Of rows with equal doc_id and text one stays, if it repeats no earlier document. Rows
    that share only their doc_id are judged each by its text. Documents without words and
    rows without doc_id are near nothing and stay.
    """
    row = ["doc_id", TEXT_ID]
    groups = near_duplicate_groups(docs).where("doc_id is not null").withColumnRenamed("text_id", TEXT_ID)
    known = groups.groupBy(row).agg(F.min("kept").alias("first"), F.count("*").alias("rows"))
    other = stored(known.where("not first or rows > 1"), "repeated-documents")  # all but single documents that stay
    named = docs.withColumn(TEXT_ID, text_id(F.col("text")))
    repeated = named.join(other.where("first"), row, "left_semi").dropDuplicates(row)
    return named.join(other, row, "left_anti").select(docs.columns).unionByName(repeated.select(docs.columns))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return pseudonymized(docs, jobs.pseudonym_key(spark)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packed_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
