"""Jobs that apply the corpus operators to a folder of corpus tables.

Each job takes (spark, data_dir) and returns one row per document, piece or search
result of the whole table; texts themselves are replaced by digests where a reader
only has to compare them.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.bpe import encoded_documents
from fleetscope.llm.language import predicted_languages
from fleetscope.llm.lexical_search import ranked_documents
from fleetscope.llm.licenses import license_notices
from fleetscope.llm.manifest import merkle_manifest
from fleetscope.llm.near_duplicates import near_duplicate_groups
from fleetscope.llm.packing import packed_documents
from fleetscope.llm.pseudonyms import pseudonymized
from fleetscope.llm.quality import quality_scores
from fleetscope.llm.repeated_passages import without_repeated_passages
from fleetscope.llm.spot_signatures import edited_fingerprints
from fleetscope.llm.top_k import nearest_vectors
from fleetscope.llm.toxicity import toxicity_scores
from fleetscope.llm.training import fold

#: Scores from which a document counts as of good quality, and as toxic.
GOOD_QUALITY = 0.3
TOXIC = 0.5
#: Session setting with the secret key of pseudonyms.
PSEUDONYM_KEY = "spark.fleetscope.pseudonymKey"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key in `PSEUDONYM_KEY`; unset, a new one, so that nothing leads back."""
    return spark.conf.get(PSEUDONYM_KEY, "").encode() or secrets.token_bytes(32)


def labels_to_learn(spark: SparkSession, data_dir: str, column: str, apart: Column | None = None) -> DataFrame:
    """doc_id and label of the labelled documents but for those set apart."""
    labels = table(spark, data_dir, "labels").where(f"doc_id is not null and {column} in (0, 1)")
    return (labels if apart is None else labels.where(~apart)).select("doc_id", F.col(column).cast("int").alias("label"))


def _judged(docs: DataFrame, held_out: Column, score: str, least: float) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"), (F.col(score) >= least).cast("int").alias("predicted"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    return pseudonymized(table(spark, data_dir, "documents"), pseudonym_key(spark))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    held_out = fold(5) == 0
    scored = toxicity_scores(table(spark, data_dir, "documents").select("doc_id", "text"), labels_to_learn(spark, data_dir, "toxic", held_out))
    return _judged(scored, held_out, "toxicity_score", TOXIC)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of its text with the second half exchanged."""
    return edited_fingerprints(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    held_out = fold(5) == 0
    scored = quality_scores(table(spark, data_dir, "documents").select("doc_id", "text"), labels_to_learn(spark, data_dir, "quality", held_out))
    return _judged(scored, held_out, "quality_score", GOOD_QUALITY)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    return packed_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in every document."""
    return license_notices(table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_vectors(table(spark, data_dir, "embeddings"))


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of their decoding."""
    found = encoded_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    count = F.when(F.col("ids") == "", 0).otherwise(F.length("ids") - F.length(F.translate("ids", " ", "")) + 1)
    return found.select("doc_id", count.cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the known languages is held out."""
    docs, held_out = table(spark, data_dir, "documents"), fold(3) == 1
    known = docs.where("doc_id is not null and lang is not null").where(~held_out).select("doc_id", F.col("lang").alias("label"))
    return predicted_languages(docs.select("doc_id", "text"), known).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by shingles of four words."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=4).drop("text_id")


def proof_digests(docs: DataFrame, **options: int) -> DataFrame:
    """A manifest checked against documents of which every other one lost its line breaks."""
    lost = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = merkle_manifest(docs, lost, **options)
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf, proof digest and whether it still leads to the manifest's root."""
    return proof_digests(table(spark, data_dir, "documents"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages that occur earlier, and the digest of the rest."""
    found = without_repeated_passages(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
