"""The operators of this package on the corpus tables.

Each function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet`` and ``pages.parquet``, works on the whole table and
returns its digest columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, divergence, fingerprints, licenses, line_dedup, main_text, neighbours, packing, pii, simhash, token_counts, toxicity


def tokenizer_json(folder: str | None = None) -> str:
    """The byte-level BPE model in a folder of tokenizers, by default that of ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def joined(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.round_trip_digests(table(spark, folder, "documents"), tokenizer_json())


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.count_section_tokens(table(spark, folder, "documents"), tokenizer_json())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_json())


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, with their likeness."""
    return fingerprints.fingerprint_documents(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a classifier trained on the labels that are not held out."""
    docs = table(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, *toxicity.fit_toxicity(docs, table(spark, folder, "labels")))
    return scores.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = licenses.scan_licenses(table(spark, folder, "documents"))
    starts, detected = F.col("phrases.start"), F.col("detections.score")
    by_phrase = F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "detections.label")).alias("labels"),
        F.greatest(F.array_max(detected), by_phrase).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of every document and the groups that they link."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, distance=3)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(table(spark, folder, "documents"))
    base = [kind.name for kind in pii.KINDS[:4]]
    count = lambda name: F.size(F.filter("spans", lambda span: span["kind"] == name)).cast("long").alias(f"n_{name}")
    as_text = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(as_text(F.filter("spans", lambda span: span["kind"].isin(base))), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return line_dedup.drop_boilerplate(table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the vocabulary of every source differs from that of others in its language."""
    return divergence.audit_divergence(table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    return main_text.extract_main_text(table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
