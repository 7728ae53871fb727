"""The corpus pipeline: from raw documents to packed training sequences.

Toxic documents are left out, lines that many sources share are removed, one
document of each group of near duplicates is kept, personal data is masked, and
what remains is packed into sequences. Every stage works on all that the one
before it kept, and its result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import line_dedup, packing, pii, queries, simhash, toxicity
from starmart.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.fit_toxicity(docs, queries.table(spark, sf_dir, "labels"))
    return toxicity.keep_harmless(docs, *model)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    cleaned = line_dedup.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows are told apart by id and text, as an id can repeat or be missing; those
    without an id come last.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text", F.lit(1)).alias("row_key"), F.struct("*").alias("doc"))
    place = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row_key")
    groups = simhash.near_duplicates(keyed.select(place.alias("doc_id"), "doc.text"), shingle=3, distance=3)
    first = groups.select("component_id.row_key").distinct()
    # Copies of a row are combined before they are shuffled.
    return keyed.dropDuplicates(["row_key"]).join(first, "row_key").select("doc.*")


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_each),
    ("PII", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
