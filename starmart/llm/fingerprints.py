"""Document fingerprints that estimate how much two texts share.

Method: a threshold-scaled sketch. Every run of ``SHINGLE`` characters of a
text is hashed, and a fingerprint keeps each hash below a fixed fraction of the
hash range. The fingerprint grows with the text, so the share of a short
text's hashes that a long text also has estimates how far the long one contains
the short one. What two fingerprints keep below the fraction is, united, what
the fingerprint of both texts together keeps there.

Few hashes of a short text lie below the fraction, so a fingerprint keeps at
least its text's ``KEPT_LEAST`` smallest ones. Two fingerprints are compared up
to the hash up to which both keep all.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import shuffle_width, whole_text

SHINGLE = 16
KEPT_FRACTION = 1 / 16
KEPT_LEAST = 32
HIGHEST_KEPT = np.uint32(2**32 * KEPT_FRACTION - 1)
BASE = np.uint32(0x01000193)

LOWEST_ID = -(2**63)

# Documents are cut into more ranges than there are tasks, so that tasks get even shares.
RANGES_PER_TASK = 4


def sketch(text: str) -> np.ndarray:
    """The sorted 32-bit hashes that the fingerprint of a text keeps.

    A text shorter than a shingle is one shingle; an empty text keeps nothing.
    """
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1)
    if len(h) < SHINGLE:
        h = np.concatenate((h, np.zeros(SHINGLE - len(h), np.uint32))) if len(h) else h
    base, width = BASE, 1
    with np.errstate(over="ignore"):
        while width < SHINGLE and len(h):
            h = h[:-width] * base + h[width:]
            base, width = base * base, 2 * width
        # Murmur3's finalizer spreads the polynomial's values over the range.
        h = (h ^ (h >> np.uint32(16))) * np.uint32(0x85EBCA6B)
        h = (h ^ (h >> np.uint32(13))) * np.uint32(0xC2B2AE35)
        h ^= h >> np.uint32(16)
    kept = np.unique(h[h <= HIGHEST_KEPT])
    return kept if len(kept) >= KEPT_LEAST else np.unique(h)[:KEPT_LEAST]


def whole_until(kept: np.ndarray) -> np.uint32:
    """The hash up to which a sketch keeps all hashes of its text."""
    return max(kept[-1], HIGHEST_KEPT) if len(kept) >= KEPT_LEAST else np.uint32(2**32 - 1)


def as_text(hashes: np.ndarray) -> str:
    """A sketch as text: eight hexadecimal digits per hash, in ascending order."""
    return hashes.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text that the larger one contains.

    Two empty texts are alike; an empty text and another are not.
    """
    until = min(whole_until(a), whole_until(b))
    a, b = a[a <= until], b[b <= until]
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def with_next(docs: DataFrame) -> DataFrame:
    """Documents cut into ranges of descending ids; each range ends with a copy of the next range's first document.

    Adds ``range``, ``guest`` (true for the copy) and ``copies``. Range bounds are
    quantiles of the ids, so what reaches the driver is a few numbers per range.
    An id that fills several ranges is cut by the hashes of its texts, and its
    equal rows are combined into one with their number in ``copies``.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", whole_text().alias("text"), F.coalesce("doc_id", F.lit(LOWEST_ID)).alias("place"))
    keyed = keyed.withColumns({"turn": F.xxhash64("text"), "copies": F.lit(1).cast("long")})
    n = RANGES_PER_TASK * shuffle_width(spark)
    quantiles = keyed.select(F.col("place").cast("double")).approxQuantile("place", [i / n for i in range(1, n)], 0.1 / n)
    splits = [float("-inf"), *(sorted(set(quantiles)) or [0.0]), float("inf")]
    crowded = {int(place): times for place, times in Counter(quantiles).items() if times > 1 and abs(place) < 2**53}  # larger ids are not exact here
    part = F.lit(0)
    if crowded:
        in_crowd = F.col("place").isin(*crowded)
        combined = keyed.where(in_crowd).groupBy("doc_id", "text", "place", "turn").agg(F.sum("copies").alias("copies"))
        keyed = keyed.where(~in_crowd).unionByName(combined)
        parts = F.create_map(*(F.lit(x) for item in crowded.items() for x in item))[F.col("place")]
        part = F.when(in_crowd, 1 + F.floor((F.col("turn") / 2.0**64 + 0.5) * parts)).otherwise(0)
    to_range = Bucketizer(splits=splits, inputCol="place_value", outputCol="range_value")
    ranged = lambda frame: (
        to_range.transform(frame.withColumn("place_value", F.col("place").cast("double")))
        .withColumn("range", -F.col("range_value").cast("long") * (n + 2) + part)
        .drop("place_value", "range_value")
    )
    first = F.min(F.struct(F.bitwise_not("place").alias("below"), "turn"))
    firsts = ranged(keyed.select("place", "turn")).groupBy("range").agg(first.alias("first")).orderBy("range").collect()
    before = [(~row.first.below, row.first.turn, other.range) for row, other in zip(firsts, firsts[-1:] + firsts[:-1])]
    heads = spark.createDataFrame(before, "place long, turn long, guest_of long")
    rows = ranged(keyed).join(F.broadcast(heads), ["place", "turn"], "left")
    own = F.struct(F.col("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("guest_of").alias("range"), F.lit(True).alias("guest"))
    places = F.when(F.col("guest_of").isNull(), F.array(own)).otherwise(F.array(own, guest))
    return rows.withColumn("seat", F.explode(places)).select("doc_id", "text", "place", "turn", "copies", "seat.range", "seat.guest")


def half_replaced(text: str, other: str) -> str:
    """The text with its last half replaced by as many first characters of the other text, or all of them."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edit of it, with their likeness.

    The next document is the one with the next smaller id, and after the last
    the first. The edit replaces the last half of a text by the beginning of
    the next one. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    A null text is the empty text. Rows of one id follow each other in the
    order of their texts' hashes; rows without an id come last. A table of one
    row is its own next document. Other columns of ``docs`` are not used.
    """
    rows = with_next(docs)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Each document with its sketch, the next one's text and sketch, and how often the pair is there."""
        before = None
        for batch in batches:
            columns = [batch.column(name) for name in ("doc_id", "text", "range", "guest", "copies")]
            for doc_id, text, part, guest, copies in zip(*(c.to_pylist() for c in columns)):
                own = sketch(text)
                if before and before[3] == part and not before[4]:
                    yield *before[:3], text, own, 1
                if copies > 1 and not guest:
                    yield doc_id, text, own, text, own, copies - 1
                before = (doc_id, text, own, part, guest)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, size = [], 0
        for doc_id, text, own, other, others, times in pairs(batches):
            edited = half_replaced(text, other)
            changed = sketch(edited)
            digest = hashlib.sha256(edited.encode()).hexdigest()
            row = (doc_id, len(text), digest, as_text(own), as_text(changed), likeness(own, changed), likeness(own, others))
            for _ in range(times):
                ready.append(row)
                size += 100 + len(text)
                if size > 4_000_000:
                    yield to_batch(ready)
                    ready, size = [], 0
        if ready:
            yield to_batch(ready)

    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    to_batch = lambda ready: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready), types)], names=names)
    ordered = rows.repartitionByRange(shuffle_width(docs.sparkSession), "range").sortWithinPartitions("range", "guest", F.desc("place"), "turn")
    return ordered.select("doc_id", "text", "range", "guest", "copies").mapInArrow(compare, schema)
