"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint has each bit that is set in more than half of
its shingles' hashes. Documents whose fingerprints differ in few bits are near
duplicates, and so are those linked through others.

Method: a generalised pigeonhole search. The 64 bits are cut into parts, with
correlated bits together, and each part gets its own threshold; the thresholds
add up so that two fingerprints within the wanted distance must meet the
threshold in some part. They are allocated by dynamic programming on the
candidate pairs that each would bring, estimated from the bit counts of all
fingerprints. Fingerprints that agree in a part but for its threshold share a
key there; those of one key are compared bit by bit.

Only distinct fingerprints are compared, and a key's fingerprints are searched
breadth first, which gives one link per fingerprint reached instead of all
pairs. Keys with very many fingerprints are cut into blocks, and each pair of
blocks is searched on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.bpe import map_texts
from starmart.llm.common import cut_lineage, runs, shuffle_width
from starmart.llm.components import component_roots

BITS = 64
SEED = 42

# Fingerprints of one key that a task compares at once.
BLOCK = 20_000


def simhash(text: str, shingle: int) -> int:
    """The fingerprint as a signed 64-bit integer.

    Words are parted by ASCII white space, with A-Z in lower case. A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(x, SEED) for x in map(b" ".join, zip(*(words[i:] for i in range(size))))], ">u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 100_000):
        ones += np.unpackbits(hashes[start : start + 100_000].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint, of every row."""
    return map_texts(docs, "bits long", lambda: lambda texts: [pa.array([simhash(text, shingle) for text in texts], pa.int64())])


def bit_counts(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have each pair of bits set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column("bits").to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"pair": np.arange(BITS * BITS), "n": total.ravel()})

    rows = distinct.select("bits").mapInArrow(count, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    together = np.zeros(BITS * BITS)
    for row in rows:
        together[row.pair] = row.n
    return distinct.count(), together.reshape(BITS, BITS)


def correlated_parts(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into equal parts; each starts with the first bit left and takes the bits that go most with it."""
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs((together / n - np.outer(share, share)) / np.outer(spread, spread))
    left, found = list(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        own = [left.pop(0)]
        while len(own) < size:
            own.append(left.pop(int(np.argmax(correlation[np.ix_(own, left)].sum(0)))))
        found.append(own)
    return found


def chance_within(share: np.ndarray, most: int) -> np.ndarray:
    """Chance that two fingerprints differ in at most 0, 1, ... ``most`` bits of a part, from its bits' shares."""
    differ = np.zeros(most + 1)
    differ[0] = 1
    for p in 2 * share * (1 - share):
        differ[1:] = differ[1:] * (1 - p) + differ[:-1] * p
        differ[0] *= 1 - p
    return np.cumsum(differ)


def allocate(n: int, together: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts with their thresholds, for the least estimated work.

    With m parts whose thresholds add up to ``distance - m + 1``, two
    fingerprints within the distance meet a threshold; -1 leaves a part out.
    Work is a part's keys per fingerprint plus its candidate pairs.
    """
    share = np.diag(together) / max(n, 1)
    best = (math.inf, [])
    for parts in range(1, distance + 2):
        cut = correlated_parts(max(n, 1), together, parts)
        # plans[total] is the cheapest choice of thresholds so far with that sum.
        plans = {0: (0.0, [])}
        for own in cut:
            within = chance_within(share[own], distance)
            costs = {-1: 0.0} | {t: n * math.comb(len(own), t) * (20.0 + n * within[t] / 2) for t in range(distance + 1)}
            options = [(total + t, cost + more, chosen + [t]) for total, (cost, chosen) in plans.items() for t, more in costs.items()]
            plans = {}
            for total, cost, chosen in options:
                if cost < plans.get(total, (math.inf,))[0]:
                    plans[total] = (cost, chosen)
        cost, chosen = plans[distance - parts + 1]
        if cost < best[0]:
            best = (cost, [(own, t) for own, t in zip(cut, chosen) if t >= 0])
    return best[1]


def key_masks(parts: list[tuple[list[int], int]]) -> list[int]:
    """The bits, as signed masks, that fingerprints must share for each key: a part's, but for as many as its threshold."""
    masks = []
    for own, threshold in parts:
        for free in combinations(own, threshold):
            mask = sum(1 << (BITS - 1 - bit) for bit in own if bit not in free)
            masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def search_block(bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a block that are connected, one for each that is reached."""
    left, sources, reached = bits, [], []
    while len(left):
        queue, left = [left[:1]], left[1:]
        while queue and len(left):
            for one in queue.pop():
                near = np.bitwise_count(left ^ one) <= distance
                if near.any():
                    found, left = left[near], left[~near]
                    sources.append(np.full(len(found), one))
                    reached.append(found)
                    queue.append(found)
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *sources]), np.concatenate([none, *reached])


def near_links(distinct: DataFrame, distance: int, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within the distance, directly or through others."""
    n, together = bit_counts(distinct)
    masks = key_masks(allocate(n, together, distance))
    keys = F.transform(F.array(*map(F.lit, masks)), lambda mask: F.xxhash64(mask, F.col("bits").bitwiseAND(mask)))
    rows = distinct.select("bits", F.explode(keys).alias("key"))
    crowds = rows.groupBy("key").count().where(F.col("count") > block)
    crowds = crowds.select("key", F.ceil(2 * F.col("count") / block).alias("blocks"))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    rows = rows.join(crowds, "key", "left").select("bits", F.explode(F.when(F.col("blocks").isNull(), F.array("key")).otherwise(pairs)).alias("key"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for group in runs(batches, "key"):
            if len(group) > 1:
                found.append(search_block(group.column("bits").to_numpy().view(np.uint64), distance))
                size += len(found[-1][0])
            if size > 100_000 or len(found) > 100_000:
                yield to_batch(found)
                found, size = [], 0
        if found:
            yield to_batch(found)

    to_batch = lambda found: pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], names=["a", "b"])
    return rows.repartition(shuffle_width(distinct.sparkSession), "key").sortWithinPartitions("key").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, block: int = BLOCK) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id of the group. A null text is
    the empty text; texts without words have the fingerprint zero and are
    linked like others. Repeated rows are kept. Rows without an id are linked
    too, and a group of such rows alone has no ``component_id``. Other columns
    of ``docs`` are not used.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    distinct = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = component_roots(near_links(distinct, distance, block))
    placed = distinct.join(roots, F.col("bits") == F.col("node"), "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(placed.join(groups, "root"), "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
