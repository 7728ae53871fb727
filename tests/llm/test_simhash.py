"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from starmart.llm import simhash
from starmart.llm.components import component_roots


def plain_fingerprint(text: str) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(points: dict, near) -> dict:
    """Component of each key by comparing all pairs."""
    label = {k: k for k in points}
    changed = True
    while changed:
        changed = False
        for a in points:
            for b in points:
                if near(points[a], points[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_documents(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    expected = smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    for row in rows:
        if row.doc_id is not None:
            assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", expected[row.doc_id])


@pytest.mark.parametrize("block", [simhash.BLOCK, 8])
def test_links_join_what_all_pairs_join(spark, block):
    """Chains and crowds of near fingerprints, with whole keys and with keys cut into blocks."""
    chance = random.Random(5)
    found = {chance.getrandbits(64) for _ in range(150)}
    for _ in range(8):
        at = chance.getrandbits(64)
        for _ in range(25):
            at ^= sum(1 << bit for bit in chance.sample(range(64), chance.randint(1, 5)))
            found.add(at)
    signed = [x - (1 << 64) if x >> 63 else x for x in found]
    distinct = spark.createDataFrame([(x,) for x in signed], "bits long")
    links = simhash.near_links(distinct, 3, block)
    assert links.count() < 70 * len(signed)
    roots = {r.node: r.root for r in component_roots(links).collect()}
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
    expected = smallest_reachable({x: x for x in signed}, near)
    assert {x: roots.get(x, x) for x in signed} == expected


@pytest.mark.parametrize("n", [10, 10**5, 10**9])
def test_thresholds_catch_every_near_pair(n):
    chance = np.random.default_rng(n)
    bits = chance.random((500, 64)) < chance.random(64)
    parts = simhash.allocate(n, bits.T.astype(float) @ bits * n / 500, 3)
    masks = simhash.key_masks(parts)
    for _ in range(2000):
        change = int(sum(1 << int(bit) for bit in chance.choice(64, 3, replace=False)))
        assert any(change & mask == 0 for mask in masks)


def test_long_chain_has_one_root(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    assert {r.root for r in component_roots(links).collect()} == {0}


def test_empty_table(no_docs):
    assert not simhash.near_duplicates(no_docs).count()
