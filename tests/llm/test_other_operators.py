"""Fingerprints, toxicity, neighbours and line removal against plain versions."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
from conftest import prose
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import fingerprints, line_dedup, neighbours, queries, toxicity


def test_fingerprints_of_edited_and_next_documents(docs):
    own = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = sorted(((r.doc_id, r.text or "") for r in own.collect()), reverse=True)
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(own).collect()}
    assert len(rows) == len(texts)
    for (doc_id, text), (_, other) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        row = rows[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == fingerprints.as_text(fingerprints.sketch(text))
        assert row.edited_fingerprint == fingerprints.as_text(fingerprints.sketch(edited))
        assert row.near_next == fingerprints.likeness(fingerprints.sketch(text), fingerprints.sketch(other))


def plain_sketch(text: str) -> list[int]:
    """Hashes of all runs of 16 characters, one by one: those in the lowest sixteenth, or else the 32 smallest."""
    hashes = set()
    for i in range(max(len(text) - 15, min(len(text), 1))):
        h = 0
        for c in text[i : i + 16].ljust(16, "\0") if len(text) >= 16 else text:
            h = h * 0x01000193 + ord(c) + 1
        h = h * 0x01000193 ** max(16 - len(text), 0) % 2**32
        h = (h ^ h >> 16) * 0x85EBCA6B % 2**32
        h = (h ^ h >> 13) * 0xC2B2AE35 % 2**32
        hashes.add(h ^ h >> 16)
    low = sorted(h for h in hashes if h < 2**28)
    return low if len(low) >= 32 else sorted(hashes)[:32]


def plain_likeness(a: list[int], b: list[int]) -> float:
    """The shared part of the shorter list, below the hash up to which both are whole."""
    until = min(max(x[-1], 2**28 - 1) if len(x) >= 32 else 2**32 for x in (a, b))
    a, b = ({h for h in x if h <= until} for x in (a, b))
    return len(a & b) / min(len(a), len(b)) if a and b else float(len(a) == len(b))


def test_fingerprints_equal_plain_ones(spark):
    texts = ["", "a", "short text", prose(1, 5), prose(2, 80), prose(2, 80) + prose(3, 200), prose(4, 3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in fingerprints.fingerprint_documents(rows).collect():
        text, other = texts[row.doc_id], texts[row.doc_id - 1]
        half = len(text) // 2
        own, edited = plain_sketch(text), plain_sketch(text[: len(text) - half] + other[:half])
        assert row.fingerprint == "".join(f"{h:08x}" for h in own)
        assert row.near_edited == plain_likeness(own, edited)
        assert row.near_next == plain_likeness(own, plain_sketch(other))


def test_fingerprints_of_one_id_in_most_rows(spark):
    texts = [prose(i % 50, 30) for i in range(900)]
    rows = [(7, text) for text in texts] + [(i, prose(i, 20)) for i in range(100, 500)] + [(7, prose(3, 900))] * 300
    ranges = fingerprints.with_next(spark.createDataFrame(rows, "doc_id long, text string"))
    assert ranges.where("not guest and doc_id = 7").select("range").distinct().count() > 5
    assert ranges.where("not guest").agg(F.sum("copies")).first()[0] == len(rows)
    found = fingerprints.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    own = Counter((r.doc_id, r.fingerprint) for r in found)
    assert own == Counter((i, fingerprints.as_text(fingerprints.sketch(text))) for i, text in rows)
    # Within an id, rows come in the order of their texts' hashes, so all but the last of equal rows are followed by a copy.
    assert sum(r.near_next == 1 for r in found if r.doc_id == 7) >= 1200 - 51


def test_fingerprints_keep_repeated_rows_and_rows_without_id(docs, no_docs):
    assert fingerprints.fingerprint_documents(docs).count() == docs.count()
    assert not fingerprints.fingerprint_documents(no_docs).count()


def test_likeness_estimates_containment_of_unequal_texts():
    part, rest = prose(1, 2000), prose(2, 20_000)
    assert fingerprints.likeness(fingerprints.sketch(part), fingerprints.sketch(part + " " + rest)) > 0.95
    assert fingerprints.likeness(fingerprints.sketch(part), fingerprints.sketch(rest)) < 0.05
    half = fingerprints.likeness(fingerprints.sketch(part), fingerprints.sketch(part[: len(part) // 2] + rest))
    assert 0.4 < half < 0.6


def test_likeness_of_short_texts():
    sketches = [fingerprints.sketch(text) for text in ("", "plum", "pear", "a plum and a pear", prose(3, 12), prose(4, 12))]
    for i, a in enumerate(sketches):
        assert [fingerprints.likeness(a, b) for b in sketches] == [float(i == j) for j in range(len(sketches))]
    text, other = prose(5, 40), prose(6, 40)
    half = fingerprints.half_replaced(text, other)
    assert 0.2 < fingerprints.likeness(fingerprints.sketch(text), fingerprints.sketch(half)) < 0.7


def test_toxicity_on_held_out_labels(spark, sf01):
    rows = queries.toxicity_scores(spark, sf01).join(queries.table(spark, sf01, "labels"), "doc_id").where("held_out and toxic is not null").collect()
    toxic = [r.score for r in rows if r.toxic]
    harmless = [r.score for r in rows if not r.toxic]
    area = np.mean([(a > b) + 0.5 * (a == b) for a in toxic for b in harmless])
    assert area > 0.9


def test_toxicity_without_labels_and_with_odd_texts(docs, no_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = toxicity.score_toxicity(docs, *model).collect()
    assert len(scores) == docs.count() and {round(r.score, 6) for r in scores} == {0.333333}
    assert not toxicity.score_toxicity(no_docs, *model).count()
    assert toxicity.keep_harmless(docs, np.zeros(1 << toxicity.BUCKET_BITS, np.float32), -1.0).exceptAll(docs).count() == 0


def test_toxicity_trains_on_one_row_of_each_document(spark, monkeypatch):
    ids = spark.range(40).where(~toxicity.held_out(F.col("id")))
    labels = ids.select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    once = ids.select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id")).alias("text"))
    hot = once.where("doc_id = 1").crossJoin(spark.range(500)).select("doc_id", "text")
    count = lambda texts, toxic: (np.zeros(1, np.float32), float(len(texts)))
    monkeypatch.setattr(toxicity, "train", count)
    assert toxicity.fit_toxicity(once.union(hot), labels)[1] == once.count()


def vectors(spark, found):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in found], "vec_id long, embedding array<float>, rank int")


def exact_nearest(found, k):
    matrix = np.array([v for _, v in found], np.float32).astype(np.float64)
    ids = np.array([i for i, _ in found])
    result = {}
    for i, v in zip(ids, matrix):
        if i % 20 == 0:
            scores = (matrix * v).sum(1)
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            result[i] = [(ids[j], scores[j]) for j in order]
    return result


def test_neighbours_find_most_of_the_nearest(spark):
    chance = np.random.default_rng(0)
    centres = chance.normal(size=(20, 24))
    found = [(i, centres[i % 20] + chance.normal(size=24) * chance.uniform(0.3, 1)) for i in range(6000)]
    rows = neighbours.nearest(vectors(spark, found), F.col("vec_id") % 20 == 0).collect()
    exact = exact_nearest(found, 20)
    hits = sum(len({r.vec_id for r in rows if r.query_id == q} & {i for i, _ in best}) for q, best in list(exact.items())[:100])
    assert len(rows) == 300 * 20 and hits >= 0.9 * 20 * 100


def test_neighbours_without_clusters(spark):
    found = list(enumerate(np.random.default_rng(0).normal(size=(8000, 48))))
    rows = neighbours.nearest(vectors(spark, found), F.col("vec_id") % 20 == 0).collect()
    exact = exact_nearest(found, 20)
    hits = len({(r.query_id, r.vec_id) for r in rows} & {(q, i) for q, best in exact.items() for i, _ in best})
    assert len(rows) == 400 * 20 and hits >= 0.9 * len(rows)


def test_neighbours_whose_ids_repeat(spark):
    chance = np.random.default_rng(1)
    found = list(enumerate(chance.normal(size=(600, 8))))
    copies = [(601 + i, found[20 * i][1] * 2) for i in range(3) for _ in range(50)]
    rows = neighbours.nearest(vectors(spark, found + copies), F.col("vec_id") % 20 == 0).collect()
    exact = exact_nearest(found + copies[::50], 20)
    hits = len({(r.query_id, r.vec_id) for r in rows} & {(q, i) for q, best in exact.items() for i, _ in best})
    assert len(rows) == 30 * 20 and hits >= 0.9 * len(rows)


def test_recall_counts_a_repeated_id_once():
    order, ids = np.arange(100), np.array([7] * 90 + list(range(10)))
    assert neighbours.first_of_each(order, ids, 4).tolist() == [0, 90, 91, 92]
    assert len(neighbours.first_of_each(order, ids, 20)) == 10


def test_neighbours_with_equal_and_unusable_vectors(spark, no_docs):
    found = [(i, [1.0, 2.0, 3.0]) for i in range(100, 400)] + [(i, [float(i), 1.0, 0.0]) for i in range(1, 30)]
    odd = [(1000, None), (1020, [0.0, 0.0, 0.0]), (1040, [1.0, None, 1.0]), (1060, [float("nan"), 1.0, 1.0]), (1080, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0])]
    rows = neighbours.nearest(vectors(spark, found + odd), F.col("vec_id") % 20 == 0, block=50).collect()
    exact = exact_nearest(found, 20)
    assert {r.query_id for r in rows} == set(exact)
    for query, best in exact.items():
        own = sorted((r for r in rows if r.query_id == query), key=lambda r: r["rank"])
        assert [(r.vec_id, r.score) for r in own] == best
    assert not neighbours.nearest(vectors(spark, odd[:5]), F.col("vec_id") % 20 == 0).count()


def without_boilerplate(rows, sites):
    """Plain version: lines on enough sites, but for blank ones, stay in the first document only."""
    spread, first = {}, {}
    for doc_id, text, site in rows:
        for at, line in enumerate(text.split("\n")):
            if line.strip():
                spread.setdefault(line.strip(" "), set()).add(site)
                first[line.strip(" ")] = min(first.get(line.strip(" "), (doc_id, at)), (doc_id, at))
    shared = {line for line, own in spread.items() if len(own - {None}) >= sites}
    return {doc_id: "\n".join(line for at, line in enumerate(text.split("\n")) if line.strip(" ") not in shared or first[line.strip(" ")] == (doc_id, at)) for doc_id, text, _ in rows}


def test_boilerplate_lines(spark):
    lines = [prose(i, 8) for i in range(30)]
    rows = []
    for i in range(400):
        shared = [lines[j] for j in range(30) if i % (40 if j < 15 else 30) < j or i % 7 == j]
        rows.append((i, "\n".join([prose(1000 + i, 9), *shared, "a few words", "", shared[0] if shared else ""]), f"site{i % 40}" if i % 11 else None))
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in line_dedup.drop_boilerplate(frame).collect()} == without_boilerplate(rows, line_dedup.SITES)


def test_short_boilerplate_lines(spark):
    rows = [(i, f"All rights reserved.\n\n版权所有\n{prose(i, 3)}", f"site{i}") for i in range(line_dedup.SITES)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    expected = {i: text if i == 0 else f"\n{prose(i, 3)}" for i, text, _ in rows}
    assert {r.doc_id: r.text for r in line_dedup.drop_boilerplate(frame).collect()} == expected


def test_line_ends_make_no_difference(spark):
    lines = ["One shared line.", " Another one here.", "版权所有"]
    rows = [(i, ("\r\n" if i % 2 else "\n").join([*lines, f"own{i}"]), f"site{i}") for i in range(2 + line_dedup.SITES)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    removed = {r.doc_id: (r.n_removed, r.text) for r in line_dedup.drop_boilerplate(frame).collect()}
    assert removed == {i: (3, f"own{i}") if i else (0, text) for i, text, _ in rows}


def test_columns_named_like_helpers_come_back(spark):
    rows = [(i, f"A line on every site.\nown{i}", f"site{i}", f"a{i}", i, [i]) for i in range(line_dedup.SITES)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lines string, row_key long, removed_lines array<int>")
    for result in (line_dedup.drop_boilerplate(frame), corpus_pipeline.drop_shared_lines(spark, frame.withColumn("n_chars", F.lit(0)), ""), corpus_pipeline.keep_one_of_each(spark, frame, "")):
        kept = result.select("lines", "row_key", "removed_lines").collect()
        assert sorted(map(tuple, kept)) == [(f"a{i}", i, [i]) for i in range(line_dedup.SITES)]


def test_boilerplate_keeps_rows_and_columns(docs, no_docs):
    result = line_dedup.drop_boilerplate(docs)
    assert result.columns == [*docs.columns, "n_lines", "n_removed"]
    assert result.drop("n_lines", "n_removed").exceptAll(docs).count() == 0 and result.count() == docs.count()
    assert not line_dedup.drop_boilerplate(no_docs).count()
