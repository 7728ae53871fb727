"""How the vocabulary of each source differs from that of other sources in its language.

A term's share in a group of documents is a whole number of billionths, smoothed
by one occurrence of every term. A term's weight between two groups is the
squared difference of their shares over the second one's share, rounded down, and
the divergence of two sources is the sum over all terms of their language.

Method: run-length columns. Terms that occur equally often in every source are
counted together, and sorting the vocabulary brings equal counts next to each
other. Each source's column of shares is kept as runs. For two sources the
boundaries of their runs are intersected, and a weight is computed once for each common
run and multiplied by its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import cut_lineage

# Terms are runs of ASCII letters and of all characters outside ASCII.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

# Shares are in parts of this.
WHOLE = 1_000_000_000

# Documents of a language that must have a term.
DOCUMENTS = 3

# Terms reported for each source.
TOP = 200

# Cells (kinds of terms by sources) that a task holds at a time.
CELLS = 500_000


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents with it). Each source also has a row with an empty term, so that none without terms is lost."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences: dict[tuple, Counter] = {}
            documents: dict[tuple, Counter] = {}
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                found = Counter(TERM.findall(text.translate(LOWER)))
                occurrences.setdefault((lang, source), Counter({"": 0})).update(found)
                documents.setdefault((lang, source), Counter()).update(found.keys())
            for (lang, source), found in occurrences.items():
                having = documents[lang, source]
                terms = list(found)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()), "term": pa.array(terms, pa.string()),
                    "n": pa.array(found.values(), pa.int64()), "docs": pa.array([having[term] for term in terms], pa.int64()),
                })

    rows = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = rows.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, size: Column) -> Column:
    """The share of a term that occurs so often, in a group of a smoothed size. Exact for up to 28 digits."""
    return (F.call_function("div", (n + 1).cast("decimal(28,0)") * F.lit(WHOLE).cast("decimal(10,0)"), size.cast("decimal(28,0)")) + 1).cast("long")


def weight(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def run_starts(column: np.ndarray) -> np.ndarray:
    """Where the runs of equal values in a column begin."""
    return np.concatenate([[0], np.flatnonzero(column[1:] != column[:-1]) + 1])


def pair_sums(shares: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The summed weights between every two columns of a table of shares, each row of which stands for so many terms."""
    order = np.lexsort(shares.T[::-1])
    shares, ends = shares[order], np.concatenate([[0], np.cumsum(lengths[order])])
    starts = [run_starts(column) for column in shares.T]
    runs = [column[start] for column, start in zip(shares.T, starts)]
    sums = np.zeros((len(runs), len(runs)), np.int64)
    for a in range(len(runs)):
        for b in range(a):
            cuts = np.union1d(starts[a], starts[b])
            p = runs[a][np.searchsorted(starts[a], cuts, "right") - 1]
            q = runs[b][np.searchsorted(starts[b], cuts, "right") - 1]
            terms = np.diff(ends[np.append(cuts, len(shares))])
            square = (p - q) ** 2
            sums[a, b], sums[b, a] = (square // q * terms).sum(), (square // p * terms).sum()
    return sums


def audit_divergence(docs: DataFrame, top: int = TOP) -> DataFrame:
    """How every source differs from others of its language, and by which terms from the language as a whole.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls are read as empty texts, and
    other columns are not used. Only the case of A to Z is ignored. A language's
    vocabulary are the terms in at least three of its documents. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: in part ``pair``
    every other source with the divergence from it (0 without vocabulary), in
    part ``term`` the ``top`` terms that are more frequent in the source than in the
    language. Equal values rank by item.

    The result has a row for every two sources of a language, so lists of a
    language's sources are no larger than a small part of it.
    """
    counts = cut_lineage(count_terms(docs))
    by_source = F.sort_array(F.collect_list(F.struct("source", "n")))
    vocabulary = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), by_source.alias("sources"))
    vocabulary = cut_lineage(vocabulary.where(F.col("docs") >= DOCUMENTS).drop("docs"))

    # The smoothed sizes of languages and sources: occurrences of kept terms, and one for each term.
    langs = vocabulary.groupBy("lang").agg((F.sum("total") + F.count("*")).alias("lang_size"), F.count("*").alias("terms"))
    uses = vocabulary.select("lang", "term", "total", F.explode("sources").alias("use")).select("lang", "term", "total", "use.*")
    sizes = uses.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = counts.where("term = ''").select("lang", "source").join(langs, "lang", "left").join(sizes, ["lang", "source"], "left")
    size = F.coalesce("size", F.lit(0)) + F.col("terms")
    groups = cut_lineage(groups.select("lang", "source", "lang_size", size.alias("size")))

    p, q = share(F.col("n"), F.col("size")), share(F.col("total"), F.col("lang_size"))
    telling = uses.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    terms = ranked(telling.select("lang", "source", F.lit("term").alias("part"), "item", weight(F.col("p"), F.col("q")).alias("value"))).where(F.col("rank") <= top)
    return terms.unionByName(ranked(divergences(vocabulary, groups)))


def ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def exact_shares(n: np.ndarray, size: np.ndarray) -> np.ndarray:
    """What `share` returns, in two steps so that products fit 64 bits, for up to 90 trillion occurrences."""
    whole, rest = np.divmod((n + 1) * 100_000, size)
    return 1 + whole * 10_000 + rest * 10_000 // size


def divergences(vocabulary: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item`` (another source) and ``value`` for every two sources of a language."""
    # Terms with the same counts in all sources are one kind. A language's kinds are dealt out to blocks of bounded size.
    kinds = cut_lineage(vocabulary.groupBy("lang", "sources").agg(F.count("*").alias("terms")))
    sources = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    cells = F.coalesce("count", F.lit(0)) * F.col("sources")
    blocks = cut_lineage(sources.join(kinds.groupBy("lang").count(), "lang", "left").select("lang", F.ceil((cells + 1) / CELLS).alias("blocks")))
    kinds = kinds.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("sources"), "blocks"))
    everyone = groups.join(blocks, "lang").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))

    def sum_block(kinds: pa.Table, everyone: pa.Table) -> pa.Table:
        names = everyone.column("source").to_pylist()
        sums = np.zeros((len(names), len(names)), np.int64)
        if kinds.num_rows:
            size = everyone.column("size").to_numpy()
            uses = kinds.column("sources").combine_chunks()
            row = np.repeat(np.arange(kinds.num_rows), uses.value_lengths().to_numpy())
            column = pa.compute.index_in(uses.flatten().field("source"), everyone.column("source").combine_chunks()).to_numpy()
            shares = np.tile(exact_shares(np.zeros_like(size), size), (kinds.num_rows, 1))
            shares[row, column] = exact_shares(uses.flatten().field("n").to_numpy(), size[column])
            sums = pair_sums(shares, kinds.column("terms").to_numpy())
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        named = pa.array(names, pa.string())
        lang = pa.array(everyone.column("lang").to_pylist()[:1] * len(a), pa.string())
        return pa.Table.from_pydict({"lang": lang, "source": named.take(pa.array(a)), "item": named.take(pa.array(b)), "value": sums[a, b]})

    # Both sides stem from the same tables; named anew, their columns can be told apart.
    grouped = lambda rows, *names: rows.select(*(F.col(name).alias(name) for name in ("lang", "block", *names))).groupBy("lang", "block")
    by_block = grouped(kinds, "sources", "terms").cogroup(grouped(everyone, "source", "size"))
    sums = by_block.applyInArrow(sum_block, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", F.lit("pair").alias("part"), "item").agg(F.sum("value").alias("value"))
