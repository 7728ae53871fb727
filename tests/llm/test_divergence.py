"""Source divergence against plain loops over all terms. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from starmart.llm import divergence


def plain_divergence(rows: list[tuple], top: int) -> set[tuple]:
    """Every (lang, source, part, item, value, rank), from whole counts of every group."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in [[x or "" for x in row] for row in rows]:
        terms = re.findall(r"[A-Za-z\x80-\U0010ffff]+", text)
        terms = ["".join(c.lower() if c < "\x80" else c for c in term) for term in terms]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    result = set()
    for lang in documents:
        kept = {term for term, n in documents[lang].items() if n >= 3}
        groups = {source: found for (of, source), found in counts.items() if of == lang}
        whole = sum(groups.values(), Counter())

        def shares(found):
            size = sum(found[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (found[term] + 1) // size for term in kept}

        for source, found in groups.items():
            mine, overall = shares(found), shares(whole)
            weigh = lambda p, q: (p - q) ** 2 // q
            pairs = []
            for other in groups.keys() - {source}:
                theirs = shares(groups[other])
                pairs.append((sum(weigh(mine[term], theirs[term]) for term in kept), other))
            terms = [(weigh(mine[term], overall[term]), term) for term in kept if found[term] and mine[term] > overall[term]]
            for part, found_items, most in (("pair", pairs, None), ("term", terms, top)):
                best = sorted(found_items, key=lambda x: (-x[0], x[1].encode()))[:most]
                result |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(best, 1)}
    return result


def made_up_rows(n: int) -> list[tuple]:
    chance = random.Random(3)
    words = ["Étude", "étude", "the", "THE", "of", "naïve", "日本語", "x1y", "don't", *(f"w{'abcdefghij'[i % 10]}{'klmnop'[i % 6]}" for i in range(60))]
    rows = [(" ".join(chance.choices(words, k=chance.randint(0, 30))), chance.choice(["en", "en", "fr", None]), chance.choice("abcdeABC")) for _ in range(n)]
    rows += [(None, "en", "silent"), ("the the the", "en", None), ("seldom", "xx", "one"), ("", "xx", "two")] + rows[:20]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*row, 1, "k", 2) for row in rows], "text string, lang string, source string, n int, term string, rank int").repartition(5)


def test_divergence_equals_plain_loops(spark, monkeypatch):
    rows = made_up_rows(300)
    for cells in (divergence.CELLS, 100):
        monkeypatch.setattr(divergence, "CELLS", cells)
        got = divergence.audit_divergence(frame(spark, rows), top=5).select("lang", "source", "part", "item", "value", "rank")
        got = [tuple(row) for row in got.collect()]
        assert set(got) == plain_divergence(rows, 5)
        assert len(got) == len(set(got))


def test_shares_of_large_counts():
    n, size = np.array([0, 5, 9 * 10**13]), np.array([7, 10**13, 9 * 10**13 + 1])
    assert divergence.exact_shares(n, size).tolist() == [1 + 10**9 * (int(a) + 1) // int(b) for a, b in zip(n, size)]


def test_no_documents(spark):
    assert divergence.audit_divergence(frame(spark, [("a", "b", "c")]).limit(0)).count() == 0
