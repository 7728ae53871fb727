"""Personal data against plain regular expressions. All addresses and numbers are made up."""

from __future__ import annotations

import random
import re
import time
from itertools import accumulate

from starmart.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else (2 * v - 9 if v > 4 else 2 * v) for i, v in enumerate(values)) % 10 == 0


def holds(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(part) <= 255 for part in match.split(".")),
        "card": lambda: 12 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def plain_spans(text: str) -> list[tuple]:
    return sorted((m.start(), order, m.end(), kind) for order, (kind, pattern) in enumerate(PLAIN.items()) for m in re.finditer(pattern, text or "") if holds(kind, m[0]))


def check(frame):
    for row in frame.join(pii.find_personal_data(frame), "doc_id").collect():
        own = [(s.start, s.kind_order, s.end, s.kind) for s in row.spans if s.kind in PLAIN]
        assert own == plain_spans(row.text), row.text[:200]


def test_random_texts(spark):
    chance = random.Random(11)
    parts = ["a@b.co", "x.y@mail.example.com", "@", ".", "1.2.3.4", "300.1.1.1", "001.002.003.004", "4381893557741609", "4381 8935 5774 1609", "+1 (743) 555-3824", "+", " ", "-", "7", "12", "é", "👍", "_%", "b", "\n", "(", "0.0.0.0.0"]
    texts = ["".join(chance.choices(parts, k=chance.randint(1, 14))) for _ in range(4000)]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_odd_documents(docs):
    check(docs.where("doc_id is not null").select("doc_id", "text").distinct())


def test_checksums_and_context(spark):
    texts = ["pay to IBAN GB82 WEST 1234 5698 7654 32 now", "GB82 WEST 1234 5698 7654 33", "SSN 123-45-6789", "part 123-45-6789"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in pii.find_personal_data(frame).collect()}
    assert found == {0: ["iban"], 1: [], 2: ["ssn"], 3: []}


def test_context_on_both_sides_and_in_lists(spark):
    numbers = [f"{100 + i}-45-6789" for i in range(60)]
    texts = {
        "SSN 123-45-6789, 234-56-7890": 2,
        "123-45-6789 (SSN)": 1,
        "SSN: " + ", ".join(numbers): 60,
        "\n".join(numbers) + " are tax numbers": 60,
        "the SSN is not in this text, but far from it stands part 123-45-6789": 0,
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [len(r.spans) for r in pii.find_personal_data(frame).orderBy("doc_id").collect()] == list(texts.values())
    assert [r.text.count("[SSN]") for r in pii.mask_personal_data(frame).orderBy("doc_id").collect()] == list(texts.values())


def test_words_after_an_iban(spark):
    ibans = ["ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]
    texts = [f"{iban}{after}" for iban in ibans for after in ("", " BIC", " BANK", " 12", ", BIC")]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pii.mask_personal_data(frame).collect():
        assert row.text == "[IBAN]" + texts[row.doc_id].removeprefix(ibans[row.doc_id // 5])


def test_masking_leaves_nothing_and_changes_nothing_else(spark, docs):
    texts = ["write to x.y@mail.example.com or +1 (743) 555-3824.", "4381893557741609 at 1.2.3.4", "nothing here 12", None, ""]
    frame = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, match string")
    rows = [r.text for r in pii.mask_personal_data(frame).orderBy("doc_id").collect()]
    assert rows == ["write to [EMAIL] or [PHONE].", "[CARD] at [IP]", "nothing here 12", None, ""]
    clean = docs.where("doc_id between 100 and 300")
    assert pii.mask_personal_data(clean).exceptAll(clean).count() == 0


def test_empty_table(no_docs):
    assert not pii.find_personal_data(no_docs).count()


def test_many_matches_in_one_text(spark):
    """Places stay right beyond the chunks that lengths are added up in, and time does not grow with the square of the matches."""
    lines = [f"user{i}@mail.example" for i in range(64_000)]
    began = time.time()
    row = pii.find_personal_data(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).first()
    assert time.time() - began < 60
    starts = list(accumulate((len(line) + 1 for line in lines[:-1]), initial=0))
    assert [(span.start, span.end) for span in row.spans] == [(at, at + len(line)) for at, line in zip(starts, lines)]
