"""Encoding, token counts and packing against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from array import array
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from starmart.llm import bpe, packing, queries, token_counts


@pytest.fixture(scope="module")
def vocabulary():
    return queries.tokenizer_json()


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary)


def library_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("encoder", [bpe.PrefixTrieEncoder, bpe.RankEncoder])
def test_encodings_equal_the_library_on_random_texts(vocabulary, tokenizer, encoder):
    chance = random.Random(3)
    alphabets = ["ab the're 's.,_-=\n\t 12", "aaaaab ", "éüß²½Ⅷ日本́🎉 x\x1c ", [chr(c) for c in range(0x20, 0x3000)]]
    texts = ["".join(chance.choices(chance.choice(alphabets), k=chance.randint(0, 60))) for _ in range(6000)]
    codec = bpe.Codec(vocabulary, encoder)
    assert codec.encode(texts) == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_round_trip_of_documents(docs, vocabulary, tokenizer):
    rows = bpe.encode_documents(docs, vocabulary).collect()
    expected = Counter((r.doc_id, tuple(library_ids(tokenizer, r.text)), r.text or "") for r in docs.collect())
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in rows) == expected


def test_section_counts_follow_each_tokens_first_character(docs, vocabulary, tokenizer):
    found = defaultdict(Counter)
    for r in token_counts.count_section_tokens(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), vocabulary).collect():
        found[r.doc_id][r.section] = (r.start, r.n_chars, r.n_tokens)
    for row in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect():
        text = row.text or ""
        spans = tokenizer.encode(text, add_special_tokens=False).offsets
        starts = Counter()
        for start, _ in spans:
            starts[start] += 1
        at, expected = 0, {}
        for i, line in enumerate(text.splitlines(keepends=True) if text.count("\n") == len(text.splitlines()) - (text[-1:] != "\n") else [x + "\n" for x in text.split("\n")]):
            size = min(len(line), len(text) - at)
            if size or not text:
                expected[i] = (at, size, sum(n for s, n in starts.items() if at <= s < at + size))
            at += size
        assert dict(found[row.doc_id]) == expected, row.doc_id


def test_packing_places_every_token_once_without_padding(docs, vocabulary, tokenizer):
    pieces = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), vocabulary, longest=256).collect()
    texts = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    assert by_doc.keys() == texts.keys()
    for doc_id, own in by_doc.items():
        ids, at = library_ids(tokenizer, texts[doc_id]) + [0], 0
        for piece in sorted(own, key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(array("I", ids[piece.start : at]).tobytes())
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for piece in sorted(own, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 256 and at & (at - 1) == 0


def test_packing_balances_cost():
    chance = random.Random(1)
    lengths = [chance.randint(5, 300) for _ in range(500)]
    cost = Counter()
    for _, _, length, sequence, _ in packing.pack(lengths, 1024, 1 / 1024):
        cost[sequence] += length + length * length / 1024
    full = [cost[i] for i in range(sum(lengths) // 1024)]
    assert max(full) < 1.1 * min(full)


def test_empty_table(no_docs, vocabulary):
    assert not bpe.encode_documents(no_docs, vocabulary).count()
    assert not token_counts.count_section_tokens(no_docs, vocabulary).count()
    assert not packing.pack_documents(no_docs, vocabulary).count()
