"""Packing tokenized documents into training sequences of bounded length.

Method: cost-balanced packing. Attention over a piece of n tokens costs a
linear plus a quadratic part. Pieces are placed longest first, each into the
cheapest sequence that still has room; what does not fit is cut off and placed
in turn. The sequences' lengths are chosen beforehand so that they add up to
the tokens at hand: full ones, and for the rest lengths that are powers of two.
So every sequence is filled and none needs padding.

Each task packs its own documents in windows of a bounded number of tokens.
Nothing is shuffled, and a lost task is redone alone.
"""

from __future__ import annotations

import heapq
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starmart.llm.bpe import Codec, RankEncoder, one_per_worker
from starmart.llm.common import text_slices, whole_text

# Tokens that a task holds at once.
WINDOW_TOKENS = 4_000_000

PIECES = "doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def sequence_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths that add up to the tokens: as many full ones as fit, then powers of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(lengths: list[int], longest: int, quadratic: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Place documents of these lengths; yields (document, start, length, sequence, offset)."""
    room = sequence_lengths(sum(lengths), longest)
    size = list(room)
    sequences = [(0.0, i) for i in range(len(room))]  # cheapest first; in order, so already a heap
    pieces = [(-length, document, 0) for document, length in enumerate(lengths)]
    heapq.heapify(pieces)
    while pieces:
        left, document, start = heapq.heappop(pieces)
        cost, sequence = heapq.heappop(sequences)
        length = min(-left, room[sequence])
        yield document, start, length, sequence, size[sequence] - room[sequence]
        room[sequence] -= length
        if room[sequence]:
            heapq.heappush(sequences, (cost + length + quadratic * length * length, sequence))
        if length < -left:
            heapq.heappush(pieces, (left + length, document, start + length))


def pack_documents(docs: DataFrame, tokenizer_json: str, longest: int = 1024, end_token: int = 0, quadratic: float = 1 / 1024) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``longest`` tokens.

    ``end_token`` follows each document; ``quadratic`` is the cost of a pair of
    tokens in one piece against that of a token. Returns one row per piece:
    ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    A null or empty text is a document of the end token alone. Repeated rows
    are packed like others and null ids are kept; other columns of ``docs`` are
    not used.
    """
    in_bytes = lambda ids: array("I", ids).tobytes()
    own_codec = one_per_worker(docs.sparkSession, lambda text: Codec(text, RankEncoder, in_bytes), tokenizer_json)

    def fill(doc_ids: list, tokens: list[bytes], first: int, id_type: pa.DataType) -> tuple[pa.RecordBatch, int]:
        rows = list(pack([len(x) // 4 for x in tokens], longest, quadratic))
        columns = [
            pa.array([doc_ids[document] for document, *_ in rows], id_type),
            [start for _, start, _, _, _ in rows],
            [length for _, _, length, _, _ in rows],
            [zlib.crc32(memoryview(tokens[document])[4 * start : 4 * (start + length)]) for document, start, length, _, _ in rows],
            [len(tokens[document]) // 4 for document, *_ in rows],
            [first + sequence for _, _, _, sequence, _ in rows],
            [offset for *_, offset in rows],
        ]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        batch = pa.RecordBatch.from_arrays([columns[0], *(pa.array(c, pa.int64()) for c in columns[1:])], names=names)
        return batch, first + max((row[3] for row in rows), default=-1) + 1

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, last = own_codec(), in_bytes((end_token,))
        sequence = TaskContext.get().partitionId() << 40
        doc_ids, tokens, held, id_type = [], [], 0, None
        for batch in batches:
            texts, ids, id_type = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("doc_id").type
            for part in text_slices(texts):
                for doc_id, words in zip(ids[part], codec.kept(texts[part])):
                    doc_ids.append(doc_id)
                    tokens.append(b"".join(words) + last)
                    held += len(tokens[-1]) // 4
                if held >= WINDOW_TOKENS:
                    packed, sequence = fill(doc_ids, tokens, sequence, id_type)
                    yield packed
                    doc_ids, tokens, held = [], [], 0
        if doc_ids:
            yield fill(doc_ids, tokens, sequence, id_type)[0]

    rows = docs.select("doc_id", whole_text().alias("text"))
    return rows.mapInArrow(pack_task, PIECES.format(id_type=rows.schema["doc_id"].dataType.simpleString()))
