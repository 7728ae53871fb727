"""Token counts of the sections of documents.

A document is encoded once, whole, so the counts of its sections add up to the
count of the document. Each token covers a span of characters; the spans are
joined to the sections' spans. Rule for a token that crosses a boundary: it
belongs to the section that holds its first character. A token that holds only
later bytes of a character belongs with that character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.bpe import Codec, RankEncoder, one_per_worker
from starmart.llm.common import text_slices, whole_text

COUNTS = "doc_id {id_type}, section long, start long, n_chars long, n_tokens long"


def token_starts(text: str, ids: list[int], token_sizes: np.ndarray) -> np.ndarray:
    """The character that each token's first byte belongs to."""
    ends = np.cumsum(token_sizes[np.asarray(ids, np.int64)])
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    if text.isascii():
        return starts
    data = np.frombuffer(text.encode(), np.uint8)
    return np.cumsum((data & 0xC0) != 0x80)[starts] - 1


def line_starts(text: str) -> np.ndarray:
    """First character of each line; a line keeps its line break."""
    starts, at = [0], text.find("\n") + 1
    while at and at < len(text):
        starts.append(at)
        at = text.find("\n", at) + 1
    return np.array(starts, np.int64)


def count_section_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Tokens of each line of each document.

    Returns one row per line: ``doc_id``, ``section`` (from 0), ``start`` and
    ``n_chars`` in characters, ``n_tokens``. A null or empty text is one empty
    section without tokens. Repeated rows and null ids are kept; other columns
    of ``docs`` are not used.
    """
    own_codec = one_per_worker(docs.sparkSession, lambda text: Codec(text, RankEncoder), tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = own_codec()
        sizes = np.zeros(max(codec.bytes_of) + 1, np.int64)
        for token, data in codec.bytes_of.items():
            sizes[token] = len(data)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in text_slices(texts):
                rows, starts, lengths, counts = [], [], [], []
                for row, text, ids in zip(range(part.start, part.stop), texts[part], codec.encode(texts[part])):
                    own = line_starts(text)
                    at = token_starts(text, ids, sizes) if ids else np.zeros(0, np.int64)
                    until = np.append(own[1:], len(text))
                    starts.append(own)
                    lengths.append(until - own)
                    counts.append(np.diff(np.searchsorted(at, np.append(own, len(text) + 1))))
                    rows.append(np.full(len(own), row))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(np.concatenate(rows))),
                        pa.array(np.concatenate([np.arange(len(x)) for x in starts])),
                        *(pa.array(np.concatenate(x).astype(np.int64)) for x in (starts, lengths, counts)),
                    ],
                    names=["doc_id", "section", "start", "n_chars", "n_tokens"],
                )

    rows = docs.select("doc_id", whole_text().alias("text"))
    return rows.mapInArrow(count, COUNTS.format(id_type=rows.schema["doc_id"].dataType.simpleString()))
