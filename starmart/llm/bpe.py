"""Byte-pair encoding and decoding of whole documents.

The vocabulary and merge list come from a ``tokenizers`` JSON file of a
byte-level BPE model. Encodings equal those of that library.

Method: a text's words (the pieces that the byte-level pre-tokenizer cuts) are
encoded once per distinct word. The distinct words form a trie; walking it
depth first, each node gets the last token of the encoding of the prefix that
it stands for. That token is the one suffix of the prefix that is in the
vocabulary and may follow the last token of what is left before it. Words with
a common beginning share those nodes, and a word's tokens are read off by
stepping back from its node. Walking a trie depth first is the same as reading
its words in sorted order and keeping the path of the current one.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from starmart.llm.common import text_slices, whole_text

# Words kept per worker before the memory is started anew.
WORDS_KEPT = 1_000_000

# The byte-level pre-tokenizer's words, in Python's character classes. These
# differ from Unicode's letters, numbers and white space only in characters
# that `_unusual` finds.
WORD = re.compile(r" ?[^\W\d_]++|'(?:s|t|re|ve|m|ll|d)| ?\d++| ?(?:[^\s\w]|_)++|\s+(?!\S)|\s+")


def _unusual(char: str) -> bool:
    return unicodedata.category(char) in ("No", "Nl", "Cn") or char in "\x1c\x1d\x1e\x1f"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordSplitter:
    """Cuts texts into the words that BPE encodes one by one, and finds special tokens."""

    def __init__(self, tokenizer: Tokenizer):
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.usual: set[str] = set()

    def _words(self, text: str) -> list[str]:
        if not self.usual.issuperset(text):
            new = set(text) - self.usual
            odd = {c for c in new if _unusual(c)}
            self.usual |= new - odd
            if odd:
                return [text[a:b] for _, (a, b) in self.pre_tokenizer.pre_tokenize_str(text)]
        return WORD.findall(text)

    def words(self, text: str) -> list[str]:
        """The words of a text, in order; together they are the text."""
        if self.special_pattern and any(s in text for s in self.special):
            parts = self.special_pattern.split(text)
            return list(chain.from_iterable([p] if p in self.special else self._words(p) for p in parts if p))
        return self._words(text)


class PrefixTrieEncoder:
    """Encodes distinct words by last-token states of their shared prefixes."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        alphabet = byte_alphabet()
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        self.token_bytes = {i: as_bytes(t) for t, i in model["vocab"].items() if all(c in alphabet for c in t)}
        self.ids = {b: i for i, b in self.token_bytes.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        self.made_at: dict[int, int] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair = (model["vocab"][a], model["vocab"][b])
            whole = model["vocab"][a + b]
            self.rank[pair] = rank
            self.halves.setdefault(whole, pair)
            self.made_at.setdefault(whole, rank)
        lengths: dict[bytes, set[int]] = {}
        for token in self.ids:
            lengths.setdefault(token[-3:], {1, 2}).add(len(token))
        self.lengths = {ending: tuple(sorted(found, reverse=True)) for ending, found in lengths.items() if len(ending) == 3}
        self.adjacent: dict[tuple[int, int], bool] = {}

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens side by side.

        The merges that made the two tokens are undone, latest first. If the
        tokens that then face each other could have merged before the merge
        last undone on either side, BPE would have joined them instead. Of
        equal ranks, the one further left merges first.
        """
        known = self.adjacent.get((left, right))
        if known is not None:
            return known
        a, b = left, right
        a_until = b_until = len(self.rank) + 1  # ranks at which the facing tokens were merged into their wholes
        fits = True
        while True:
            rank = self.rank.get((a, b))
            if rank is not None and rank < a_until and rank <= b_until:
                fits = False
                break
            a_made, b_made = self.made_at.get(a, -1), self.made_at.get(b, -1)
            if a_made < 0 and b_made < 0:
                break
            if a_made > b_made:
                a_until, a = a_made, self.halves[a][1]
            else:
                b_until, b = b_made, self.halves[b][0]
        self.adjacent[left, right] = fits
        return fits

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, tuple[int, ...]]]:
        """Each distinct word with its token ids, in the order of the trie's depth-first walk."""
        path = b""
        last: list[int] = []  # the last token of each prefix of path
        ids, lengths, adjacent = self.ids, self.lengths, self.adjacent
        for data, word in sorted((w.encode(), w) for w in words):
            shared, most = 0, min(len(path), len(data))
            while shared < most and path[shared] == data[shared]:
                shared += 1
            del last[shared:]
            for end in range(shared + 1, len(data) + 1):
                for length in lengths.get(data[max(0, end - 3) : end], (2, 1)):
                    start = end - length
                    token = ids.get(data[start:end]) if start >= 0 else None
                    if token is None:
                        continue
                    if not start or adjacent.get((last[start - 1], token)) or self.may_follow(last[start - 1], token):
                        last.append(token)
                        break
            path = data
            end, tokens = len(data), []
            while end:
                tokens.append(last[end - 1])
                end -= len(self.token_bytes[last[end - 1]])
            yield word, tuple(reversed(tokens))


class RankEncoder:
    """Encodes words one by one with ``tiktoken``, for vocabularies whose ids follow the merge order."""

    def __init__(self, tokenizer_json: str):
        self.trie = PrefixTrieEncoder(tokenizer_json)
        self.token_bytes = self.trie.token_bytes
        merged = sorted(self.trie.made_at, key=self.trie.made_at.get)
        self.follows = merged == sorted(merged) and min(merged, default=256) >= 256
        self.encoding = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=self.trie.ids, special_tokens={}) if self.follows else None

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, tuple[int, ...]]]:
        if not self.follows:
            return self.trie.encode_words(words)
        return ((word, tuple(self.encoding.encode_ordinary(word))) for word in words)


class Codec:
    """Encodes texts to token ids and decodes ids to text, remembering the words it has met.

    ``keep`` turns a word's ids into what is remembered for it.
    """

    def __init__(self, tokenizer_json: str, encoder: type = PrefixTrieEncoder, keep: Callable = tuple):
        self.splitter = WordSplitter(Tokenizer.from_str(tokenizer_json))
        self.encoder = encoder(tokenizer_json)
        self.keep = keep
        self.bytes_of = self.encoder.token_bytes | {i: s.encode() for s, i in self.splitter.special.items()}
        self.known: dict[str, object] = {}

    def kept(self, texts: list[str]) -> Iterator[Iterator]:
        """For each text, what is remembered for each of its words, in order."""
        if len(self.known) > WORDS_KEPT:
            self.known = {}
        if not self.known:
            self.known = {s: self.keep((i,)) for s, i in self.splitter.special.items()}
        split = [self.splitter.words(text) for text in texts]
        new = set(chain.from_iterable(split)).difference(self.known)
        self.known.update((word, self.keep(ids)) for word, ids in self.encoder.encode_words(new))
        return (map(self.known.__getitem__, words) for words in split)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [list(chain.from_iterable(words)) for words in self.kept(texts)]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def one_per_worker(spark: SparkSession, make: Callable[..., Codec], tokenizer_json: str) -> Callable[[], Codec]:
    """A function that gives tasks their worker's codec.

    A worker process keeps its copy of a broadcast value between tasks. The
    codec is kept in it, so the words that it has met stay known.
    """
    shared = spark.sparkContext.broadcast({"tokenizer": tokenizer_json})

    def codec() -> Codec:
        own = shared.value
        if "codec" not in own:
            own["codec"] = make(own["tokenizer"])
        return own["codec"]

    return codec


def map_texts(docs: DataFrame, schema: str, start: Callable[[], Callable[[list[str]], list[list]]]) -> DataFrame:
    """Apply a function on lists of texts to every document, in slices of bounded size.

    ``start`` runs once per task and returns the function, which gives the
    result columns after ``doc_id``.
    """
    names = [part.split()[0] for part in schema.split(",")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in text_slices(texts):
                ids = batch.column("doc_id").slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, work(texts[part]))], names=["doc_id", *names])

    rows = docs.select("doc_id", whole_text().alias("text"))
    return rows.mapInArrow(apply, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {schema}")


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token ids of each document and the text they decode to.

    Returns one row per input row: ``doc_id``, ``ids`` and ``decoded``. A null
    text is the empty text, with no ids. Repeated rows and null ids are kept;
    other columns of ``docs`` are not used.
    """
    own_codec = one_per_worker(docs.sparkSession, Codec, tokenizer_json)

    def start():
        codec = own_codec()

        def work(texts):
            ids = codec.encode(texts)
            return [pa.array(ids, pa.list_(pa.int32())), [codec.decode(x) for x in ids]]

        return work

    return map_texts(docs, "ids array<int>, decoded string", start)


def round_trip_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Count and digest of each document's token ids, and digest of the text they decode to.

    Like `encode_documents`, but only ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by commas) and ``decoded_sha256`` (of the UTF-8 text)
    leave the worker.
    """
    own_codec = one_per_worker(docs.sparkSession, Codec, tokenizer_json)

    def start():
        codec = own_codec()
        decimal = {i: str(i) for i in codec.bytes_of}
        digest = lambda data: hashlib.sha256(data).hexdigest()

        def work(texts):
            ids = codec.encode(texts)
            return [
                pa.array(map(len, ids), pa.int64()),
                pa.array([digest(",".join(map(decimal.__getitem__, x)).encode()) for x in ids], pa.string()),
                pa.array([digest(codec.decode(x).encode()) for x in ids], pa.string()),
            ]

        return work

    return map_texts(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", start)
