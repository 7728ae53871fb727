"""The main text of web pages, without what surrounds it.

Method: a recurrent block labeller. A page is a sequence of blocks, and each
block a vector of its tag path, its hashed words and a few measures. A
bidirectional LSTM reads the sequence both ways, so every block is judged by the
whole page, and blocks that are labelled as main text are joined.

The labeller is written in numpy and trained in one task on made-up pages, whose
main text is known. Their number is fixed, so it is the same labeller for any
table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import text_slices, whole_text
from starmart.llm.page_blocks import PATH_BUCKETS, Block, Paths, cut_blocks
from starmart.llm.page_samples import MAIN, Writer

WORD_BUCKETS = 128
MEASURES = 5
INPUTS = PATH_BUCKETS + WORD_BUCKETS + MEASURES
DENSE, HIDDEN = 32, 24

# Made-up pages to train on, and times that each is read.
PAGES, EPOCHS = 2000, 12

# Blocks that are read at a time.
AT_ONCE = 20_000

Model = dict[str, np.ndarray]


class Buckets(dict):
    """The bucket of each word, kept for the next time."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = zlib.crc32(word.encode("utf-8", "replace")) % WORD_BUCKETS
        return self[word]


def block_vectors(blocks: list[Block], paths: Paths, buckets: Buckets) -> np.ndarray:
    """A row of inputs for every block."""
    words = [block.text.lower().split() for block in blocks]
    counts = np.array([len(each) for each in words])
    bucket = np.fromiter(map(buckets.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
    cells = np.bincount(np.repeat(np.arange(len(blocks)), counts) * WORD_BUCKETS + bucket, minlength=len(blocks) * WORD_BUCKETS)
    length = np.array([len(block.text) for block in blocks])
    measures = [
        np.log1p(length) / 5,
        np.log1p(counts) / 4,
        np.array([block.linked for block in blocks]) / length,
        np.array([block.text[-1] in ".!?…。" for block in blocks]),
        np.array([block.text.count(",") for block in blocks]) / counts,
    ]
    shares = np.sqrt(cells.reshape(len(blocks), WORD_BUCKETS) / counts[:, None])
    return np.hstack([np.stack([paths.vectors[block.path] for block in blocks]), shares, np.stack(measures, 1)]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def both_ways(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each step of the forward and the backward reading finds its block, in steps by pages. Steps after a page's end are the same in both."""
    step = np.arange(rows.shape[0])[:, None]
    return np.stack([step + 0 * lengths, np.where(step < lengths, lengths - 1 - step, step)])


def read_pages(model: Model, x: np.ndarray, keep: list | None = None) -> np.ndarray:
    """The LSTM's output for inputs in directions by steps by pages. ``keep`` gets what training needs of each step."""
    h = c = np.zeros((2, x.shape[2], HIDDEN), np.float32)
    out = np.empty((*x.shape[:3], HIDDEN), np.float32)
    for t in range(x.shape[1]):
        joined = np.concatenate([x[:, t], h], 2)
        gates = joined @ model["lstm"] + model["lstm_bias"][:, None]
        i, f, o = np.split(sigmoid(gates[..., : 3 * HIDDEN]), 3, 2)
        g = np.tanh(gates[..., 3 * HIDDEN :])
        before, c = c, f * c + i * g
        squashed = np.tanh(c)
        h = out[:, t] = o * squashed
        if keep is not None:
            keep.append((joined, i, f, o, g, before, squashed))
    return out


def new_model(chance: np.random.Generator) -> Model:
    draw = lambda *shape: (chance.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
    bias = np.zeros((2, 4 * HIDDEN), np.float32)
    bias[:, HIDDEN : 2 * HIDDEN] = 1  # remember at first
    return {"dense": draw(INPUTS, DENSE), "dense_bias": np.zeros(DENSE, np.float32), "lstm": draw(2, DENSE + HIDDEN, 4 * HIDDEN), "lstm_bias": bias, "out": draw(2 * HIDDEN + DENSE, 1), "out_bias": np.zeros(1, np.float32)}


def slopes(model: Model, rows: np.ndarray, lengths: np.ndarray, label: np.ndarray) -> Model:
    """Slopes of the mean log loss, for inputs and labels in steps by pages."""
    dense = np.tanh(rows @ model["dense"] + model["dense_bias"])
    order, page = both_ways(rows, lengths), np.arange(len(lengths))
    keep: list = []
    out = read_pages(model, dense[order, page], keep)
    seen = np.concatenate([out[0], out[1][order[1], page], dense], 2)
    inside = np.arange(len(rows))[:, None] < lengths
    error = (sigmoid((seen @ model["out"] + model["out_bias"])[..., 0]) - label) * inside / inside.sum()
    flat = error.reshape(-1, 1)
    slope = {"out": seen.reshape(len(flat), -1).T @ flat, "out_bias": flat.sum(0), "lstm": np.zeros_like(model["lstm"]), "lstm_bias": np.zeros_like(model["lstm_bias"])}
    back = error[..., None] * model["out"][:, 0]
    d_out = np.stack([back[..., :HIDDEN], back[..., HIDDEN : 2 * HIDDEN][order[1], page]])
    d_dense, d_x = back[..., 2 * HIDDEN :], np.empty((2, *dense.shape), np.float32)
    d_h = d_c = np.zeros_like(d_out[:, 0])
    for t in reversed(range(len(rows))):
        joined, i, f, o, g, before, squashed = keep[t]
        d_h = d_h + d_out[:, t]
        d_c = d_c + d_h * o * (1 - squashed**2)
        d_gates = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], 2)
        slope["lstm"] += joined.transpose(0, 2, 1) @ d_gates
        slope["lstm_bias"] += d_gates.sum(1)
        d_joined = d_gates @ model["lstm"].transpose(0, 2, 1)
        d_x[:, t], d_h, d_c = d_joined[..., :DENSE], d_joined[..., DENSE:], d_c * f
    d_dense = (d_dense + d_x[0] + d_x[1][order[1], page]) * (1 - dense**2)
    slope["dense"] = rows.reshape(-1, INPUTS).T @ d_dense.reshape(-1, DENSE)
    slope["dense_bias"] = d_dense.sum((0, 1))
    return slope


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, in steps by pages, and their lengths."""
    lengths = np.array([len(page) for page in pages])
    table = np.zeros((lengths.max(), len(pages), *pages[0].shape[1:]), np.float32)
    for place, page in enumerate(pages):
        table[: len(page), place] = page
    return table, lengths


def made_up_page(seed: int, paths: Paths, buckets: Buckets) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and labels of a page to train on."""
    blocks = cut_blocks(Writer(seed).page(), paths)
    label = np.array([MAIN in block.text for block in blocks], np.float32)
    return block_vectors([block._replace(text=block.text.replace(MAIN, "")) for block in blocks], paths, buckets), label


def train(pages: int = PAGES, epochs: int = EPOCHS, at_once: int = 32) -> Model:
    """A labeller trained on so many made-up pages."""
    chance, paths, buckets = np.random.default_rng(1), Paths(), Buckets()
    model = new_model(chance)
    samples = sorted((made_up_page(seed, paths, buckets) for seed in range(pages)), key=lambda sample: len(sample[1]))
    groups = [samples[i : i + at_once] for i in range(0, pages, at_once)]
    groups = [(*padded([x for x, _ in group]), padded([y for _, y in group])[0]) for group in groups]
    mean, spread = ({name: np.zeros_like(weights) for name, weights in model.items()} for _ in range(2))
    step, steps = 0, epochs * len(groups)
    for _ in range(epochs):
        for group in chance.permutation(len(groups)):
            step += 1
            for name, slope in slopes(model, *groups[group]).items():  # Adam, with a rate that falls to zero
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                spread[name] = 0.99 * spread[name] + 0.01 * slope**2
                rate = 0.01 * (1 - step / steps)
                model[name] = (model[name] - rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def fit_labeller(spark: SparkSession) -> Model:
    """Train the labeller in a task."""

    def learn(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = train()
        yield pa.RecordBatch.from_pydict({"name": list(model), "weights": [weights.tobytes() for weights in model.values()]})

    shapes = new_model(np.random.default_rng(0))
    rows = spark.range(1).repartition(1).mapInArrow(learn, "name string, weights binary").collect()
    return {row.name: np.frombuffer(row.weights, np.float32).reshape(shapes[row.name].shape) for row in rows}


def label_pages(model: Model, pages: list[list[Block]], paths: Paths, buckets: Buckets) -> list[np.ndarray]:
    """For each page, which of its blocks are main text."""

    def dense(page: list[Block]) -> np.ndarray:
        parts = [block_vectors(page[i : i + AT_ONCE], paths, buckets) for i in range(0, len(page), AT_ONCE)]
        return np.concatenate([np.tanh(part @ model["dense"] + model["dense_bias"]) for part in parts])

    labels = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
    while order:
        together = [order.pop()]
        while order and len(pages[together[0]]) * (len(together) + 1) <= AT_ONCE:
            together.append(order.pop())
        rows, lengths = padded([dense(pages[i]) for i in together])
        ways, page = both_ways(rows, lengths), np.arange(len(lengths))
        out = read_pages(model, rows[ways, page])
        seen = np.concatenate([out[0], out[1][ways[1], page], rows], 2)
        is_main = (seen @ model["out"] + model["out_bias"])[..., 0] > 0
        for place, i in enumerate(together):
            labels[i] = is_main[: lengths[place], place]
    return labels


def extract_main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """The main text of every page: the columns of ``pages`` with ``text`` in place of ``html``.

    A page's menus, headers, footers, sidebars, notices, adverts, forms and reader
    comments are left out. Character references are decoded, white space in a block
    becomes single spaces, and blocks are parted by an empty line. A page that is
    null, empty or without main text has an empty text. Repeated rows and null
    ids are kept; a column of ``pages`` named ``text`` is replaced.
    """
    spark = pages.sparkSession
    weights = spark.sparkContext.broadcast(model or fit_labeller(spark))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets()
        for batch in batches:
            html = batch.column("text").to_pylist()
            for part in text_slices(html):
                paths = Paths()
                blocks = [cut_blocks(page, paths) for page in html[part]]
                labels = label_pages(weights.value, blocks, paths, buckets)
                texts = ["\n\n".join(block.text for block, main in zip(*page) if main) for page in zip(blocks, labels)]
                rest = batch.slice(part.start, part.stop - part.start)
                yield rest.set_column(rest.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    rows = pages.select(*(F.col(name) for name in pages.columns if name not in ("html", "text")), whole_text("html").alias("text"))
    return rows.mapInArrow(extract, rows.schema)
