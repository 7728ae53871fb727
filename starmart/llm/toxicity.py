"""Toxicity scores from a linear classifier of character n-grams.

Method: the features of a text are how often hashed character n-grams occur in
it for its length. Each is scaled by its naive Bayes log-count ratio, the logarithm of how
much more often it occurs in toxic than in other texts, and a logistic
regression is trained on the scaled features.

The classifier is trained on a bounded sample of the labelled documents; every
document is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bpe import map_texts
from starmart.llm.common import whole_text

# About so many labelled documents of each class are trained on, chosen by a hash of their ids.
SAMPLE_PER_CLASS = 4000

NGRAMS = (3, 4, 5)
BUCKET_BITS = 20
FOLDS = 5

# N-grams whose log-count ratio is smaller, or that are in fewer of the texts trained on, get no weight.
# Without these, held-out recall is the same, precision no better (0.95 against 0.96), and training takes six times as long.
LEAST_RATIO = 0.7
LEAST_TEXTS = 3


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in five, by the checksum of its id. Rows without an id are."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def ngrams(text: str) -> np.ndarray:
    """The bucket of every character n-gram of a text, repeats included."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    found = [np.zeros(0, np.uint32)]
    with np.errstate(over="ignore"):
        h = chars
        for n in range(2, min(max(NGRAMS), len(chars)) + 1):
            h = h[:-1] * np.uint32(0x01000193) + chars[n - 1 :]
            if n in NGRAMS:
                found.append(((h ^ (h >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * n)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found)


def per_length(text: str) -> float:
    """What one occurrence counts: features are occurrences per 100 characters, and short texts count as 50."""
    return 100 / max(len(text), 50)


def train(texts: list[str], toxic: np.ndarray, steps: int = 150, shrink: float = 1e-4, least_ratio: float = LEAST_RATIO, least_texts: int = LEAST_TEXTS) -> tuple[np.ndarray, float]:
    """Weights per bucket and the intercept. Without both classes, the weights are zero and the score is the smoothed share of toxic texts."""
    buckets = 1 << BUCKET_BITS
    prior = float(np.log((toxic.sum() + 1) / ((~toxic).sum() + 2)))
    if not toxic.any() or toxic.all():
        return np.zeros(buckets, np.float32), prior
    totals, texts_with = np.zeros((2, buckets)), np.zeros(buckets, np.int32)
    for text, label in zip(texts, toxic):
        bucket, count = np.unique(ngrams(text), return_counts=True)
        totals[int(label), bucket] += count * per_length(text)
        texts_with[bucket] += 1
    smallest = totals.sum() / max(texts_with.sum(), 1)  # an n-gram's usual value in a text, added to both classes
    smooth = (totals + smallest) / (np.array([(~toxic).sum(), toxic.sum()])[:, None] + 2)
    ratio = np.log(smooth[1] / smooth[0])
    ratio[(np.abs(ratio) < least_ratio) | (texts_with < least_texts)] = 0
    rows, values = [], []
    for text in texts:
        bucket, count = np.unique(ngrams(text), return_counts=True)
        telling = ratio[bucket] != 0
        rows.append(bucket[telling])
        values.append(count[telling] * per_length(text))
    columns, place = np.unique(np.concatenate(rows), return_inverse=True)
    row = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    scale, target = ratio[columns], toxic.astype(np.float64)
    value = np.concatenate(values) * scale[place]
    weight, bias = np.zeros(len(columns)), prior
    mean, spread = np.zeros(len(columns) + 1), np.zeros(len(columns) + 1)
    for step in range(1, steps + 1):  # Adam on the whole sample
        margin = np.bincount(row, value * weight[place], len(rows)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target) / len(rows)
        slope = np.append(np.bincount(place, value * error[row], len(columns)) + shrink * weight, error.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    weights = np.zeros(buckets, np.float32)
    weights[columns] = weight * scale
    return weights, float(bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> tuple[np.ndarray, float]:
    """Train on the labelled documents that are not held out, at most about ``per_class`` of each class.

    Labels of one id count as toxic if any is; rows without id or label are
    left out. Of rows that repeat an id, one text is trained on. So the sample's
    size is fixed, and one task trains on it.
    """
    marked = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    marked = marked.groupBy("doc_id").agg((F.max("toxic") > 0).alias("is_toxic"))
    sizes = {row.is_toxic: row["count"] for row in marked.groupBy("is_toxic").count().collect()}
    share = F.when(F.col("is_toxic"), per_class / max(sizes.get(True, 1), 1)).otherwise(per_class / max(sizes.get(False, 1), 1))
    sample = marked.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 < share)
    texts = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(sample), "doc_id")
    texts = texts.groupBy("doc_id", "is_toxic").agg(F.max("text").alias("text"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(batch.column("text").to_pylist(), batch.column("is_toxic").to_pylist())]
        weights, bias = train([text for text, _ in rows], np.array([toxic for _, toxic in rows], bool))
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "bias": [bias]})

    model = texts.select("text", "is_toxic").repartition(1).mapInArrow(learn, "weights binary, bias double").first()
    if model is None:
        return train([], np.zeros(0, bool))
    return np.frombuffer(model.weights, np.float32), model.bias


def scorer(spark: SparkSession, weights: np.ndarray, bias: float) -> Callable[[], Callable[[list[str]], np.ndarray]]:
    """A function that gives tasks the function from texts to scores."""
    model = spark.sparkContext.broadcast((weights.tobytes(), bias))

    def start():
        data, intercept = model.value
        weight = np.frombuffer(data, np.float32)

        def score(texts):
            margins = np.array([weight[ngrams(text)].sum(dtype=np.float64) * per_length(text) for text in texts]) + intercept
            return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))

        return score

    return start


def score_toxicity(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """Score every document: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from 0.5).

    Only the text counts; a null text is the empty text and gets the score of
    a text without n-grams. Repeated rows and null ids are kept; other columns
    of ``docs`` are not used.
    """
    own_scorer = scorer(docs.sparkSession, weights, bias)

    def start():
        score = own_scorer()

        def work(texts):
            scores = score(texts)
            return [scores, (scores >= 0.5).astype(np.int32)]

        return work

    return map_texts(docs, "score double, predicted int", start)


def keep_harmless(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """The rows of ``docs``, with all columns, whose texts score below 0.5. Documents without text are kept."""
    own_scorer = scorer(docs.sparkSession, weights, bias)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = own_scorer()
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            if texts:
                yield batch.filter(pa.array([not text or chance < 0.5 for text, chance in zip(texts, score(texts))]))

    return docs.mapInArrow(keep, docs.schema)
