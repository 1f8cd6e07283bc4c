"""Quality classifier: random-indexing word vectors, pooled per text, and a small neural network.

Every word has a sparse random index vector. A word's context vector is the sum
of its neighbours' index vectors over all documents, so words used alike get
vectors alike, and words that no labelled text holds still count. The sums are
kept in a table of fixed size, which rare words share; its size doesn't depend on
the corpus.

Beside its context vector, a word brings index vectors of itself, of its form
(capitals, digits, marks) and of how it stands to the words before it. A text's
vector is the mean over its words. The network has two layers; a temperature,
fitted on texts it was not trained on, makes its outputs probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.llm.texts import as_bytes, map_texts, mixed, slices, word_hashes

DIMENSIONS = 256
INDEX_TERMS = 4
# Context vectors: words are dealt to so many slots by their hash; neighbours up to so many words away count.
WORD_SLOTS = 1 << 15
CONTEXT_DIMENSIONS = 64
CONTEXT_TERMS = 2
NEIGHBOURS = 2
# The network learns from so many labelled texts at most, drawn by a hash of their ids.
MAX_TRAINING_TEXTS = 20_000
THRESHOLD = 0.7

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = np.isin(_BYTES, list(b" \t\n\x0b\x0c\r"))
# Counts of capitals, small letters, digits and marks of a word, 16 bits each.
_FORM = (_UPPER + (_LOWER.astype(np.int64) << 16) + (_DIGIT.astype(np.int64) << 32)
         + ((~(_UPPER | _LOWER | _DIGIT | _SPACE)).astype(np.int64) << 48))


def word_forms(texts: list[bytes]) -> np.ndarray:
    """A small number per word: which kinds of characters it has, and how many marks."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.int64)
    counts = np.add.reduceat(_FORM[data], starts)
    upper, lower, digit, mark = (np.minimum((counts >> (16 * i)) & 0xFFFF, 3) for i in range(4))
    return np.minimum(upper, 2) + 3 * np.minimum(lower, 1) + 6 * np.minimum(digit, 2) + 18 * mark


def _slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(49)).astype(np.int64)


def add_neighbours(sums: np.ndarray, words: np.ndarray, counts: np.ndarray) -> None:
    """Adds to each word's row of ``sums`` the index vectors of the words near it in the same text."""
    owner = np.repeat(np.arange(len(counts)), counts)
    slot = _slots(words) * CONTEXT_DIMENSIONS
    cells = sums.reshape(-1)
    for i in range(CONTEXT_TERMS):
        bits = (words >> np.uint64(7 * i)).astype(np.int64)
        at, sign = bits & (CONTEXT_DIMENSIONS - 1), (1 - 2 * (bits >> 6 & 1)).astype(sums.dtype)
        for apart in range(1, NEIGHBOURS + 1):
            left = np.flatnonzero(owner[apart:] == owner[:-apart])
            right = left + apart
            np.add.at(cells, slot[left] + at[right], sign[right])
            np.add.at(cells, slot[right] + at[left], sign[left])


def context_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """A row of unit length for every slot, learned from the neighbours of all words of ``docs``; zeros where none was seen.

    Each task adds up its own texts. Only these sums travel, in blocks of rows.
    """
    rows = 16

    def count(batches):
        sums = np.zeros((WORD_SLOTS, CONTEXT_DIMENSIONS), np.int32)
        for batch in batches:
            for _, texts in slices(batch, as_bytes(batch.column(0))):
                add_neighbours(sums, *word_hashes(texts))
        blocks = sums.reshape(WORD_SLOTS // rows, -1)
        used = np.flatnonzero(blocks.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([blocks[i].tobytes() for i in used], pa.binary())], ["block", "sums"])

    def add_up(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(sums, np.int32).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int64()), pa.array([v.tobytes() for v in total.values()], pa.binary())], ["block", "sums"])

    columns = "block bigint, sums binary"
    found = docs.select(text_column).mapInArrow(count, columns).repartition("block").mapInArrow(add_up, columns)
    vectors = np.zeros((WORD_SLOTS // rows, rows * CONTEXT_DIMENSIONS))
    for r in found.collect():
        vectors[r["block"]] = np.frombuffer(r["sums"], np.int64)
    vectors = vectors.reshape(WORD_SLOTS, CONTEXT_DIMENSIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return (np.round(vectors * 1024) / 1024).astype(np.float32)


def _context_sums(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each text's context vectors.

    The vectors are multiples of 1/1024, so sums over 16,384 words are exact, and
    the outcome doesn't depend on how texts are batched.
    """
    owner, slot = np.repeat(np.arange(len(counts)), counts), _slots(words)
    total = np.zeros((len(counts), CONTEXT_DIMENSIONS))
    for at in range(0, len(words), 1 << 14):
        part = owner[at : at + (1 << 14)]
        first = np.flatnonzero(np.diff(part, prepend=-1))
        total[part[first]] += np.add.reduceat(contexts[slot[at : at + (1 << 14)]], first, axis=0)
    return total


def text_vectors(texts: list[bytes], contexts: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for a text without words."""
    words, counts = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    repeats = np.zeros(len(words), np.uint64)
    for back in (1, 2, 3):
        repeats[back:] |= ((words[back:] == words[:-back]) & (place[back:] >= back)).astype(np.uint64) << np.uint64(back)
    features = (words, mixed(word_forms(texts).astype(np.uint64) + np.uint64(1 << 40)), mixed(repeats + np.uint64(1 << 41)))
    total = np.zeros(len(texts) * DIMENSIONS)
    for feature in features:
        for i in range(INDEX_TERMS):
            bits = feature >> np.uint64(9 * i)
            at = owner * DIMENSIONS + (bits & np.uint64(DIMENSIONS - 1)).astype(np.int64)
            sign = 1.0 - 2.0 * ((bits >> np.uint64(8)) & np.uint64(1)).astype(float)
            total += np.bincount(at, sign, len(total))
    total = np.hstack([total.reshape(-1, DIMENSIONS), _context_sums(contexts, words, counts)])
    return (total / np.maximum(counts, 1)[:, None]).astype(np.float32)


@dataclass
class QualityModel:
    """Context vectors, standardised inputs, one hidden layer, one output, and the temperature it is divided by."""

    contexts: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float = 1.0

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        inner = np.maximum((vectors - self.mean) / self.scale @ self.hidden + self.hidden_bias, 0)
        return inner @ self.output + self.output_bias

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(text_vectors(texts, self.contexts)) / self.temperature, -30, 30)))


def fit(contexts: np.ndarray, vectors: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 30, seed: int = 7) -> QualityModel:
    """A network fitted by Adam on four fifths of the rows, its temperature on the rest.

    With rows of one class only, or none, every score is that class's smoothed share.
    """
    rng = np.random.default_rng(seed)
    positive = float(labels.sum())
    prior = np.log((positive + 1) / (len(labels) - positive + 1))
    width = vectors.shape[1]
    mean = vectors.mean(0) if len(vectors) else np.zeros(width, np.float32)
    scale = (vectors.std(0) if len(vectors) else np.zeros(width)) + 1e-3
    model = QualityModel(contexts, mean, scale, rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden),
                         np.zeros(hidden), float(prior))
    if not 0 < positive < len(labels):
        return model
    order = rng.permutation(len(labels))
    held, train = np.split(order, [len(order) // 5])
    inputs = ((vectors - mean) / scale).astype(np.float32)
    weights = [model.hidden, model.hidden_bias, rng.normal(0, hidden**-0.5, hidden), np.array([prior])]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 128)):
            step += 1
            x = inputs[rows]
            before = x @ weights[0] + weights[1]
            inner = np.maximum(before, 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -30, 30))) - labels[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (before > 0)
            slopes = [x.T @ back + 1e-4 * weights[0], back.sum(0), inner.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
            for w, g, (m, v) in zip(weights, slopes, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model.output, model.output_bias = weights[2], float(weights[3][0])
    if len(held):
        logits = model.logits(vectors[held])
        choices = np.geomspace(0.5, 8, 60)
        losses = [np.logaddexp(0, -np.where(labels[held] > 0, 1, -1) * logits / t).mean() for t in choices]
        model.temperature = float(choices[int(np.argmin(losses))])
    return model


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS,
    id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
) -> QualityModel:
    """A model of ``label_column`` (1: good, 0: bad) in ``labels``, which names its documents by ``id_column``.

    Context vectors come from all of ``docs``, labels from ``max_texts`` labelled
    documents at most, drawn by a hash of their ids. Rows with a null label or id
    are left out. How the rows are stored makes no difference.
    """
    contexts = context_vectors(docs, text_column)
    named = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    drawn = named.orderBy(F.xxhash64(id_column), label_column).limit(max_texts).select(
        F.col(id_column).alias("id"), F.struct(F.xxhash64(id_column).alias("order"), F.col(label_column).cast("double").alias("label")).alias("drawn"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(drawn), "id")

    def start():
        return lambda texts: [[v.tobytes() for v in text_vectors(texts, contexts)]]

    found = sorted(map_texts(texts, "vector binary", start, "drawn", "text").collect())
    vectors = np.frombuffer(b"".join(r["vector"] for r in found), np.float32).reshape(-1, DIMENSIONS + CONTEXT_DIMENSIONS)
    return fit(contexts, vectors, np.array([r["drawn"]["label"] for r in found]))


def score_quality(
    docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Each row's ``score``, the probability that its text is good. A null text scores as an empty one."""
    return map_texts(docs, "score double", lambda: lambda texts: [model.score(texts)], id_column, text_column)


def reject_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD, text_column: str = "text",
) -> DataFrame:
    """The rows whose text scores ``threshold`` or more, with all their columns."""
    at = docs.columns.index(text_column)

    def run(batches):
        for batch in batches:
            for part, texts in slices(batch, as_bytes(batch.column(at))):
                yield part.filter(pa.array(model.score(texts) >= threshold))

    return docs.mapInArrow(run, docs.schema)
