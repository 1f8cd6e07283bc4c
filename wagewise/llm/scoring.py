"""Language-model scores by prediction by partial matching, trained on the corpus itself.

Every byte of a text, and its end, is predicted from the bytes before it, at most
MAX_CONTEXT; contexts run on across words and lines. The longest context that
knows what comes next predicts it. Where a symbol is new in a context, the model
escapes: it drops the context's first byte, and symbols of the longer context are
excluded from the shorter. The chance of an escape is the number of distinct
symbols seen in a context against all seen there. A symbol that no context knows
has an equal share of what is left.

The contexts form a trie, kept as a table of context-and-symbol strings with their
counts. Documents are dealt to blocks; a block asks only for its own distinct
strings and words, so neither the trie nor the vocabulary has to fit anywhere as a
whole. Words, which the base score needs, are compared by 62-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewise.llm.texts import LOWER, WHITE_SPACE, as_bytes, slices, word_hashes
from wagewise.session import fresh_path

MAX_CONTEXT = 5
BLOCK_BYTES = 128 << 20
# Texts are handled in slices of so many bytes; each byte takes some 80 bytes of working memory.
SLICE_BYTES = 1 << 19
# The symbol for a text's end, which is also the context of its first byte; no UTF-8 text has this byte.
END = 255
# Bytes that lower-cased texts can consist of, and the end.
SYMBOLS = 256 - 26

_TO_SPACES = bytes(32 if c in WHITE_SPACE else c for c in LOWER)
# Keys of words start with the bits 10, those of strings with 0.
_WORD, _HASH = np.uint64(2 << 62), np.uint64((1 << 62) - 1)
END_OF_TEXT = np.array([(2 << 62) + 1], np.uint64).astype(np.int64)


def _span(codes: np.ndarray) -> np.ndarray:
    """The number of bytes in each string code: a 1 above the bytes marks where they start."""
    return np.searchsorted(np.int64(1) << 8 * np.arange(8, dtype=np.int64), codes, "right") - 1


def _last(codes: np.ndarray, n: int) -> np.ndarray:
    """The codes of the last n bytes."""
    return (codes & np.int64((1 << 8 * n) - 1)) | np.int64(1 << 8 * n)


def sums(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, each with the sum of its counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    keys.clear()  # the parts are no longer needed, and take as much memory as the whole
    counts.clear()
    order = np.argsort(key)
    key, count = key[order], count[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return key[first], np.add.reduceat(count, first)


def parts(batch: pa.RecordBatch, text_column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batch in small parts, with their texts; only few texts are copied at a time."""
    for i in range(0, batch.num_rows, 256):
        some = batch.slice(i, 256)
        yield from slices(some, as_bytes(some.column(text_column)), SLICE_BYTES)


def strings(texts: list[bytes]) -> np.ndarray:
    """The code of the context-and-symbol string at every byte and at the end of each text, in a row."""
    end = bytes([END])
    data = np.frombuffer(end + end.join([*texts, b""]).translate(LOWER), np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    place = np.arange(len(data) - 1) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    codes = data[1:].copy()
    for back in range(1, MAX_CONTEXT + 1):
        codes[back - 1 :] |= data[: max(len(data) - back, 0)] << (8 * back)
    bits = 8 * (np.minimum(place + 1, MAX_CONTEXT) + 1)
    one = np.int64(1) << bits
    return (codes & (one - 1)) | one


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The key of every word, and each text's number of words."""
    hashes, n_words = word_hashes(texts)
    return (hashes & _HASH | _WORD).astype(np.int64), n_words


def counted(texts: list[bytes], learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words and strings of the texts, and how often those to ``learn`` (1, else 0) hold them."""
    keys, counts = [END_OF_TEXT], [np.array([learn.sum()])]
    for use in (0, 1):
        own = [t for t, x in zip(texts, learn, strict=True) if x == use]
        for found in (_words(own)[0], strings(own)) if own else ():
            distinct, n = np.unique(found, return_counts=True)
            keys.append(distinct)
            counts.append(n * use)
    return sums(keys, counts)


@dataclass(frozen=True)
class Totals:
    """Words and ends of the training texts, and how many distinct ones."""

    tokens: int
    distinct_tokens: int


def scores(texts: list[bytes], keys: np.ndarray, values: np.ndarray, totals: Totals) -> list[np.ndarray]:
    """Words known in training, base score and score of each text.

    ``keys`` is sorted and has all of the texts' words and strings; ``values``
    their training counts, for strings the log10 probability of the last symbol.
    """
    def value(of: np.ndarray) -> np.ndarray:
        distinct, place = np.unique(of, return_inverse=True)
        return values[np.searchsorted(keys, distinct)][place]

    words, n_words = _words(texts)
    n, end_of_text = value(words), value(END_OF_TEXT)[0]
    text_of_word = np.repeat(np.arange(len(texts)), n_words)
    known = np.bincount(text_of_word, n > 0, len(texts)) + (end_of_text > 0)
    base = np.bincount(text_of_word, np.log10(n + 1), len(texts)) + np.log10(end_of_text + 1)
    base -= (n_words + 1) * np.log10(totals.tokens + totals.distinct_tokens + 1)
    symbols = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    score = np.bincount(np.repeat(np.arange(len(texts)), symbols), value(strings(texts)), len(texts))
    return [known.astype(np.int64), base, score]


def predict(codes: np.ndarray, seen: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the probability of each string's last symbol after the bytes before it.

    ``seen`` has the training counts of ``codes``, which are distinct and hold
    all strings whose contexts end in the same two bytes. ``pairs`` has the
    counts of all (byte, symbol) in training, as a 256 by 256 table.
    """
    result = np.zeros(len(codes))
    waiting = np.ones(len(codes), bool)
    spans = _span(codes)
    longer = None
    for context in range(MAX_CONTEXT, -1, -1):
        # Strings and contexts of this length: counts, and of each context its symbols' sum and number.
        if context >= 2:
            has = spans > context
            leaf, back = np.unique(_last(codes[has], context + 1), return_inverse=True)
            count = np.bincount(back, seen[has], len(leaf))
        else:
            leaf = np.arange(256 ** (context + 1)) | 1 << 8 * (context + 1)
            count = pairs.reshape(-1).astype(float) if context else pairs.sum(0).astype(float)
        node, of = np.unique(leaf >> 8, return_inverse=True)
        total, distinct = np.bincount(of, count, len(node)), np.bincount(of, count > 0, len(node))
        if longer:  # what the longer contexts' symbols have here
            long_leaf, long_count, long_of, long_node, long_distinct = longer
            here = np.minimum(np.searchsorted(leaf, _last(long_leaf, context + 1)), max(len(leaf) - 1, 0))
            excluded = np.bincount(long_of, np.where(long_count > 0, count[here], 0), len(long_node)) if len(leaf) else long_distinct
        todo = np.flatnonzero(waiting & (spans > context))
        if len(todo):
            own = _last(codes[todo], context + 1)
            n, at = count[np.searchsorted(leaf, own)], np.searchsorted(node, own >> 8)
            mass, kinds = total[at], distinct[at]
            known = mass > 0
            deeper = np.flatnonzero(spans[todo] > context + 1)
            if longer and len(deeper):
                above = np.searchsorted(long_node, _last(codes[todo[deeper]], context + 2) >> 8)
                mass[deeper] -= excluded[above]
                kinds[deeper] -= long_distinct[above]
            chance = np.where(n > 0, n, kinds) / np.maximum(mass + kinds, 1)
            result[todo] += np.where(known & (chance > 0), np.log10(np.maximum(chance, 1e-300)), 0)
            waiting[todo[n > 0]] = False
        longer = leaf, count, of, node, distinct
    new = SYMBOLS - np.count_nonzero(pairs.sum(0))
    result[waiting] -= np.log10(max(new, 1))
    return result


def score_texts(
    docs: DataFrame, training: Column, max_block_bytes: int = BLOCK_BYTES, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Every text's log10 probability, by a model of the rows where ``training`` holds.

    Columns: the id; ``n_tokens``, words and the end of the text; ``n_known``,
    those that occur in training; ``train_tokens``; ``base_score``, the text
    under a model of single words with one added to all counts; ``score``. Words
    have no white space, and A to Z are lower-cased. Null texts are empty; rows
    where ``training`` is null are not learned from. Every row counts, repeated ones too.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    blocks = max(-(-size // max_block_bytes), spark.sparkContext.defaultParallelism)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", F.length("text")), F.lit(blocks)).cast("int"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, block = [], [], None
        for batch in batches:
            for part, texts in parts(batch, 0):
                block = part.column(2)[0].as_py()
                more = counted(texts, np.array(part.column(1).to_pylist(), float))
                keys.append(more[0])
                counts.append(more[1])
                if sum(map(len, keys)) > 3_000_000:
                    keys, counts = ([x] for x in sums(keys, counts))
        if block is not None:
            found, n = sums(keys, counts)
            for i in range(0, len(found), 100_000):
                part = found[i : i + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), block, np.int32)), pa.array(part),
                     pa.array(n[i : i + 100_000].astype(np.int64))], ["block", "key", "n"])

    path = fresh_path(spark, "block-strings")
    rows.select("text", "learn", "block").repartitionById(blocks, "block").mapInArrow(
        count, "block int, key bigint, n bigint").write.parquet(path)
    asked = spark.read.parquet(path)
    known = asked.groupBy("key").agg(F.sum("n").alias("n"))
    totals = Totals(*known.where("key < 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first())
    pairs = np.zeros((256, 256))
    last_two = F.col("key").bitwiseAND(0xFFFF)
    for pair, n in asked.where("key >= 0").groupBy(last_two).agg(F.sum("n")).collect():
        pairs[pair >> 8, pair & 255] = n

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if table:
            codes, n = (np.concatenate(x) for x in zip(*table, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(predict(codes, n, pairs))], ["key", "value"])

    trie = known.where("key >= 0").repartition(F.shiftright("key", 8).bitwiseAND(0xFFFF)).mapInArrow(predicted, "key bigint, value double")
    answers = asked.select("block", "key").join(
        known.where("key < 0").select("key", F.col("n").cast("double").alias("value")).unionByName(trie), "key")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, ready = [], [], False
        for batch in batches:
            n = batch.column("text").null_count  # the block's answers come before its texts
            if n:
                keys.append(batch.column("key").slice(0, n).to_numpy())
                values.append(batch.column("value").slice(0, n).to_numpy())
            if n == batch.num_rows:
                continue
            if not ready:
                keys, values, ready = np.concatenate(keys), np.concatenate(values), True
                order = np.argsort(keys)
                keys, values = keys[order], values[order]
            batch = batch.slice(n)
            for part, texts in parts(batch, 4):
                n_tokens = [len(t.translate(_TO_SPACES).split()) + 1 for t in texts]
                found = scores(texts, keys, values, totals)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n_tokens, pa.int64()), *map(pa.array, found)],
                    [id_column, "n_tokens", "n_known", "base_score", "score"])

    texts = rows.select("block", F.lit(None).cast("bigint").alias("key"), F.lit(None).cast("double").alias("value"), "id", "text")
    kind = docs.schema[id_column].dataType.simpleString()
    together = answers.select("block", "key", "value", F.lit(None).cast(kind).alias("id"), F.lit(None).cast("string").alias("text"))
    scored = together.unionByName(texts).repartitionById(blocks, "block").sortWithinPartitions(F.col("text").isNotNull()).mapInArrow(
        score, f"`{id_column}` {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(totals.tokens).cast("bigint"))
