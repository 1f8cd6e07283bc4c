"""Texts as bytes and arrays: what the Arrow-based operators of this package share.

Words are compared as UTF-8 bytes. Only the letters A to Z are lower-cased, so
no rule here depends on a locale or on a Unicode version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts are handled in slices of about so many bytes, which bounds a task's working memory.
SLICE_BYTES = 2 << 20

LOWER = bytes(range(256)).lower()
WHITE_SPACE = b" \t\n\x0b\x0c\r"
WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]+"

_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_GOLDEN = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled so that all its bits depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def random_values(seed: int, n: int) -> np.ndarray:
    """n fixed 64-bit values; the same on every machine and version."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_GOLDEN) + np.uint64(seed))


_BYTE_VALUES = np.where(_IS_SPACE, np.uint64(0), random_values(1, 256))
_PLACE_VALUES = random_values(2, 1 << 12) | np.uint64(1)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts in order, and each text's number of words.

    A word is a longest run without white space, with A to Z lower-cased.
    """
    data = np.frombuffer(b" ".join([*texts, b""]).translate(LOWER), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    space = _IS_SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    words = np.diff(np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)])))
    if not len(starts):
        return np.zeros(0, np.uint64), words
    place = np.arange(len(data))
    place -= np.maximum.accumulate(np.where(first, place, 0))
    value = _BYTE_VALUES[data]
    value *= _PLACE_VALUES[place & 4095] + (place >> 12).astype(np.uint64) * np.uint64(2 * _GOLDEN % 2**64)
    return mixed(np.add.reduceat(value, starts)), words


def shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``width`` words of each text, repeats included, and their number per text.

    A text of fewer words, but at least one, has its whole word sequence as its
    only shingle; a text without words has none.
    """
    words, n_words = word_hashes(texts)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    text_start = np.cumsum(n_words) - n_words
    at = np.repeat(text_start - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    last = np.repeat(text_start + n_words, counts)
    padded = np.append(words, np.uint64(0))
    total = np.zeros(len(at), np.uint64)
    for i in range(width):
        place = at + i
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += np.where(place < last, padded[np.minimum(place, len(words))], np.uint64(i + 1))
    return mixed(total), counts


def distinct_per_text(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and their number per text."""
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(values, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.bincount(owner[new], minlength=len(counts))


def as_bytes(column: pa.Array) -> list[bytes]:
    """The column's texts in UTF-8; a null text is empty."""
    return [x or b"" for x in column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]


def slices(
    batch: pa.RecordBatch, texts: list[bytes], most: int = SLICE_BYTES,
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batch in parts whose texts have about ``most`` bytes; a longer text is alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield batch.slice(start, i - start), texts[start:i]
            start, size = i, 0
        size += len(text) + 64
    if start < len(texts):
        yield batch.slice(start), texts[start:]


def map_texts(
    docs: DataFrame,
    fields: str,
    start: Callable[[], Callable[[list[bytes]], list[pa.Array]]],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each row's id with the columns ``fields`` computed from its text, without a shuffle.

    ``start`` is called once per task and returns the function that turns a
    slice of texts into the columns' arrays. Other columns of ``docs`` are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    types = [f.split()[-1] for f in fields.split(",")]
    arrow = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
             "boolean": pa.bool_(), "binary": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part, texts in slices(batch, as_bytes(batch.column(1))):
                columns = [c if isinstance(c, pa.Array) else pa.array(c, arrow.get(t)) for c, t in
                           zip(work(texts), types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *columns], [id_column, *(f.split()[0] for f in fields.split(","))]
                )

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, f"`{id_column}` {kind}, {fields}")
