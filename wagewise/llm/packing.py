"""Best-fit packing of tokenised documents into training sequences.

Documents are packed as they come, by bounded-space online best fit: a fixed
number of sequences is open, kept in a bitset by free space; a piece goes where
the least room is left over; where none has room, a new sequence opens, and the
fullest open one closes if there are too many. Each task packs the documents it
reads, so no text is shuffled and a task's memory doesn't grow with its input.

Sequences that a task leaves with room are then packed into each other in the
same way, so that many tasks need hardly more sequences than one.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from wagewise.llm.texts import as_bytes
from wagewise.session import fresh_path

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 256
# Sequences used up to this share are packed again, by tasks of so many at most.
MOST_USED = 0.95
LOOSE_SEQUENCES = 100_000
END_TOKEN = 2
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
# How byte_bpe_50k cuts a text before it merges bytes, and its one special token.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


class OpenSequences:
    """Online best fit over a bounded number of open sequences."""

    def __init__(self, capacity: int, max_open: int, first_id: int = 0) -> None:
        self.capacity = capacity
        self.max_open = max_open
        self.next_id = first_id
        self.n_open = 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit f is set while a sequence with f free places is open

    def _take(self, space: int) -> int:
        waiting = self.by_space[space]
        sequence = waiting.pop()
        if not waiting:
            self.spaces ^= 1 << space
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` tokens, and the piece's offset in it."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        if left := space - length:
            if self.n_open == self.max_open:  # the fullest closes
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - space


class WhiteSpaceRun(Exception):
    """A space lies beside other white space."""


class WordTokens(dict):
    """The tokens of ' word', by word, as little-endian unsigned 32-bit numbers.

    Only the first ``MOST`` words met are kept: nearly all frequent ones are among them.
    """

    MOST = 400_000

    def __init__(self, tokenizer_path: str) -> None:
        super().__init__()
        with open(tokenizer_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokenizer = Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)

    def encode(self, text: str) -> bytes:
        special = any(x in text for x in SPECIAL_TOKENS)
        ids = self.tokenizer.encode(text, allowed_special="all") if special else self.tokenizer.encode_ordinary(text)
        return array("I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise WhiteSpaceRun
        tokens = self.encode(" " + word)
        if len(self) < self.MOST and len(word) < 64:
            self[word] = tokens
        return tokens

    def of(self, text: str) -> bytes:
        """The whole text's tokens.

        No token reaches over a space between two words other than by starting
        with it, so the words are encoded apart, unless white space comes in runs.
        """
        first, *words = text.split(" ")
        if words and (not first or first[-1].isspace()):
            return self.encode(text)
        try:
            return self.encode(first) + b"".join(map(self.__getitem__, words))
        except WhiteSpaceRun:
            return self.encode(text)


@lru_cache(maxsize=2)
def word_tokens(tokenizer_path: str) -> WordTokens:
    """One table for all tasks that a Python worker runs."""
    return WordTokens(tokenizer_path)


def pieces(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a first that may be shorter."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first), *((start, capacity) for start in range(first, n_tokens, capacity))]


def pack(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS,
    max_open: int = OPEN_SEQUENCES, end_token: int = END_TOKEN, with_tokens: bool = True,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Every document's pieces with the sequence each lies in.

    Columns: the id, ``piece``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id``, ``offset``, and with
    ``with_tokens`` the ``tokens`` themselves. A null or empty text is the end
    token alone. Every row is a document of its own, also where ids repeat or are
    null. ``tokenizer_path`` is a file of byte-pair ranks on every machine; it
    defaults to TOKENIZER_FILE in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    end = array("I", [end_token]).tobytes()
    names = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(path)
        sequences = OpenSequences(capacity, max_open, TaskContext.get().partitionId() << 40)
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                owner, rows, tokens = [], [], []
                for i, text in enumerate(as_bytes(batch.column(1))):
                    ids = words.of(text.decode()) + end
                    for piece, (start, length) in enumerate(pieces(len(ids) // 4, capacity)):
                        part = ids[4 * start: 4 * (start + length)]
                        owner.append(i)
                        rows.append((piece, start, length, zlib.crc32(part), *sequences.place(length)))
                        tokens.append(part)
                if not rows:
                    continue
                types = [pa.int32(), *[pa.int64()] * 5]
                columns = [batch.column(0).take(pa.array(owner)), *map(pa.array, zip(*rows, strict=True), types)]
                if with_tokens:
                    ends = np.cumsum([0, *(len(t) // 4 for t in tokens)], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(tokens), np.int32)))
                yield pa.RecordBatch.from_arrays(columns, [id_column, *names, *["tokens"] * with_tokens])

    kind = docs.schema[id_column].dataType.simpleString()
    fields = "piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    packed = source.mapInArrow(run, f"`{id_column}` {kind}, {fields}" + ", tokens array<int>" * with_tokens)
    stored = fresh_path(docs.sparkSession, "packed-pieces")
    packed.write.parquet(stored)  # a task that runs again may get its rows in another order
    return _with_room_filled(docs.sparkSession.read.parquet(stored), capacity)


def _with_room_filled(pieces: DataFrame, capacity: int) -> DataFrame:
    """Moves whole sequences into the room that others have left."""
    spark = pieces.sparkSession
    loose = pieces.groupBy("sequence_id").agg(F.sum("length").alias("used")).where(F.col("used") <= capacity * MOST_USED)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        room, owners = None, {}
        for batch in batches:
            rows = []
            for sequence, used in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                room = room or OpenSequences(capacity, LOOSE_SEQUENCES)
                place, before = room.place(used)
                rows.append((sequence, owners.setdefault(place, sequence), before))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else
                                             [pa.array([], pa.int64())] * 3, ["sequence_id", "into", "before"])

    path = fresh_path(spark, "loose-sequences")
    loose.write.parquet(path)
    loose = spark.read.parquet(path)
    n_tasks = 1 + loose.count() // LOOSE_SEQUENCES
    path = fresh_path(spark, "moved-sequences")
    # The fullest first; each task gets sequences of all sizes.
    loose.repartition(n_tasks, "sequence_id").sortWithinPartitions(F.desc("used"), "sequence_id").mapInArrow(
        join, "sequence_id bigint, into bigint, before bigint").where("sequence_id != into").write.parquet(path)
    moved = pieces.join(spark.read.parquet(path), "sequence_id", "left")
    place = {"sequence_id": F.coalesce("into", "sequence_id"), "offset": F.col("offset") + F.coalesce("before", F.lit(0))}
    return moved.select(*(place[c].alias(c) if c in place else F.col(f"`{c}`") for c in pieces.columns))
