"""Token ids in flat binary files, for training jobs that map them into memory.

A folder of token files holds the documents in ascending order of their ids, cut
into parts. Each part has three files:

- ``<part>.ids``: all token ids in a row, as little-endian unsigned integers of
  16 bits, or 32 where the vocabulary needs them;
- ``<part>.offsets``: one 64-bit number more than the part has documents: how
  many ids all documents before each one have in the whole folder, and last how
  many there are up to the part's end;
- ``<part>.arrow``: the documents' ids and numbers of tokens.

The table ``index`` lists the parts in order, with the ids and documents before
each. Every part is written by a task of its own. A task that runs again writes
new files; only those that the index names count.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wagewise.llm.texts import LOWER, as_bytes, slices

TOKENIZER_FILE = "word_bpe_49k.json"
END_TOKEN = 2
PART_BYTES = 32 << 20
_MARKED_WORD = re.compile(r"([a-z\u00DF-\u00F6\u00F8-\u00FF]+)([!-/:-@\[-`{-~])")
# Documents that one task reads back at a time.
READ_DOCUMENTS = 20_000


class WordIds(dict):
    """The token ids of single words, in bytes; only the first ``MOST`` short ones met are kept.

    Fits tokenizers that ignore case, drop white space, never join what it
    separates, and cut a mark after a word off.
    """

    MOST = 1_000_000

    def __init__(self, tokenizer_path: str, id_type: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.id_type = id_type

    def __missing__(self, word: str) -> bytes:
        if marked := _MARKED_WORD.fullmatch(word):
            ids = self[marked[1]] + self[marked[2]]
        else:
            ids = array(self.id_type, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) < self.MOST and len(word) < 64:
            self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        """The whole text's ids."""
        lowered = text if b"<|" in text else text.translate(LOWER)
        return b"".join(map(self.__getitem__, lowered.decode().replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(tokenizer_path: str, id_type: str) -> WordIds:
    """One table for all tasks that a Python worker runs."""
    return WordIds(tokenizer_path, id_type)


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or not folder.startswith("file:") else "file://" + folder[5:])


def _mapped(folder: str, name: str) -> pa.Buffer:
    """The file's bytes: mapped into memory where the folder is mounted, else read."""
    system, path = _file_system(f"{folder}/{name}")
    if isinstance(system, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with system.open_input_file(path) as source:
        return source.read_buffer()


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_token: int = END_TOKEN,
    part_bytes: int = PART_BYTES, id_column: str = "doc_id", text_column: str = "text",
) -> None:
    """Write the tokens of all texts, each followed by ``end_token``, to the new folder ``folder``.

    All machines must reach ``folder``. ``tokenizer_path`` names a file of the
    tokenizers library on every machine, one that drops white space; it defaults
    to TOKENIZER_FILE in the folder that TOKENIZER_DIR names. A null or empty text
    is the end token alone. Rows with the same id lie side by side; those without
    an id come first. Other columns are not read.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    vocabulary = Tokenizer.from_file(path).get_vocab_size()
    id_type = "H" if max(vocabulary, end_token + 1) <= 1 << 16 else "I"
    end = array(id_type, [end_token]).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = word_ids(path, id_type), TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        system, place = _file_system(f"{folder}/{name}")
        schema = documents = ids = None
        n_documents = n_ids = 0
        for batch in batches:
            if schema is None:
                system.create_dir(os.path.dirname(place), recursive=True)
                schema = pa.schema([("id", batch.schema.field(0).type), ("n_tokens", pa.int64())])
                ids = system.open_output_stream(place + ".ids")
                documents = pa.ipc.new_file(system.open_output_stream(place + ".arrow"), schema)
            for piece, texts in slices(batch, as_bytes(batch.column(1))):
                tokens = [words.of(t) + end for t in texts]
                lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) // len(end)
                ids.write(b"".join(tokens))
                documents.write_batch(pa.RecordBatch.from_arrays([piece.column(0), pa.array(lengths)], schema=schema))
                n_documents += len(tokens)
                n_ids += int(lengths.sum())
        if schema is not None:
            documents.close()
            ids.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "documents": n_documents, "ids": n_ids}])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = pa.ipc.open_file(_mapped(folder, row["name"] + ".arrow")).read_all().column("n_tokens").to_numpy()
                offsets = np.concatenate([[0], np.cumsum(lengths)]) + row["ids_before"]
                system, place = _file_system(f"{folder}/{row['name']}.offsets")
                with system.open_output_stream(place) as out:
                    out.write(offsets.astype("<u8").tobytes())
            yield batch

    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    n_parts = max(-(-size // part_bytes), spark.sparkContext.defaultParallelism)
    parts = sorted(
        rows.repartitionByRange(n_parts, "id").sortWithinPartitions("id")
        .mapInArrow(write, "part bigint, name string, documents bigint, ids bigint").collect())
    before = np.cumsum([(0, 0), *((p["documents"], p["ids"]) for p in parts)], axis=0).tolist()
    index = [(*p, *b) for p, b in zip(parts, before, strict=False)]
    schema = "part bigint, name string, documents bigint, ids bigint, documents_before bigint, ids_before bigint"
    placed = spark.createDataFrame(index, schema).withColumn("id_type", F.lit(id_type))
    placed.repartition(max(len(parts), 1)).mapInArrow(number, placed.schema).write.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str, id_type: str = "bigint", with_tokens: bool = True) -> DataFrame:
    """The documents in ``folder``, as ``write_tokens`` left them.

    Columns: ``id`` of type ``id_type``; ``start``, the ids of all documents
    before it; ``n_tokens``; ``ids_crc32``, over the ids as little-endian 32-bit
    numbers; and with ``with_tokens`` the ``tokens`` themselves.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            first, last = row["first"], min(row["first"] + READ_DOCUMENTS, row["documents"])
            documents = pa.ipc.open_file(_mapped(folder, row["name"] + ".arrow")).read_all()
            offsets = np.frombuffer(_mapped(folder, row["name"] + ".offsets"), "<u8").astype(np.int64)
            ids = np.frombuffer(_mapped(folder, row["name"] + ".ids"), "<" + row["id_type"])
            names = documents.column("id").slice(first, last - first).combine_chunks()
            step = 500
            for at in range(first, last, step):
                to = min(at + step, last)
                bounds = offsets[at : to + 1] - offsets[0]
                wide = ids[bounds[0] : bounds[-1]].astype("<u4")
                bounds = bounds - bounds[0]
                sums = [zlib.crc32(wide[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                columns = [names.slice(at - first, to - at), pa.array(offsets[at:to]), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())]
                if with_tokens:
                    columns.append(pa.ListArray.from_arrays(bounds.astype(np.int32), wide.view(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "ids_crc32", *["tokens"] * with_tokens])

    index = spark.read.parquet(f"{folder}/index")
    ranges = index.withColumn("first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("documents") - 1, F.lit(READ_DOCUMENTS).cast("bigint"))))
    n_tasks = max(index.count(), 1)
    fields = f"id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint" + ", tokens array<int>" * with_tokens
    return ranges.repartition(n_tasks).mapInArrow(read, fields)
