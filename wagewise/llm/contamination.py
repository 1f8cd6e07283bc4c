"""Benchmark decontamination: find and remove test passages in training texts.

The benchmark's items go into a generalised suffix automaton over words. Each
training text is streamed through it; the automaton's state gives the longest
run of words ending here that occurs in some item, whatever the item and the
place in it. A run of ``window`` words or more is a leaked passage.

Words are longest runs of digits, letters and non-ASCII characters, with A to Z
lower-cased. An item shorter than the window counts as one passage when it
occurs whole; an item without words, or a null one, never occurs.

The items are read in blocks of at most ``block_words`` words, so an automaton
has a bounded size however large the benchmark is; each block meets all texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.llm.texts import as_bytes, slices
from wagewise.session import fresh_path

WINDOW = 10
BLOCK_WORDS = 500_000
MAX_COVERAGE = 0.8

_TO_WORDS = bytes(c if c in b"0123456789abcdefghijklmnopqrstuvwxyz" or c > 127 else 32
                  for c in bytes(range(256)).lower())
_WORD = re.compile(rb"[^\x20]+")


class PassageAutomaton:
    """Finds the passages of a set of items in a sequence of words."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int) -> None:
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        coded = []
        for name, words in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            coded.append((name, ids))
            state = 0
            for word in ids:
                state = self._extend(state, word)
        # Items with a passage at a state: full windows by the state that holds the window itself.
        self.windows: dict[int, set[str | None]] = defaultdict(set)
        short: dict[int, list[tuple[int, str | None]]] = defaultdict(list)
        for name, ids in coded:
            state = 0
            for i, word in enumerate(ids):
                state = self.next[state][word]
                if i + 1 >= window:
                    self.windows[self._at_window(state)].add(name)
            if 0 < len(ids) < window:
                short[state].append((len(ids), name))
        # Short items that end where a state's words end: the state's own and its suffixes'.
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        if short:
            for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
                if found := short.get(state, []) + self.short.get(self.link[state], []):
                    self.short[state] = found

    def _extend(self, last: int, word: int) -> int:
        """Append a word after state ``last``; the state of the longer sequence."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
        else:
            known = self.next[at][word]
            exact = self.length[known] == self.length[at] + 1
            self.link[new] = known if exact else self._split(at, word, known)
        return new

    def _state(self, length: int, transitions: dict[int, int]) -> int:
        self.next.append(transitions)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, at: int, word: int, known: int) -> int:
        """Separate the shorter sequences of state ``known``, which now occur in more places."""
        copy = self._state(self.length[at] + 1, dict(self.next[known]))
        self.link[copy] = self.link[known]
        self.link[known] = copy
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _at_window(self, state: int) -> int:
        """The state of the last ``window`` words, given one of at least as many."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set[str | None]]:
        """Hit spans, as [first word, word after the last], apart and in order; items with a passage here."""
        spans: list[list[int]] = []
        items: set[str | None] = set()
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for i, word in enumerate(map(self.vocabulary.get, words)):
            if word is None:
                state = matched = 0
                continue
            while word not in following[state]:
                state = link[state]
                if state < 0:
                    break
                matched = length[state]
            if state < 0:
                state = matched = 0
                continue
            state = following[state][word]
            matched += 1
            reach = 0
            if matched >= self.window:
                reach = self.window
                items |= self.windows[self._at_window(state)]
            for n, name in self.short.get(state, ()):
                if n <= matched:
                    reach = max(reach, n)
                    items.add(name)
            if reach:
                start = i + 1 - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, i + 1])
        return spans, items


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


def automata(
    benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS,
    item_column: str = "item_id", text_column: str = "text",
) -> Iterator[Broadcast]:
    """One broadcast automaton for each block of items; one without items for an empty benchmark."""
    context = benchmark.sparkSession.sparkContext
    rows = benchmark.select(F.col(item_column).cast("string"), F.col(text_column)).toLocalIterator()
    block: list[tuple[str | None, list[bytes]]] = []
    size, sent = 0, False
    for name, text in rows:
        words = words_of((text or "").encode())
        if block and size + len(words) > block_words:
            yield context.broadcast(PassageAutomaton(block, window))
            block, size, sent = [], 0, True
        block.append((name, words))
        size += len(words)
    if block or not sent:
        yield context.broadcast(PassageAutomaton(block, window))


def _finding(automaton: Broadcast, is_last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the words, spans and items of one block to those noted before; the last block drops the text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = automaton.value
        for whole in batches:
            for batch, texts in slices(whole, as_bytes(whole.column("text"))):
                n_words, spans, items = [], [], []
                noted = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True)
                for text, (known_spans, known_items) in zip(texts, noted, strict=True):
                    words = words_of(text)
                    found, names = finder.find(words)
                    n_words.append(len(words))
                    spans.append(known_spans + [x for span in found for x in span])
                    items.append(sorted({*known_items, *(x for x in names if x is not None)}))
                columns = {"id": batch.column("id"), "n_words": pa.array(n_words, pa.int64()),
                           "n_hit": pa.array([_covered(_united(x)) for x in spans], pa.int64()), "items": pa.array(items, pa.list_(pa.string()))}
                if not is_last:
                    columns |= {"spans": pa.array(spans, pa.list_(pa.int32())), "text": batch.column("text")}
                yield pa.RecordBatch.from_pydict(columns)

    return find


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Per row: ``n_words``, ``n_hit`` (words inside leaked passages), and the sorted ids of the items leaked.

    A null text has no words. Items without an id are found, but can't be named.
    Every row has a result of its own, also where ids repeat or are null, and
    however many blocks the benchmark takes.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    fields = f"id {kind}, n_words bigint, n_hit bigint, items array<string>"
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"))
    finders = list(automata(benchmark, window, block_words))
    for i, automaton in enumerate(finders, 1):
        is_last = i == len(finders)
        found = found.mapInArrow(_finding(automaton, is_last), fields + ("" if is_last else ", spans array<int>, text string"))
    return found.withColumnRenamed("id", id_column)


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE,
    block_words: int = BLOCK_WORDS, text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs`` with leaked passages cut out of their texts.

    A text of which leaked passages cover more than ``max_coverage`` of the words
    goes as a whole. Cutting is repeated until no passage is left, as the words
    around a cut may form one. Texts without passages, null ones included, and
    all other columns stay as they are. The number of blocks doesn't change the
    result: every cut takes the passages of all blocks together.
    """
    finders = list(automata(benchmark, window, block_words))
    at = docs.columns.index(text_column)
    if len(finders) > 1:
        return _remove_by_rounds(docs, finders, max_coverage, at)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = finders[0].value
        for batch in batches:
            keep, changed = [True] * batch.num_rows, {}
            for i, text in enumerate(as_bytes(batch.column(at))):
                words = words_of(text)
                spans, _ = finder.find(words)
                if _covered(spans) > max_coverage * len(words):
                    keep[i] = False
                    continue
                while spans:
                    text = _without(text, spans)
                    changed[i] = text.decode()
                    spans, _ = finder.find(words_of(text))
            yield _with_texts(batch, at, changed).filter(pa.array(keep))

    return docs.mapInArrow(clean, docs.schema)


def _remove_by_rounds(docs: DataFrame, finders: list[Broadcast], max_coverage: float, at: int) -> DataFrame:
    """``remove_passages`` for several blocks.

    In each round the texts pass all blocks, which note their spans in a column
    of its own, and are then cut once. Texts that were cut go to the next round.
    """
    spark, noted = docs.sparkSession, "_leaked_spans"
    none = F.array().cast("array<int>")

    def noting(automaton: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = automaton.value
            for batch in batches:
                spans = [known + [x for span in finder.find(words_of(text))[0] for x in span]
                         for text, known in zip(as_bytes(batch.column(at)), batch.column(noted).to_pylist(), strict=True)]
                place = batch.schema.get_field_index(noted)
                field = batch.schema.field(place)
                yield batch.set_column(place, field, pa.array(spans, field.type))

        return note

    def cutting(limit: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep, changed = [True] * batch.num_rows, {}
                for i, (text, flat) in enumerate(zip(as_bytes(batch.column(at)), batch.column(noted).to_pylist(), strict=True)):
                    if flat:
                        spans = _united(flat)
                        keep[i] = _covered(spans) <= limit * len(words_of(text))
                        changed[i] = _without(text, spans).decode()
                yield _with_texts(batch, at, changed).filter(pa.array(keep))

        return cut

    paths, limit = [], max_coverage
    left = docs.withColumn(noted, none)
    while not paths or not left.isEmpty():
        for automaton in finders:
            left = left.mapInArrow(noting(automaton), left.schema)
        paths.append(fresh_path(spark, "cut-texts"))
        left.mapInArrow(cutting(limit), left.schema).write.parquet(paths[-1])
        left = spark.read.parquet(paths[-1]).where(F.size(noted) > 0).withColumn(noted, none)
        limit = 1.0  # coverage is that of the whole text, before any cut
    return spark.read.parquet(*paths).where(F.size(noted) == 0).drop(noted)


def _covered(spans: list[list[int]]) -> int:
    return sum(b - a for a, b in spans)


def _united(flat: list[int]) -> list[list[int]]:
    """Spans, given as their bounds in one list, apart and in order."""
    spans: list[list[int]] = []
    for a, b in sorted(zip(flat[::2], flat[1::2], strict=True)):
        if spans and spans[-1][1] >= a:
            spans[-1][1] = max(spans[-1][1], b)
        else:
            spans.append([a, b])
    return spans


def _without(text: bytes, spans: list[list[int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text.translate(_TO_WORDS))]
    for a, b in reversed(spans):
        text = text[: places[a][0]] + text[places[b - 1][1]:]
    return text


def _with_texts(batch: pa.RecordBatch, at: int, changed: dict[int, str]) -> pa.RecordBatch:
    if not changed:
        return batch
    texts = batch.column(at).to_pylist()
    for i, text in changed.items():
        texts[i] = text
    return batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
