"""Repair of chat conversations whose turns are out of order, empty, repeated or cut off.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Rows may be kept, given another role or deleted,
and turns without text may be inserted; each edit has a price, and the cheapest
repair is found by weighted interval parsing:

- The grammar is in Chomsky normal form. Its nonterminals N(p, q) derive what
  leads from role p to role q, so that N(p, q) -> N(p, r) N(r, q).
- The cell of a span of rows has, for every nonterminal, the least (price, edits)
  that turns the span into such a derivation; equal prices go to the edits that
  are least in ASCII order. The cell of one row is closed under insertions on both sides.
- Cells are combined bottom-up by span length. As nonterminals carry their end
  points, every way to halve a span gives the same cell, and one is enough.

Spark sorts the rows, cuts them into chunks of bounded size, whichever
conversation they belong to, and parses chunks in parallel; a conversation's
task only combines its chunks' cells. A long conversation thus spreads over many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.session import fresh_path

RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
CHUNK_BITS = 12

# Roles that a conversation can have reached: none yet, system, user, assistant; and where a next turn leads.
STATES = range(4)
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
# A row's letter tells its fault and its role: the first four letters for sound rows, then unfinished, blank, repeated.
ROLES = "sua?"
LETTERS = "abcdefghijklmnop"
# Edits: delete; insert a user or assistant turn; keep; give the role of user or assistant. In ASCII order like their short names.
_NAMES = str.maketrans("DIJKRS", "DIIKRR")
_ROLE_OF = str.maketrans(LETTERS, ROLES * 4)
_SPACES = " \t\n\x0b\x0c\r"

Cell = dict[tuple[int, int], tuple[int, str]]


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of two spans that lie side by side."""
    best: Cell = {}
    for (p, r), (price, edits) in left.items():
        for q in STATES:
            if more := right.get((r, q)):
                found = (price + more[0], edits + more[1])
                if (p, q) not in best or found < best[p, q]:
                    best[p, q] = found
    return best


def _inserted() -> Cell:
    """What insertions alone can derive."""
    one = {(p, q): (INSERT, "I" if role == "u" else "J") for (p, role), q in NEXT.items() if role != "s"}
    closure: Cell = {(p, p): (0, "") for p in STATES}
    for _ in STATES:
        longer = combined(closure, one)
        closure = {pq: min(x for x in (closure.get(pq), longer.get(pq)) if x) for pq in closure | longer}
    return closure


INSERTED = _inserted()


def row_cell(letter: str) -> Cell:
    """The cell of a single row."""
    fault, role = divmod(LETTERS.index(letter), 4)
    cell: Cell = {(p, p): (DELETE, "D") for p in STATES}
    if fault < 2:
        extra = UNFINISHED * fault
        for (p, to), q in NEXT.items():
            if to == ROLES[role]:
                cell[p, q] = (extra, "K")
            elif to != "s":
                cell[p, q] = min(cell.get((p, q), (99, "")), (extra + RELABEL, "R" if to == "u" else "S"))
    return combined(combined(INSERTED, cell), INSERTED)


@lru_cache(maxsize=1 << 16)
def _short_cell(letters: str) -> Cell:
    if len(letters) == 1:
        return row_cell(letters)
    half = 1 << (len(letters) - 1).bit_length() - 1
    return combined(_short_cell(letters[:half]), _short_cell(letters[half:]))


def merged(cells: list[Cell]) -> Cell:
    """The cell of many neighbouring spans, put together in pairs, pairs of pairs and so on."""
    while len(cells) > 1:
        pairs = [combined(a, b) for a, b in zip(cells[::2], cells[1::2], strict=False)]
        cells = pairs + cells[len(pairs) * 2 :]
    return cells[0]


def span_cell(letters: str) -> Cell:
    return merged([_short_cell(letters[i : i + 16]) for i in range(0, len(letters), 16)])


def _cell_of(chunk: dict) -> Cell:
    return {divmod(ends, 4): (price, edits) for ends, price, edits in zip(chunk["ends"], chunk["prices"], chunk["edits"], strict=True)}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each chunk's cell: its nonterminals, prices and edits."""
    for batch in batches:
        cells = [span_cell(letters) for letters in batch.column("letters").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([[4 * p + q for p, q in c] for c in cells], pa.list_(pa.int32())),
             pa.array([[x[0] for x in c.values()] for c in cells], pa.list_(pa.int64())),
             pa.array([[x[1] for x in c.values()] for c in cells], pa.list_(pa.string()))],
            [*batch.schema.names, "ends", "prices", "edits"])


def _gaps(chunks: list[dict]) -> int:
    """How many turn numbers are missing between a conversation's least and greatest one."""
    numbered = [c for c in chunks if c["turns"]]
    if not numbered:
        return 0
    shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:], strict=False))
    return numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - sum(c["turns"] for c in numbered) + shared


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's faults and cheapest repair, from its chunks."""
    for batch in batches:
        found = []
        for chunks in batch.column("chunks").to_pylist():
            cell = merged([_cell_of(c) for c in chunks])
            cost, edits = min(cell[0, q] for q in COMPLETE if (0, q) in cell)
            letters = "".join(c["letters"] for c in chunks)
            faults = [sum(letters.count(x) for x in LETTERS[4 * f : 4 * f + 4]) for f in (2, 3, 1)]
            roles = letters.translate(_ROLE_OF)
            illegal = len(roles) - 1 - sum(map(roles.count, ("su", "ua", "au")))
            parts = [edits]
            if len(chunks) > 1:  # insertions at a border go with the row after it, and with the last row at the end
                ends = [m.end() for m in re.finditer("[IJ]*[DKRS]", edits)]
                ends[-1] = len(edits)
                at = [0, *(ends[n - 1] for n in np.cumsum([len(c["letters"]) for c in chunks]))]
                parts = [edits[a:b] for a, b in zip(at, at[1:], strict=False)]
            found.append((_gaps(chunks), *faults, illegal, cost, edits.translate(_NAMES),
                          [{"place": c["place"], "edits": e} for c, e in zip(chunks, parts, strict=True)]))
        columns = zip(*found, strict=True) if found else [[]] * 8
        types = [*[pa.int64()] * 6, pa.string(), pa.list_(pa.struct([("place", pa.int64()), ("edits", pa.string())]))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *map(pa.array, columns, types)],
            [batch.schema.names[0], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "parts"])


def plan_repairs(
    rows: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation, and the repaired turns.

    Rows are taken in order of their turn numbers, those without one first; equal
    numbers by role, then by a hash of the row. A row's first fault counts: blank
    text; role and text seen earlier in the conversation; a text that doesn't end
    in a full stop, question mark or exclamation mark. A null text is blank. A row
    with an unknown role, or none, needs another one. Rows without a
    conversation's id form one conversation.

    The first table has per conversation ``gaps`` (missing turn numbers),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours other than
    system-user, user-assistant, assistant-user), ``cost`` and ``audit``, the
    edits by their initials: Keep, Rerole, Delete, Insert. The second has the
    repaired turns: the conversation, ``position`` and ``nth``, which order them,
    ``role`` and ``text``.
    """
    spark = rows.sparkSession
    text, role = F.coalesce(F.col(text_column), F.lit("")), F.col(role_column)
    last = F.right(F.rtrim(text, F.lit(_SPACES)), F.lit(1))
    initial = F.coalesce(F.nullif(F.instr(F.lit(ROLES[:3]), F.left(role, F.lit(1))), F.lit(0)), F.lit(4)) - 1
    content = [F.coalesce(role, F.lit("")), role.isNull(), text]
    keyed = rows.select(
        F.col(conversation_column).alias("conversation"), F.col(turn_column).cast("bigint").alias("turn"), role.alias("role"), text.alias("text"),
        F.when(last == "", 2).when(last.isin(".", "!", "?"), 0).otherwise(1).alias("fault"),
        F.when(role == "", 3).otherwise(F.coalesce(initial, F.lit(3))).alias("initial"),
        F.xxhash64(*content).alias("same_a"), F.xxhash64(F.lit(1), *content).alias("same_b"),
    ).withColumns({
        "row_a": F.xxhash64("conversation", F.col("conversation").isNull(), "turn", F.col("turn").isNull(), "same_a", "same_b"),
        "row_b": F.xxhash64(F.lit(1), "conversation", F.col("conversation").isNull(), "turn", F.col("turn").isNull(), "same_a", "same_b"),
    })
    order = ["conversation", "turn", "role", "row_a", "row_b"]
    path = fresh_path(spark, "ordered-turns")
    keyed.drop("text").repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()).write.parquet(path)
    ordered = spark.read.parquet(path)

    first = ordered.groupBy("conversation", "same_a", "same_b").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") < 2) & F.col("first").isNull(), 3).otherwise(F.col("fault"))
    chunks = ordered.join(first, "place", "left").groupBy(
        "conversation", F.shiftright("place", CHUNK_BITS).alias("chunk"),
    ).agg(
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("place", F.substr(F.lit(LETTERS), 4 * fault + F.col("initial") + 1, F.lit(1)).alias("letter")))),
            lambda x: x["letter"]), "").alias("letters"),
        F.min("place").alias("place"), F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"),
        F.size(F.collect_set("turn")).alias("turns"),
    )
    kind = rows.schema[conversation_column].dataType.simpleString()
    fields = "letters string, place bigint, first_turn bigint, last_turn bigint, turns int, ends array<int>, prices array<bigint>, edits array<string>"
    parsed = chunks.drop("chunk").mapInArrow(_parse, f"conversation {kind}, {fields}")
    path = fresh_path(spark, "repair-plans")
    parsed.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct(
        "place", "letters", "first_turn", "last_turn", "turns", "ends", "prices", "edits"))).alias("chunks")).mapInArrow(
        _plan, f"conversation {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
               "audit string, parts array<struct<place:bigint,edits:string>>").write.parquet(path)
    plans = spark.read.parquet(path)

    by_row = plans.select(F.explode("parts").alias("part")).select(
        "part.place", F.posexplode(F.regexp_extract_all("part.edits", F.lit("[IJ]*[DKRS](?:[IJ]+$)?"), F.lit(0))).alias("nth_row", "edits"),
    ).select((F.col("place") + F.col("nth_row")).alias("place"), F.posexplode(F.split("edits", "")).alias("nth", "edit")).where("edit NOT IN ('', 'D')")
    turns = by_row.join(ordered.select("place", "conversation", "role", "row_a", "row_b"), "place").select(
        "conversation", F.col("place").alias("position"), "nth",
        F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit").isin("I", "R"), "user").otherwise("assistant").alias("role"),
        F.col("edit").isin("K", "R", "S").alias("with_text"), "row_a", "row_b",
    )
    # Copies of a row share its text; all but the first were deleted.
    texts = keyed.groupBy("row_a", "row_b").agg(F.first("text").alias("text"))
    repaired = turns.join(texts, ["row_a", "row_b"], "left").select(
        F.col("conversation").alias(conversation_column), "position", "nth", "role", F.when(F.col("with_text"), F.col("text")).otherwise("").alias("text"))
    return plans.drop("parts").withColumnRenamed("conversation", conversation_column), repaired


def text_digests(repaired: DataFrame, conversation_column: str = "conv_id") -> DataFrame:
    """The SHA-256 of each repaired conversation, written as a line ``role:text`` per turn.

    A digest is read in one go, so a conversation's turns pass through one task, one after another.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = state = kind = None
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for conversation, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conversation != now:
                    if state:
                        done.append((now, state.hexdigest()))
                    now, state = conversation, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in done], kind), pa.array([x[1] for x in done], pa.string())], [conversation_column, "repaired_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([state.hexdigest()])], [conversation_column, "repaired_sha256"])

    kind = repaired.schema[conversation_column].dataType.simpleString()
    return repaired.repartition(conversation_column).sortWithinPartitions(conversation_column, "position", "nth").select(
        conversation_column, "role", "text").mapInArrow(digest, f"`{conversation_column}` {kind}, repaired_sha256 string")


def repair_report(rows: DataFrame) -> DataFrame:
    """``plan_repairs`` with a digest of what each conversation becomes."""
    plans, repaired = plan_repairs(rows)
    digests = text_digests(repaired).withColumnRenamed("conv_id", "_id")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
