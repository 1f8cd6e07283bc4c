"""Spelling variants of frequent words: which words are one letter apart, and which of them is meant.

Words one edit apart are found with a trie held as a table of edges and a table
of search states (word, rest of the word, node, edited or not). States advance
level by level: a join with the edges of one level moves every state one letter
down the trie, along the word's own letter, or with an edit where none was made
yet. A state that reaches the only word below an edge is a neighbour.

An edit leaves one half of a word as it is. So words are searched from both ends,
and states start below the unedited half, where few words are left. Each edge has
64 bits for the word ends below it; states with another end stop there.

Neither words nor states are ever gathered in one place: a node that many states
reach is joined like any other skewed key.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewise.session import fresh_path

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
MIN_CHARS = 5
MIN_COUNT = 3
# A form must be so many times as frequent as its variant.
FORM_FACTOR = 2
# Longer words meet on their halves instead of in the trie, whose depth is bounded so.
TRIE_LETTERS = 48


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, text_column: str = "text") -> DataFrame:
    """Runs of letters with A to Z lower-cased (``word``) and how often all texts hold them (``n``)."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text_column), F.lit(WORD_PATTERN), F.lit(0))).alias("run"))
    return (
        runs.where(F.length("run") >= min_chars).groupBy("run").agg(F.count("*").alias("n"))
        .groupBy(F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word")).agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )


def _both_ends(words: DataFrame) -> DataFrame:
    """Each word read from either end (``letters``), and the length of the half that stays unedited (``start``)."""
    half = F.floor(F.length("word") / 2).cast("int")
    sides = F.array(
        F.struct(F.lit(0).alias("side"), F.col("word").alias("letters"), (F.length("word") - half).alias("start")),
        F.struct(F.lit(1).alias("side"), F.reverse("word").alias("letters"), half.alias("start")))
    return words.select("word", F.explode(sides).alias("s")).select("word", "s.*")


def _edges(read: DataFrame) -> DataFrame:
    """The trie's edges below shared beginnings.

    ``letter`` is the code point on the edge from ``node`` to ``child``, or 0 at the
    end of a word; ``below`` counts the words that use it, ``only`` is one of them,
    and ``ends`` has a bit for what each has left after it.
    """
    steps = read.select("word", "side", "letters", F.explode(F.sequence(F.lit(1), F.length("letters"))).alias("depth"))
    steps = steps.select(
        "word", "depth", F.xxhash64("side", "depth", F.expr("left(letters, depth)")).alias("node"),
        F.ascii(F.expr("substr(letters, depth + 1, 1)")).alias("letter"),
        F.xxhash64("side", F.col("depth") + 1, F.expr("left(letters, depth + 1)")).alias("child"),
        F.expr("shiftleft(1L, int(pmod(xxhash64(substr(letters, depth + 2)), 64)))").alias("end"),
    )
    return steps.groupBy("depth", "node", "letter", "child").agg(
        F.count("*").alias("below"), F.min("word").alias("only"), F.bit_or("end").alias("ends"))


def _advance(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states one level down; ``near`` is set where a state has found a neighbour."""
    after = [F.expr(f"substr(rest, {i})") for i in (1, 2, 3)]
    own, following, letter = F.ascii("rest"), F.ascii(after[1]), F.col("letter")
    fresh, in_word, goes_on = ~F.col("edited"), own != 0, letter != 0

    def move(when: Column, rest: Column, edited: Column) -> Column:
        return F.when(when, F.struct(rest.alias("rest"), edited.alias("edited")))

    moves = F.array(
        move((own == letter) & (F.col("edited") | (goes_on & (F.col("below") > 1))), after[1], F.col("edited")),
        move(fresh & goes_on, after[0], F.lit(True)),  # the neighbour has one more letter
        move(fresh & goes_on & in_word & (own != letter), after[1], F.lit(True)),
        move(fresh & in_word & (following == letter), after[2], F.lit(True)),  # it lacks this letter
    )
    moved = states.join(edges.drop("depth"), "node").select("word", "child", "below", "only", "ends", F.explode(moves).alias("to")).where(
        "to IS NOT NULL").select("word", "to.*", F.col("child").alias("node"), "below", "only", "ends")
    possible = moved.where("NOT edited OR (shiftrightunsigned(ends, int(pmod(xxhash64(rest), 64))) & 1) = 1")
    near = F.when(F.col("below") == 1, F.col("only"))
    return possible.select("word", "rest", "node", "edited", near.alias("near")).where(
        near.isNull() | (F.levenshtein("word", "near", 1) == 1))


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Neighbours among long words: those of about the same length that share either half."""
    read = _both_ends(words).select("word", "side", "letters", F.explode(F.expr("sequence(length(word) - 1, length(word) + 1)")).alias("length"))
    half = F.when(F.col("side") == 0, F.col("length") - F.floor(F.col("length") / 2)).otherwise(F.floor(F.col("length") / 2)).cast("int")
    halves = read.select("word", "side", "length", F.xxhash64(F.left("letters", half)).alias("half"))
    other = halves.withColumnRenamed("word", "near")
    return halves.join(other, ["side", "length", "half"]).where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def neighbours(words: DataFrame) -> DataFrame:
    """All ordered pairs (``word``, ``near``) of distinct words that differ by one letter inserted, deleted or replaced."""
    spark = words.sparkSession
    read = _both_ends(words.where(F.length("word") <= TRIE_LETTERS))
    path = fresh_path(spark, "trie-edges")
    _edges(read).sortWithinPartitions("depth").write.parquet(path)
    edges = spark.read.parquet(path)
    levels = [r["depth"] for r in edges.select("depth").distinct().collect()]  # TRIE_LETTERS at most

    found, states = [_long_neighbours(words.where(F.length("word") >= TRIE_LETTERS))], None
    for level in range(1, max(levels, default=0) + 1):
        entering = read.where(F.col("start") == level).select(
            "word", F.expr("substr(letters, start + 1)").alias("rest"), F.xxhash64("side", "start", F.expr("left(letters, start)")).alias("node"),
            F.lit(False).alias("edited"))
        states = entering if states is None else entering.unionByName(states)
        path = fresh_path(spark, "trie-states")
        _advance(states, edges.where(F.col("depth") == level)).write.parquet(path)
        moved = spark.read.parquet(path)
        found.append(moved.where("near IS NOT NULL").select("word", "near"))
        states = moved.where("near IS NULL").drop("near")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs.distinct()


def spelling_variants(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, factor: int = FORM_FACTOR, text_column: str = "text",
) -> DataFrame:
    """Every frequent word with the word it is a variant of.

    Words are runs of letters, A to Z lower-cased, of at least ``min_chars``
    characters and ``min_count`` occurrences (``n``). Two are near if one letter
    inserted, deleted or replaced makes them equal; ``n_near`` counts the near
    words. ``form`` is the most frequent near word, the least in code-point order
    among equals, if it is at least ``factor`` times as frequent; ``form_n`` is its
    count. ``root`` is where following forms ends, the word itself if it has none.
    Null texts have no words; repeated rows count each.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "word-counts")
    word_counts(docs, min_chars, min_count, text_column).write.parquet(path)
    words = spark.read.parquet(path)
    best = (
        neighbours(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    )
    counted = words.join(best, "word", "left")
    has_form = -F.col("best.n") >= factor * F.col("n")
    path = fresh_path(spark, "word-forms")
    counted.select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(has_form, -F.col("best.n")).alias("form_n"),
    ).write.parquet(path)
    forms = spark.read.parquet(path)

    # Each turn doubles the steps followed. Counts grow by the factor at every step, so chains are short.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        path = fresh_path(spark, "word-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).write.parquet(path)
        roots = spark.read.parquet(path)
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return forms.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
