"""Personal data: known formats, and identifiers that their surroundings give away.

E-mail addresses, IP addresses, card numbers and phone numbers in known formats
are the seeds. The word before a seed is a lexical pattern. Patterns and
instances form a graph that is scored in turns: a pattern is as good as the
share of its instances that are held to be personal data, and an instance is as
good as the best pattern it occurs in. Instances that good patterns find then
support other patterns, until no further pattern is good. An instance is any
token with a digit or an @, together with those that follow it with only white
space between, as in "555 123 4567"; ordinary words never are. A known format
within such a row of tokens is an instance of its own, and all instances of the
row share the word before it.

Everything here is built-in Spark SQL. Texts are scanned where they lie; only
matches and their surroundings travel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagewise.session import fresh_path

KINDS = ("email", "ip", "card", "phone")
# A pattern counts with so many different instances held to be personal data, and this share of all its instances.
MIN_INSTANCES = 3
MIN_CONFIDENCE = 0.8

# Each starts at the end of the last match or where no longer run could have begun,
# and gives nothing back once it has taken it, so long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "token": r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+",
}
# A cheap sign that a text can have a match at all.
_SIGNS = {"email": "@", "ip": None, "card": None, "phone": "+", "token": None}
_CARD_START = r"[0-9](?:[\x20-]?[0-9]){15}"


def _is_of(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right doubled, its own digits summed; the total ends in 0."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _is_valid(kind: Column, match: Column) -> Column:
    n_digits = F.length(_digits(match))
    parts = F.split(match, r"\.")
    return (
        F.when(kind == "ip", F.forall(parts, lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3)
               & F.forall(parts, lambda p: F.coalesce(p.try_cast("bigint"), F.lit(999)) <= 255))
        .when(kind == "card", n_digits.between(16, 19) & _passes_luhn(_digits(match)))
        .when(kind == "phone", n_digits.between(8, 15))
        .otherwise(True)
    )


def _matches(text: Column, kind: str) -> Column:
    """Each match with the length of the text since the last one, and the text just before it without white space at its end."""
    pattern = F.lit(PATTERNS[kind])
    found = F.zip_with(
        F.split(text, PATTERNS[kind], -1), F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, match: F.struct(
            F.lit(kind).alias("kind"), F.length(gap).alias("gap"), match.alias("match"), F.right(F.rtrim(gap, F.lit(" \t\n\x0b\x0c\r")), F.lit(40)).alias("before")))
    sign = F.contains(text, F.lit(_SIGNS[kind])) if _SIGNS[kind] else F.rlike(text, F.lit(_CARD_START if kind == "card" else "[0-9@]"))
    return F.when(sign, found).otherwise(F.array().cast("array<struct<kind:string,gap:int,match:string,before:string>>"))


def _with_seeds(tokens: DataFrame, known: DataFrame) -> DataFrame:
    """``tokens`` with the column ``seed``: the start of the known span that a token shares characters with, or null.

    Known spans that overlap are one. Tokens of a text don't overlap. One sweep in
    each direction over a text's tokens and spans is enough, however many it has.
    """
    both = tokens.withColumn("known", F.lit(False)).unionByName(
        known.select("id", "version", "start", "end", F.lit(True).alias("known")), allowMissingColumns=True)
    text = Window.partitionBy("id", "version")
    forward = text.orderBy("start", F.desc("known"))
    reach = F.max(F.when(F.col("known"), F.col("end"))).over(forward.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.when(F.col("known") & (F.coalesce("reach", F.lit(0)) <= F.col("start")), F.col("start"))
    following = F.last(F.when(F.col("known"), F.col("start")), ignorenulls=True).over(text.orderBy(F.desc("start"), "known"))
    swept = both.withColumn("reach", reach).withColumn("opened", opened).select(
        "*", F.last("opened", ignorenulls=True).over(forward).alias("current"), following.alias("following"))
    seed = F.when(F.col("reach") > F.col("start"), F.col("current")).when(F.col("following") < F.col("end"), F.col("following"))
    return swept.where("NOT known").select(*tokens.columns, seed.alias("seed"))


def find_personal_data(
    docs: DataFrame, min_instances: int = MIN_INSTANCES, min_confidence: float = MIN_CONFIDENCE,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Per row: counts of the known formats, ``base_sha256`` over their spans, and all ``spans``.

    A span reads kind:start:end in code points, end exclusive; spans are joined by
    commas, by kind and then start. Identifiers found by their surroundings have
    the kind ``found`` and come last. A null text has no spans. Rows equal in id
    and text are one document and get the same result.
    """
    spark = docs.sparkSession
    text = F.col(text_column)
    path = fresh_path(spark, "personal-matches")
    docs.where(F.rlike(text, F.lit("[0-9@]"))).select(
        F.col(id_column).alias("id"), F.xxhash64(text).alias("version"), F.monotonically_increasing_id().alias("row"),
        F.explode(F.array(*(_matches(text, kind) for kind in PATTERNS))).alias("found"),
    ).select("id", "version", "row", F.posexplode("found").alias("nth", "m")).select(
        "id", "version", "row", "nth", "m.*").where("match IS NOT NULL").write.parquet(path)
    before = Window.partitionBy("id", "version", "row", "kind").orderBy("nth")
    ends = F.sum(F.col("gap") + F.length("match")).over(before)
    placed = spark.read.parquet(path).withColumn("end", ends).withColumn("start", F.col("end") - F.length("match")).select(
        "id", "version", "kind", "start", "end", "match", "before").distinct()
    known = placed.where((F.col("kind") != "token") & _is_valid(F.col("kind"), F.col("match")))

    path = fresh_path(spark, "personal-spans")
    known.select("id", "version", "kind", "start", "end").write.parquet(path)
    known = spark.read.parquet(path)
    path = fresh_path(spark, "personal-instances")
    in_order = Window.partitionBy("id", "version").orderBy("start")
    word = F.lower(F.regexp_extract("before", r"(\S+)$", 1))
    tokens = placed.where("kind = 'token'").select("id", "version", "start", "end", "match", F.nullif(word, F.lit("")).alias("word"))
    _with_seeds(tokens, known).select(
        "*", F.last("word", ignorenulls=True).over(in_order).alias("pattern"),
        (F.col("word").isNotNull() | ~F.lag("seed").over(in_order).eqNullSafe(F.col("seed"))).cast("int").alias("first"),
    ).withColumn("nth", F.sum("first").over(in_order)).where("pattern IS NOT NULL").groupBy("id", "version", "nth").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.first("pattern").alias("pattern"),
        F.xxhash64(F.array_sort(F.collect_list(F.struct("start", "match")))["match"]).alias("instance"),
        F.first("seed").isNotNull().alias("seed"),
    ).write.parquet(path)
    instances = spark.read.parquet(path)

    path = fresh_path(spark, "personal-edges")
    instances.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")).write.parquet(path)
    edges = spark.read.parquet(path)
    held, n_good = edges.withColumn("held", F.col("seed")), 0
    while True:
        path = fresh_path(spark, "personal-patterns")
        held.groupBy("pattern").agg(
            F.count_if("held").alias("n"), F.avg(F.col("held").cast("double")).alias("confidence")
        ).where((F.col("n") >= min_instances) & (F.col("confidence") >= min_confidence)).select("pattern").write.parquet(path)
        good = spark.read.parquet(path)
        n_before, n_good = n_good, good.count()
        if n_good == n_before:  # good patterns stay good, so none is new
            break
        reached = edges.join(good, "pattern").select("instance").distinct().withColumn("reached", F.lit(True))
        held = edges.join(reached, "instance", "left").withColumn("held", F.col("seed") | F.coalesce("reached", F.lit(False)))
    found = instances.where("NOT seed").join(good, "pattern").select(
        "id", "version", F.lit("found").alias("kind"), "start", "end")

    order = F.array_position(F.array(*map(F.lit, (*KINDS, "found"))), F.col("kind"))
    listed = known.unionByName(found).groupBy("id", "version").agg(
        F.array_sort(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind"))).alias("all"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    spans = F.coalesce("all", F.array().cast("array<struct<order:bigint,start:bigint,end:bigint,kind:string>>"))
    rows = docs.select(F.col(id_column).alias("_id"), F.xxhash64(text).alias("_version"))
    same = F.col("_id").eqNullSafe(F.col("id")) & (F.col("_version") == F.col("version"))
    counts = [F.size(F.filter(spans, _is_of(kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    base = joined(F.filter(spans, lambda s: s["kind"] != "found"))
    return rows.join(listed, same, "left").select(
        F.col("_id").alias(id_column), *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), joined(spans).alias("spans"))
