"""Category vocabularies, scaling and dummy coding of the model feature tables.

The vocabularies are tiny (15 agencies, 30 titles) and are joined as
broadcast tables whose size is bounded by those limits. Scaling moments are
one global aggregate. The fitted forms of all three become Pipeline stages
(see ``wagewise.operators.models``) so they are saved with the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagewise.operators.summaries import with_constant
from wagewise.settings import SALARY_CATEGORICAL, SALARY_NUMERIC, PayrollSettings

_DEFAULT = PayrollSettings()


def top_categories(
    features: DataFrame, limits: dict[str, int] | None = None, settings: PayrollSettings = _DEFAULT
) -> DataFrame:
    """The most frequent values per category column: (column_name, value, n, rank)."""
    limits = limits or {"agency_name": settings.top_agencies, "title_description": settings.top_titles}
    long = features.select(*limits).unpivot([], list(limits), "column_name", "value").filter(
        F.col("value").isNotNull()
    )
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    keep = None
    for column, n in limits.items():
        cond = (F.col("column_name") == column) & (F.col("rank") <= n)
        keep = cond if keep is None else keep | cond
    return ranked.filter(keep)


def collapse_to_vocabulary(
    df: DataFrame, vocabulary: DataFrame, columns: tuple[str, ...], other: str = "OTHER"
) -> DataFrame:
    """Values outside their column's vocabulary, and NULL, become ``other``.

    ``vocabulary`` is a (column_name, value) table bounded by the vocabulary
    limits, so it is broadcast.
    """
    out = df
    for c in columns:
        words = vocabulary.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"_{c}_kept"), F.lit(True).alias(f"_{c}_in")
        )
        out = out.join(F.broadcast(words), out[c] == F.col(f"_{c}_kept"), "left")
        out = out.withColumn(c, F.when(F.col(f"_{c}_in"), F.col(c)).otherwise(F.lit(other))).drop(
            f"_{c}_kept", f"_{c}_in"
        )
    return out


def collapse_rare(salary_features: DataFrame, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    """Agencies and titles outside the table's own top lists become OTHER."""
    vocab = top_categories(salary_features, settings=settings)
    return collapse_to_vocabulary(
        salary_features, vocab, ("agency_name", "title_description"), settings.other_label
    )


def moments(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row: mean and population deviation of each column."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__sd")]
    return df.agg(*aggs)


def standard_scale(df: DataFrame, columns: tuple[str, ...] = SALARY_NUMERIC, key: str = "record_id") -> DataFrame:
    """(x - mean) / population sd per column; a constant column becomes 0."""
    stats = moments(df, columns)
    scaled = with_constant(df.select(key, *columns), stats)
    return scaled.select(
        key,
        *[
            F.when(F.col(f"{c}__sd") > 0, (F.col(c).cast("double") - F.col(f"{c}__mean")) / F.col(f"{c}__sd"))
            .otherwise(F.lit(0.0))
            .alias(c)
            for c in columns
        ],
    )


def one_hot_encode(
    df: DataFrame, columns: tuple[str, ...] = SALARY_CATEGORICAL, key: str = "record_id"
) -> DataFrame:
    """Sparse dummy coding: one row per (record, column) whose value is not the baseline.

    A column's baseline is its first level in code-point order, i.e. its
    minimum, found with one global aggregate.
    """
    baselines = df.agg(*[F.min(c).alias(f"{c}__base") for c in columns])
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.concat(F.lit(f"{c}_"), F.col(c)).alias("feature"),
                (F.col(c) != F.col(f"{c}__base")).alias("_on"),
            )
            for c in columns
        ]
    )
    exploded = with_constant(df, baselines).select(key, F.explode(cells).alias("cell"))
    return exploded.filter(F.col("cell._on")).select(key, "cell.column_name", "cell.feature")


def category_levels(df: DataFrame, columns: tuple[str, ...]) -> dict[str, list[str]]:
    """Sorted distinct non-NULL levels of each column (one slot of the encoded vector each)."""
    long = df.select(*columns).unpivot([], list(columns), "column_name", "value").filter(
        F.col("value").isNotNull()
    )
    rows = long.distinct().collect()
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        levels[r["column_name"]].append(r["value"])
    return {c: sorted(v) for c, v in levels.items()}


# Reference SQL (DuckDB dialect) over a view named pay_records.


def _salary_features_sql() -> str:
    from wagewise.operators.cleaning import SALARY_FEATURES_SQL

    return SALARY_FEATURES_SQL


TOP_CATEGORIES_SQL = f"""
WITH f AS ({_salary_features_sql()}),
l AS (
  SELECT 'agency_name' AS column_name, agency_name AS value FROM f
  UNION ALL SELECT 'title_description', title_description FROM f
),
c AS (SELECT column_name, value, count(*)::BIGINT AS n FROM l WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS INTEGER)
    AS rank
  FROM c
)
SELECT column_name, value, n, rank FROM r
WHERE (column_name = 'agency_name' AND rank <= 15) OR (column_name = 'title_description' AND rank <= 30)
"""

COLLAPSE_RARE_SQL = f"""
WITH f AS ({_salary_features_sql()}), v AS ({TOP_CATEGORIES_SQL})
SELECT record_id,
  CASE WHEN agency_name IN (SELECT value FROM v WHERE column_name = 'agency_name')
       THEN agency_name ELSE 'OTHER' END AS agency_name,
  CASE WHEN title_description IN (SELECT value FROM v WHERE column_name = 'title_description')
       THEN title_description ELSE 'OTHER' END AS title_description
FROM f
"""


def _risk_features_sql() -> str:
    from wagewise.operators.cleaning import RISK_FEATURES_SQL

    return RISK_FEATURES_SQL


APPLY_VOCABULARY_SQL = f"""
WITH f AS ({_risk_features_sql()}), v AS ({TOP_CATEGORIES_SQL})
SELECT record_id,
  CASE WHEN agency_name IN (SELECT value FROM v WHERE column_name = 'agency_name')
       THEN agency_name ELSE 'OTHER' END AS agency_name,
  CASE WHEN title_description IN (SELECT value FROM v WHERE column_name = 'title_description')
       THEN title_description ELSE 'OTHER' END AS title_description
FROM f
"""

STANDARD_SCALE_SQL = f"""
WITH f AS ({_salary_features_sql()}),
m AS (
  SELECT {", ".join(f"avg(CAST({c} AS DOUBLE)) AS {c}_m, stddev_pop(CAST({c} AS DOUBLE)) AS {c}_s"
                    for c in SALARY_NUMERIC)}
  FROM f
)
SELECT record_id,
  {", ".join(f"CASE WHEN {c}_s > 0 THEN (CAST({c} AS DOUBLE) - {c}_m) / {c}_s ELSE 0.0 END AS {c}"
             for c in SALARY_NUMERIC)}
FROM f, m
"""

ONE_HOT_ENCODE_SQL = f"""
WITH c AS (
  SELECT f.record_id, x.agency_name, f.work_location_borough, x.title_description, f.pay_basis,
         f.leave_status
  FROM ({_salary_features_sql()}) f JOIN ({COLLAPSE_RARE_SQL}) x USING (record_id)
),
b AS (
  SELECT {", ".join(f"min({c}) AS {c}_b" for c in SALARY_CATEGORICAL)} FROM c
)
{" UNION ALL ".join(
    f"SELECT record_id, '{c}' AS column_name, '{c}_' || {c} AS feature FROM c, b WHERE {c} <> {c}_b"
    for c in SALARY_CATEGORICAL)}
"""
