"""Audit counts and summaries of the payroll tables.

All of them are aggregates with partial (map-side) aggregation, so a hot
agency or district only adds one partial row per map task to the shuffle.
Rankings take the few grouped rows through a top-k, never a global sort of
the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagewise.operators.cleaning import (
    CLEAN_TABLE_SQL,
    CURRENT_ROWS_SQL,
    FISCAL_YEAR_FILTER_SQL,
    RISK_FEATURE_COLUMNS,
    RISK_FEATURES_SQL,
    SALARY_FEATURE_COLUMNS,
    SALARY_FEATURES_SQL,
    VALID_RECORDS_SQL,
    YEAR_ROWS_SQL,
    complete,
    fill_defaults,
    in_analysed_years,
    is_valid,
    latest_versions,
    parsed_records,
)
from wagewise.operators.ranking import order_bucket, range_offsets
from wagewise.settings import PayrollSettings

_DEFAULT = PayrollSettings()

SUMMARY_COLUMNS = ("base_salary", "years_of_service", "ot_hours", "total_ot_paid")
QUARTILES = (0.25, 0.5, 0.75)


def with_constant(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(totals.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def stage_counts(raw: DataFrame, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    """Row counts along the cleaning flow, in one row, from one job."""
    raw_columns = len(raw.columns)
    raw_rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    current = fill_defaults(parsed_records(latest_versions(raw), settings), settings)
    year = in_analysed_years(settings)
    clean = year & is_valid(settings)
    counts = current.agg(
        F.count(F.lit(1)).alias("current_rows"),
        F.count_if(year).alias("year_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(clean & complete(SALARY_FEATURE_COLUMNS)).alias("salary_rows"),
        F.count_if(clean & complete(RISK_FEATURE_COLUMNS)).alias("risk_rows"),
    )
    return with_constant(raw_rows, counts).select(
        "raw_rows",
        F.lit(raw_columns).cast("int").alias("raw_columns"),
        "current_rows",
        "year_rows",
        "clean_rows",
        "salary_rows",
        "risk_rows",
    )


def records_by_year(year_rows: DataFrame) -> DataFrame:
    return year_rows.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("n")).orderBy("fiscal_year")


def removal_audit(parsed_year_rows: DataFrame, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    """Rows before and after validation, removed and percent removed."""
    counts = parsed_year_rows.agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(is_valid(settings)).alias("rows_after")
    )
    removed = F.col("rows_before") - F.col("rows_after")
    return counts.select(
        "rows_before",
        "rows_after",
        removed.alias("removed"),
        F.try_divide(removed.cast("double") * 100, F.col("rows_before").cast("double")).alias("pct_removed"),
    )


def class_distribution(risk_features: DataFrame) -> DataFrame:
    return risk_features.groupBy("at_risk").agg(F.count(F.lit(1)).alias("n")).orderBy("at_risk")


def _long_values(clean: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    doubles = clean.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return doubles.unpivot([], list(columns), "column_name", "value").filter(F.col("value").isNotNull())


def _moments(clean: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = clean.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("m")).select("m.*")


def value_counts(clean: DataFrame, columns: tuple[str, ...] = SUMMARY_COLUMNS) -> DataFrame:
    """(column_name, value, cnt): non-NULL values of each column counted per distinct value."""
    return _long_values(clean, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def numeric_summary(clean: DataFrame, columns: tuple[str, ...] = SUMMARY_COLUMNS) -> DataFrame:
    """Exact count, mean, sample deviation, extremes and quartiles per column.

    A quartile qp is the smallest value v with at least p of the values <= v.
    Values are counted per distinct value (map-side combined) and those counts
    per order-preserving value range (``ranking.order_bucket``). The range
    totals, at most 67,171 per column, come back to the driver and give the
    count, mean and extremes, and the range holding each quartile's rank.
    The final pass sums squared distances from the mean and sorts only the
    three ranges per column that hold a quartile.
    """
    spark = clean.sparkSession
    counts = value_counts(clean, columns).withColumn("_bucket", order_bucket(F.col("value")))
    _, ordered = range_offsets(
        counts,
        ["cnt"],
        ["column_name"],
        extra={
            "vsum": F.sum(F.col("value") * F.col("cnt")),
            "vmin": F.min("value"),
            "vmax": F.max("value"),
        },
    )
    stats = {c: (0, None, None, None) for c in columns}
    targets = []
    for (column,), items in ordered:
        n = sum(r["cnt"] for r in items)
        mean = sum(r["vsum"] for r in items) / n
        stats[column] = (n, mean, min(r["vmin"] for r in items), max(r["vmax"] for r in items))
        for p in QUARTILES:
            before = 0
            for r in items:
                if before + r["cnt"] >= p * n:
                    targets.append((column, r["_bucket"], f"q{int(p * 100)}", before, p * n))
                    break
                before += r["cnt"]
    moments = spark.createDataFrame(
        [(c, *stats[c]) for c in columns], "column_name string, count bigint, mean double, min double, max double"
    )
    spread = (
        counts.join(F.broadcast(moments.select("column_name", "mean")), "column_name")
        .groupBy("column_name")
        .agg(F.sum(F.col("cnt") * (F.col("value") - F.col("mean")) ** 2).alias("_ss"))
    )
    # At most three ranges per column are sorted, to find the quartile values.
    wanted = spark.createDataFrame(
        targets, "column_name string, _bucket int, quartile string, before bigint, rank double"
    )
    within = Window.partitionBy("column_name", "_bucket", "quartile").orderBy("value").rowsBetween(
        Window.unboundedPreceding, 0
    )
    quartiles = (
        counts.join(F.broadcast(wanted), ["column_name", "_bucket"])
        .withColumn("_cum", F.sum("cnt").over(within) + F.col("before"))
        .groupBy("column_name")
        .agg(
            *[
                F.min(F.when((F.col("quartile") == q) & (F.col("_cum") >= F.col("rank")), F.col("value"))).alias(q)
                for q in ("q25", "q50", "q75")
            ]
        )
    )
    return (
        moments.join(F.broadcast(spread), "column_name", "left")
        .join(F.broadcast(quartiles), "column_name", "left")
        .select(
            "column_name",
            "count",
            "mean",
            F.when(F.col("count") > 1, F.sqrt(F.col("_ss") / (F.col("count") - 1))).alias("stddev"),
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
    )


def numeric_summary_approx(
    clean: DataFrame, columns: tuple[str, ...] = SUMMARY_COLUMNS, accuracy: int = 10_000
) -> DataFrame:
    """As ``numeric_summary``, with quartiles of rank error at most n / accuracy.

    Memory per column is bounded by the sketch size, whatever the row count.
    """
    sketches = clean.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias(f"{c}__q")
            for c in columns
        ]
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__q")[0].alias("q25"),
            F.col(f"{c}__q")[1].alias("q50"),
            F.col(f"{c}__q")[2].alias("q75"),
        )
        for c in columns
    ]
    quartiles = sketches.select(F.explode(F.array(*rows)).alias("q")).select("q.*")
    return (
        _moments(clean, columns)
        .join(F.broadcast(quartiles), "column_name", "left")
        .select("column_name", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max")
    )


def _mean_cents(total, n):
    """Decimal mean rounded half away from zero to 2 places, as a double."""
    return F.round(total / n, 2).cast("double")


def salary_by_borough(clean: DataFrame, top: int = 10) -> DataFrame:
    grouped = clean.groupBy("work_location_borough").agg(
        F.count(F.lit(1)).alias("n"), F.sum("base_salary").alias("_total")
    )
    ranked = grouped.select(
        "work_location_borough", "n", _mean_cents(F.col("_total"), F.col("n")).alias("avg_salary")
    )
    order = [F.col("avg_salary").desc(), F.col("work_location_borough").asc_nulls_last()]
    top_rows = ranked.orderBy(*order).limit(top)
    return top_rows.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_agencies(clean: DataFrame, top: int = 10) -> DataFrame:
    grouped = clean.groupBy("agency_name").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("agency_name").asc_nulls_last()]
    return grouped.orderBy(*order).limit(top).withColumn(
        "position", F.row_number().over(Window.orderBy(*order)).cast("int")
    )


def agency_salary_share(clean: DataFrame) -> DataFrame:
    grouped = clean.groupBy("agency_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("base_salary").alias("salary")
    )
    totals = grouped.agg(F.sum("n").alias("_rows"), F.sum("salary").alias("_salary"))
    return with_constant(grouped, totals).select(
        "agency_name",
        "n",
        F.col("salary").cast("decimal(28,2)").alias("salary"),
        (F.col("n") / F.col("_rows")).alias("row_share"),
        F.try_divide(F.col("salary").cast("double"), F.col("_salary").cast("double")).alias("salary_share"),
    )


def ot_by_agency_year(clean: DataFrame) -> DataFrame:
    return clean.groupBy("agency_name", "fiscal_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("ot_hours").cast("decimal(28,2)").alias("ot_hours"),
        F.sum("total_ot_paid").cast("decimal(28,2)").alias("ot_paid"),
        F.count_if(F.col("at_risk") == 1).alias("at_risk_rows"),
        (F.count_if(F.col("at_risk") == 1) / F.count(F.lit(1))).alias("at_risk_share"),
    )


def risk_rate_by_tier(clean: DataFrame) -> DataFrame:
    return clean.groupBy("seniority_tier", "agency_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("at_risk") == 1).alias("at_risk_rows"),
        (F.count_if(F.col("at_risk") == 1) / F.count(F.lit(1))).alias("share"),
        F.avg(F.col("ot_hours").cast("double")).alias("mean_ot_hours"),
    )


def salary_by_tenure_year(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.floor("years_of_service").cast("int").alias("years")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("base_salary").cast("double")).alias("avg_salary"),
        F.min("base_salary").alias("min_salary"),
        F.max("base_salary").alias("max_salary"),
    )


def approx_salary_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Salary deciles 1, 5 and 9 per district; rank error at most n / accuracy."""
    q = F.percentile_approx(F.col("base_salary").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return clean.groupBy("work_location_borough").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "work_location_borough",
        "n",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def approx_distinct_titles(raw: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct titles per agency (HyperLogLog++)."""
    return raw.groupBy("agency_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct("title_description", rsd=relative_sd).alias("titles"),
    )


# Reference SQL (DuckDB dialect) for the summaries above.

STAGE_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM pay_records)::BIGINT AS raw_rows,
       16 AS raw_columns,
       (SELECT count(DISTINCT record_id) FROM pay_records)::BIGINT AS current_rows,
       (SELECT count(*) FROM ({FISCAL_YEAR_FILTER_SQL}))::BIGINT AS year_rows,
       (SELECT count(*) FROM ({CLEAN_TABLE_SQL}))::BIGINT AS clean_rows,
       (SELECT count(*) FROM ({SALARY_FEATURES_SQL}))::BIGINT AS salary_rows,
       (SELECT count(*) FROM ({RISK_FEATURES_SQL}))::BIGINT AS risk_rows
"""

RECORDS_BY_YEAR_SQL = f"""
SELECT fiscal_year, count(*)::BIGINT AS n
FROM ({CURRENT_ROWS_SQL}) WHERE fiscal_year IN (2023, 2024, 2025)
GROUP BY fiscal_year
"""

REMOVAL_AUDIT_SQL = f"""
WITH b AS (SELECT count(*)::BIGINT AS n FROM ({YEAR_ROWS_SQL})),
a AS (SELECT count(*)::BIGINT AS n FROM ({VALID_RECORDS_SQL}))
SELECT b.n AS rows_before, a.n AS rows_after, b.n - a.n AS removed,
       CASE WHEN b.n > 0 THEN (b.n - a.n) * 100.0 / b.n END::DOUBLE AS pct_removed
FROM b, a
"""

CLASS_DISTRIBUTION_SQL = f"""
SELECT at_risk, count(*)::BIGINT AS n FROM ({RISK_FEATURES_SQL}) GROUP BY at_risk
"""


def _quartile_sql(p: float) -> str:
    return f"min(CASE WHEN cum >= n * {p} THEN value END) AS q{int(p * 100)}"


NUMERIC_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_TABLE_SQL}),
l AS (
  SELECT 'base_salary' AS column_name, CAST(base_salary AS DOUBLE) AS value FROM c
  UNION ALL SELECT 'years_of_service', years_of_service FROM c
  UNION ALL SELECT 'ot_hours', CAST(ot_hours AS DOUBLE) FROM c
  UNION ALL SELECT 'total_ot_paid', CAST(total_ot_paid AS DOUBLE) FROM c
),
v AS (SELECT * FROM l WHERE value IS NOT NULL),
m AS (
  SELECT column_name, count(*)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
         min(value) AS min, max(value) AS max
  FROM v GROUP BY column_name
),
d AS (SELECT column_name, value, count(*) AS cnt FROM v GROUP BY column_name, value),
r AS (
  SELECT column_name, value,
         sum(cnt) OVER (PARTITION BY column_name ORDER BY value) AS cum,
         sum(cnt) OVER (PARTITION BY column_name) AS n
  FROM d
),
q AS (SELECT column_name, {_quartile_sql(0.25)}, {_quartile_sql(0.5)}, {_quartile_sql(0.75)}
      FROM r GROUP BY column_name)
SELECT m.column_name, m.count, m.mean, m.stddev, m.min, q.q25, q.q50, q.q75, m.max
FROM m JOIN q USING (column_name)
"""

SALARY_BY_BOROUGH_SQL = f"""
WITH g AS (
  SELECT work_location_borough, count(*)::BIGINT AS n,
         sum(CAST(base_salary * 100 AS HUGEINT)) AS cents
  FROM ({CLEAN_TABLE_SQL}) GROUP BY work_location_borough
),
a AS (
  SELECT work_location_borough, n,
         CAST((2 * cents + n) // (2 * n) AS DOUBLE) / 100 AS avg_salary
  FROM g
)
SELECT work_location_borough, n, avg_salary,
       CAST(row_number() OVER (ORDER BY avg_salary DESC, work_location_borough ASC) AS INTEGER)
         AS position
FROM a
QUALIFY position <= 10
"""

TOP_AGENCIES_SQL = f"""
SELECT agency_name, count(*)::BIGINT AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, agency_name ASC NULLS LAST) AS INTEGER)
         AS position
FROM ({CLEAN_TABLE_SQL}) GROUP BY agency_name
QUALIFY position <= 10
"""

AGENCY_SALARY_SHARE_SQL = f"""
WITH g AS (
  SELECT agency_name, count(*)::BIGINT AS n, sum(base_salary) AS salary
  FROM ({CLEAN_TABLE_SQL}) GROUP BY agency_name
)
SELECT agency_name, n, CAST(salary AS DECIMAL(28,2)) AS salary,
       n / sum(n) OVER () AS row_share,
       CAST(salary AS DOUBLE) / CAST(sum(salary) OVER () AS DOUBLE) AS salary_share
FROM g
"""

OT_BY_AGENCY_YEAR_SQL = f"""
SELECT agency_name, fiscal_year, count(*)::BIGINT AS n,
       CAST(sum(ot_hours) AS DECIMAL(28,2)) AS ot_hours,
       CAST(sum(total_ot_paid) AS DECIMAL(28,2)) AS ot_paid,
       count(*) FILTER (WHERE at_risk = 1)::BIGINT AS at_risk_rows,
       count(*) FILTER (WHERE at_risk = 1) / count(*) AS at_risk_share
FROM ({CLEAN_TABLE_SQL}) GROUP BY agency_name, fiscal_year
"""

RISK_RATE_BY_TIER_SQL = f"""
SELECT seniority_tier, agency_name, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE at_risk = 1)::BIGINT AS at_risk_rows,
       count(*) FILTER (WHERE at_risk = 1) / count(*) AS share,
       avg(CAST(ot_hours AS DOUBLE)) AS mean_ot_hours
FROM ({CLEAN_TABLE_SQL}) GROUP BY seniority_tier, agency_name
"""

SALARY_BY_TENURE_YEAR_SQL = f"""
SELECT CAST(floor(years_of_service) AS INTEGER) AS years, count(*)::BIGINT AS n,
       avg(CAST(base_salary AS DOUBLE)) AS avg_salary,
       min(base_salary) AS min_salary, max(base_salary) AS max_salary
FROM ({CLEAN_TABLE_SQL}) GROUP BY 1
"""
