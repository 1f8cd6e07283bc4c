"""What tenure, place, agency and the other inputs each add to a salary, in dollars.

An ordinary least squares fit. Its matrix has one column per category value, and
only that matrix's products, of bounded size, leave the tasks.
"""

from __future__ import annotations

from pyspark.errors import UnsupportedOperationException
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = "years_of_service"
CATEGORICAL = ("fiscal_year", "agency_name", "work_location_borough", "title_description", "pay_basis", "leave_status")


def levels_by_frequency(rows: DataFrame, columns: tuple[str, ...] = CATEGORICAL) -> dict[str, list[str]]:
    """The values of each column, the most frequent first, ties in code-point order."""
    long = rows.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot([], list(columns), "name", "value")
    counts = long.groupBy("name", "value").count().collect()
    found = sorted(counts, key=lambda r: (-r["count"], r["value"]))
    return {c: [r["value"] for r in found if r["name"] == c] for c in columns}


def salary_effects(rows: DataFrame, salary: str = "base_salary") -> DataFrame:
    """``feature``, ``effect`` and ``std_error`` of every term.

    ``rows`` holds no NULL in the columns used. A column's most frequent value is
    the baseline that its other values are measured against. The standard error is
    NULL where the rows are too few, or the terms depend on each other. An empty
    table has no effects. Agencies and titles should be collapsed before: all
    values together may number 4,000.
    """
    spark = rows.sparkSession
    schema = "feature string, effect double, std_error double"
    levels = levels_by_frequency(rows)
    if not levels[CATEGORICAL[0]]:
        return spark.createDataFrame([], schema)
    varied = [c for c in CATEGORICAL if len(levels[c]) > 1]
    # The baseline is the value that the indexer doesn't know, and the encoder drops.
    stages = [
        StringIndexerModel.from_labels(levels[c][1:], inputCol=f"{c}__s", outputCol=f"{c}__i", handleInvalid="keep")
        for c in varied
    ]
    if varied:
        stages.append(OneHotEncoder(inputCols=[f"{c}__i" for c in varied], outputCols=[f"{c}__x" for c in varied]))
    stages.append(VectorAssembler(inputCols=[NUMERIC, *[f"{c}__x" for c in varied]], outputCol="features"))
    text = rows.select(
        NUMERIC, F.col(salary).cast("double").alias("label"), *[F.col(c).cast("string").alias(f"{c}__s") for c in varied])
    data = Pipeline(stages=stages).fit(text).transform(text).select("features", "label")
    model = LinearRegression(solver="normal").fit(data)

    terms = [NUMERIC, *[f"{c}_{value}" for c in varied for value in levels[c][1:]], "intercept"]
    errors = [None] * len(terms)
    if model.summary.numInstances > len(terms):
        try:
            errors = list(model.summary.coefficientStandardErrors)
        except UnsupportedOperationException:  # dependent terms have no errors
            pass
    effects = [*model.coefficients.toArray().tolist(), model.intercept]
    return spark.createDataFrame(list(zip(terms, effects, errors, strict=True)), schema)
