"""Model jobs: feature tables, splits, training, scoring, evaluation and exports.

The feature table of a model is checkpointed once (cutting the lineage back to
the raw scan) before it is split and fitted, because splitting and fitting
read it several times. Fitted models are kept in a model store under the
shared folder, keyed by the input tables and settings, so scoring jobs load
the stored model instead of refitting.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.operators import cleaning, encoding, evaluation, importance, models, splitting, title_pay
from wagewise.operators.summaries import with_constant
from wagewise.session import fresh_path, lasting_dir
from wagewise.settings import (
    GateSettings,
    PayrollSettings,
    RiskModelParams,
    SalaryModelParams,
    SplitSettings,
)
from wagewise.sources.tables import read_table

_DEFAULT = PayrollSettings()


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage like ``checkpoint()``, but computes the plan once
    (a reliable checkpoint recomputes it to write), and later reads get
    column pruning and Parquet statistics.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def clean(spark: SparkSession, folder: str, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    """The clean table of a folder's pay records (lazy)."""
    return cleaning.clean_table(read_table(spark, folder, "pay_records"), settings)


def salary_features(spark: SparkSession, folder: str, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    """The salary model's target and inputs from the clean table, incomplete rows dropped."""
    return cleaning.salary_features(clean(spark, folder, settings))


def risk_features(spark: SparkSession, folder: str, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    """The risk model's label and inputs from the clean table, incomplete rows dropped."""
    return cleaning.risk_features(clean(spark, folder, settings))


def salary_vocabulary(salary: DataFrame, settings: PayrollSettings = _DEFAULT) -> dict[str, list[str]]:
    """The kept agencies and titles of a salary feature table (at most 15 + 30 values)."""
    rows = encoding.top_categories(salary, settings=settings).collect()
    return {
        c: sorted(r["value"] for r in rows if r["column_name"] == c)
        for c in ("agency_name", "title_description")
    }


# Encoding views.


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent agencies and titles of the salary feature table."""
    return encoding.top_categories(salary_features(spark, folder))


def collapse_rare(spark: SparkSession, folder: str) -> DataFrame:
    """Salary feature rows with agencies and titles outside the vocabularies set to OTHER."""
    return encoding.collapse_rare(salary_features(spark, folder)).select(
        "record_id", "agency_name", "title_description"
    )


def apply_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Risk feature rows with the salary table's vocabularies applied."""
    vocab = encoding.top_categories(salary_features(spark, folder))
    risk = risk_features(spark, folder)
    return encoding.collapse_to_vocabulary(risk, vocab, ("agency_name", "title_description")).select(
        "record_id", "agency_name", "title_description"
    )


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """The salary model's numeric inputs standardised by population deviation."""
    return encoding.standard_scale(salary_features(spark, folder))


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse dummy coding of the salary table's categories, first level dropped."""
    return encoding.one_hot_encode(encoding.collapse_rare(salary_features(spark, folder)))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Salary features after collapse_rare, scaled and dummy-coded over the whole table."""
    salary = checkpointed(salary_features(spark, folder))
    prep = models.fit_preprocessing(salary, models.SALARY_SPEC)
    pre = models.preprocessing_model(salary, prep)
    return models.feature_matrix(pre, salary, "base_salary").withColumn("label", F.col("label").cast("double"))


def risk_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Risk features with the salary vocabulary, scaled over the risk table; no overtime columns."""
    vocab = salary_vocabulary(salary_features(spark, folder))
    risk = checkpointed(risk_features(spark, folder))
    prep = models.fit_preprocessing(risk, models.RISK_SPEC, vocab)
    pre = models.preprocessing_model(risk, prep)
    return models.feature_matrix(pre, risk, "at_risk").withColumn("label", F.col("label").cast("int"))


# Splits.


def salary_split(
    spark: SparkSession, folder: str, split: SplitSettings = SplitSettings(), table: DataFrame | None = None
) -> DataFrame:
    """The current salary feature rows with their split column; ``table`` is the clean table where it is stored."""
    rows = salary_features(spark, folder) if table is None else cleaning.salary_features(table)
    return splitting.train_test_split(checkpointed(rows), settings=split)


def risk_split(
    spark: SparkSession, folder: str, split: SplitSettings = SplitSettings(), table: DataFrame | None = None
) -> DataFrame:
    """The current risk feature rows with their stratified split column; ``table`` as in ``salary_split``."""
    rows = risk_features(spark, folder) if table is None else cleaning.risk_features(table)
    return splitting.stratified_split(checkpointed(rows), "at_risk", settings=split)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Salary feature rows assigned to train or an exact-size test set."""
    return salary_split(spark, folder).select("record_id", "split")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Risk feature rows split into train and test, keeping class proportions."""
    return risk_split(spark, folder).select("record_id", "at_risk", "split")


# Fitting, with a model store.


def training_partitions(df: DataFrame, rows_per_partition: int = 10_000) -> DataFrame:
    """Training rows in partitions of bounded size, placed and ordered by record_id.

    Tree learners draw their samples per partition; this way a model depends on
    the rows alone, not on how many cores fit it.
    """
    return df.repartition(1 + df.count() // rows_per_partition, "record_id").sortWithinPartitions("record_id")


def model_folder(spark: SparkSession, name: str, folder: str, *settings) -> str:
    """Where the models named ``name`` of a folder of tables are kept, for this session and later ones."""
    key = hashlib.sha1("|".join([folder.rstrip("/"), *map(repr, settings)]).encode()).hexdigest()[:16]
    return f"{lasting_dir(spark)}/wagewise/models/{name}-{key}"


def latest_model(spark: SparkSession, root: str) -> str | None:
    """The folder of the last finished save under ``root``; None if there is none."""
    try:
        saved = spark.read.schema("path string, saved_at double").json(f"{root}/saved")
        return saved.agg(F.max_by("path", "saved_at")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def store_model(spark: SparkSession, fitted: models.FittedModel, root: str) -> str:
    """Save into a new folder under ``root``, then append a marker naming it."""
    path = f"{root}/{uuid.uuid4().hex}"
    models.save_model(fitted, path)
    marker = spark.createDataFrame([(path, time.time())], "path string, saved_at double")
    marker.coalesce(1).write.mode("append").json(f"{root}/saved")
    return path


def fit_salary_model(
    spark: SparkSession, folder: str, params: SalaryModelParams = SalaryModelParams(), table: DataFrame | None = None
) -> tuple[models.FittedModel, DataFrame]:
    """The salary model fitted on the current training rows, and all rows; the model is stored too."""
    rows = salary_split(spark, folder, table=table)
    train = training_partitions(rows.filter(F.col("split") == "train")).cache()
    fitted = models.train_salary_model(train, params)
    train.unpersist()
    store_model(spark, fitted, model_folder(spark, "salary", folder, params))
    return fitted, rows


def fitted_salary_model(
    spark: SparkSession, folder: str, params: SalaryModelParams = SalaryModelParams()
) -> tuple[models.FittedModel, DataFrame]:
    """The last stored salary model and the current rows; a model is fitted only if none is stored."""
    path = latest_model(spark, model_folder(spark, "salary", folder, params))
    if path is None:
        return fit_salary_model(spark, folder, params)
    return models.load_model(path), salary_split(spark, folder)


def fit_risk_model(
    spark: SparkSession, folder: str, params: RiskModelParams = RiskModelParams(), table: DataFrame | None = None
) -> tuple[models.FittedModel, DataFrame, str]:
    """The risk model fitted on the current training rows with the salary vocabulary, all rows, and its folder."""
    table = checkpointed(clean(spark, folder)) if table is None else table
    rows = risk_split(spark, folder, table=table)
    vocab = salary_vocabulary(cleaning.salary_features(table))
    train = training_partitions(rows.filter(F.col("split") == "train")).cache()
    fitted = models.train_risk_model(train, vocab, params)
    train.unpersist()
    return fitted, rows, store_model(spark, fitted, model_folder(spark, "risk", folder, params))


def fitted_risk_model(
    spark: SparkSession, folder: str, params: RiskModelParams = RiskModelParams()
) -> tuple[models.FittedModel, DataFrame, str]:
    """The last stored risk model, the current rows and the model's folder; fitted only if none is stored."""
    path = latest_model(spark, model_folder(spark, "risk", folder, params))
    if path is None:
        return fit_risk_model(spark, folder, params)
    return models.load_model(path), risk_split(spark, folder), path


def train_salary_model(spark: SparkSession, folder: str, params: SalaryModelParams = SalaryModelParams()) -> DataFrame:
    """Test-row predictions of the boosted salary model fitted on training rows."""
    fitted, rows = fit_salary_model(spark, folder, params)
    return models.score_salary(fitted.pipeline, rows.filter(F.col("split") == "test"))


def predict_salary(spark: SparkSession, folder: str, params: SalaryModelParams = SalaryModelParams()) -> DataFrame:
    """Salary predictions for every salary feature row."""
    fitted, rows = fitted_salary_model(spark, folder, params)
    return models.score_salary(fitted.pipeline, rows)


def train_risk_model(spark: SparkSession, folder: str, params: RiskModelParams = RiskModelParams()) -> DataFrame:
    """Test-row scores of the class-weighted risk forest fitted on training rows."""
    fitted, rows, _ = fit_risk_model(spark, folder, params)
    return models.score_risk(fitted.pipeline, rows.filter(F.col("split") == "test"))


def predict_risk(spark: SparkSession, folder: str, params: RiskModelParams = RiskModelParams()) -> DataFrame:
    """Risk probability and call for every risk feature row."""
    fitted, rows, _ = fitted_risk_model(spark, folder, params)
    return models.score_risk(fitted.pipeline, rows)


def feature_importance(
    spark: SparkSession, folder: str, salary_params: SalaryModelParams = SalaryModelParams(), risk_params: RiskModelParams = RiskModelParams()
) -> DataFrame:
    """Importance of every encoded feature of both fitted models."""
    salary, _ = fitted_salary_model(spark, folder, salary_params)
    risk, _, _ = fitted_risk_model(spark, folder, risk_params)
    return models.importance_table(salary, spark).unionByName(models.importance_table(risk, spark))


def save_and_reload_model(spark: SparkSession, folder: str, params: SalaryModelParams = SalaryModelParams()) -> DataFrame:
    """Score test rows with the in-memory model and with a saved-and-loaded copy."""
    fitted, rows = fit_salary_model(spark, folder, params)
    path = fresh_path(spark, "salary-model")
    models.save_model(fitted, path)
    loaded = models.load_model(path)
    test = rows.filter(F.col("split") == "test")
    before = models.score_salary(fitted.pipeline, test).withColumnRenamed("predicted", "predicted_before")
    after = models.score_salary(loaded.pipeline, test).withColumnRenamed("predicted", "predicted_after")
    return before.join(after, "record_id")


def _scored_salary(fitted: models.FittedModel, rows: DataFrame) -> DataFrame:
    scored = models.score_salary(fitted.pipeline, rows, keep=("record_id", "split", "base_salary"))
    return scored.select("record_id", "split", F.col("base_salary").cast("double").alias("actual"), "predicted")


def _scored_risk(fitted: models.FittedModel, rows: DataFrame) -> DataFrame:
    scored = models.score_risk(fitted.pipeline, rows, keep=("record_id", "split", "at_risk"))
    return scored.select("record_id", "split", F.col("at_risk").alias("actual"), "probability", "predicted")


def write_salary_predictions(scored: DataFrame, path: str) -> None:
    """Test predictions with error = actual - predicted, as a CSV folder with a header."""
    out = scored.filter(F.col("split") == "test").select(
        "record_id", "actual", "predicted", (F.col("actual") - F.col("predicted")).alias("error")
    )
    out.write.option("header", True).csv(path)


def write_risk_predictions(scored: DataFrame, path: str) -> None:
    out = scored.filter(F.col("split") == "test").select(
        "record_id",
        "actual",
        "predicted",
        "probability",
        (F.col("actual") - F.col("predicted")).cast("int").alias("error"),
    )
    out.write.option("header", True).csv(path)


def write_model_place(spark: SparkSession, root: str, path: str) -> None:
    """Name the folder of the model that was last stored under ``root``, as one JSON row."""
    spark.createDataFrame([(latest_model(spark, root),)], "path string").coalesce(1).write.json(path)


def write_importance(table: DataFrame, path: str) -> None:
    """The whole importance table, descending, as one CSV file with a header."""
    table.coalesce(1).sortWithinPartitions(F.col("importance").desc(), "feature").write.option("header", True).csv(path)


def train_evaluate_salary(
    spark: SparkSession, folder: str, out: str | None = None, gates: GateSettings = GateSettings(),
    params: SalaryModelParams = SalaryModelParams(), table: DataFrame | None = None,
) -> DataFrame:
    """Fit, score once, evaluate, and write predictions, importances and where the stored model lies."""
    out = out or fresh_path(spark, "salary-job")
    fitted, rows = fit_salary_model(spark, folder, params, table)
    scored = checkpointed(_scored_salary(fitted, rows))
    write_salary_predictions(scored, f"{out}/predictions")
    write_importance(models.importance_table(fitted, spark), f"{out}/importance")
    write_model_place(spark, model_folder(spark, "salary", folder, params), f"{out}/model")
    metrics = evaluation.regression_metrics(scored)
    gated = evaluation.regression_gates(metrics, gates)
    return with_constant(metrics.select("test_rmse", "test_mae"), gated).select(
        "train_r2", "test_r2", "test_rmse", "test_mae", "r2_gap", "overfit", "passed"
    )


def train_evaluate_title_pay(
    spark: SparkSession, folder: str, out: str | None = None, gates: GateSettings = GateSettings()
) -> DataFrame:
    """Fit a salary model over all titles, evaluate it, and write its pay tables, the model and the scores."""
    out = out or fresh_path(spark, "title-pay-job")
    rows = checkpointed(salary_split(spark, folder))
    train = rows.filter(F.col("split") == "train")
    overall = train.agg(F.avg(F.col("base_salary").cast("double"))).first()[0] or 0.0
    for column in title_pay.GROUPS:
        title_pay.group_pay(train, column).write.parquet(f"{out}/pay/{column}")
        rows = title_pay.with_group_pay(rows, spark.read.parquet(f"{out}/pay/{column}"), column, overall)
    model = title_pay.fit_title_pay(rows)
    model.write().save(f"{out}/model")
    scored = model.transform(rows).select(
        "record_id", "split", F.col("base_salary").cast("double").alias("actual"), "predicted")
    scored.write.parquet(f"{out}/scores")
    metrics = evaluation.regression_metrics(spark.read.parquet(f"{out}/scores"))
    return with_constant(metrics.select("test_rmse", "test_mae"), evaluation.regression_gates(metrics, gates)).select(
        "train_r2", "test_r2", "test_rmse", "test_mae", "r2_gap", "overfit", "passed"
    )


def train_evaluate_risk(
    spark: SparkSession, folder: str, out: str | None = None, gates: GateSettings = GateSettings(),
    params: RiskModelParams = RiskModelParams(), table: DataFrame | None = None,
) -> DataFrame:
    """Fit, score once, evaluate and write predictions, importances and where the stored model lies."""
    out = out or fresh_path(spark, "risk-job")
    fitted, rows, _ = fit_risk_model(spark, folder, params, table)
    scored = checkpointed(_scored_risk(fitted, rows))
    write_risk_predictions(scored, f"{out}/predictions")
    write_importance(models.importance_table(fitted, spark), f"{out}/importance")
    write_model_place(spark, model_folder(spark, "risk", folder, params), f"{out}/model")
    metrics = evaluation.classification_metrics(scored)
    return metrics.withColumn("passed", F.col("recall") >= gates.min_recall)


def score_current_records(
    spark: SparkSession, folder: str, out: str | None = None, params: RiskModelParams = RiskModelParams()
) -> DataFrame:
    """Score every current analysed-year record with the last stored risk model and write the scores."""
    path = latest_model(spark, model_folder(spark, "risk", folder, params)) or fit_risk_model(spark, folder, params)[2]
    scores = models.score_risk(models.load_model(path).pipeline, risk_features(spark, folder))
    out = out or fresh_path(spark, "risk-scores")
    scores.write.parquet(out)
    return spark.read.parquet(out)


def salary_diagnostics(
    spark: SparkSession, folder: str, out: str | None = None, params: SalaryModelParams = SalaryModelParams()
) -> DataFrame:
    """Score the test rows once; write the chart tables; return the per-row diagnostics."""
    out = out or fresh_path(spark, "salary-diagnostics")
    fitted, rows = fitted_salary_model(spark, folder, params)
    scored = checkpointed(_scored_salary(fitted, rows.filter(F.col("split") == "test")))
    importance.top_features(
        models.importance_table(fitted, spark).withColumn("run_id", F.lit(0).cast("bigint"))
    ).write.parquet(f"{out}/top_features")
    evaluation.residual_histogram(scored).write.parquet(f"{out}/residual_histogram")
    pairs = evaluation.actual_vs_predicted(scored)
    return pairs.withColumn("residual", F.col("actual") - F.col("predicted"))


def risk_diagnostics(
    spark: SparkSession, folder: str, out: str | None = None, params: RiskModelParams = RiskModelParams()
) -> DataFrame:
    """Score the test rows once; write confusion matrix, ROC curve and top features; return AUC."""
    out = out or fresh_path(spark, "risk-diagnostics")
    fitted, rows, _ = fitted_risk_model(spark, folder, params)
    scored = checkpointed(_scored_risk(fitted, rows.filter(F.col("split") == "test")))
    importance.top_features(
        models.importance_table(fitted, spark).withColumn("run_id", F.lit(0).cast("bigint"))
    ).write.parquet(f"{out}/top_features")
    evaluation.confusion_matrix(scored).write.parquet(f"{out}/confusion_matrix")
    evaluation.roc_curve(scored).write.parquet(f"{out}/roc_curve")
    return with_constant(evaluation.roc_auc(scored), evaluation.classification_metrics(scored))


# Exports of the exported score and weight tables.


def export_salary_predictions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the exported salary test predictions with errors as CSV and read them back."""
    out = out or fresh_path(spark, "salary-predictions")
    write_salary_predictions(read_table(spark, folder, "salary_scores"), out)
    return read_prediction_csv(spark, out, "record_id bigint, actual double, predicted double, error double")


def export_risk_predictions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the exported risk test predictions with errors as CSV and read them back."""
    out = out or fresh_path(spark, "risk-predictions")
    write_risk_predictions(read_table(spark, folder, "risk_scores"), out)
    return read_prediction_csv(
        spark, out, "record_id bigint, actual int, predicted int, probability double, error int"
    )


def read_prediction_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)


def export_importance(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each run's importance table as CSV in position order and read it back."""
    out = out or fresh_path(spark, "importance")
    importance.export_importance(read_table(spark, folder, "feature_weights"), out)
    back = spark.read.option("header", True).schema(
        "model string, feature string, importance double, position int, run_id bigint"
    ).csv(out)
    return back.select("model", "run_id", "feature", "importance", "position")



# Reference SQL (DuckDB dialect) for the exports, over views salary_scores, risk_scores, feature_weights.

EXPORT_SALARY_PREDICTIONS_SQL = """
SELECT record_id, actual, predicted, actual - predicted AS error FROM salary_scores WHERE split = 'test'
"""

EXPORT_RISK_PREDICTIONS_SQL = """
SELECT record_id, actual, predicted, probability, CAST(actual - predicted AS INTEGER) AS error
FROM risk_scores WHERE split = 'test'
"""
