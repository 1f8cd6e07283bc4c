"""Jobs that answer pay questions end to end: annual pay, pay effects, budgets, yearly backtests and the whole analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.operators import annual_pay, cleaning, encoding, evaluation, importance, models, pay_effects, splitting, title_pay
from wagewise.operators.summaries import with_constant
from wagewise.plans import cleaning_job, training
from wagewise.session import fresh_path
from wagewise.settings import (
    ANNUAL_SPEC,
    FULL_TITLE_SPEC,
    GateSettings,
    PayrollSettings,
    RiskModelParams,
    SalaryModelParams,
    SplitSettings,
)
from wagewise.sources.tables import read_table

_DEFAULT = PayrollSettings()


def annualised_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Every current record's salary as a year's pay, whether it is paid by the hour, the day or the year."""
    return annual_pay.annualised_records(read_table(spark, folder, "pay_records")).select(
        "record_id", "fiscal_year", "pay_basis", "base_salary", "annual_salary", "valid")


def salary_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What tenure, place, agency, title and pay terms each add to a salary, the others held equal."""
    rows = training.checkpointed(encoding.collapse_rare(training.salary_features(spark, folder)))
    return pay_effects.salary_effects(rows)


def train_full_title_salary(
    spark: SparkSession, folder: str, out: str | None = None, gates: GateSettings = GateSettings(),
    params: SalaryModelParams = SalaryModelParams(),
) -> DataFrame:
    """Fit the boosted salary model with every title counting as its mean salary, evaluate it and write it.

    Under ``out``: the ``title_pay`` table, the ``model`` that reads it as
    title_description_pay, test ``predictions`` and ``importance``.
    """
    out = out or fresh_path(spark, "full-title-job")
    rows = training.salary_split(spark, folder)
    train = rows.filter(F.col("split") == "train")
    overall = train.agg(F.avg(F.col("base_salary").cast("double"))).first()[0]
    title_pay.mean_pay(train, "title_description", overall).write.parquet(f"{out}/title_pay")
    means = spark.read.parquet(f"{out}/title_pay")
    rows = training.checkpointed(rows.join(means, "title_description", "left").fillna(
        {"title_description_pay": overall or 0.0}))
    train = training.training_partitions(rows.filter(F.col("split") == "train")).cache()
    fitted = models.train_salary_model(train, params, spec=FULL_TITLE_SPEC)
    train.unpersist()
    models.save_model(fitted, f"{out}/model")
    training.write_importance(models.importance_table(fitted, spark), f"{out}/importance")
    scored = training.checkpointed(models.score_salary(
        fitted.pipeline, rows.withColumn("actual", F.col("base_salary").cast("double")), ("record_id", "split", "actual")))
    training.write_salary_predictions(scored, f"{out}/predictions")
    metrics = evaluation.regression_metrics(scored)
    return with_constant(metrics.select("test_rmse", "test_mae"), evaluation.regression_gates(metrics, gates)).select(
        "train_r2", "test_r2", "test_rmse", "test_mae", "r2_gap", "overfit", "passed")


def backtest_risk_by_year(
    spark: SparkSession, folder: str, out: str | None = None, gates: GateSettings = GateSettings(),
    params: RiskModelParams = RiskModelParams(), settings: PayrollSettings = _DEFAULT,
) -> DataFrame:
    """Judge the risk model on each fiscal year after training it on the years before.

    Every year's model and its test predictions are written under ``out``.
    """
    out = out or fresh_path(spark, "risk-backtest")
    clean = training.checkpointed(training.clean(spark, folder, settings))
    salary, risk = cleaning.salary_features(clean), cleaning.risk_features(clean)
    sizes = {r["fiscal_year"]: r["count"] for r in risk.groupBy("fiscal_year").count().collect()}
    trained = []
    for year in sorted(sizes)[1:]:
        past = F.col("fiscal_year") < year
        train = training.training_partitions(risk.filter(past)).cache()
        fitted = models.train_risk_model(train, training.salary_vocabulary(salary.filter(past), settings), params, settings)
        train.unpersist()
        models.save_model(fitted, f"{out}/models/{year}")
        stored = models.load_model(f"{out}/models/{year}").pipeline  # a fresh forest can't travel to executors
        scored = models.score_risk(stored, risk.filter(F.col("fiscal_year") == year), ("record_id", "fiscal_year", "at_risk"))
        scored.select("record_id", F.col("fiscal_year").alias("test_year"), F.col("at_risk").alias("actual"), "predicted",
                      "probability").write.mode("append").parquet(f"{out}/predictions")
        trained.append((year, sum(n for y, n in sizes.items() if y < year)))
    columns = ("test_year", "train_rows", "test_rows", "tp", "fp", "fn", "tn", "precision", "recall", "passed")
    if not trained:
        return spark.createDataFrame([], "test_year int, train_rows bigint, test_rows bigint, tp bigint, fp bigint, "
                                         "fn bigint, tn bigint, precision double, recall double, passed boolean")
    actual, called = F.col("actual") == 1, F.col("predicted") == 1
    counts = spark.read.parquet(f"{out}/predictions").groupBy("test_year").agg(
        F.count("*").alias("test_rows"), F.count_if(actual & called).alias("tp"), F.count_if(~actual & called).alias("fp"),
        F.count_if(actual & ~called).alias("fn"), F.count_if(~actual & ~called).alias("tn"))
    def share(whole: F.Column) -> F.Column:
        return F.coalesce(F.try_divide("tp", whole), F.lit(0.0))

    return counts.join(spark.createDataFrame(trained, "test_year int, train_rows bigint"), "test_year").withColumns({
        "precision": share(F.col("tp") + F.col("fp")), "recall": share(F.col("tp") + F.col("fn")),
    }).withColumn("passed", F.col("recall") >= gates.min_recall).select(*columns)


def _annual_records(spark: SparkSession, folder: str, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    """Records whose annual pay is valid, with the salary model's inputs."""
    valid = annual_pay.annualised_records(read_table(spark, folder, "pay_records"), settings).filter("valid")
    return cleaning.fill_defaults(valid, settings).select(
        "record_id", "annual_salary", *ANNUAL_SPEC.numeric, *ANNUAL_SPEC.categorical)


def _fit_annual_model(
    spark: SparkSession, folder: str, params: SalaryModelParams
) -> tuple[models.FittedModel, DataFrame]:
    """The salary model over annual pay, stored for later sessions, and its rows with their split."""
    complete = cleaning.complete((*ANNUAL_SPEC.numeric, *ANNUAL_SPEC.categorical))
    rows = splitting.train_test_split(
        training.checkpointed(_annual_records(spark, folder).filter(complete)), settings=SplitSettings())
    train = training.training_partitions(rows.filter(F.col("split") == "train")).cache()
    fitted = models.train_salary_model(train, params, spec=ANNUAL_SPEC)
    train.unpersist()
    training.store_model(spark, fitted, training.model_folder(spark, "annual-salary", folder, params))
    return fitted, rows


def salary_model_by_pay_basis(
    spark: SparkSession, folder: str, out: str | None = None, params: SalaryModelParams = SalaryModelParams()
) -> DataFrame:
    """Fit the salary model on a year's pay of all staff, write its test predictions, and give its error per pay basis."""
    out = out or fresh_path(spark, "annual-salary-predictions")
    fitted, rows = _fit_annual_model(spark, folder, params)
    test = rows.filter(F.col("split") == "test").withColumn("actual", F.col("annual_salary").cast("double"))
    models.score_salary(fitted.pipeline, test, ("record_id", "pay_basis", "actual")).write.parquet(out)
    error = F.col("actual") - F.col("predicted")
    return spark.read.parquet(out).groupBy("pay_basis").agg(
        F.count("*").alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"))


def forecast_salary_budget(
    spark: SparkSession, folder: str, out: str | None = None, params: SalaryModelParams = SalaryModelParams(),
    settings: PayrollSettings = _DEFAULT,
) -> DataFrame:
    """Next year's salaries per agency, were all of the last year's staff to stay; written to ``out``.

    The last stored model over annual pay predicts them; one is fitted only if none is stored.
    """
    out = out or fresh_path(spark, "salary-budget")
    path = training.latest_model(spark, training.model_folder(spark, "annual-salary", folder, params))
    fitted = _fit_annual_model(spark, folder, params)[0] if path is None else models.load_model(path)
    staff = _annual_records(spark, folder, settings).filter(
        (F.col("fiscal_year") == max(settings.fiscal_years)) & ~F.col("leave_status").eqNullSafe("CEASED"))
    scored = models.score_salary(fitted.pipeline, annual_pay.one_year_on(staff, settings), ("agency_name", "annual_salary"))
    scored.groupBy("agency_name").agg(
        F.count("*").alias("headcount"), F.sum("annual_salary").alias("current_salary"),
        F.sum("predicted").alias("forecast_salary")).write.parquet(out)
    return spark.read.parquet(out)


def run_payroll_analysis(
    spark: SparkSession, folder: str, out: str | None = None, salary_params: SalaryModelParams = SalaryModelParams(),
    risk_params: RiskModelParams = RiskModelParams(),
) -> DataFrame:
    """Clean once, train and evaluate both models on the clean table, and answer both pay questions in one row.

    Under ``out``: the ``clean`` table with its audits, a folder per model with its
    predictions, importances and the model itself, and the leading ``risk_factors``.
    """
    out = out or fresh_path(spark, "payroll-analysis")
    clean = cleaning_job.clean_payroll(spark, folder, out)
    salary = training.train_evaluate_salary(spark, folder, f"{out}/salary", params=salary_params, table=clean)
    risk = training.train_evaluate_risk(spark, folder, f"{out}/risk", params=risk_params, table=clean)

    def weights(name: str) -> DataFrame:
        schema = "model string, feature string, source_column string, importance double"
        return spark.read.option("header", True).schema(schema).csv(f"{out}/{name}/importance")

    importance.risk_factors(weights("risk").withColumn("run_id", F.lit(0).cast("bigint")), "risk").write.parquet(
        f"{out}/risk_factors")

    def share(column: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("source_column") == column, F.col("importance"))), F.lit(0.0))

    answers = weights("salary").agg(
        share("years_of_service").alias("tenure_share"), share("work_location_borough").alias("location_share"),
        share("agency_name").alias("agency_share"))
    rows = clean.agg(F.count("*").alias("clean_rows"))
    for part in (salary.select("test_r2", "test_mae"), answers, risk.select("test_accuracy", "precision", "recall")):
        rows = with_constant(rows, part)
    return rows
