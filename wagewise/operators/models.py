"""Boosted trees and a forest with their preprocessing, each as one saveable PipelineModel.

Preprocessing is fitted on the rows given (training rows in the jobs) and
stored as pipeline stages: the category vocabularies and scaling moments as
SQLTransformer statements, the dummy coding as StringIndexer and
OneHotEncoder stages. A stored model therefore scores raw feature columns,
and an unseen category falls into 'OTHER' (or the all-zero baseline).

Only vocabularies, moments, level lists and the trees reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.operators import boosting, forest
from wagewise.operators.encoding import category_levels, moments, top_categories
from wagewise.operators.evaluation import balanced_class_weights
from wagewise.operators.tree_model import BoostedTreesModel, ForestModel
from wagewise.settings import (
    RISK_SPEC,
    SALARY_SPEC,
    BoostingParams,
    FeatureSpec,
    PayrollSettings,
    RiskModelParams,
    SalaryModelParams,
)

_DEFAULT = PayrollSettings()


def sql_string(value: str) -> str:
    """A Spark SQL string literal for any text, quotes and backslashes included."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _collapse_stage(vocab: dict[str, list[str]], other: str) -> SQLTransformer:
    cases = []
    for column, words in vocab.items():
        kept = ", ".join(sql_string(w) for w in words)
        cond = f"`{column}` IN ({kept})" if words else "FALSE"
        cases.append(f"CASE WHEN {cond} THEN `{column}` ELSE {sql_string(other)} END AS `{column}__v`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(cases)} FROM __THIS__")


def _scale_stage(stats: dict[str, tuple[float, float]]) -> SQLTransformer:
    parts = []
    for column, (mean, sd) in stats.items():
        if sd and sd > 0:
            expr = f"(CAST(`{column}` AS DOUBLE) - double('{mean!r}')) / double('{sd!r}')"
        else:
            expr = "CAST(0.0 AS DOUBLE)"
        parts.append(f"{expr} AS `{column}__z`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


@dataclass
class Preprocessing:
    """Fitted preprocessing: pipeline stages and the names of the vector's slots."""

    stages: list
    slots: list[tuple[str, str]]  # (slot name, source column)


def fit_preprocessing(
    df: DataFrame,
    spec: FeatureSpec,
    vocabulary: dict[str, list[str]] | None = None,
    settings: PayrollSettings = _DEFAULT,
) -> Preprocessing:
    """Fit vocabularies (unless given), scaling moments and dummy levels on ``df``."""
    collapsed_cols = [c for c in spec.collapsed if c in spec.categorical]
    if vocabulary is None:
        limits = {"agency_name": settings.top_agencies, "title_description": settings.top_titles}
        rows = top_categories(df, {c: limits[c] for c in collapsed_cols}, settings).collect()
        vocabulary = {c: sorted(r["value"] for r in rows if r["column_name"] == c) for c in collapsed_cols}
    collapse = _collapse_stage({c: vocabulary.get(c, []) for c in collapsed_cols}, settings.other_label)

    stat_row = moments(df, spec.numeric).first()
    stats = {c: (stat_row[f"{c}__mean"], stat_row[f"{c}__sd"]) for c in spec.numeric}
    scale = _scale_stage(stats)

    encoded_inputs = {c: (f"{c}__v" if c in collapsed_cols else c) for c in spec.categorical}
    levels = category_levels(collapse.transform(df), tuple(encoded_inputs.values()))
    slots = [(c, c) for c in spec.numeric]
    vector_inputs = [f"{c}__z" for c in spec.numeric]
    indexed_in, indexed_out, label_sets, ohe_out = [], [], [], []
    for c, source in encoded_inputs.items():
        non_baseline = levels[source][1:]
        if not non_baseline:
            continue
        indexed_in.append(source)
        indexed_out.append(f"{c}__idx")
        label_sets.append(non_baseline)
        ohe_out.append(f"{c}__ohe")
        slots += [(f"{c}_{level}", c) for level in non_baseline]
    stages = [collapse, scale]
    if indexed_in:
        # One indexer per column: the multi-column form pads shorter label lists with nulls.
        for source, target, labels in zip(indexed_in, indexed_out, label_sets):
            stages.append(
                StringIndexerModel.from_labels(labels, inputCol=source, outputCol=target, handleInvalid="keep")
            )
        stages.append(OneHotEncoder(inputCols=indexed_out, outputCols=ohe_out, dropLast=True))
        vector_inputs += ohe_out
    stages.append(VectorAssembler(inputCols=vector_inputs, outputCol="features"))
    return Preprocessing(stages=stages, slots=slots)


def preprocessing_model(df: DataFrame, prep: Preprocessing) -> PipelineModel:
    """Turn the fitted stages into a PipelineModel (fits only the metadata-driven encoder)."""
    return Pipeline(stages=prep.stages).fit(df)


def _salary_trees(params: SalaryModelParams) -> BoostingParams:
    return BoostingParams(
        trees=params.max_iter,
        max_depth=params.max_depth,
        step_size=params.step_size,
        row_sample=params.subsampling_rate,
        column_sample=float(params.feature_subset_strategy),
        min_rows=params.min_instances_per_node,
        max_bins=params.max_bins,
        seed=params.seed,
    )


def _encoding(data: DataFrame, prep: Preprocessing, spec: FeatureSpec, max_bins: int) -> boosting.Encoding:
    """Ranges of the scaled numbers, and for each category the levels that have a slot in the vector."""
    levels: dict[str, list[str]] = {}
    for stage in prep.stages:
        if isinstance(stage, StringIndexerModel):
            levels[stage.getInputCol()] = list(stage.labels)
    cuts = boosting.number_cuts(data, tuple(f"{c}__z" for c in spec.numeric), max_bins)
    return boosting.Encoding(cuts, levels, dummies=True)


@dataclass
class FittedModel:
    """A fitted model with its preprocessing, and the names of its vector slots."""

    name: str
    pipeline: PipelineModel
    slots: list[tuple[str, str]]


def train_salary_model(
    train: DataFrame,
    params: SalaryModelParams = SalaryModelParams(),
    settings: PayrollSettings = _DEFAULT,
    vocabulary: dict[str, list[str]] | None = None,
    spec: FeatureSpec = SALARY_SPEC,
) -> FittedModel:
    """Fit preprocessing and boosted trees for the spec's salary column on the training rows."""
    prep = fit_preprocessing(train, spec, vocabulary, settings)
    pre = preprocessing_model(train, prep)
    data = pre.transform(train).drop("features")
    encoding = _encoding(data, prep, spec, params.max_bins)
    blocks = boosting.encoded(boosting.placed(data, encoding), encoding, spec.label)
    trees, _ = boosting.boost(blocks, encoding, params=_salary_trees(params), checkpoint_trees=params.checkpoint_interval)
    return FittedModel("salary", PipelineModel(stages=[*pre.stages, BoostedTreesModel(trees)]), prep.slots)


def train_risk_model(
    train: DataFrame,
    vocabulary: dict[str, list[str]] | None = None,
    params: RiskModelParams = RiskModelParams(),
    settings: PayrollSettings = _DEFAULT,
) -> FittedModel:
    """Fit preprocessing and a class-weighted forest for at_risk on the training rows.

    Class weights are n / (classes x class count) over the training rows.
    """
    prep = fit_preprocessing(train, RISK_SPEC, vocabulary, settings)
    pre = preprocessing_model(train, prep)
    weights = {r["actual"]: r["weight"] for r in balanced_class_weights(train.select(F.col(RISK_SPEC.label).alias("actual"))).collect()}
    data = pre.transform(train).drop("features")
    encoding = _encoding(data, prep, RISK_SPEC, params.max_bins)
    trees = forest.fit_forest(data, encoding, RISK_SPEC.label, (weights.get(0, 0.0), weights.get(1, 0.0)), params)
    return FittedModel("risk", PipelineModel(stages=[*pre.stages, ForestModel(trees)]), prep.slots)


def score_salary(model: PipelineModel, rows: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    return model.transform(rows).select(*keep, F.col("predicted").cast("double").alias("predicted"))


def score_risk(
    model: PipelineModel, rows: DataFrame, keep: tuple[str, ...] = ("record_id",), threshold: float = 0.5
) -> DataFrame:
    """Probability of class 1 and the 0/1 call at ``threshold``."""
    scored = model.transform(rows).withColumn("probability", vector_to_array("probability")[1])
    return scored.select(
        *keep,
        "probability",
        F.when(F.col("probability") > threshold, 1).otherwise(0).alias("predicted"),
    )


def feature_matrix(model: PipelineModel, rows: DataFrame, label: str) -> DataFrame:
    """The encoded vector as array<double> with the label, per record."""
    pre = PipelineModel(stages=model.stages[:-1]) if _has_estimator(model) else model
    out = pre.transform(rows)
    return out.select("record_id", F.col(label).alias("label"), vector_to_array("features").alias("features"))


def _has_estimator(model: PipelineModel) -> bool:
    return not isinstance(model.stages[-1], VectorAssembler)


def importance_table(fitted: FittedModel, spark) -> DataFrame:
    """(model, feature, source_column, importance) for every slot of the vector."""
    values = fitted.pipeline.stages[-1].featureImportances.toArray().tolist()
    rows = [(fitted.name, slot, source, float(v)) for (slot, source), v in zip(fitted.slots, values)]
    return spark.createDataFrame(rows, "model string, feature string, source_column string, importance double")


def save_model(fitted: FittedModel, path: str) -> None:
    """Store the whole pipeline, preprocessing included, and its slot names under a new ``path``."""
    fitted.pipeline.write().save(f"{path}/pipeline")
    spark = SparkSession.getActiveSession()
    slots = spark.createDataFrame(
        [(i, name, source) for i, (name, source) in enumerate(fitted.slots)],
        "slot int, feature string, source_column string",
    )
    slots.coalesce(1).write.parquet(f"{path}/slots")
    # Written last: a folder without it holds an unfinished save.
    spark.createDataFrame([(fitted.name,)], "name string").coalesce(1).write.json(f"{path}/done")


def load_model(path: str) -> FittedModel:
    """Load a model stored by ``save_model``."""
    spark = SparkSession.getActiveSession()
    name = spark.read.json(f"{path}/done").first()["name"]
    slots = [(r["feature"], r["source_column"]) for r in spark.read.parquet(f"{path}/slots").orderBy("slot").collect()]
    return FittedModel(name, PipelineModel.load(f"{path}/pipeline"), slots)
