"""Evaluation of scored tables.

A scored table has one row per record: record_id, split ('train' or 'test'),
actual, predicted and, for the classifier, probability. The functions work on
any model's output. Metrics are single conditional aggregates; curves group
tied scores first and take running totals by value ranges, so no step sorts
all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagewise.functions import round_half_away
from wagewise.operators.ranking import range_offsets, running_totals, with_even_ranges
from wagewise.operators.summaries import with_constant
from wagewise.settings import GateSettings

_GATES = GateSettings()
CLASS_NAMES = {0: "Not At Risk", 1: "At Risk"}


def _in(split: str) -> Column:
    return F.col("split") == F.lit(split)


def _r2(split: str) -> Column:
    """1 - SSE / SST over one split; a constant target gives 1 if exact, else 0."""
    actual = F.when(_in(split), F.col("actual").cast("double"))
    err = F.when(_in(split), F.col("actual").cast("double") - F.col("predicted").cast("double"))
    var = F.var_pop(actual)
    mse = F.avg(err * err)
    return F.when(var > 0, F.lit(1.0) - mse / var).when(
        F.count(actual) > 0, F.when(F.max(F.abs(err)) == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def regression_metrics(scores: DataFrame) -> DataFrame:
    """train_r2, test_r2, test_rmse and test_mae in one row."""
    err = F.when(_in("test"), F.col("actual").cast("double") - F.col("predicted").cast("double"))
    return scores.agg(
        _r2("train").alias("train_r2"),
        _r2("test").alias("test_r2"),
        F.sqrt(F.avg(err * err)).alias("test_rmse"),
        F.avg(F.abs(err)).alias("test_mae"),
    )


def regression_gates(metrics: DataFrame, gates: GateSettings = _GATES) -> DataFrame:
    gap = F.col("train_r2") - F.col("test_r2")
    return metrics.select(
        "train_r2",
        "test_r2",
        gap.alias("r2_gap"),
        (gap > gates.max_r2_gap).alias("overfit"),
        (F.col("test_r2") >= gates.min_r2).alias("passed"),
    )


def prediction_errors(scores: DataFrame, n: int = 10) -> DataFrame:
    """The n test rows with the smallest record_id, with signed and percent error."""
    rows = scores.filter(_in("test")).select("record_id", "actual", "predicted").orderBy("record_id").limit(n)
    error = F.col("actual") - F.col("predicted")
    return rows.select(
        "record_id",
        "actual",
        "predicted",
        error.alias("error"),
        F.try_divide(F.abs(error) * 100, F.col("actual")).alias("pct_error"),
    )


def _cell(actual: int, predicted: int) -> Column:
    return F.count_if(_in("test") & (F.col("actual") == actual) & (F.col("predicted") == predicted))


def confusion_counts(scores: DataFrame) -> DataFrame:
    """tn, fp, fn, tp over the test rows and train accuracy inputs, in one row."""
    train = _in("train")
    return scores.agg(
        _cell(0, 0).alias("tn"),
        _cell(0, 1).alias("fp"),
        _cell(1, 0).alias("fn"),
        _cell(1, 1).alias("tp"),
        F.count_if(_in("test")).alias("n_test"),
        F.count_if(train).alias("n_train"),
        F.count_if(train & (F.col("actual") == F.col("predicted"))).alias("train_correct"),
        F.count_if(_in("test") & (F.col("actual") == F.col("predicted"))).alias("test_correct"),
    )


def _ratio0(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio0(2 * p * r, p + r)


def classification_metrics(scores: DataFrame) -> DataFrame:
    c = confusion_counts(scores)
    precision = _ratio0(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio0(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(
        F.try_divide(F.col("train_correct").cast("double"), F.col("n_train").cast("double")).alias(
            "train_accuracy"
        ),
        F.try_divide(F.col("test_correct").cast("double"), F.col("n_test").cast("double")).alias(
            "test_accuracy"
        ),
        precision.alias("precision"),
        recall.alias("recall"),
        _f1(precision, recall).alias("f1"),
    )


def recall_gate(metrics: DataFrame, gates: GateSettings = _GATES) -> DataFrame:
    return metrics.select("recall", (F.col("recall") >= gates.min_recall).alias("passed"))


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """All four (actual, predicted) cells of the test rows, empty cells as 0."""
    c = confusion_counts(scores)
    cells = [
        F.struct(
            F.lit(a).alias("actual"),
            F.lit(p).alias("predicted"),
            F.lit(CLASS_NAMES[a]).alias("actual_label"),
            F.lit(CLASS_NAMES[p]).alias("predicted_label"),
            F.col(name).alias("n"),
        )
        for a, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
    ]
    return c.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")


def classification_report(scores: DataFrame, places: int = 4) -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted averages."""
    c = confusion_counts(scores)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    n = F.col("n_test")
    acc = _ratio0(tp + tn, n)

    def weighted(a: Column, b: Column) -> Column:
        return _ratio0(a * s0 + b * s1, n)

    def row(label, precision, recall, f1, support):
        def r(x):
            return round_half_away(x, places) if x is not None else F.lit(None).cast("double")

        return F.struct(
            F.lit(label).alias("label"),
            r(precision).alias("precision"),
            r(recall).alias("recall"),
            r(f1).alias("f1"),
            support.cast("bigint").alias("support"),
        )

    rows = [
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", None, None, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n),
    ]
    return c.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _test_pairs(scores: DataFrame) -> DataFrame:
    return scores.filter(_in("test")).select(
        "record_id", F.col("actual").cast("double").alias("actual"), F.col("predicted").cast("double").alias("predicted")
    )


def actual_vs_predicted(scores: DataFrame) -> DataFrame:
    """Test pairs with the shared plotting range and test R-squared on every row."""
    pairs = _test_pairs(scores)
    stats = scores.agg(
        F.least(
            F.min(F.when(_in("test"), F.col("actual").cast("double"))),
            F.min(F.when(_in("test"), F.col("predicted").cast("double"))),
        ).alias("lo"),
        F.greatest(
            F.max(F.when(_in("test"), F.col("actual").cast("double"))),
            F.max(F.when(_in("test"), F.col("predicted").cast("double"))),
        ).alias("hi"),
        _r2("test").alias("r2"),
    )
    return with_constant(pairs, stats).select("record_id", "actual", "predicted", "lo", "hi", "r2")


def residuals(scores: DataFrame) -> DataFrame:
    pairs = _test_pairs(scores)
    return pairs.select("record_id", "predicted", (F.col("actual") - F.col("predicted")).alias("residual"))


def residual_histogram(scores: DataFrame, bins: int = 50) -> DataFrame:
    """Counts of test residuals in equal-width bins; the last bin includes the maximum."""
    spark = scores.sparkSession
    res = residuals(scores).select("residual")
    stats = res.agg(F.min("residual").alias("_min"), F.max("residual").alias("_max"), F.count(F.lit(1)).alias("_n"))
    stats = stats.filter(F.col("_n") > 0).select(
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    )
    width = (F.col("hi") - F.col("lo")) / bins
    binned = with_constant(res, stats).select(
        F.least(F.floor((F.col("residual") - F.col("lo")) / width), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = with_constant(spark.range(bins).select(F.col("id").cast("int").alias("bin")), stats)
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def _score_counts(scores: DataFrame, score: Column) -> DataFrame:
    """Positives and negatives per distinct score among the test rows."""
    test = scores.filter(_in("test"))
    return test.groupBy(score.alias("score")).agg(
        F.count_if(F.col("actual") == 1).alias("pos"), F.count_if(F.col("actual") != 1).alias("neg")
    )


def _class_totals(scores: DataFrame) -> DataFrame:
    test = scores.filter(_in("test"))
    return test.agg(
        F.count_if(F.col("actual") == 1).alias("P"), F.count_if(F.col("actual") != 1).alias("N")
    )


def threshold_table(scores: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall at every distinct score threshold."""
    cum = running_totals(_score_counts(scores, F.col("probability")), "score", ["pos", "neg"], descending=True)
    t = with_constant(cum, _class_totals(scores))
    tp, fp = F.col("pos_cum"), F.col("neg_cum")
    return t.select(
        F.col("score").alias("threshold"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        (F.col("P") - tp).cast("bigint").alias("fn"),
        (F.col("N") - fp).cast("bigint").alias("tn"),
        _ratio0(tp, tp + fp).alias("precision"),
        _ratio0(tp, F.col("P")).alias("recall"),
    )


def roc_curve(scores: DataFrame) -> DataFrame:
    """ROC points from (0, 0) at +Infinity down through every distinct score.

    Scores lying exactly midway between their neighbours (in both tp and fp)
    are dropped, but for the highest and the lowest. Scores are grouped per distinct value, then per
    order-preserving range; the collected range totals give each range its
    starting counts and the counts of the point just past its end, so
    neighbours at range edges need no join. Four passes over the score
    counts, none of them a global sort.
    """
    spark = scores.sparkSession
    schema = "point int, threshold double, fpr double, tpr double"
    counts = with_even_ranges(_score_counts(scores, F.col("probability").cast("double")), "score")
    _, ordered = range_offsets(
        counts,
        ["pos", "neg"],
        [],
        descending=True,
        extra={"first_pos": F.max_by("pos", "score"), "first_neg": F.max_by("neg", "score")},
    )
    items = ordered[0][1] if ordered else []
    P = sum(r["pos"] for r in items)
    N = sum(r["neg"] for r in items)
    if P == 0 or N == 0:
        return spark.createDataFrame([], schema)
    edges, tp, fp = [], 0, 0
    for i, r in enumerate(items):
        nxt = items[i + 1] if i + 1 < len(items) else None
        after = (tp + r["pos"] + nxt["first_pos"], fp + r["neg"] + nxt["first_neg"]) if nxt else (None, None)
        edges.append((r["_bucket"], tp, fp, *after))
        tp, fp = tp + r["pos"], fp + r["neg"]
    edge = spark.createDataFrame(edges, "_bucket int, tp_before long, fp_before long, tp_after long, fp_after long")

    w = Window.partitionBy("_bucket").orderBy(F.col("score").desc())
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.join(F.broadcast(edge), "_bucket").select(
        "_bucket",
        "score",
        (F.sum("pos").over(running) + F.col("tp_before")).alias("tp"),
        (F.sum("neg").over(running) + F.col("fp_before")).alias("fp"),
        "tp_before",
        "fp_before",
        "tp_after",
        "fp_after",
    )
    linked = cum.select(
        "_bucket",
        "score",
        "tp",
        "fp",
        F.coalesce(F.lag("tp").over(w), F.col("tp_before")).alias("tp_prev"),
        F.coalesce(F.lag("fp").over(w), F.col("fp_before")).alias("fp_prev"),
        F.coalesce(F.lead("tp").over(w), F.col("tp_after")).alias("tp_next"),
        F.coalesce(F.lead("fp").over(w), F.col("fp_after")).alias("fp_next"),
    )
    midway = (2 * F.col("tp") == F.col("tp_prev") + F.col("tp_next")) & (
        2 * F.col("fp") == F.col("fp_prev") + F.col("fp_next")
    )
    highest = F.col("tp_prev") + F.col("fp_prev") == 0
    kept = linked.filter(F.col("tp_next").isNull() | highest | ~midway).select("_bucket", "score", "tp", "fp")
    # Kept points per range, in descending score order, number the points.
    kept_rows = sorted(kept.groupBy("_bucket").count().collect(), key=lambda r: -r["_bucket"])
    numbering, before = [], 0
    for r in kept_rows:
        numbering.append((r["_bucket"], before))
        before += r["count"]
    starts = spark.createDataFrame(numbering, "_bucket int, kept_before long")
    points = kept.join(F.broadcast(starts), "_bucket").select(
        (F.row_number().over(w) + F.col("kept_before")).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        (F.col("fp") / F.lit(N)).alias("fpr"),
        (F.col("tp") / F.lit(P)).alias("tpr"),
    )
    origin = spark.createDataFrame([(0, float("inf"), 0.0, 0.0)], schema)
    return origin.unionByName(points)


def _auc(counts: DataFrame, scores: DataFrame) -> DataFrame:
    cum = running_totals(counts, "score", ["pos"], descending=True)
    # Each negative beats the positives scored strictly above it, and ties count half.
    area = cum.agg(F.sum(F.col("neg") * (F.col("pos_cum") - F.col("pos") / 2.0)).alias("_area"))
    totals = _class_totals(scores)
    return with_constant(area, totals).select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_area") / (F.col("P") * F.col("N"))).alias("auc")
    )


def roc_auc(scores: DataFrame) -> DataFrame:
    """Exact area under the ROC curve (ties count one half); NULL with one class."""
    return _auc(_score_counts(scores, F.col("probability").cast("double")), scores)


def approx_roc_auc(scores: DataFrame, ranges: int = 1024) -> DataFrame:
    """AUC with the scores of a range taken as ties; it is off by little more than 1/ranges at most.

    Ranges hold about equally many rows, wherever the scores lie.
    """
    ranged = with_even_ranges(scores.filter(_in("test")), "probability", ranges)
    return _auc(_score_counts(ranged, F.col("_bucket")), scores)


def metric_comparison(regression: DataFrame, classification: DataFrame) -> DataFrame:
    """Both models' headline metrics in one long (model, metric, value) table."""
    reg = regression.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit("salary").alias("model"), F.lit(m).alias("metric"), F.col(m).alias("value"))
                    for m in ("train_r2", "test_r2", "test_rmse", "test_mae")
                ]
            )
        ).alias("r")
    ).select("r.*")
    cls = classification.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit("risk").alias("model"), F.lit(m).alias("metric"), F.col(m).alias("value"))
                    for m in ("train_accuracy", "test_accuracy", "precision", "recall", "f1")
                ]
            )
        ).alias("r")
    ).select("r.*")
    return reg.unionByName(cls)


def underpayment_audit(scores: DataFrame, factor: float = 2.0) -> DataFrame:
    """Scored rows paid at least ``factor`` x test MAE below their prediction."""
    mae = regression_metrics(scores).select((F.col("test_mae") * factor).alias("threshold"))
    gap = F.col("predicted").cast("double") - F.col("actual").cast("double")
    rows = scores.select(
        "record_id",
        "split",
        F.col("actual").cast("double").alias("actual"),
        F.col("predicted").cast("double").alias("predicted"),
        gap.alias("gap"),
    )
    return with_constant(rows, mae).filter(F.col("gap") >= F.col("threshold"))


def _with_borough(scores: DataFrame, current: DataFrame, unknown: str) -> DataFrame:
    """Scores joined to the current record's district; unmatched scores drop out."""
    places = current.select(
        "record_id", F.coalesce(F.col("work_location_borough"), F.lit(unknown)).alias("borough")
    )
    return scores.join(places, "record_id", "inner")


def underpayment_by_borough(
    scores: DataFrame, current: DataFrame, factor: float = 2.0, unknown: str = "UNKNOWN"
) -> DataFrame:
    threshold = regression_metrics(scores).select((F.col("test_mae") * factor).alias("threshold"))
    gap = F.col("predicted").cast("double") - F.col("actual").cast("double")
    joined = with_constant(_with_borough(scores, current, unknown), threshold)
    return joined.groupBy("borough").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(gap >= F.col("threshold")).alias("underpaid"),
        (F.count_if(gap >= F.col("threshold")) / F.count(F.lit(1))).alias("share"),
    )


def error_by_borough(scores: DataFrame, current: DataFrame, unknown: str = "UNKNOWN") -> DataFrame:
    err = F.col("actual").cast("double") - F.col("predicted").cast("double")
    joined = _with_borough(scores.filter(_in("test")), current, unknown)
    return joined.groupBy("borough").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias")
    )


def balanced_class_weights(labels: DataFrame, label: str = "actual") -> DataFrame:
    """Weight n / (k x n_class) per class, from the rows given (training rows)."""
    counts = labels.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    totals = counts.agg(F.sum("n_class").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return with_constant(counts, totals).select(
        F.col(label),
        "n_class",
        (F.col("_n") / (F.col("_k") * F.col("n_class"))).alias("weight"),
    )


# Reference SQL (DuckDB dialect) over views salary_scores and risk_scores.

_R2_SQL = """
WITH s AS (SELECT *, actual - predicted AS e FROM salary_scores),
t AS (
  SELECT split, var_pop(actual) AS v, avg(e * e) AS mse, avg(abs(e)) AS mae, max(abs(e)) AS maxe
  FROM s GROUP BY split
),
r AS (
  SELECT split, CASE WHEN v > 0 THEN 1 - mse / v WHEN maxe = 0 THEN 1.0 ELSE 0.0 END AS r2, mse, mae
  FROM t
)
"""

REGRESSION_METRICS_SQL = _R2_SQL + """
SELECT (SELECT r2 FROM r WHERE split = 'train') AS train_r2,
       (SELECT r2 FROM r WHERE split = 'test') AS test_r2,
       (SELECT sqrt(mse) FROM r WHERE split = 'test') AS test_rmse,
       (SELECT mae FROM r WHERE split = 'test') AS test_mae
"""

REGRESSION_GATES_SQL = f"""
WITH m AS ({REGRESSION_METRICS_SQL})
SELECT train_r2, test_r2, train_r2 - test_r2 AS r2_gap, train_r2 - test_r2 > 0.05 AS overfit,
       test_r2 >= 0.60 AS passed
FROM m
"""

PREDICTION_ERRORS_SQL = """
SELECT record_id, actual, predicted, actual - predicted AS error,
       CASE WHEN actual <> 0 THEN abs(actual - predicted) * 100 / actual END AS pct_error
FROM salary_scores WHERE split = 'test' ORDER BY record_id LIMIT 10
"""

_COUNTS_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE split = 'test' AND actual = 0 AND predicted = 0) AS tn,
         count(*) FILTER (WHERE split = 'test' AND actual = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE split = 'test' AND actual = 1 AND predicted = 0) AS fn,
         count(*) FILTER (WHERE split = 'test' AND actual = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE split = 'test') AS n_test,
         count(*) FILTER (WHERE split = 'train') AS n_train,
         count(*) FILTER (WHERE split = 'train' AND actual = predicted) AS train_correct,
         count(*) FILTER (WHERE split = 'test' AND actual = predicted) AS test_correct
  FROM risk_scores
)
"""

CLASSIFICATION_METRICS_SQL = _COUNTS_SQL + """,
m AS (
  SELECT CASE WHEN n_train > 0 THEN train_correct / n_train END AS train_accuracy,
         CASE WHEN n_test > 0 THEN test_correct / n_test END AS test_accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
  FROM c
)
SELECT CAST(train_accuracy AS DOUBLE) AS train_accuracy, CAST(test_accuracy AS DOUBLE) AS test_accuracy,
       CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall,
       CAST(CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
            ELSE 0.0 END AS DOUBLE) AS f1
FROM m
"""

RECALL_GATE_SQL = f"SELECT recall, recall >= 0.50 AS passed FROM ({CLASSIFICATION_METRICS_SQL})"

CONFUSION_MATRIX_SQL = _COUNTS_SQL + """
SELECT 0 AS actual, 0 AS predicted, 'Not At Risk' AS actual_label, 'Not At Risk' AS predicted_label,
       tn::BIGINT AS n FROM c
UNION ALL SELECT 0, 1, 'Not At Risk', 'At Risk', fp::BIGINT FROM c
UNION ALL SELECT 1, 0, 'At Risk', 'Not At Risk', fn::BIGINT FROM c
UNION ALL SELECT 1, 1, 'At Risk', 'At Risk', tp::BIGINT FROM c
"""


def _r4(x: str) -> str:
    """Round half away from zero to 4 places, through a decimal."""
    return f"CAST(round(CAST({x} AS DECIMAL(38,10)), 4) AS DOUBLE)"


CLASSIFICATION_REPORT_SQL = _COUNTS_SQL + f""",
k AS (
  SELECT *,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
    tp + fn AS s1, tn + fp AS s0
  FROM c
),
f AS (
  SELECT *,
    CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1_1,
    CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f1_0
  FROM k
)
SELECT '0' AS label, {_r4('p0')} AS precision, {_r4('r0')} AS recall, {_r4('f1_0')} AS f1,
       s0::BIGINT AS support FROM f
UNION ALL SELECT '1', {_r4('p1')}, {_r4('r1')}, {_r4('f1_1')}, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL,
       {_r4('CASE WHEN n_test > 0 THEN (tp + tn) / n_test ELSE 0.0 END')}, n_test::BIGINT FROM f
UNION ALL SELECT 'macro avg', {_r4('(p0 + p1) / 2')}, {_r4('(r0 + r1) / 2')},
       {_r4('(f1_0 + f1_1) / 2')}, n_test::BIGINT FROM f
UNION ALL SELECT 'weighted avg',
       {_r4('CASE WHEN n_test > 0 THEN (p0 * s0 + p1 * s1) / n_test ELSE 0.0 END')},
       {_r4('CASE WHEN n_test > 0 THEN (r0 * s0 + r1 * s1) / n_test ELSE 0.0 END')},
       {_r4('CASE WHEN n_test > 0 THEN (f1_0 * s0 + f1_1 * s1) / n_test ELSE 0.0 END')},
       n_test::BIGINT FROM f
"""

ACTUAL_VS_PREDICTED_SQL = _R2_SQL + """
SELECT record_id, actual, predicted,
       (SELECT least(min(actual), min(predicted)) FROM salary_scores WHERE split = 'test') AS lo,
       (SELECT greatest(max(actual), max(predicted)) FROM salary_scores WHERE split = 'test') AS hi,
       (SELECT r2 FROM r WHERE split = 'test') AS r2
FROM salary_scores WHERE split = 'test'
"""

RESIDUALS_SQL = """
SELECT record_id, predicted, actual - predicted AS residual FROM salary_scores WHERE split = 'test'
"""

RESIDUAL_HISTOGRAM_SQL = """
WITH r AS (SELECT actual - predicted AS x FROM salary_scores WHERE split = 'test'),
s AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM r HAVING count(*) > 0
),
b AS (
  SELECT CAST(least(floor((x - lo) / ((hi - lo) / 50)), 49) AS INTEGER) AS bin, count(*) AS n
  FROM r, s GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 50) AS bin_lo,
       lo + (g.bin + 1) * ((hi - lo) / 50) AS bin_hi, coalesce(b.n, 0)::BIGINT AS n
FROM s, (SELECT range AS bin FROM range(50)) g LEFT JOIN b ON b.bin = g.bin
"""

_SCORE_COUNTS_SQL = """
WITH t AS (SELECT * FROM risk_scores WHERE split = 'test'),
tot AS (SELECT count(*) FILTER (WHERE actual = 1) AS P, count(*) FILTER (WHERE actual <> 1) AS N FROM t),
g AS (
  SELECT probability AS score, count(*) FILTER (WHERE actual = 1) AS pos,
         count(*) FILTER (WHERE actual <> 1) AS neg
  FROM t GROUP BY probability
),
c AS (
  SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) AS tp,
         sum(neg) OVER (ORDER BY score DESC) AS fp
  FROM g
)
"""

THRESHOLD_TABLE_SQL = _SCORE_COUNTS_SQL + """
SELECT score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, (P - tp)::BIGINT AS fn,
       (N - fp)::BIGINT AS tn,
       CAST(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS DOUBLE) AS precision,
       CAST(CASE WHEN P > 0 THEN tp / P ELSE 0 END AS DOUBLE) AS recall
FROM c, tot
"""

ROC_AUC_SQL = _SCORE_COUNTS_SQL + """
SELECT CASE WHEN P > 0 AND N > 0 THEN CAST(sum(neg * (tp - pos / 2.0)) AS DOUBLE) / (P * N) END AS auc
FROM c, tot GROUP BY P, N
"""

ROC_CURVE_SQL = _SCORE_COUNTS_SQL + """,
o AS (
  SELECT *, lag(tp) OVER w AS tp_prev, lead(tp) OVER w AS tp_next,
         lag(fp) OVER w AS fp_prev, lead(fp) OVER w AS fp_next
  FROM c WINDOW w AS (ORDER BY score DESC)
),
k AS (
  SELECT 'Infinity'::DOUBLE AS score, 0 AS tp, 0 AS fp
  UNION ALL SELECT score, tp, fp FROM o
  WHERE tp_prev IS NULL OR tp_next IS NULL
     OR NOT (2 * tp = tp_prev + tp_next AND 2 * fp = fp_prev + fp_next)
)
SELECT CAST(row_number() OVER (ORDER BY score DESC) - 1 AS INTEGER) AS point, score AS threshold,
       CAST(fp AS DOUBLE) / N AS fpr, CAST(tp AS DOUBLE) / P AS tpr
FROM k, tot WHERE P > 0 AND N > 0
"""

METRIC_COMPARISON_SQL = f"""
WITH r AS ({REGRESSION_METRICS_SQL}), c AS ({CLASSIFICATION_METRICS_SQL})
SELECT 'salary' AS model, 'train_r2' AS metric, train_r2 AS value FROM r
UNION ALL SELECT 'salary', 'test_r2', test_r2 FROM r
UNION ALL SELECT 'salary', 'test_rmse', test_rmse FROM r
UNION ALL SELECT 'salary', 'test_mae', test_mae FROM r
UNION ALL SELECT 'risk', 'train_accuracy', train_accuracy FROM c
UNION ALL SELECT 'risk', 'test_accuracy', test_accuracy FROM c
UNION ALL SELECT 'risk', 'precision', precision FROM c
UNION ALL SELECT 'risk', 'recall', recall FROM c
UNION ALL SELECT 'risk', 'f1', f1 FROM c
"""

UNDERPAYMENT_AUDIT_SQL = """
WITH m AS (SELECT 2 * avg(abs(actual - predicted)) AS threshold FROM salary_scores WHERE split = 'test')
SELECT record_id, split, actual, predicted, predicted - actual AS gap, threshold
FROM salary_scores, m WHERE predicted - actual >= threshold
"""

BALANCED_CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT actual, count(*) AS n_class FROM risk_scores WHERE split = 'train' GROUP BY actual)
SELECT actual, n_class::BIGINT AS n_class,
       CAST(sum(n_class) OVER () AS DOUBLE) / (count(*) OVER () * n_class) AS weight
FROM c
"""


def _with_current_borough_sql(scores_filter: str) -> str:
    from wagewise.operators.cleaning import CURRENT_ROWS_SQL

    return f"""
SELECT s.*, coalesce(c.work_location_borough, 'UNKNOWN') AS borough
FROM salary_scores s JOIN ({CURRENT_ROWS_SQL}) c USING (record_id)
WHERE {scores_filter}
"""


UNDERPAYMENT_BY_BOROUGH_SQL = f"""
WITH m AS (SELECT 2 * avg(abs(actual - predicted)) AS threshold FROM salary_scores WHERE split = 'test'),
j AS ({_with_current_borough_sql('TRUE')})
SELECT borough, count(*)::BIGINT AS scored,
       count(*) FILTER (WHERE predicted - actual >= threshold)::BIGINT AS underpaid,
       count(*) FILTER (WHERE predicted - actual >= threshold) / count(*) AS share
FROM j, m GROUP BY borough
"""

ERROR_BY_BOROUGH_SQL = f"""
SELECT borough, count(*)::BIGINT AS n, avg(abs(actual - predicted)) AS mae, avg(actual - predicted) AS bias
FROM ({_with_current_borough_sql("s.split = 'test'")}) GROUP BY borough
"""
