"""Evaluation and fairness audit of stored model scores.

Reads the table of candidate models' predictions on held-out respondents
(one row per model and respondent) and evaluates each model separately.
Rows lacking a label or a score are left out; every other row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate as ev
from ..sources.io import materialize, read_table

SCORES_TABLE = "risk_scores"
BY = ["model"]
AUDIT_ATTRIBUTES = ["sex", "age_group", "income_quintile", "ethnicity"]
RECALL_ATTRIBUTES = ["sex", "age_group"]

# Thresholds of the sweep: 0.05 to 0.80 in steps of 0.05, as exact two-decimal values.
SWEEP_THRESHOLDS = [k / 100 for k in range(5, 85, 5)]


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.scored_rows(read_table(spark, data_dir, SCORES_TABLE))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """2 x 2 confusion counts per model at score >= 0.5."""
    return ev.confusion_counts(scored(spark, data_dir), BY, "y_true", "score", 0.5)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support, accuracy and averages per model at 0.5."""
    return ev.classification_report(scored(spark, data_dir), BY, "y_true", "score", 0.5)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """FPR and TPR at every distinct score used as a threshold, per model."""
    return ev.roc_curve(scored(spark, data_dir), BY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per model, ties counting one half."""
    return ev.roc_auc(scored(spark, data_dir), BY)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score used as a threshold, per model."""
    return ev.pr_curve(scored(spark, data_dir), BY)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision per model."""
    return ev.average_precision(scored(spark, data_dir), BY)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and rows flagged per model at thresholds 0.05-0.80."""
    return ev.threshold_sweep(scored(spark, data_dir), BY, SWEEP_THRESHOLDS)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and observed rate per score decile bin, per model."""
    return ev.calibration_curve(scored(spark, data_dir), BY, bins=10)


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score per model, overall and by sex."""
    return ev.brier_score(scored(spark, data_dir), BY, "sex")


def subgroup_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall at 0.5 and 0.3 per model within each sex and age group that has positives."""
    return ev.subgroup_recall(scored(spark, data_dir), BY, RECALL_ATTRIBUTES, [0.5, 0.3])


def audit_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, selection rate and FPR per model and subgroup."""
    return ev.fairness_metrics(scored(spark, data_dir), BY, AUDIT_ATTRIBUTES, 0.5)


def fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest minus smallest subgroup value of each fairness metric, per model and attribute."""
    return ev.fairness_gaps(audit_risk_model(spark, data_dir), BY)


def risk_model_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per candidate model: held-out size, discrimination, precision, error and calibration slope.

    A model without labelled scores keeps its row, with a size of 0.
    """
    raw = read_table(spark, data_dir, SCORES_TABLE, ["model", "y_true", "score"])
    known = materialize(ev.scored_rows(raw).where(~F.isnan("score")).select("model", "y_true", "score"))
    error = F.col("score") - F.col("y_true")
    card = raw.select("model").distinct().join(known.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.avg(error * error).alias("brier")), "model", "left")
    for part in (ev.roc_auc(known, BY).select("model", "auc"), ev.average_precision(known, BY), ev.calibration_slope(known, "model")):
        card = card.join(part, "model", "left")
    return card.fillna(0, ["n"]).select("model", "n", "auc", "average_precision", "brier", "calibration_slope")


_SCORED_SQL = "s AS (SELECT * FROM risk_scores WHERE y_true IS NOT NULL AND score IS NOT NULL)"

CONFUSION_MATRIX_SQL = f"""WITH {_SCORED_SQL}
SELECT model, count(*) FILTER (WHERE score >= 0.5 AND y_true = 1) AS tp,
  count(*) FILTER (WHERE score >= 0.5 AND y_true = 0) AS fp,
  count(*) FILTER (WHERE score < 0.5 AND y_true = 0) AS tn,
  count(*) FILTER (WHERE score < 0.5 AND y_true = 1) AS fn
FROM s GROUP BY 1"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_SCORED_SQL},
c AS (SELECT model, count(*) FILTER (WHERE score >= 0.5 AND y_true = 1)::DOUBLE AS tp,
  count(*) FILTER (WHERE score >= 0.5 AND y_true = 0)::DOUBLE AS fp,
  count(*) FILTER (WHERE score < 0.5 AND y_true = 0)::DOUBLE AS tn,
  count(*) FILTER (WHERE score < 0.5 AND y_true = 1)::DOUBLE AS fn FROM s GROUP BY 1),
m AS (SELECT model, tp, fp, tn, fn, tp + fp + tn + fn AS n, tp + fn AS s1, tn + fp AS s0,
  coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
  coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
  CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0 FROM m)
SELECT model, 'No risk' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT model, 'Risk', p1, r1, f1_1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT model, 'accuracy', NULL, NULL, (tp + tn) / n, CAST(n AS BIGINT) FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT model, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
  (f1_0 * s0 + f1_1 * s1) / n, CAST(n AS BIGINT) FROM f"""

_CURVE_SQL = f"""{_SCORED_SQL},
per AS (SELECT model, score, sum(y_true) AS pos, sum(1 - y_true) AS neg FROM s GROUP BY 1, 2),
cum AS (SELECT model, score, pos, neg,
  sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS cum_pos,
  sum(neg) OVER (PARTITION BY model ORDER BY score DESC) AS cum_neg,
  sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N FROM per)"""

ROC_CURVE_SQL = f"""WITH {_CURVE_SQL}
SELECT model, score AS threshold, cum_neg / nullif(N, 0) AS fpr, cum_pos / nullif(P, 0) AS tpr FROM cum"""

PR_CURVE_SQL = f"""WITH {_CURVE_SQL}
SELECT model, score AS threshold, cum_pos / (cum_pos + cum_neg) AS precision, cum_pos / nullif(P, 0) AS recall FROM cum"""

ROC_AUC_SQL = f"""WITH {_CURVE_SQL}
SELECT model, CAST(any_value(P) AS BIGINT) AS n_pos, CAST(any_value(N) AS BIGINT) AS n_neg,
  CASE WHEN any_value(P) > 0 AND any_value(N) > 0
       THEN sum(neg * (cum_pos - pos + pos / 2.0)) / (any_value(P) * any_value(N)) END AS auc
FROM cum GROUP BY 1"""

AVERAGE_PRECISION_SQL = f"""WITH {_CURVE_SQL}
SELECT model, CASE WHEN any_value(P) > 0 THEN sum(pos / P * cum_pos / (cum_pos + cum_neg)) END AS average_precision
FROM cum GROUP BY 1"""

THRESHOLD_SWEEP_SQL = f"""WITH {_SCORED_SQL},
t AS (SELECT range / 100.0 AS threshold FROM range(5, 85, 5)),
a AS (SELECT model, threshold, count(*) FILTER (WHERE score >= threshold AND y_true = 1)::DOUBLE AS tp,
  count(*) FILTER (WHERE score >= threshold) AS positives_flagged, count(*) FILTER (WHERE y_true = 1) AS P
  FROM s, t GROUP BY 1, 2),
b AS (SELECT *, coalesce(tp / nullif(positives_flagged, 0), 0) AS precision, tp / nullif(P, 0) AS recall FROM a)
SELECT model, threshold, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
  positives_flagged FROM b"""

CALIBRATION_CURVE_SQL = f"""WITH {_SCORED_SQL},
e AS (SELECT model, quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q FROM s GROUP BY 1),
b AS (SELECT s.model, s.score, s.y_true,
  1 + len(list_filter(e.q, lambda x: x < s.score)) AS bin FROM s JOIN e USING (model))
SELECT model, CAST(bin AS INTEGER) AS bin, count(*) AS n, avg(score) AS mean_score, avg(y_true) AS observed_rate
FROM b GROUP BY 1, 2"""

BRIER_SCORE_SQL = f"""WITH {_SCORED_SQL}
SELECT model, 'all' AS group_value, count(*) AS n, avg((score - y_true) ^ 2) AS brier FROM s GROUP BY 1
UNION ALL SELECT model, sex, count(*), avg((score - y_true) ^ 2) FROM s GROUP BY 1, 2"""

SUBGROUP_RECALL_SQL = f"""WITH {_SCORED_SQL},
l AS (SELECT model, 'sex' AS attribute, sex AS group_value, score FROM s WHERE y_true = 1
      UNION ALL SELECT model, 'age_group', age_group, score FROM s WHERE y_true = 1)
SELECT model, attribute, group_value, count(*) AS n_pos, avg((score >= 0.5)::INT) AS recall_050,
  avg((score >= 0.3)::INT) AS recall_030 FROM l GROUP BY 1, 2, 3"""

AUDIT_RISK_MODEL_SQL = f"""WITH {_SCORED_SQL},
l AS ("""
AUDIT_RISK_MODEL_SQL += " UNION ALL ".join(
    f"SELECT model, '{a}' AS attribute, {a} AS group_value, y_true, (score >= 0.5)::INT AS p FROM s"
    for a in AUDIT_ATTRIBUTES
)
AUDIT_RISK_MODEL_SQL += """),
c AS (SELECT model, attribute, group_value, count(*) AS n,
  count(*) FILTER (WHERE y_true = 1 AND p = 1)::DOUBLE AS tp, count(*) FILTER (WHERE y_true = 0 AND p = 1)::DOUBLE AS fp,
  count(*) FILTER (WHERE y_true = 0 AND p = 0)::DOUBLE AS tn, count(*) FILTER (WHERE y_true = 1 AND p = 0)::DOUBLE AS fn
  FROM l GROUP BY 1, 2, 3)
SELECT model, attribute, group_value, n, (tp + tn) / n AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
  tp / nullif(tp + fn, 0) AS recall, (tp + fp) / n AS selection_rate, fp / nullif(fp + tn, 0) AS fpr FROM c"""

FAIRNESS_GAPS_SQL = (
    "WITH "
    + AUDIT_RISK_MODEL_SQL[len("WITH ") :].replace(
        "\nSELECT model, attribute, group_value, n,", ",\naud AS (SELECT model, attribute, group_value, n,", 1
    )
    + """),
u AS (SELECT * FROM aud UNPIVOT INCLUDE NULLS (value FOR metric IN (accuracy, precision, recall, selection_rate, fpr)))
SELECT model, attribute, metric, min(value) AS min_value, max(value) AS max_value, max(value) - min(value) AS gap
FROM u GROUP BY 1, 2, 3"""
)
