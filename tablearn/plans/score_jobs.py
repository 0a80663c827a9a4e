"""Evaluation of the saved scoring runs against the known survey labels.

Scores are first reduced to one row per (run, person): non-NULL probability,
the latest ``scored_at``, ties to the largest ``score_id``.  Labels come from
clean training rows that carry one; scored persons without a label drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.operators import metrics as me
from tablearn.plans.income_sql import with_clean
from tablearn.sources.ingest import labelled_income
from tablearn.sources.tables import read_table


def scored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = me.latest_scores(read_table(spark, data_dir, "model_scores"))
    labels = labelled_income(spark, data_dir).select("person_id", F.col("income_over_50k").alias("label"))
    return scores.join(labels, "person_id")


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.error_rate(scored_labels(spark, data_dir), "label", "predicted", ["model_tag"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.confusion_cells(scored_labels(spark, data_dir), "label", "predicted", "model_tag")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = me.confusion_cells(scored_labels(spark, data_dir), "label", "predicted", "model_tag")
    return me.classification_report(cells, "model_tag")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.roc_auc(scored_labels(spark, data_dir), "label", "probability", ["model_tag"])


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.log_loss(scored_labels(spark, data_dir), "label", "probability", ["model_tag"])


def prediction_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = me.latest_scores(read_table(spark, data_dir, "model_scores"))
    return me.prediction_difference(scores, "model_tag", "person_id", "probability")


_SCORED = (
    ",\nscores AS (SELECT * FROM model_scores WHERE probability IS NOT NULL QUALIFY row_number() OVER "
    "(PARTITION BY model_tag, person_id ORDER BY scored_at DESC, score_id DESC) = 1),\n"
    "sl AS (SELECT s.*, l.income_over_50k AS label FROM scores s JOIN labelled l USING (person_id))\n")

ERROR_RATE_SQL = with_clean(_SCORED + "SELECT model_tag, avg(CASE WHEN predicted <> label THEN 1.0 ELSE 0.0 END) "
                            "AS error, count(*) AS n FROM sl WHERE predicted IS NOT NULL GROUP BY 1")

CONFUSION_MATRIX_SQL = with_clean(
    _SCORED + "SELECT t.model_tag, a.a::INTEGER AS actual, p.p::INTEGER AS predicted, count(sl.label) AS n "
    "FROM (SELECT DISTINCT model_tag FROM sl) t, (VALUES (0), (1)) a(a), (VALUES (0), (1)) p(p) "
    "LEFT JOIN sl ON sl.model_tag = t.model_tag AND sl.label = a.a AND sl.predicted = p.p GROUP BY ALL")

ROC_AUC_SQL = with_clean(
    _SCORED + "SELECT a.model_tag, CASE WHEN max(np) = 0 OR max(nn) = 0 THEN NULL ELSE "
    "sum(CASE WHEN a.label = 1 THEN (SELECT count(*) FILTER (WHERE b.probability < a.probability) + "
    "0.5 * count(*) FILTER (WHERE b.probability = a.probability) FROM sl b WHERE b.model_tag = a.model_tag "
    "AND b.label = 0) ELSE 0 END) / (max(np) * max(nn)) END AS auc, max(np)::BIGINT AS n_pos, "
    "max(nn)::BIGINT AS n_neg FROM (SELECT *, count(*) FILTER (WHERE label = 1) OVER (PARTITION BY model_tag) AS np, "
    "count(*) FILTER (WHERE label = 0) OVER (PARTITION BY model_tag) AS nn FROM sl) a GROUP BY a.model_tag")

LOG_LOSS_SQL = with_clean(
    _SCORED + "SELECT model_tag, avg(-(label * ln(least(greatest(probability, 1e-15), 1 - 1e-15)) + "
    "(1 - label) * ln(1 - least(greatest(probability, 1e-15), 1 - 1e-15)))) AS log_loss, count(*) AS n "
    "FROM sl GROUP BY 1")

PREDICTION_DIFFERENCE_SQL = (
    "WITH scores AS (SELECT * FROM model_scores WHERE probability IS NOT NULL QUALIFY row_number() OVER "
    "(PARTITION BY model_tag, person_id ORDER BY scored_at DESC, score_id DESC) = 1),\n"
    "tags AS (SELECT DISTINCT model_tag FROM scores)\n"
    "SELECT a.model_tag AS model_a, b.model_tag AS model_b, (SELECT avg(abs(x.probability - y.probability)) "
    "FROM scores x JOIN scores y USING (person_id) WHERE x.model_tag = a.model_tag AND y.model_tag = b.model_tag) "
    "AS mean_abs_diff, (SELECT count(*) FROM scores x JOIN scores y USING (person_id) WHERE x.model_tag = a.model_tag "
    "AND y.model_tag = b.model_tag) AS n FROM tags a JOIN tags b ON a.model_tag < b.model_tag")

CLASSIFICATION_REPORT_SQL = with_clean(
    _SCORED + ", c AS (SELECT model_tag, count(*) FILTER (WHERE label = 0 AND predicted = 0) AS c00, "
    "count(*) FILTER (WHERE label = 0 AND predicted = 1) AS c01, count(*) FILTER (WHERE label = 1 AND predicted = 0) "
    "AS c10, count(*) FILTER (WHERE label = 1 AND predicted = 1) AS c11 FROM sl GROUP BY 1),\n"
    "k AS (SELECT model_tag, '0' AS entry, CASE WHEN c00 + c10 = 0 THEN 0.0 ELSE c00 / (c00 + c10) END AS p, "
    "CASE WHEN c00 + c01 = 0 THEN 0.0 ELSE c00 / (c00 + c01) END AS r, c00 + c01 AS s, c00+c01+c10+c11 AS t FROM c "
    "UNION ALL SELECT model_tag, '1', CASE WHEN c11 + c01 = 0 THEN 0.0 ELSE c11 / (c11 + c01) END, "
    "CASE WHEN c11 + c10 = 0 THEN 0.0 ELSE c11 / (c11 + c10) END, c10 + c11, c00+c01+c10+c11 FROM c),\n"
    "kf AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f FROM k)\n"
    "SELECT model_tag, entry, p AS precision, r AS recall, f AS f1, s::BIGINT AS support FROM kf UNION ALL "
    "SELECT model_tag, 'accuracy', (c00 + c11) / (c00+c01+c10+c11), (c00 + c11) / (c00+c01+c10+c11), "
    "(c00 + c11) / (c00+c01+c10+c11), (c00+c01+c10+c11)::BIGINT FROM c UNION ALL "
    "SELECT model_tag, 'macro avg', avg(p), avg(r), avg(f), max(t)::BIGINT FROM kf GROUP BY 1 UNION ALL "
    "SELECT model_tag, 'weighted avg', sum(p * s) / max(t), sum(r * s) / max(t), sum(f * s) / max(t), "
    "max(t)::BIGINT FROM kf GROUP BY 1")
