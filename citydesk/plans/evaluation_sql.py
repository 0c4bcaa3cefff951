"""DuckDB SQL equivalents of the non-approximate queries in :mod:`citydesk.plans.evaluation`. ROC AUC uses rank sums."""

from citydesk.plans.features_sql import ENCODED_REQUESTS
from citydesk.plans.shared_sql import LABELLED, histogram_sql

_LABELLED_PREDICTIONS = f"""(
    SELECT model_name, request_id, opened_at, district_id, split, resolved AS y_true, y_proba,
           (y_proba > 0.5)::INT AS y_pred
    FROM (SELECT DISTINCT * FROM model_scores) JOIN {LABELLED} USING (request_id) WHERE resolved IS NOT NULL)"""

_TEST_PREDICTIONS = f"(SELECT * FROM {_LABELLED_PREDICTIONS} WHERE split = 'test')"

SCORE_ALIGNMENT_AUDIT = f"""
    SELECT *, n_repeats + n_outside + n_unknown + n_unscored = 0 AS aligned
    FROM (
        SELECT model_name, count(*) AS n_rows, count(*) - count(DISTINCT request_id) AS n_repeats,
               count(DISTINCT request_id) FILTER (split = 'test') AS n_matched,
               count(DISTINCT request_id) FILTER (opened_at IS NOT NULL AND split IS DISTINCT FROM 'test') AS n_outside,
               count(DISTINCT request_id) FILTER (opened_at IS NULL) AS n_unknown,
               (SELECT count(*) FROM {LABELLED} WHERE split = 'test') - n_matched AS n_unscored
        FROM model_scores LEFT JOIN {LABELLED} USING (request_id) GROUP BY model_name)"""


def _metrics_sql(predictions_sql: str, keys: str) -> str:
    return f"""(
        SELECT {keys}, count(*) AS n_scored, sum(y_true) AS positives, avg(y_true) AS resolved_rate,
               avg(y_proba) AS mean_proba, avg((y_true = y_pred)::INT) AS accuracy,
               coalesce(avg(y_true) FILTER (y_pred = 1), 0) AS "precision",
               coalesce(avg(y_pred) FILTER (y_true = 1), 0) AS recall,
               coalesce(2 * sum(y_true * y_pred) / nullif(sum(y_true + y_pred), 0), 0) AS f1,
               (sum(mean_rank * y_true) - positives * (positives + 1) / 2)
                   / nullif(positives * (n_scored - positives), 0) AS roc_auc,
               avg(precision_from_here) FILTER (y_true = 1) AS average_precision
        FROM (
            SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY y_proba)
                          + (count(*) OVER (PARTITION BY {keys}, y_proba) - 1) / 2 AS mean_rank,
                   avg(y_true) OVER (PARTITION BY {keys} ORDER BY y_proba DESC) AS precision_from_here
            FROM {predictions_sql})
        GROUP BY {keys})"""


MODEL_COMPARISON = f"""
    WITH metrics AS {_metrics_sql(_TEST_PREDICTIONS, "model_name")}
    SELECT model_name, n_scored, accuracy, "precision", recall, f1, roc_auc, average_precision,
           model_name IN (SELECT model_name FROM metrics WHERE model_name <> 'baseline'
                          ORDER BY f1 DESC, model_name LIMIT 1) AS is_best
    FROM metrics"""

_PREDICTIONS_WITH_MONTH = f"(SELECT *, date_trunc('month', opened_at)::DATE AS month_start FROM {_LABELLED_PREDICTIONS})"

MONTHLY_MODEL_PERFORMANCE = f"""
    SELECT model_name, month_start, n_scored, resolved_rate, mean_proba, f1, roc_auc
    FROM {_metrics_sql(_PREDICTIONS_WITH_MONTH, "model_name, month_start")}"""

CONFUSION_COUNTS = f"""
    WITH cells AS (
        SELECT *, unnest(['TP', 'TN', 'FP', 'FN']) AS outcome, unnest([1, 0, 0, 1]) AS y_true,
               unnest([1, 0, 1, 0]) AS y_pred
        FROM (SELECT model_name, count(*) AS total FROM {_TEST_PREDICTIONS} GROUP BY ALL))
    SELECT model_name, outcome, y_true, y_pred, count(request_id) AS n_requests, n_requests / total AS share
    FROM cells LEFT JOIN {_TEST_PREDICTIONS} USING (model_name, y_true, y_pred)
    GROUP BY model_name, outcome, y_true, y_pred, total"""

ROC_PR_CURVES = f"""
    SELECT DISTINCT model_name, y_proba AS threshold, (sum(y_true) OVER from_here)::BIGINT AS true_positives,
           (sum(1 - y_true) OVER from_here)::BIGINT AS false_positives,
           true_positives / nullif(sum(y_true) OVER model, 0) AS recall,
           false_positives / nullif(sum(1 - y_true) OVER model, 0) AS false_positive_rate,
           true_positives / (true_positives + false_positives) AS "precision"
    FROM {_TEST_PREDICTIONS} WINDOW model AS (PARTITION BY model_name), from_here AS (model ORDER BY y_proba DESC)"""

BEST_F1_THRESHOLD = f"""
    SELECT model_name, threshold, p AS "precision", r AS recall, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1,
           f1_default, f1 - f1_default AS f1_gain
    FROM (SELECT model_name, threshold, "precision" AS p, coalesce(recall, 0) AS r FROM ({ROC_PR_CURVES}))
    JOIN (
        SELECT model_name, coalesce(2 * sum(y_true * called) / nullif(sum(y_true + called), 0), 0) AS f1_default
        FROM (SELECT *, (y_proba >= 0.5)::INT AS called FROM {_TEST_PREDICTIONS}) GROUP BY ALL) USING (model_name)
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY round(2 * p * r / (p + r + 1e-8), 12) DESC, threshold) = 1"""

ERRORS_BY_HOUR = f"""
    SELECT model_name, hour(opened_at)::INT AS hour_of_day, count(*) AS n_scored,
           count(*) FILTER (y_pred > y_true) AS false_positives, count(*) FILTER (y_pred < y_true) AS false_negatives
    FROM {_TEST_PREDICTIONS} GROUP BY ALL"""

ERRORS_BY_AREA = f"""
    SELECT model_name, planning_area, count(*) AS n_scored, count(*) FILTER (y_true = 0) AS n_delayed,
           count(*) FILTER (y_pred > y_true) / nullif(n_delayed, 0) AS missed_delay_rate,
           count(*) FILTER (y_pred < y_true) / nullif(n_scored - n_delayed, 0) AS false_alarm_rate,
           avg(y_proba) - avg(y_true) AS optimism
    FROM {_TEST_PREDICTIONS} JOIN districts USING (district_id) WHERE planning_area IS NOT NULL
    GROUP BY model_name, planning_area"""

_ERROR_ENCODINGS = f"""
    SELECT * FROM (
        SELECT if(y_pred = 1, 'FP', 'FN') AS outcome, district_encoded, type_encoded
        FROM {_TEST_PREDICTIONS} JOIN {ENCODED_REQUESTS} USING (request_id) WHERE model_name = 'deployed' AND y_pred <> y_true)
    UNPIVOT (x FOR feature IN (district_encoded, type_encoded))"""

ERRORS_BY_ENCODING = histogram_sql(_ERROR_ENCODINGS, "outcome, feature", 30)

MODEL_CALIBRATION = f"""
    WITH binned AS (
        SELECT model_name, least(floor(round(10 * y_proba, 9)), 9)::INT AS bin_index, count(*) AS n_scored,
               avg(y_proba) AS mean_proba, avg(y_true) AS resolved_rate
        FROM {_TEST_PREDICTIONS} GROUP BY ALL)
    SELECT * FROM binned
    JOIN (SELECT model_name, avg((y_proba - y_true) ** 2) AS brier_score FROM {_TEST_PREDICTIONS} GROUP BY ALL) USING (model_name)
    JOIN (SELECT model_name, sum(n_scored * abs(mean_proba - resolved_rate)) / sum(n_scored) AS calibration_error
          FROM binned GROUP BY ALL) USING (model_name)"""
